"""Reports on currencies, payment methods and revenue growth drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from starmart.functions.money import percentage, ratio, total
from starmart.model.schema import MONEY_TOTAL
from starmart.model.star_tables import DIM_DATE
from starmart.plans.warehouse.star import Star


def margin_by_currency(star: Star) -> DataFrame:
    """Return revenue, cost, profit and margin by year and price currency.

    Unlike the other reports, this one does not sum amounts across currencies.
    """
    measures = ("fact_count", "loss_count", "revenue", "cost", "profit")
    totals_df = star.totals(["year", "currency"], *measures)
    return totals_df.withColumn("margin_pct", percentage(col("profit"), col("revenue")))


def surcharge_by_method(star: Star) -> DataFrame:
    """Return revenue and surcharge value by year and payment method, with its risk level."""
    measures = ("fact_count", "surcharged_count", "revenue", "soul_equivalent_usd")
    return star.totals(["year", "method_code", "risk_level"], *measures)


def revenue_bridge(star: Star) -> DataFrame:
    """Decompose each category's year-over-year revenue change, reconciling to the cent.

    ``new_products`` covers products sold in the current year but not the prior one, and
    ``lost_products`` the reverse. For products sold in both, ``volume_effect`` is the change in
    units at the prior year's average price, and ``price_effect`` is the residual. Both years must
    be in the date dimension.
    """
    product_cols = ["category_name", "product_id"]
    sales_df = star.totals([*product_cols, "year"], "units", "revenue")
    year_offset = col("age")
    yoy_df = (
        sales_df.withColumn("age", explode(lit([0, 1])))
        .groupBy(*product_cols, (col("year") + year_offset).alias("year"))
        .agg(
            *[
                F.max(when(year_offset == 0, col(c))).alias(c)
                for c in ("units", "revenue")
            ],
            *[
                F.max(when(year_offset == 1, col(c))).alias(f"prev_{c}")
                for c in ("units", "revenue")
            ],
        )
    )
    revenue = col("revenue")
    prev_revenue = col("prev_revenue")
    # Quantities have three decimal places and amounts have two, so scale both by 1000 to divide.
    prev_avg_price = ratio(prev_revenue * 1000, col("prev_units") * 1000)
    volume_effect = (prev_avg_price * (col("units") - col("prev_units"))).cast(
        MONEY_TOTAL
    )
    components = {
        "prev_revenue": prev_revenue,
        "new_products": when(prev_revenue.isNull(), revenue),
        "lost_products": when(revenue.isNull(), -prev_revenue),
        "volume_effect": volume_effect,
        "price_effect": revenue - prev_revenue - volume_effect,
        "revenue": revenue,
    }
    bridge_df = yoy_df.groupBy("year", "category_name").agg(
        *[total(amount).alias(name) for name, amount in components.items()]
    )
    years_df = star.dimension(DIM_DATE).select("year")
    return bridge_df.join(
        years_df.intersect(years_df.select(col("year") + 1)), "year", "left_semi"
    )
