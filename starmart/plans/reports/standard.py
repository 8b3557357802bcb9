"""The ten standard reports.

Products and categories are grouped by name, so those sharing a name are merged. An order line with
multiple payments is counted once per payment, and amounts in different currencies are summed
without conversion.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_first, when

from starmart.functions.money import growth_pct, ratio
from starmart.model.schema import MONEY, MONEY_TOTAL
from starmart.operators import series, subtotals
from starmart.operators.ordered import add_ranks
from starmart.operators.outliers import score_series
from starmart.plans.warehouse.star import Star
from starmart.sources.scratch import materialize

MONTH_COLUMNS = ("year", "month_num")
PRODUCT_COLUMNS = ("category_name", "product_name")
CUBE_GROUPING_FLAGS = {
    "year": "g_year",
    "category_name": "g_category",
    "dimension": "g_dimension",
}

# Status labels for the anomaly report.
ANOMALOUS, ORDINARY = "ANOMALIA!", "OK"


def yearly_summary(star: Star) -> DataFrame:
    """Return line count, units, revenue, profit and average line revenue by year."""
    yearly_df = star.totals(["year"], "fact_count", "units", "revenue", "profit")
    avg_line_revenue = ratio(col("revenue"), col("fact_count")).cast(MONEY)
    summary_df = yearly_df.withColumn("avg_line_revenue", avg_line_revenue)
    return summary_df.withColumnRenamed("fact_count", "line_count").orderBy("year")


def rollup_time(star: Star) -> DataFrame:
    """Roll up revenue and profit by year, quarter and month, with subtotals after detail rows."""
    group_cols = ["year", "quarter", "month_num"]
    rollup_df = subtotals.rollup(
        star.totals(group_cols, "revenue", "profit"), group_cols
    )
    return rollup_df.orderBy(*map(asc_nulls_last, group_cols))


def rollup_product(star: Star) -> DataFrame:
    """Roll up revenue and units by category and product, with subtotals and a grand total."""
    rollup_df = subtotals.rollup(
        star.totals(PRODUCT_COLUMNS, "revenue", "units"), PRODUCT_COLUMNS
    )
    return rollup_df.orderBy(
        asc_nulls_last("category_name"), desc("revenue"), "product_name"
    )


def cube_year_category_location(star: Star) -> DataFrame:
    """Return revenue and line count for all eight groupings of year, category and location."""
    group_cols = list(CUBE_GROUPING_FLAGS)
    totals_df = star.totals(group_cols, "revenue", "fact_count")
    cube_df = subtotals.cube(
        totals_df.withColumnRenamed("fact_count", "line_count"),
        group_cols,
        CUBE_GROUPING_FLAGS,
    )
    return cube_df.orderBy(*map(asc_nulls_last, group_cols))


def grouping_sets_revenue(star: Star) -> DataFrame:
    """Return revenue by quarter, by category, by loyalty tier as of the sale date, and in total."""
    group_cols = ["year", "quarter", "category_name", "loyalty_tier"]
    grouping_sets = [["year", "quarter"], ["category_name"], ["loyalty_tier"], []]
    aggregated_df = subtotals.aggregate_grouping_sets(
        star.totals(group_cols, "revenue"), grouping_sets
    )
    return aggregated_df.orderBy(*map(asc_nulls_last, group_cols))


def product_ranks_by_year(star: Star) -> DataFrame:
    """Return each product's rank, dense rank and row number by revenue within each year.

    The row number breaks ties by product name.
    """
    revenue_df = star.totals(["year", "product_name"], "revenue")
    ranked_df = add_ranks(revenue_df, ["year"], "revenue", tiebreak=["product_name"])
    return ranked_df.drop("cumulative").orderBy("year", "row_num")


def revenue_year_to_date(star: Star) -> DataFrame:
    """Return monthly revenue with its year-to-date total."""
    ytd_revenue = series.year_to_date("revenue").cast(MONEY_TOTAL)
    return (
        star.totals(MONTH_COLUMNS, "revenue")
        .withColumn("ytd_revenue", ytd_revenue)
        .orderBy(*MONTH_COLUMNS)
    )


def revenue_month_growth(star: Star) -> DataFrame:
    """Return monthly revenue with its growth over the previous month that had sales."""
    return (
        star.totals(MONTH_COLUMNS, "revenue")
        .withColumn("prev_revenue", series.previous_month_value("revenue"))
        .withColumn("mom_pct", growth_pct(col("revenue"), col("prev_revenue")))
        .orderBy(*MONTH_COLUMNS)
    )


def product_revenue_shares(star: Star) -> DataFrame:
    """Return each product's percentage of total revenue and of its category's revenue."""
    revenue_df = materialize(star.totals(PRODUCT_COLUMNS, "revenue"))
    global_share = subtotals.share_of_total(col("revenue"), revenue_df, "revenue")
    return (
        subtotals.with_group_share(
            revenue_df, ["category_name"], "revenue", "category_share_pct"
        )
        .select(
            *PRODUCT_COLUMNS,
            "revenue",
            global_share.alias("global_share_pct"),
            "category_share_pct",
        )
        .orderBy("category_name", desc("revenue"), "product_name")
    )


def monthly_revenue_anomalies(star: Star) -> DataFrame:
    """Return each month's revenue z-score, flagging outliers beyond two standard deviations."""
    scored_df = score_series(star.totals(MONTH_COLUMNS, "revenue"), [], "revenue")
    return scored_df.select(
        *MONTH_COLUMNS,
        "revenue",
        ratio(col("group_sum"), col("group_size")).alias("mean_revenue"),
        col("deviation").cast(MONEY_TOTAL).alias("std_revenue"),
        col("z_score").cast("decimal(10,2)").alias("z_score"),
        when(col("is_outlier"), ANOMALOUS).otherwise(ORDINARY).alias("status"),
    ).orderBy(desc_nulls_first("z_score"), *MONTH_COLUMNS)


STANDARD_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    report.__name__: report
    for report in (
        yearly_summary,
        rollup_time,
        rollup_product,
        cube_year_category_location,
        grouping_sets_revenue,
        product_ranks_by_year,
        revenue_year_to_date,
        revenue_month_growth,
        product_revenue_shares,
        monthly_revenue_anomalies,
    )
}
