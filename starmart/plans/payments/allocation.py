"""Pro rata allocation of order revenue across payment methods.

The fact table repeats an order in full for each payment, so summing revenue by method overstates
sales. Allocated revenue matches the total over deduplicated order lines, to the cent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, when

from starmart.functions.money import total
from starmart.model.schema import MONEY_TOTAL
from starmart.model.source_tables import METHOD_CODES
from starmart.plans.warehouse.star import Star


def allocate_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per order and known method, with net ``paid`` and allocated ``revenue``.

    Shares are proportional to net amounts. A fully refunded method gets nothing, unless all were
    refunded, in which case revenue is split equally. Each share is the difference between
    consecutive cumulative shares truncated to cents, so nothing is lost to rounding. Payments are
    pre-aggregated by method, which limits each order to seven rows.
    """
    paid_by_method = (
        payments.filter(col("method").isin(*METHOD_CODES))
        .groupBy("order_id", col("method").alias("method_code"))
        .agg(total("amount").alias("paid"))
    )
    order_window = Window.partitionBy("order_id")
    weight = when(
        F.max("paid").over(order_window) > 0, greatest("paid", lit(0))
    ).otherwise(1)
    weighted = paid_by_method.withColumn("weight", weight).withColumns(
        {
            "so_far": F.sum("weight").over(order_window.orderBy("method_code")),
            "whole": F.sum("weight").over(order_window),
        }
    )
    cents = expr(
        "revenue * 100 * so_far DIV whole - revenue * 100 * (so_far - weight) DIV whole"
    )
    share = (cents * Decimal("0.01")).cast(MONEY_TOTAL)
    allocated = orders.join(weighted, "order_id").withColumn("revenue", share)
    return allocated.select(*orders.columns, "method_code", "paid")


def revenue_by_method(star: Star, payments: DataFrame) -> DataFrame:
    """Aggregate order count, amount paid and allocated revenue by year and payment method."""
    lines = star.lines("order_id", "year")
    orders = lines.groupBy("order_id").agg(
        F.max("year").alias("year"), total("revenue").alias("revenue")
    )
    return (
        allocate_revenue(orders, payments)
        .groupBy("year", "method_code")
        .agg(
            count("*").alias("order_count"),
            total("paid").alias("paid"),
            total("revenue").alias("revenue"),
        )
    )
