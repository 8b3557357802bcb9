"""Audits of the source order tables, regardless of order status or date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, trunc, when

from starmart.functions.dates import month_index
from starmart.functions.money import total
from starmart.model.schema import MONEY_TOTAL, Table
from starmart.model.source_tables import ORDER_ITEMS, PAYMENTS
from starmart.operators.joins import join_lookup, union_all
from starmart.operators.outliers import score_groups
from starmart.plans.warehouse.facts import line_value
from starmart.sources.scratch import materialize
from starmart.sources.tables import Sources

DELAY_PERCENTILE = 99


def reconcile_payments(sources: Sources) -> DataFrame:
    """Return each order's amount due, amount paid, balance and reconciliation outcome.

    The three tables are unioned and aggregated, which takes one shuffle and no join.
    """
    entries = union_all(
        [
            sources["sales_orders"].select(
                "order_id", "status", lit(True).alias("is_order")
            ),
            sources["order_items"].select("order_id", line_value().alias("worth")),
            sources["payments"].select("order_id", "payment_id", "amount"),
        ]
    )
    orders = entries.groupBy("order_id").agg(
        F.max("status").alias("status"),
        total("worth").alias("due"),
        total("amount").alias("paid"),
        count("payment_id").alias("payment_count"),
        count("is_order").alias("headers"),
    )
    balance = (col("paid") - col("due")).cast(MONEY_TOTAL)
    outcome = (
        when(col("headers") == 0, "no_order")
        .when(balance == 0, "settled")
        .when(col("payment_count") == 0, "unpaid")
        .when(balance < 0, "underpaid")
        .otherwise("overpaid")
    )
    return orders.withColumns({"balance": balance, "outcome": outcome}).drop("headers")


def profile_late_lines(sources: Sources) -> DataFrame:
    """Count the lines recorded after month end and summarize delays in days, by order month.

    The percentile is exact. It is computed from a histogram of delays, not from individual lines.
    """
    recorded_date = col("recorded_at").cast("date")
    delay_counts = (
        _get_lines_with_order_date(sources)
        .groupBy(
            trunc("order_date", "month").alias("order_month"),
            datediff(recorded_date, "order_date").alias("delay"),
        )
        .agg(
            count("*").alias("lines"),
            count_if(month_index(recorded_date) > month_index("order_date")).alias(
                "late"
            ),
        )
    )
    window = Window.partitionBy("order_month")
    running_count = F.sum("lines").over(window.orderBy("delay"))
    total_count = F.sum("lines").over(window)
    return (
        delay_counts.withColumn(
            "covers_most", running_count * 100 >= total_count * DELAY_PERCENTILE
        )
        .groupBy("order_month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("late").alias("late_count"),
            F.max("delay").alias("max_delay"),
            F.min(when(col("covers_most"), col("delay"))).alias("p99_delay"),
        )
    )


def find_price_outliers(sources: Sources) -> DataFrame:
    """Return the lines priced over two standard deviations from their product's yearly mean."""
    year = F.year("order_date").alias("year")
    prices = materialize(
        _get_lines_with_order_date(sources).select(
            "item_id", "product_id", year, "unit_price"
        )
    )
    scored = score_groups(prices, ["product_id", "year"], "unit_price")
    return scored.filter("is_outlier").select(
        *prices.columns,
        col("mean").alias("mean_price"),
        col("deviation").alias("std_price"),
        "z_score",
    )


def find_duplicate_entries(sources: Sources) -> DataFrame:
    """Find groups of lines, and of payments, that are identical except for id and arrival time.

    These were probably entered twice. ``excess`` is the value of all but one row in a group.
    """

    def find_duplicates(table: Table, amount: Column) -> DataFrame:
        groups = sources[table.name].groupBy(*table.columns[1:])
        group_counts = groups.agg(
            F.min(table.key).alias("first_id"),
            F.max(table.key).alias("last_id"),
            count("*").alias("entry_count"),
        )
        return group_counts.filter("entry_count > 1").select(
            lit(table.name).alias("table_name"),
            "order_id",
            "first_id",
            "last_id",
            "entry_count",
            (amount * (col("entry_count") - 1)).cast(MONEY_TOTAL).alias("excess"),
        )

    return find_duplicates(ORDER_ITEMS, line_value()).unionByName(
        find_duplicates(PAYMENTS, col("amount"))
    )


def _get_lines_with_order_date(sources: Sources) -> DataFrame:
    lines = sources["order_items"]
    order_dates = sources["sales_orders"].select("order_id", "order_date")
    return join_lookup(lines, order_dates, "order_id", origin=lines)
