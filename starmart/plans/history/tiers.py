"""Loyalty tier headcounts, tier transitions and customer change detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    lag,
    last_day,
    least,
    sequence,
    struct,
    when,
    year,
)

from starmart.functions.dates import date_literal, month_index
from starmart.functions.money import percentage
from starmart.operators.changes import UPDATE_ORDER, get_latest_records
from starmart.operators.scd import has_tracked_change
from starmart.plans.history.versions import get_state_columns
from starmart.plans.warehouse.dimensions import (
    TRACKED_CUSTOMER_COLUMNS,
    is_eligible_customer,
)


def compute_tier_transitions(history: DataFrame) -> DataFrame:
    """Count tier transitions by year, with each pair's share of transitions out of its tier."""
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    transitions = history.select(
        "customer_id",
        year("valid_from").alias("year"),
        lag("loyalty_tier").over(customer_window).alias("from_tier"),
        col("loyalty_tier").alias("to_tier"),
    ).filter(col("from_tier") != col("to_tier"))
    counts = transitions.groupBy("year", "from_tier", "to_tier").agg(
        count("*").alias("move_count"),
        count_distinct("customer_id").alias("customer_count"),
    )
    from_tier_total = F.sum("move_count").over(Window.partitionBy("year", "from_tier"))
    return counts.withColumn(
        "share_pct", percentage(col("move_count"), from_tier_total)
    )


def compute_monthly_headcount(
    history: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count customers by tier and status at each month end from ``start_date`` to ``end_date``.

    Versions are pre-aggregated by the range of month ends they cover, so only a small number of
    rows is exploded into months.
    """
    start = month_index(date_literal(start_date))
    end = month_index(date_literal(end_date))
    opened_month = month_index("valid_from")
    month_ranges = (
        history.groupBy(
            "loyalty_tier",
            "soul_status",
            greatest(opened_month, start).alias("first_month"),
            least(month_index(date_add("valid_to", 1)) - 1, end).alias("last_month"),
            (opened_month >= start).alias("opened_inside"),
        )
        .agg(count("*").alias("versions"))
        .filter(col("first_month") <= col("last_month"))
    )
    months = month_ranges.withColumn(
        "month", explode(sequence("first_month", "last_month"))
    )
    month_end = last_day(add_months(date_literal(start_date), col("month") - start))
    opened_in_month = col("opened_inside") & (col("month") == col("first_month"))
    return months.groupBy(
        month_end.alias("month_end"), "loyalty_tier", "soul_status"
    ).agg(
        F.sum("versions").alias("customer_count"),
        F.sum(when(opened_in_month, col("versions")).otherwise(0)).alias(
            "opened_count"
        ),
    )


def preview_load(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each customer's latest update by comparing it with their ``current`` version.

    ``load_action`` is ``skip``, ``insert``, ``new_version`` or ``keep``.
    """
    tracked = struct(*TRACKED_CUSTOMER_COLUMNS)
    latest = get_latest_records(
        updates.select(*get_state_columns(()), *UPDATE_ORDER), ["customer_id"]
    )
    joined = latest.select("customer_id", "is_banned", tracked.alias("new")).join(
        current.select("customer_id", tracked.alias("old")), "customer_id", "left"
    )
    old, new = col("old"), col("new")
    action = (
        when(~is_eligible_customer().eqNullSafe(True), "skip")
        .when(old.isNull(), "insert")
        .when(has_tracked_change(new, old, TRACKED_CUSTOMER_COLUMNS), "new_version")
        .otherwise("keep")
    )
    return joined.select(
        "customer_id",
        action.alias("load_action"),
        old["soul_status"].alias("old_status"),
        new["soul_status"].alias("new_status"),
        old["loyalty_tier"].alias("old_tier"),
        new["loyalty_tier"].alias("new_tier"),
    )
