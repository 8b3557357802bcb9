"""Customer reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    first,
    grouping,
    lead,
    least,
    lit,
    make_date,
    sequence,
    when,
)

from starmart.functions.dates import date_literal, month_index
from starmart.functions.money import percentage, total
from starmart.model.schema import MONEY_TOTAL, PERCENT
from starmart.model.star_tables import DIM_CUSTOMER
from starmart.operators import subtotals
from starmart.operators.ordered import add_ranks, add_running_columns
from starmart.plans.warehouse.policy import DEFAULT_POLICY
from starmart.plans.warehouse.star import Star
from starmart.sources.scratch import materialize


def cohort_retention(star: Star, last: date = DEFAULT_POLICY.calendar_end) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase cohort, up to ``last``.

    Facts are pre-aggregated by customer and month, so window partitions have at most one row per
    month.
    """
    month = make_date("year", "month_num", lit(1))
    cohort_month = col("cohort_month")
    cohort_activity = (
        star.totals(["customer_id", "year", "month_num"], "revenue")
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            cohort_month,
            (month_index(month) - month_index(cohort_month)).alias("bought_after"),
        )
        .agg(count("*").alias("buyers"), total("revenue").alias("takings"))
    )
    # Fill gaps by expanding each month with sales to cover the empty months that follow it.
    cohort_window = Window.partitionBy(cohort_month).orderBy("bought_after")
    month_offset = col("bought_after")
    max_offset = month_index(date_literal(last)) - month_index(cohort_month)
    span_end = least(lead(month_offset).over(cohort_window) - 1, max_offset)
    spans = cohort_activity.withColumns(
        {
            "until": span_end,
            "cohort_size": first("buyers").over(cohort_window),
            "cumulative_revenue": F.sum("takings")
            .over(cohort_window)
            .cast(MONEY_TOTAL),
        }
    ).filter(month_offset <= col("until"))
    has_sales = col("months_since") == month_offset
    active_customers = when(has_sales, col("buyers")).otherwise(0)
    return spans.withColumn(
        "months_since", explode(sequence(month_offset, "until"))
    ).select(
        cohort_month,
        "months_since",
        "cohort_size",
        active_customers.alias("active_customers"),
        percentage(active_customers, col("cohort_size"))
        .cast(PERCENT)
        .alias("retention_pct"),
        when(has_sales, col("takings")).otherwise(0).cast(MONEY_TOTAL).alias("revenue"),
        "cumulative_revenue",
    )


def revenue_ranks(star: Star) -> DataFrame:
    """Rank customers by lifetime revenue, with their cumulative share of total revenue."""
    customer_revenue = materialize(star.totals(["customer_id"], "revenue"))
    cumulative = col("cumulative")
    return add_ranks(customer_revenue, [], "revenue", tiebreak=["customer_id"]).select(
        "customer_id",
        "revenue",
        "rnk",
        "dense_rnk",
        cumulative.cast(MONEY_TOTAL).alias("cumulative_revenue"),
        subtotals.share_of_total(cumulative, customer_revenue, "revenue").alias(
            "cumulative_pct"
        ),
    )


def order_histories(star: Star) -> DataFrame:
    """Compute each customer's order sequence, running revenue and days since the previous order."""
    orders = add_running_columns(
        star.totals(["order_id", "customer_id", "order_date"], "revenue"),
        ["customer_id"],
        ["order_date", "order_id"],
        position="order_no",
        sums={"running_revenue": "revenue"},
        previous={"previous_date": "order_date"},
    )
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_no",
        "revenue",
        col("running_revenue").cast(MONEY_TOTAL).alias("running_revenue"),
        datediff("order_date", "previous_date").alias("days_since_previous"),
    )


def revenue_by_age_and_region(star: Star) -> DataFrame:
    """Compute distinct buyers and revenue for all four grouping sets of region and age group."""
    buyers = star.totals(["customer_id", "region", "age_group"], "revenue")
    return buyers.cube(col("region"), col("age_group")).agg(
        grouping("region").cast("int").alias("g_region"),
        grouping("age_group").cast("int").alias("g_age"),
        count_distinct("customer_id").alias("buyer_count"),
        total("revenue").alias("revenue"),
    )


def status_then_and_now(star: Star) -> DataFrame:
    """Aggregate revenue by customer status at the time of purchase and current status."""
    revenue_by_status = star.totals(
        ["customer_id", "soul_status"], "fact_count", "revenue"
    )
    current_customers = star.dimension(DIM_CUSTOMER).filter(col("is_current") == 1)
    current_status = current_customers.select(
        "customer_id", col("soul_status").alias("status_now")
    )
    return (
        revenue_by_status.join(current_status, "customer_id")
        .groupBy(col("soul_status").alias("status_then"), "status_now")
        .agg(
            F.sum("fact_count").alias("fact_count"),
            count("*").alias("customer_count"),
            total("revenue").alias("revenue"),
        )
    )
