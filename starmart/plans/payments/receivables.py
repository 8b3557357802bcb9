"""Order balances over time. Orders are due in full on their date; currencies are not converted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    last,
    last_day,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from starmart.functions.dates import date_literal, month_index
from starmart.functions.logic import first_match
from starmart.functions.money import total
from starmart.model.schema import MONEY_TOTAL
from starmart.operators.changes import CHANGED_ON, get_latest_daily_updates
from starmart.operators.joins import union_all
from starmart.plans.warehouse.facts import is_billable, is_non_billable, line_value
from starmart.sources.tables import Sources

# Each bucket is (exclusive upper bound on age in calendar months, label).
AGING_BUCKETS = ((1, "current"), (3, "1-2 months"), (12, "3-11 months"))
OLDEST_AGING_BUCKET = "12+ months"


def compute_balances(sources: Sources) -> DataFrame:
    """Return each order's ``status`` and ``balance`` from the end of ``day`` until ``next_day``.

    A null ``next_day`` means the interval is open-ended. An order is due while it is billable and
    not returned. Once a status update makes it non-billable, its value is credited: nothing is
    owed, and any amount paid is a negative balance until it is refunded. The order's original
    status applies until its first update.

    The tables are unioned and pre-aggregated by order and day, so each window partition has at most
    one row per day, regardless of how many lines, payments and updates the order has.
    """
    orders = sources["sales_orders"]
    updates = get_latest_daily_updates(sources["order_updates"], "order_id", ["status"])
    entries = union_all(
        [
            orders.selectExpr("*", "order_date AS day", "struct(status) AS state"),
            updates.selectExpr(
                "order_id", f"{CHANGED_ON} AS day", "struct(status) AS update"
            ),
            sources["order_items"].select("order_id", line_value().alias("value")),
            sources["payments"].selectExpr("order_id", "payment_date AS day", "amount"),
        ]
    )
    daily_totals = entries.groupBy("order_id", "day").agg(
        *[F.max(name).alias(name) for name in ("order_date", "state", "update")],
        *[total(name).alias(name) for name in ("value", "amount")],
    )
    # Lines and prepayments sort before the order date, so they only add to the opening balance.
    running_window = Window.partitionBy("order_id").orderBy("day")
    latest_states = [
        last(name, ignorenulls=True).over(running_window)
        for name in ("update", "state")
    ]
    running_totals = daily_totals.select(
        "order_id",
        F.max("order_date").over(running_window).alias("order_date"),
        "day",
        lead("day").over(running_window).alias("next_day"),
        coalesce(*latest_states)["status"].alias("status"),
        *[F.sum(name).over(running_window).alias(name) for name in ("value", "amount")],
    ).filter("order_date IS NOT NULL")
    amount_due = when(is_billable() & ~is_non_billable(), col("value") - col("amount"))
    balance = amount_due.otherwise(least(-col("amount"), lit(0))).cast(MONEY_TOTAL)
    return running_totals.withColumn("balance", balance).drop("value", "amount")


def compute_settlements(balances: DataFrame) -> DataFrame:
    """Return the opening balance, latest balance and settlement date of orders still billable."""
    cleared_on = F.max(when(col("balance") > 0, col("next_day")))
    orders = balances.groupBy("order_id", "order_date").agg(
        min_by("balance", "day").alias("opening_balance"),
        max_by("balance", "day").alias("balance"),
        cleared_on.alias("settled_on"),
        max_by("status", "day").alias("status"),
    )
    orders = orders.filter(is_billable()).drop("status")
    settled_on = when(col("balance") <= 0, coalesce("settled_on", "order_date"))
    return orders.withColumns(
        {"settled_on": settled_on, "days_to_settle": datediff(settled_on, "order_date")}
    )


def compute_aging(balances: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Aggregate outstanding orders and balances by aging bucket at each month end in the range.

    Balances are pre-aggregated by the range of month ends they cover, then exploded into months.
    """
    start = month_index(date_literal(start_date))
    end = month_index(date_literal(end_date))
    month_ranges = (
        balances.filter("balance > 0")
        .groupBy(
            month_index("order_date").alias("ordered"),
            greatest(month_index("day"), start).alias("first_month"),
            least(month_index("next_day") - 1, end).alias("last_month"),
        )
        .agg(count("*").alias("orders"), total("balance").alias("balance"))
        .filter("first_month <= last_month")
    )
    months = month_ranges.withColumn(
        "month", explode(sequence("first_month", "last_month"))
    )
    month_end = last_day(add_months(date_literal(start_date), col("month") - start))
    age_months = col("month") - col("ordered")
    bucket = first_match(
        ((age_months < limit, label) for limit, label in AGING_BUCKETS),
        OLDEST_AGING_BUCKET,
    )
    return months.groupBy(month_end.alias("month_end"), bucket.alias("age")).agg(
        F.sum("orders").alias("order_count"), total("balance").alias("outstanding")
    )
