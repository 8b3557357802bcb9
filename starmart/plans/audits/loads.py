"""Audits of the fact load: dropped lines, payment fan-out and stale facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, lit

from starmart.functions.logic import first_match
from starmart.functions.money import total
from starmart.model.schema import MONEY_TOTAL
from starmart.model.source_tables import METHOD_CODES
from starmart.operators.changes import get_latest_records
from starmart.operators.joins import join_lookup, union_all
from starmart.plans.warehouse.dimensions import is_eligible_customer, is_open_store
from starmart.plans.warehouse.facts import (
    has_positive_quantity,
    is_billable,
    is_non_billable,
)
from starmart.plans.warehouse.policy import DEFAULT_POLICY, LoadPolicy
from starmart.plans.warehouse.star import Star
from starmart.sources.tables import Sources


def find_unloaded_lines(
    sources: Sources, policy: LoadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the order lines that produce no fact row, with the first matching drop reason."""
    dropped = add_drop_reasons(sources, policy).filter("reason IS NOT NULL")
    return dropped.select("item_id", "order_id", "product_id", "reason")


def add_drop_reasons(
    sources: Sources, policy: LoadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the order lines with the first matching drop ``reason``, or null if they pass."""

    def to_flag(condition: Column, name: str) -> Column:
        """Build a non-null boolean column, so that a null after a left join means no match."""
        return condition.eqNullSafe(True).alias(name)

    payments = (
        sources["payments"]
        .groupBy("order_id")
        .agg(to_flag(bool_or(col("method").isin(*METHOD_CODES)), "paid"))
    )
    stores = sources["stores"].select("store_id", to_flag(is_open_store(), "open"))
    customers = sources["customers"].select(
        "customer_id", to_flag(is_eligible_customer(), "admitted")
    )
    source_orders = sources["sales_orders"]
    orders = join_lookup(
        source_orders, stores, "store_id", "left", origin=source_orders
    )
    orders = join_lookup(orders, customers, "customer_id", "left", origin=source_orders)
    orders = orders.join(payments, "order_id", "left").select(
        "order_id",
        is_billable().alias("billable"),
        to_flag(policy.in_calendar(col("order_date")), "dated"),
        "admitted",
        "open",
        "paid",
    )

    categories = sources["categories"].select("category_id", lit(True).alias("found"))
    products = join_lookup(sources["products"], categories, "category_id", "left")
    products = products.select("product_id", to_flag(col("found"), "categorised"))

    reason = first_match(
        [
            (isnull("dated"), "no_order"),
            (isnull("billable"), "null_status"),
            (~col("billable"), "cancelled"),
            (isnull("categorised"), "no_product"),
            (~col("categorised"), "no_category"),
            (isnull("admitted"), "no_customer"),
            (~col("admitted"), "banned_customer"),
            (isnull("open"), "no_store"),
            (~col("open"), "closed_store"),
            (isnull("paid"), "unpaid"),
            (~col("paid"), "no_method"),
            (~col("dated"), "outside_calendar"),
            (~has_positive_quantity(), "bad_quantity"),
        ]
    )
    lines = sources["order_items"]
    flagged_lines = join_lookup(lines, products, "product_id", "left", origin=lines)
    flagged_lines = join_lookup(flagged_lines, orders, "order_id", "left", origin=lines)
    return flagged_lines.select(*lines.columns, reason.alias("reason"))


def find_stale_orders(facts: DataFrame, sources: Sources) -> DataFrame:
    """Return the orders that are now cancelled or returned but still have stored facts."""
    # An order without updates is relevant only if its initial status was non-billable.
    initial_statuses = (
        sources["sales_orders"].filter(is_non_billable()).select("order_id", "status")
    )
    statuses = union_all([initial_statuses, sources["order_updates"]])
    non_billable = get_latest_records(statuses, ["order_id"]).filter(is_non_billable())
    order_totals = facts.groupBy("order_id").agg(
        F.min("load_date").alias("first_load_date"),
        count("*").alias("fact_count"),
        total("revenue").alias("revenue"),
        total("profit").alias("profit"),
    )
    return non_billable.select("order_id", "status", "changed_at").join(
        order_totals, "order_id"
    )


def payment_fanout(star: Star) -> DataFrame:
    """Compute the monthly revenue overstatement from repeating order lines once per payment."""
    fact_count = col("fact_count")
    revenue = col("revenue")
    return (
        star.lines("year", "month_num")
        .groupBy("year", "month_num")
        .agg(
            F.sum(fact_count).alias("fact_count"),
            count("*").alias("line_count"),
            count_if(fact_count > 1).alias("repeated_lines"),
            total(revenue * fact_count).alias("revenue"),
            total(revenue).alias("revenue_once"),
        )
        .withColumn("overstated", (revenue - col("revenue_once")).cast(MONEY_TOTAL))
    )
