"""Customer history jobs that run directly on a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.joins import join_valid_at
from starmart.plans.history import tiers
from starmart.plans.history.versions import (
    CUSTOMER_HISTORY,
    HISTORY_COLUMNS,
    HISTORY_EXTRA_COLUMNS,
    build_customer_history,
)
from starmart.plans.warehouse.dimensions import (
    CUSTOMER_DEFAULTS,
    TRACKED_CUSTOMER_COLUMNS,
    is_eligible_customer,
)
from starmart.plans.warehouse.policy import DEFAULT_POLICY
from starmart.sources.scratch import materialize
from starmart.sources.store import TableStore
from starmart.sources.tables import SourceFolder


def customer_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill and store the full customer history in one run, as if it had been loaded daily."""
    store = TableStore.temporary(spark)
    history = build_customer_history(
        SourceFolder(spark, source_dir), HISTORY_EXTRA_COLUMNS
    )
    store.commit(store.stage(CUSTOMER_HISTORY, history, columns=HISTORY_COLUMNS))
    return store.read(CUSTOMER_HISTORY)


def orders_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order to its customer's status and tier as of the order date."""
    sources = SourceFolder(spark, source_dir)
    versions = build_customer_history(sources).select(
        "customer_id", "valid_from", "valid_to", *TRACKED_CUSTOMER_COLUMNS
    )
    orders = sources["sales_orders"].select("order_id", "customer_id", "order_date")
    return join_valid_at(
        orders, materialize(versions), "customer_id", "order_date", origin=orders
    )


def customer_change_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the load action for each customer's latest update against the base snapshot."""
    sources = SourceFolder(spark, source_dir)
    current = (
        sources["customers"].filter(is_eligible_customer()).fillna(CUSTOMER_DEFAULTS)
    )
    return tiers.preview_load(current, sources["customer_updates"])


def tier_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customer transitions between loyalty tiers by year."""
    return tiers.compute_tier_transitions(
        build_customer_history(SourceFolder(spark, source_dir))
    )


def tier_headcount_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers by tier and status at each month end in the calendar range."""
    history = build_customer_history(SourceFolder(spark, source_dir))
    policy = DEFAULT_POLICY
    return tiers.compute_monthly_headcount(
        history, policy.calendar_start, policy.calendar_end
    )
