"""Payment jobs that run directly on a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.payments.allocation import revenue_by_method
from starmart.plans.payments.receivables import (
    compute_aging,
    compute_balances,
    compute_settlements,
)
from starmart.plans.warehouse.policy import DEFAULT_POLICY
from starmart.plans.warehouse.source_star import SourceStar
from starmart.sources.tables import SourceFolder


def allocated_revenue_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by year and payment method, allocating each order pro rata by amount paid."""
    sources = SourceFolder(spark, source_dir)
    return revenue_by_method(SourceStar(sources), sources["payments"])


def order_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the opening balance, current balance and days to settle of each uncancelled order."""
    return compute_settlements(compute_balances(SourceFolder(spark, source_dir)))


def receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return month-end receivables by aging bucket, excluding orders then cancelled or returned."""
    balances = compute_balances(SourceFolder(spark, source_dir))
    return compute_aging(
        balances, DEFAULT_POLICY.calendar_start, DEFAULT_POLICY.calendar_end
    )
