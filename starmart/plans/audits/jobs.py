"""Audit jobs that need only a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model.star_tables import DIM_CUSTOMER, FACT_SALES
from starmart.plans.audits import costs, customers, loads, orders
from starmart.plans.audits.reconciliation import reconcile_load
from starmart.plans.warehouse.dimensions import stage_customers
from starmart.plans.warehouse.extract import SourceSnapshot
from starmart.plans.warehouse.policy import BUILD_DAY
from starmart.plans.warehouse.source_star import SourceStar
from starmart.plans.warehouse.star import StoredStar
from starmart.plans.warehouse.temporary import (
    build_yearly_load_dimension,
    build_single_load_warehouse,
    build_yearly_load_warehouse,
)
from starmart.sources.tables import SourceFolder


def unloaded_lines_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the drop reason for every order line that produces no fact row."""
    return loads.find_unloaded_lines(SourceFolder(spark, source_dir))


def stale_facts_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find cancelled and returned orders that the yearly loads still count as revenue."""
    facts = build_yearly_load_warehouse(spark, source_dir).read(FACT_SALES.name)
    return loads.find_stale_orders(facts, SourceFolder(spark, source_dir))


def payment_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the monthly revenue that is overcounted for orders with multiple payments."""
    return loads.payment_fanout(SourceStar.over(spark, source_dir))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each order's amount due with the amount paid."""
    return orders.reconcile_payments(SourceFolder(spark, source_dir))


def late_lines_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report late-arriving line counts and arrival delays by order month."""
    return orders.profile_late_lines(SourceFolder(spark, source_dir))


def line_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find lines whose price is an outlier for the product and year, such as data entry errors."""
    return orders.find_price_outliers(SourceFolder(spark, source_dir))


def double_entry_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely duplicate lines and payments with different ids, and their excess amounts."""
    return orders.find_duplicate_entries(SourceFolder(spark, source_dir))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a warehouse and check that every source line is either stored or has a drop reason."""
    facts = build_single_load_warehouse(spark, source_dir).read(FACT_SALES.name)
    return reconcile_load(facts, SourceFolder(spark, source_dir))


def cost_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the costs stored by the yearly loads with those in effect on each order date."""
    star = StoredStar(build_yearly_load_warehouse(spark, source_dir))
    return costs.restate_costs(
        star, costs.build_cost_history(SourceFolder(spark, source_dir))
    )


def customer_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count gaps, overlaps and incorrect flags in the customer history from the yearly loads."""
    return customers.count_history_violations(
        _load_customer_versions(spark, source_dir)
    )


def customer_drift_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find names, addresses, age groups and ban flags that are stale in the customer dimension."""
    source_customers = SourceSnapshot(SourceFolder(spark, source_dir), BUILD_DAY)[
        "customers"
    ]
    return customers.find_drifted_values(
        _load_customer_versions(spark, source_dir), source_customers, BUILD_DAY
    )


def _load_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    store = build_yearly_load_dimension(
        spark, source_dir, DIM_CUSTOMER, stage_customers
    )
    return store.read(DIM_CUSTOMER.name)
