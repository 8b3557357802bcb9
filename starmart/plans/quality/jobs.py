"""Data quality jobs that need only a source folder. Duplicate intake rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model.source_tables import (
    CUSTOMERS,
    INTAKE_ROWS,
    ORDER_ITEMS,
    SOURCE_TABLES,
)
from starmart.operators.profiling import (
    compute_approx_profile,
    compute_exact_profile,
    find_frequent_values,
)
from starmart.plans.quality import checks
from starmart.plans.quality.audit import audit_sources, audit_star
from starmart.plans.quality.ingest import INTAKE_LOG, copy_sources, ingest
from starmart.plans.quality.records import cast_records_with_default_count
from starmart.plans.warehouse.temporary import build_single_load_warehouse
from starmart.sources.store import TableStore
from starmart.sources.tables import SourceFolder

# A key that accounts for this share of a table's rows is frequent enough to skew a join.
HOT_KEY_SHARE = 0.01


def source_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the intake into stored copies of the source tables, and return each row's outcome."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, source_dir)
    copy_sources(store, sources)
    ingest(store, sources[INTAKE_ROWS.name])
    return store.read(INTAKE_LOG.name)


def intake_typed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast raw customer records to their schema, applying defaults only to omitted columns."""
    return cast_records_with_default_count(_read_intake(spark, source_dir), CUSTOMERS)


def intake_typed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast raw order lines to their schema, with exact decimals and null for invalid values."""
    return cast_records_with_default_count(
        _read_intake(spark, source_dir), ORDER_ITEMS
    ).drop("defaults_used")


def check_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find missing values in the required columns of incoming records."""
    return checks.find_missing_values(_read_intake(spark, source_dir))


def check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find incoming values that are too long, malformed or too large."""
    return checks.find_type_violations(_read_intake(spark, source_dir))


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find incoming ratings, prices, costs, quantities and discounts that are out of range."""
    return checks.find_range_violations(_read_intake(spark, source_dir))


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find incoming codes that are not in the allowed list, and flags other than 0 or 1."""
    return checks.find_domain_violations(_read_intake(spark, source_dir))


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find incoming records whose key is missing, already stored or duplicated in the intake."""
    sources = SourceFolder(spark, source_dir)
    return checks.find_primary_key_violations(sources[INTAKE_ROWS.name], sources)


def check_unique_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find email addresses shared by more than one stored or incoming customer."""
    sources = SourceFolder(spark, source_dir)
    return checks.find_unique_violations(
        sources[INTAKE_ROWS.name], sources["customers"], CUSTOMERS, "email"
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find incoming references to nonexistent categories, customers, stores, orders or products."""
    sources = SourceFolder(spark, source_dir)
    return checks.find_foreign_key_violations(sources[INTAKE_ROWS.name], sources)


def source_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the violations of every declared constraint in the seven source tables."""
    return audit_sources(SourceFolder(spark, source_dir), TableStore.temporary(spark))


def warehouse_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a warehouse and count the violations of every constraint declared for its six tables."""
    warehouse = build_single_load_warehouse(spark, source_dir)
    return audit_star(warehouse, TableStore.temporary(spark)).drop("first_id")


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact row, null and distinct counts and min/max for every declared source column."""
    sources = SourceFolder(spark, source_dir)
    return compute_exact_profile(
        {t.name: sources[t.name].select(*t.columns) for t in SOURCE_TABLES}
    )


def approx_column_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts per source column, one scan per table."""
    sources = SourceFolder(spark, source_dir)
    counts = compute_approx_profile(
        {t.name: sources[t.name] for t in SOURCE_TABLES}, value_range=False
    )
    return counts.withColumnRenamed("distinct_count", "distinct_estimate")


def approx_frequent_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hot keys: products, customers and stores with a large share of the lines or orders."""
    sources = SourceFolder(spark, source_dir)
    keys_by_table = {
        "order_items": sources["order_items"].select("product_id"),
        "sales_orders": sources["sales_orders"].select("customer_id", "store_id"),
    }
    return find_frequent_values(keys_by_table, HOT_KEY_SHARE)


def _read_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceFolder(spark, source_dir)[INTAKE_ROWS.name]
