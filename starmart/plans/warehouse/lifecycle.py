"""Reset, build and refresh a warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from starmart.errors import LoadOrderError
from starmart.model.source_tables import SOURCE_TABLES
from starmart.model.star_tables import (
    DERIVED_TABLES,
    FACT_SALES,
    MONTHLY_SUMMARY,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)
from starmart.operators.constraints import validate_foreign_keys, validate_primary_keys
from starmart.plans.warehouse import dimensions, layouts
from starmart.plans.warehouse.extract import SourceSnapshot
from starmart.plans.warehouse.facts import (
    get_pending_candidates,
    set_grain,
    stage_facts,
)
from starmart.plans.warehouse.increments import refresh_loaded_line_ids
from starmart.plans.warehouse.policy import DEFAULT_POLICY, LoadPolicy
from starmart.plans.warehouse.statistics import gather_statistics
from starmart.plans.warehouse.summary import update_monthly_summary
from starmart.session import run_concurrently
from starmart.sources.store import TableStore, open_sources
from starmart.sources.tables import Sources


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    day: date,
    policy: LoadPolicy = DEFAULT_POLICY,
) -> TableStore:
    """Run a full load of the star schema from the seven source tables and store its statistics."""
    sources = open_sources(spark, source_dir)
    store = TableStore(spark, warehouse_dir)
    validate_primary_keys(SOURCE_TABLES, sources)
    drop_warehouse(store)
    load_dimensions(store, sources, day, policy)
    load_facts(store, sources, day, policy, verify=True)
    gather_statistics(store)
    return store


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    day: date,
    policy: LoadPolicy = DEFAULT_POLICY,
    use_feeds: bool = True,
) -> TableStore:
    """Incrementally load an existing warehouse, or an empty directory, to the start of ``day``."""
    store = TableStore(spark, warehouse_dir)
    refresh(store, open_sources(spark, source_dir), [day], policy, use_feeds)
    return store


def refresh(
    store: TableStore,
    sources: Sources,
    days: Sequence[date],
    policy: LoadPolicy = DEFAULT_POLICY,
    use_feeds: bool = True,
) -> None:
    """Run all six loads for each day in order, and propagate new facts to the derived tables.

    If ``use_feeds`` is False, the source tables are read as is rather than as a snapshot of each
    day. Loads are idempotent, so an interrupted refresh is completed by rerunning the same day.
    """
    validate_primary_keys(SOURCE_TABLES, sources)
    for day in days:
        day_sources = SourceSnapshot(sources, day) if use_feeds else sources
        load_dimensions(store, day_sources, day, policy)
        load_facts(store, day_sources, day, policy)
        if layouts.is_year_partitioning_enabled(store):
            layouts.partition_facts_by_year(store, day_sources, day)
        update_derived_tables(store)


def load_dimensions(
    store: TableStore, sources: Sources, day: date, policy: LoadPolicy = DEFAULT_POLICY
) -> None:
    """Merge the five dimensions concurrently and commit each one atomically."""
    validate_load_order(store, day)
    store.create(*STAR_TABLES)
    set_grain(store, policy.first_payment_only)
    loads = (
        lambda: dimensions.stage_calendar(
            store, policy.calendar_start, policy.calendar_end
        ),
        lambda: dimensions.stage_payment_methods(store),
        lambda: dimensions.stage_stores(store, sources),
        lambda: dimensions.stage_products(store, sources, day),
        lambda: dimensions.stage_customers(store, sources, day, policy),
    )
    for change in run_concurrently(store.spark, lambda load: load(), loads):
        store.commit(change, load_date=day)


def load_facts(
    store: TableStore,
    sources: Sources,
    day: date,
    policy: LoadPolicy = DEFAULT_POLICY,
    verify: bool = False,
) -> None:
    """Append facts for all order lines that have not been loaded yet.

    Every load retries previously rejected rows, so its rejects overwrite the earlier ones.
    Surrogate keys come from the committed dimensions; ``verify`` also validates the foreign keys
    in the staged files before the commit, at the cost of one more scan.
    """
    loaded_line_ids = (
        refresh_loaded_line_ids(store) if store.state(FACT_SALES.name).rows else None
    )
    candidates = get_pending_candidates(store, sources, loaded_line_ids)
    facts, rejects = stage_facts(store, candidates, day, policy.strict)
    if verify:
        validate_foreign_keys(FACT_SALES, store.read_staged(facts), store)
    store.commit(facts, rejects, load_date=day)


def update_derived_tables(store: TableStore) -> None:
    """Add new facts to the fact table copies and the monthly summary, if those tables exist."""
    for name in layouts.FACT_COPY_LAYOUTS:
        if name in store:
            layouts.update_fact_copy(store, name)
    if MONTHLY_SUMMARY.name in store:
        update_monthly_summary(store)


def get_last_load_day(store: TableStore) -> date | None:
    """Return the latest load date across the star schema tables, or None if none was loaded."""
    days = [
        store.state(table.name).load_date
        for table in STAR_TABLES
        if table.name in store
    ]
    return max(filter(None, days), default=None)


def validate_load_order(store: TableStore, day: date) -> None:
    """Raise ``LoadOrderError`` if the warehouse was already loaded for a date after ``day``."""
    last_day = get_last_load_day(store)
    if last_day and day < last_day:
        raise LoadOrderError(
            f"cannot load {day}: the warehouse was already loaded for {last_day}"
        )


def drop_warehouse(store: TableStore) -> None:
    """Drop the star schema and all derived tables, ignoring any that do not exist."""
    store.drop(*(table.name for table in WAREHOUSE_TABLES), *DERIVED_TABLES)


def reset_warehouse(store: TableStore) -> None:
    """Drop the warehouse tables and recreate them empty, with their declared schemas."""
    drop_warehouse(store)
    store.create(*WAREHOUSE_TABLES)
