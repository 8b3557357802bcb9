"""Rebuild the customer dimension with a finer-grained history and remap the facts' foreign keys."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starmart.functions.dates import date_literal, date_from_key
from starmart.model.source_tables import CUSTOMERS
from starmart.model.star_tables import (
    DIM_CUSTOMER,
    FACT_REJECTS,
    FACT_SALES,
    FACT_SALES_CLUSTERED,
    FACT_SALES_PARTITIONED,
    FACT_SALES_SLICED,
)
from starmart.operators.changes import CHANGED_ON
from starmart.operators.joins import join_valid_at, join_lookup
from starmart.operators.keys import with_unique_keys
from starmart.plans.history.versions import build_customer_history
from starmart.plans.warehouse.dimensions import age_group
from starmart.plans.warehouse.facts import FACT_ENCODING
from starmart.plans.warehouse.increments import stage_truncate
from starmart.plans.warehouse.layouts import (
    YEAR_PARTITIONED_LAYOUT,
    is_year_partitioning_enabled,
)
from starmart.sources.layout import stage_with_layout
from starmart.sources.scratch import materialize_with_counts
from starmart.sources.store import Change, TableStore
from starmart.sources.tables import Sources

# These tables also hold customer keys. They are truncated, and the next refresh repopulates them.
_TABLES_WITH_CUSTOMER_KEY = (FACT_REJECTS, FACT_SALES_CLUSTERED, FACT_SALES_SLICED)


def rebuild_customer_versions(sources: Sources, day: date) -> DataFrame:
    """Build customer dimension rows with one SCD Type 2 version per change date.

    The age group is computed as of the change date, or as of ``day`` for a base row's version.
    """
    history = build_customer_history(sources, CUSTOMERS.columns[1:])
    as_of_date = coalesce(CHANGED_ON, date_literal(day))
    return history.withColumn("age_group", age_group(as_of_date)).select(
        *DIM_CUSTOMER.columns[1:]
    )


def rekey_customers(store: TableStore, versions: DataFrame) -> DataFrame:
    """Replace the customer dimension with ``versions`` and remap each fact by its order date.

    The new versions get surrogate keys that the old dimension never used. They are committed
    atomically with the fact table and its year-partitioned table, where only the customer key
    changes. A fact with no matching version is kept, with a null key. Returns the fact count and
    revenue for each (``old_tier``, ``new_tier``) pair.
    """
    key = DIM_CUSTOMER.key
    keyed_versions = with_unique_keys(
        versions, key, store.state(DIM_CUSTOMER.name).last_key
    )
    dim_change = store.stage(
        DIM_CUSTOMER.name, keyed_versions, columns=DIM_CUSTOMER.columns, key=key
    )

    old_dim = store.read(DIM_CUSTOMER.name).selectExpr(
        key, "customer_id", "loyalty_tier AS old_tier"
    )
    new_dim = store.read_staged(dim_change).selectExpr(
        "customer_id",
        f"{key} AS new_key",
        "loyalty_tier AS new_tier",
        "valid_from",
        "valid_to",
    )

    def remap_customer_keys(df: DataFrame) -> DataFrame:
        """Look up the new key once per (old key, date), so the wide rows need only one join."""
        join_keys = [key, "date_key"]
        key_dates = join_lookup(df.select(*join_keys).distinct(), old_dim, key)
        with_order_date = key_dates.withColumn(
            "order_date", date_from_key(col("date_key"))
        )
        with_new_key = join_valid_at(
            with_order_date, new_dim, "customer_id", "order_date", "left"
        )
        key_mapping, counts = materialize_with_counts(
            with_new_key.select(*join_keys, "new_key", "old_tier", "new_tier"),
            total=lit(True),
        )
        joined = join_lookup(
            df, key_mapping, join_keys, "left", origin=df, table_rows=counts["total"]
        )
        return joined.withColumn(key, col("new_key"))

    facts = store.read(FACT_SALES.name)
    # Write both tier columns to the files, outside the table schema, to avoid a second join.
    fact_change = store.stage(
        FACT_SALES.name,
        remap_customer_keys(facts),
        columns=[*facts.columns, "old_tier", "new_tier"],
        key=FACT_SALES.key,
        options=FACT_ENCODING,
    )
    staged_changes = [fact_change]
    if is_year_partitioning_enabled(store):
        name = FACT_SALES_PARTITIONED.name
        partitioned_facts = remap_customer_keys(store.read(name)).select(
            *store.read(name).columns
        )
        staged_changes.append(
            stage_with_layout(store, name, partitioned_facts, YEAR_PARTITIONED_LAYOUT)
        )
    rekey_changes = [
        replace(change, schema=store.state(change.table).schema)
        for change in staged_changes
    ]
    truncations = [
        stage_truncate(store, name)
        for name in _TABLES_WITH_CUSTOMER_KEY
        if name in store
    ]
    store.commit(
        _with_latest_version_date(store, dim_change), *rekey_changes, *truncations
    )
    return (
        store.read_staged(fact_change)
        .groupBy("old_tier", "new_tier")
        .agg(count("*").alias("fact_count"), F.sum("revenue").alias("revenue"))
    )


def _with_latest_version_date(store: TableStore, dim_change: Change) -> Change:
    """Advance the dimension's load date to its latest ``valid_from``, if that is later.

    A subsequent load must not be dated before a version that it may have to close.
    """
    max_valid_from = store.read_staged(dim_change).agg(F.max("valid_from")).first()[0]
    day = max(
        filter(None, [max_valid_from, store.state(dim_change.table).load_date]),
        default=None,
    )
    return dim_change.marked(load_date=day.isoformat()) if day else dim_change
