"""Copies of the fact and order tables, each with a layout optimized for one access pattern."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from starmart.functions.dates import date_literal
from starmart.functions.money import cast_money, total
from starmart.model.source_tables import INPUT_TABLES, INTAKE_ROWS
from starmart.model.star_tables import (
    FACT_SALES_CLUSTERED,
    FACT_SALES_PARTITIONED,
    FACT_SALES_SLICED,
)
from starmart.operators.id_sets import build_id_bitmaps
from starmart.operators.joins import union_all
from starmart.plans.warehouse.facts import (
    AMOUNT_COLUMNS,
    has_positive_quantity,
    get_pending_candidates,
)
from starmart.plans.warehouse.increments import update_incrementally
from starmart.session import run_concurrently
from starmart.sources.layout import Layout, range_label, stage_with_layout
from starmart.sources.store import Change, TableStore
from starmart.sources.tables import Sources, literal_table

# Year ranges as (name, exclusive upper bound). The last range holds all later years.
YEAR_RANGES = tuple((f"p{year}", year + 1) for year in range(2018, 2026))
LAST_YEAR_RANGE = "p_future"

# Each year is a subpartition of its range, so a plain filter on the year gets partition pruning.
YEAR_PARTITIONED_LAYOUT = Layout(
    ("date_key", "item_id", "payment_id"), partition_by=("range_name", "sale_year")
)

# The clustered copy serves lookups by date, order, customer and product. The sliced copy serves
# queries by payment method and store.
FACT_COPY_LAYOUTS = {
    FACT_SALES_CLUSTERED: Layout(
        ("date_key", "order_id", "sale_key"),
        bloom_filters=("order_id", "customer_key", "product_key"),
    ),
    FACT_SALES_SLICED: Layout(
        ("store_key", "date_key", "sale_key"), partition_by=("payment_method_key",)
    ),
}

# The order tables are sorted by their join key, with Bloom filters on the other lookup columns.
ORDER_TABLE_LAYOUTS = {
    "sales_orders": Layout(
        ("order_id",), bloom_filters=("customer_id", "store_id", "order_date")
    ),
    "order_items": Layout(("order_id", "item_id"), bloom_filters=("product_id",)),
    "payments": Layout(("order_id", "payment_id")),
}

LAYOUTS = {
    FACT_SALES_PARTITIONED.name: YEAR_PARTITIONED_LAYOUT,
    **FACT_COPY_LAYOUTS,
    **ORDER_TABLE_LAYOUTS,
}


def partition_facts_by_year(store: TableStore, sources: Sources, day: date) -> None:
    """Append the lines missing from the year-partitioned fact table, regardless of order date.

    After the first call, every refresh also updates this table.
    """
    table_name = FACT_SALES_PARTITIONED.name
    store.create(FACT_SALES_PARTITIONED)
    loaded_ids = (
        build_id_bitmaps(store.read(table_name), "item_id")
        if store.state(table_name).rows
        else None
    )
    candidates = get_pending_candidates(store, sources, loaded_ids)
    store.commit(stage_year_partitioned_facts(store, candidates, day), load_date=day)


def is_year_partitioning_enabled(store: TableStore) -> bool:
    """Return whether the year-partitioned table has ever been loaded. A reset only creates it."""
    table_name = FACT_SALES_PARTITIONED.name
    return table_name in store and store.state(table_name).load_date is not None


def stage_year_partitioned_facts(
    store: TableStore, candidates: DataFrame, day: date
) -> Change:
    """Stage the candidates with a positive quantity as new rows of the year-partitioned table."""
    table = FACT_SALES_PARTITIONED
    year = floor(col("date_key") / 10000).cast("int")
    facts = candidates.filter(has_positive_quantity()).withColumns(
        {
            **{name: cast_money(col(name)) for name in AMOUNT_COLUMNS},
            "load_date": date_literal(day),
            "sale_year": year,
            "range_name": range_label(year, YEAR_RANGES, LAST_YEAR_RANGE),
        }
    )
    output_df = facts.select(*table.schema.names[1:])
    return stage_with_layout(
        store, table.name, output_df, YEAR_PARTITIONED_LAYOUT, new_key=table.key
    ).appended()


def year_range_totals(store: TableStore) -> DataFrame:
    """Return the fact count, revenue and min and max year per range, including empty ranges."""
    range_names = [(name,) for name, _ in YEAR_RANGES] + [(LAST_YEAR_RANGE,)]
    ranges = literal_table(store.spark, range_names, "range_name string")
    facts = store.read(FACT_SALES_PARTITIONED.name).select(
        "range_name", "sale_year", "revenue"
    )
    return (
        union_all([ranges, facts])
        .groupBy("range_name")
        .agg(
            count("sale_year").alias("fact_count"),
            total("revenue").alias("revenue"),
            F.min("sale_year").alias("min_year"),
            F.max("sale_year").alias("max_year"),
        )
    )


def update_fact_copy(store: TableStore, table_name: str) -> None:
    """Create a copy defined in ``FACT_COPY_LAYOUTS``, or append the facts loaded since its last update.

    Only the new facts are sorted, so the cost of an update is proportional to the size of the load.
    """

    def stage_append(facts: DataFrame) -> Change:
        return stage_with_layout(
            store, table_name, facts, FACT_COPY_LAYOUTS[table_name]
        ).appended()

    update_incrementally(store, table_name, stage_append)


def cluster_order_tables(
    store: TableStore, sources: Sources, extra_tables: Sequence[str] = ()
) -> None:
    """Copy orders, lines and payments, sorted by order id, and commit them together.

    Tables named in ``extra_tables`` are copied as is in the same commit.
    """

    def stage_table(name: str) -> Change:
        if name in ORDER_TABLE_LAYOUTS:
            return stage_with_layout(
                store, name, sources[name], ORDER_TABLE_LAYOUTS[name]
            )
        return store.stage(name, sources[name])

    store.commit(
        *run_concurrently(
            store.spark, stage_table, [*ORDER_TABLE_LAYOUTS, *extra_tables]
        )
    )


def build_clustered_sources(store: TableStore, sources: Sources) -> None:
    """Build a source store clustered by order id, so that loads read only the orders they need."""
    extra_tables = [
        name
        for name in INPUT_TABLES
        if name not in (*ORDER_TABLE_LAYOUTS, INTAKE_ROWS.name)
    ]
    cluster_order_tables(
        store, sources, [name for name in extra_tables if name in sources]
    )
