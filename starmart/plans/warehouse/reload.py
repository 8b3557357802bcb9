"""Replace the facts of orders that have changed since they were loaded.

A refresh only appends facts, so it misses late-arriving payments and cancellations. A reload
rebuilds the facts of selected orders against the current dimensions.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from starmart.functions.dates import date_literal
from starmart.functions.minor_units import split_high_low, sum_high_low, to_minor_units
from starmart.model.schema import MONEY, MONEY_TOTAL
from starmart.model.star_tables import (
    FACT_REJECTS,
    FACT_REVERSALS,
    FACT_SALES,
    FACT_SALES_PARTITIONED,
    LOADED_LINES,
    MONTHLY_SUMMARY,
)
from starmart.operators.changes import apply_column_updates
from starmart.operators.joins import union_all
from starmart.operators.key_ranges import KeySet
from starmart.plans.warehouse import layouts
from starmart.plans.warehouse.extract import SourceSnapshot, of_orders
from starmart.plans.warehouse.facts import FACT_ENCODING, FactBuilder, stage_facts
from starmart.plans.warehouse.increments import stage_truncate
from starmart.plans.warehouse.lifecycle import get_last_load_day, update_derived_tables
from starmart.sources.scratch import materialize
from starmart.sources.store import Change, TableStore
from starmart.sources.tables import Sources

# For each source table, the column that records when a row changed its order.
_CHANGE_TIME_COLUMNS = {
    "order_items": "recorded_at",
    "payments": "payment_date",
    "order_updates": "changed_at",
}


def find_changed_orders(sources: Sources, since: date) -> DataFrame:
    """Return each ``order_id`` with a line, payment or status update on or after ``since``."""
    changed_order_ids = union_all(
        sources[name].filter(col(time_col) >= date_literal(since)).select("order_id")
        for name, time_col in _CHANGE_TIME_COLUMNS.items()
    )
    return materialize(changed_order_ids.distinct())


def reload_orders(store: TableStore, sources: Sources, orders: DataFrame) -> None:
    """Rebuild the facts of ``orders`` from all their lines, payments and status updates.

    The new facts use the unit costs and load date of the last load. Other facts keep their keys.
    Order tables clustered by order id are scanned only in the key ranges of these orders.
    The replacement is committed atomically; the derived tables are updated afterwards.
    """
    day = get_last_load_day(store)
    order_keys = KeySet(orders, "order_id")
    order_sources = of_orders(sources, order_keys)
    updates = order_keys.rows_in(sources["order_updates"])
    lines = sources["order_items"]
    reload_sources = {
        "sales_orders": apply_column_updates(
            order_sources["sales_orders"], updates, "order_id", "status"
        ),
        "payments": order_sources["payments"],
        "products": SourceSnapshot(sources, day)["products"],
    }
    lines = materialize(order_keys.rows_in(lines, with_hot_keys=True))
    candidates = FactBuilder.of(store, reload_sources).candidates(lines)

    inserts = list(stage_facts(store, candidates, day))
    if layouts.is_year_partitioning_enabled(store):
        inserts.append(layouts.stage_year_partitioned_facts(store, candidates, day))
    replacements = [
        _stage_order_replacement(store, change, order_keys) for change in inserts
    ]
    if FACT_REVERSALS.name in store:
        replaced_facts = order_keys.rows_in(
            store.read(FACT_SALES.name), with_hot_keys=True
        )
        retained_reversals = store.read(FACT_REVERSALS.name).join(
            replaced_facts, FACT_SALES.key, "left_anti"
        )
        replacements.append(store.stage(FACT_REVERSALS.name, retained_reversals))
    derived_tables = (
        LOADED_LINES.name,
        MONTHLY_SUMMARY.name,
        *layouts.FACT_COPY_LAYOUTS,
    )
    store.commit(
        *replacements,
        *(stage_truncate(store, name) for name in derived_tables if name in store),
    )
    update_derived_tables(store)


def compare_order_totals(
    before: DataFrame, after: DataFrame, changed_orders: DataFrame
) -> DataFrame:
    """Compare fact count, revenue and profit per order between two fact table snapshots.

    Returns one row for each order in either snapshot or in ``changed_orders``.
    """
    snapshots = {"before": before, "after": after}
    amount_cols = ("revenue", "profit")

    def project_cents(label: str) -> DataFrame:
        cents = [
            to_minor_units(col(name), MONEY).alias(f"{name}_{label}")
            for name in amount_cols
        ]
        return snapshots[label].select(
            "order_id", lit(True).alias(f"facts_{label}"), *cents
        )

    def sum_amount(name: str) -> Column:
        return sum_high_low(*split_high_low(coalesce(name, lit(0))), MONEY_TOTAL).alias(
            name
        )

    change_flags = changed_orders.select("order_id", lit(True).alias("touched"))
    combined = union_all([*map(project_cents, snapshots), change_flags])
    return combined.groupBy("order_id").agg(
        (count("touched") > 0).alias("touched"),
        *[count(f"facts_{label}").alias(f"facts_{label}") for label in snapshots],
        *[sum_amount(f"{name}_{label}") for name in amount_cols for label in snapshots],
    )


def _stage_order_replacement(
    store: TableStore, insert: Change, order_keys: KeySet
) -> Change:
    """Stage a change that deletes the rows matching ``order_keys`` and adds those in ``insert``.

    Segments that contain none of the orders are not rewritten.
    """
    existing_segments = (
        store.state(insert.table).segments if insert.table in store else ()
    )

    def read_segments(*segments) -> DataFrame:
        return store.read_staged(replace(insert, segments=segments))

    stale_segments = [
        segment
        for segment in existing_segments
        if not order_keys.rows_in(read_segments(segment)).isEmpty()
    ]
    rows = read_segments(*stale_segments)
    retained_rows = order_keys.rows_outside(
        rows, origin=rows.select("item_id", "order_id")
    )
    key = None if insert.table == FACT_REJECTS else FACT_SALES.key
    is_partitioned = insert.table == FACT_SALES_PARTITIONED.name
    rewritten = store.stage(
        insert.table,
        retained_rows,
        columns=rows.columns,
        key=key,
        partition_by=(
            layouts.YEAR_PARTITIONED_LAYOUT.partition_by if is_partitioned else ()
        ),
        options=FACT_ENCODING,
    )
    unchanged_segments = [
        segment for segment in existing_segments if segment not in stale_segments
    ]
    return Change(
        insert.table,
        insert.schema,
        (*unchanged_segments, *rewritten.segments, *insert.segments),
    )
