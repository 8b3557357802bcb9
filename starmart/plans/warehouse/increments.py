"""Incrementally update tables derived from the facts without rereading processed facts.

Sale keys increase from load to load, and each derived table is committed together with its
high-water mark, the last key it has processed. Updates are therefore idempotent, and the next
update catches up on a skipped one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.model.star_tables import FACT_SALES, LOADED_LINES
from starmart.operators.id_sets import build_id_bitmaps
from starmart.sources.maintenance import compact_small_appends
from starmart.sources.store import Change, TableStore


def get_unprocessed_facts(store: TableStore, table_name: str) -> DataFrame:
    """Return the facts above the table's high-water mark, or all facts if it does not exist."""
    return store.read_after(
        FACT_SALES.name, FACT_SALES.key, _get_high_water_mark(store, table_name)
    )


def update_incrementally(
    store: TableStore, table_name: str, stage_fn: Callable[[DataFrame], Change]
) -> None:
    """Apply ``stage_fn`` to the unprocessed facts and commit its change with the new high-water mark."""
    latest_key = store.state(FACT_SALES.name).last_key
    if table_name not in store or _get_high_water_mark(store, table_name) < latest_key:
        store.commit(
            stage_fn(get_unprocessed_facts(store, table_name)).marked(
                covered_key=latest_key
            )
        )


def stage_truncate(store: TableStore, table_name: str) -> Change:
    """Return a change that truncates a derived table and resets its high-water mark."""
    return Change(table_name, store.state(table_name).schema).marked(covered_key=0)


def refresh_loaded_line_ids(store: TableStore) -> DataFrame:
    """Update the stored ids of all lines that have facts, and return them as bitmap blocks.

    Comparing ids rather than timestamps detects new lines however late they arrive. Persisting the
    ids avoids reading and shuffling the ids of all earlier facts on every load.
    """

    def stage_bitmaps(facts: DataFrame) -> Change:
        bitmaps = build_id_bitmaps(facts, "item_id").select(*LOADED_LINES.columns)
        change = store.stage(LOADED_LINES.name, bitmaps, sort_by=["block"])
        return change.appended().marked(sorted_by="block")

    store.create(LOADED_LINES)
    update_incrementally(store, LOADED_LINES.name, stage_bitmaps)
    compact_small_appends(store, LOADED_LINES.name)
    return store.read(LOADED_LINES.name)


def _get_high_water_mark(store: TableStore, table_name: str) -> int:
    return (
        store.state(table_name).marks.get("covered_key", 0)
        if table_name in store
        else 0
    )
