"""Maintain tables from change feeds that contain late and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from starmart.model.schema import ID, TIMESTAMP
from starmart.operators.changes import CHANGED_ON, get_latest_records
from starmart.operators.key_ranges import KeySet
from starmart.plans.history.versions import (
    CUSTOMER_HISTORY,
    HISTORY_COLUMNS,
    HISTORY_EXTRA_COLUMNS,
    get_daily_states,
    build_history_from_states,
)
from starmart.sources.layout import stage_sorted_by_key
from starmart.sources.store import Change, TableStore
from starmart.sources.upsert import UpsertTable
from starmart.streaming.runner import start_stream

# The base rows plus each batch's latest update per customer and day, used to rebuild the history.
CUSTOMER_STATES = "customer_states"


def open_current_products(store: TableStore) -> UpsertTable:
    """Open the table that holds the latest record for each product."""
    return UpsertTable(store, "current_products", "product_id")


def start_upsert(
    updates_stream: DataFrame,
    table: UpsertTable,
    base_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest update for each key into ``table``, initializing it from ``base_df``.

    Each row stores the ID and timestamp of its update, so an older update cannot overwrite it.
    """
    store = table.store
    if table.name not in store:
        store.commit(table.stage_whole(_with_null_update_metadata(base_df)))

    def stage_batch(batch_df: DataFrame) -> list[Change]:
        return table.stage(
            batch_df,
            get_latest_records(table.read(batch_df).unionByName(batch_df), [table.key]),
        )

    return start_stream(updates_stream, store, table.name, stage_batch, interval)


def open_customer_history(store: TableStore) -> UpsertTable:
    """Open the customer history table maintained by ``start_customer_history``."""
    return UpsertTable(store, CUSTOMER_HISTORY, "customer_id")


def start_customer_history(
    updates_stream: DataFrame,
    store: TableStore,
    customers_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the customer history at daily grain, initializing it from ``customers_df``.

    A late update can add, shift or remove any later version, so the history of each customer in a
    batch is rebuilt from their stored states. Other customers are unaffected.
    """
    history_table = open_customer_history(store)

    def stage_states(df: DataFrame) -> Change:
        states_df = get_daily_states(df, HISTORY_EXTRA_COLUMNS).drop(CHANGED_ON)
        return stage_sorted_by_key(store, CUSTOMER_STATES, states_df, history_table.key)

    def build_versions(states_df: DataFrame) -> DataFrame:
        return build_history_from_states(
            get_daily_states(states_df, HISTORY_EXTRA_COLUMNS)
        ).select(*HISTORY_COLUMNS)

    if history_table.name not in store:
        base_change = stage_states(_with_null_update_metadata(customers_df))
        store.commit(
            base_change,
            history_table.stage_whole(build_versions(store.read_staged(base_change))),
        )

    def stage_batch(batch_df: DataFrame) -> list[Change]:
        states_change = stage_states(batch_df)
        new_states_df = store.read_staged(states_change)
        existing_states_df = KeySet(new_states_df, history_table.key).rows_in(
            store.read(CUSTOMER_STATES)
        )
        return [
            states_change.appended(),
            *history_table.stage(
                new_states_df,
                build_versions(existing_states_df.unionByName(new_states_df)),
            ),
        ]

    return start_stream(
        updates_stream, store, history_table.name, stage_batch, interval
    )


def _with_null_update_metadata(base_df: DataFrame) -> DataFrame:
    return base_df.withColumns(
        {"update_id": lit(None).cast(ID), "changed_at": lit(None).cast(TIMESTAMP)}
    )
