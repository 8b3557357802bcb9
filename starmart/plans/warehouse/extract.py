"""Point-in-time snapshots of the source tables as of a load date."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.dates import date_literal
from starmart.model.source_tables import INPUT_TABLES, SOURCE_TABLES
from starmart.operators.changes import (
    filter_updates_before,
    apply_updates,
    apply_column_updates,
)
from starmart.operators.key_ranges import KeySet
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.tables import Sources

_FULL_ROW_FEEDS = {
    "customers": "customer_updates",
    "products": "product_updates",
    "stores": "store_updates",
}
_ARRIVAL_TIME_COLUMNS = {"order_items": "recorded_at", "payments": "payment_date"}


class SourceSnapshot(Mapping[str, DataFrame]):
    """A snapshot of the seven source tables as of the start of ``day``.

    Each id resolves to its latest update before that day, falling back to its base row. Order lines
    recorded on or after that day are excluded, as are payments dated on or after it.
    """

    def __init__(self, sources: Sources, day: date) -> None:
        self._sources, self._day = sources, day
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._as_seen(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return (table.name for table in SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def of_orders(self, order_ids: KeySet) -> SourceSnapshot:
        """Return this snapshot with orders, payments and status updates filtered to ``order_ids``."""
        updates = {"order_updates": order_ids.rows_in(self._sources["order_updates"])}
        return SourceSnapshot(
            ChainMap(updates, of_orders(self._sources, order_ids)), self._day
        )

    def _as_seen(self, name: str) -> DataFrame:
        base_df = self._sources[name]
        if name in _FULL_ROW_FEEDS:
            return apply_updates(
                base_df, self._updates(_FULL_ROW_FEEDS[name]), INPUT_TABLES[name].key
            )
        if name == "sales_orders":
            return apply_column_updates(
                base_df, self._updates("order_updates"), "order_id", "status"
            )
        if name in _ARRIVAL_TIME_COLUMNS:
            return base_df.filter(
                col(_ARRIVAL_TIME_COLUMNS[name]) < date_literal(self._day)
            )
        return base_df

    def _updates(self, feed_name: str) -> DataFrame:
        return filter_updates_before(self._sources[feed_name], self._day)


def of_orders(sources: Sources, order_ids: KeySet) -> Sources:
    """Return the sources with orders and payments filtered to ``order_ids`` and materialized."""
    if isinstance(sources, SourceSnapshot):
        return sources.of_orders(order_ids)

    def filter_table(name: str) -> tuple[str, DataFrame]:
        return name, materialize(
            order_ids.rows_in(sources[name], with_hot_keys=name == "payments")
        )

    filtered = run_concurrently(
        order_ids.values.sparkSession, filter_table, ("sales_orders", "payments")
    )
    return ChainMap(dict(filtered), sources)
