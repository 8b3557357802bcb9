"""Merge-on-read upserts that avoid rewriting a large table for every batch."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmart.operators.key_ranges import KeySet
from starmart.sources.layout import stage_sorted_by_key
from starmart.sources.store import Change, TableStore

# Rewrite the base table once pending upserts exceed this fraction of its row count.
REWRITE_THRESHOLD_RATIO = 0.1

_IS_PRESENT_COLUMN = "is_present"


class UpsertTable:
    """A base table plus a small delta table, ``<name>_recent``, whose keys take precedence.

    Small batches rewrite only the delta table, so write cost scales with the batch rather than the
    full table. The base table is sorted by key, so the cost of reading a batch's keys does too.
    """

    def __init__(self, store: TableStore, name: str, key: str) -> None:
        self.store, self.name, self.key = store, name, key
        self._recent = f"{name}_recent"

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those whose key is in ``keys``."""
        key_set = None if keys is None else KeySet(keys, self.key)

        def read_filtered(name: str) -> DataFrame:
            df = self.store.read(name)
            return key_set.rows_in(df) if key_set else df

        if not self._recent_rows():
            return read_filtered(self.name)
        delta_df = read_filtered(self._recent)
        return self._replaced(
            read_filtered(self.name),
            delta_df,
            delta_df.filter(_IS_PRESENT_COLUMN).drop(_IS_PRESENT_COLUMN),
        )

    def stage_whole(self, rows: DataFrame) -> Change:
        """Stage a full overwrite of the base table, such as for the initial load."""
        return stage_sorted_by_key(self.store, self.name, rows, self.key)

    def stage(self, keys: DataFrame, rows: DataFrame) -> list[Change]:
        """Stage ``rows`` to replace all stored rows for ``keys``. Keys with no rows are deleted."""
        store = self.store
        keys = keys.select(self.key).distinct()
        if (
            self._recent_rows() + keys.count()
            > REWRITE_THRESHOLD_RATIO * store.state(self.name).rows
        ):
            base_change = self.stage_whole(self._replaced(self.read(), keys, rows))
            return [base_change, replace(base_change, table=self._recent, segments=())]

        delta_df = keys.join(
            rows.withColumn(_IS_PRESENT_COLUMN, lit(True)), self.key, "left"
        )
        if self._recent_rows():
            delta_df = self._replaced(store.read(self._recent), keys, delta_df)
        return [store.stage(self._recent, delta_df)]

    def _recent_rows(self) -> int:
        return self.store.state(self._recent).rows if self._recent in self.store else 0

    def _replaced(
        self, existing_df: DataFrame, keys: DataFrame, rows: DataFrame
    ) -> DataFrame:
        unchanged_df = existing_df.join(keys.select(self.key), self.key, "left_anti")
        return unchanged_df.select(*existing_df.columns).unionByName(rows)
