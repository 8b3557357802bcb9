"""File layouts that enable data skipping as a substitute for indexes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from starmart.functions.logic import first_match
from starmart.operators.keys import with_unique_keys
from starmart.sources.store import Change, TableStore


@dataclass(frozen=True)
class Layout:
    """A physical table layout that supports three kinds of data skipping.

    Attributes:
        sort_by: Filters on the leading columns skip row groups using min/max statistics.
            End with a unique column so that a heavily skewed value is spread across many
            tasks and files.
        partition_by: Filters on these columns prune partitions.
        bloom_filters: Equality filters on these columns skip row groups that lack the value.
    """

    sort_by: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()

    @property
    def writer_options(self) -> dict[str, str]:
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": "true"
            for name in self.bloom_filters
        }
        return {**bloom_options, "parquet.bloom.filter.adaptive.enabled": "true"}


def range_label(
    value: Column, ranges: Sequence[tuple[str, int]], default: str
) -> Column:
    """Return the name of the first range whose upper bound exceeds ``value``, else ``default``."""
    return first_match(
        ((value < bound, name) for name, bound in ranges), otherwise=default
    )


def stage_sorted_by_key(
    store: TableStore, name: str, df: DataFrame, key: str
) -> Change:
    """Stage rows sorted by ``key`` for ``KeySet`` lookups. Compaction preserves the sort order."""
    return stage_with_layout(store, name, df, Layout((key,))).marked(sorted_by=key)


def stage_with_layout(
    store: TableStore,
    name: str,
    df: DataFrame,
    layout: Layout,
    new_key: str | None = None,
) -> Change:
    """Stage rows with the given layout, generating surrogate keys in column ``new_key`` if set."""
    partitioned_df = df.repartitionByRange(*layout.partition_by, *layout.sort_by)
    if new_key:
        keyed_df = with_unique_keys(partitioned_df, new_key, store.state(name).last_key)
        partitioned_df = keyed_df.select(new_key, *df.columns)
    return store.stage(
        name,
        partitioned_df,
        key=new_key,
        partition_by=layout.partition_by,
        sort_by=layout.sort_by,
        options=layout.writer_options,
    )
