"""Look up rows by a set of integer keys in tables that are stored in key order.

A join alone would scan the whole table. A few literal range predicates covering the keys are pushed
down to the Parquet reader, which skips the files, row groups and pages outside them. Key sets too
large to broadcast are packed into bitmaps, and the table is shuffled only if those are too large
as well.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from starmart.operators.id_sets import build_id_bitmaps, filter_by_ids, exclude_ids
from starmart.operators.joins import join_lookup
from starmart.operators.skew import fits_broadcast
from starmart.sources.scratch import materialize

MAX_RANGES = 32

# The key range is split into about 2**_CELL_BITS equal-width buckets.
_CELL_BITS = 12


class KeySet:
    """A column's non-null values. Collects only the min and max of a bounded number of buckets."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self.key = key
        self.values = rows.select(key).dropna()
        self.ranges = _compute_covering_ranges(self.values, key)
        self._blocks = (
            None
            if fits_broadcast(self.values)
            else _build_broadcastable_bitmaps(self.values, key)
        )

    def rows_in(self, df: DataFrame, *, with_hot_keys: bool = False) -> DataFrame:
        """Return rows whose key is in the set. To salt hot keys, the first column must be an id."""
        pruned_df = df.filter(_build_range_predicate(self.key, self.ranges))
        if self._blocks is not None:
            return filter_by_ids(pruned_df, self.key, self._blocks)
        origin = pruned_df if with_hot_keys else None
        matched_df = join_lookup(
            pruned_df, self.values.distinct(), self.key, "left_semi", origin=origin
        )
        return matched_df.select(*df.columns)

    def rows_outside(self, df: DataFrame, origin: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set. Keys that are hot in ``origin`` are salted."""
        if self._blocks is not None:
            return exclude_ids(df, self.key, self._blocks)
        unmatched_df = join_lookup(
            df, self.values, self.key, "left_anti", origin=origin
        )
        return unmatched_df.select(*df.columns)


def _build_broadcastable_bitmaps(keys_df: DataFrame, key: str) -> DataFrame | None:
    bitmaps = materialize(build_id_bitmaps(keys_df, key).select("block", "present"))
    return bitmaps if fits_broadcast(bitmaps) else None


def _build_range_predicate(key: str, ranges: list[tuple[int, int]]) -> str:
    """Build a SQL predicate that binary searches the ranges, so each row needs few comparisons."""

    def build_gap_filter(subranges: list[tuple[int, int]]) -> str:
        if len(subranges) == 1:
            return "true"
        lower = subranges[: len(subranges) // 2]
        upper = subranges[len(subranges) // 2 :]
        below_gap = f"`{key}` <= {lower[-1][1]}L"
        above_gap = f"`{key}` >= {upper[0][0]}L"
        return f"({below_gap} AND {build_gap_filter(lower)} OR {above_gap} AND {build_gap_filter(upper)})"

    if not ranges:
        return "false"
    return f"`{key}` >= {ranges[0][0]}L AND `{key}` <= {ranges[-1][1]}L AND {build_gap_filter(ranges)}"


def _compute_covering_ranges(keys_df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` ranges that cover the keys, split at the widest gaps."""
    min_max_aggs = F.min(key), F.max(key)
    min_key, max_key = keys_df.agg(*min_max_aggs).first()
    if min_key is None:
        return []
    bucket = shiftright(key, max((max_key - min_key).bit_length() - _CELL_BITS, 0))
    bucket_ranges = sorted(
        row[1:] for row in keys_df.groupBy(bucket).agg(*min_max_aggs).collect()
    )
    gaps = [
        (prev_max, next_min)
        for (_, prev_max), (next_min, _) in pairwise(bucket_ranges)
        if next_min > prev_max + 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = [
        min_key,
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        max_key,
    ]
    return list(zip(bounds[::2], bounds[1::2]))
