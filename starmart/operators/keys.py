"""Generate surrogate keys. ``after`` is the high-water mark: the table's largest key ever."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from starmart.operators.ordered import add_running_columns

# One call can use up to 2**33 keys per partition; this leaves room for a million partitions.
_MAX_SAFE_KEY = 2**63 - 2**53


def with_unique_keys(df: DataFrame, key: str, after: int) -> DataFrame:
    """Assign an unused ``key`` to every row that lacks one, without a shuffle or a sort.

    Each task generates keys from its own range, so the keys have gaps. Call this right before the
    write, with no shuffle in between, so that a retried task renumbers only its own rows and cannot
    produce duplicate keys.
    """
    if after > _MAX_SAFE_KEY:
        raise OverflowError(f"{key} has run out of values")
    new_key = monotonically_increasing_id() + (after + 1)
    return df.withColumn(key, coalesce(key, new_key) if key in df.columns else new_key)


def with_consecutive_keys(
    df: DataFrame, key: str, after: int, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive keys from ``after + 1``, sorted by ``order_by`` across all partitions."""
    numbered_df = add_running_columns(df, [], order_by, position=key)
    return numbered_df.withColumn(key, col(key) + after)
