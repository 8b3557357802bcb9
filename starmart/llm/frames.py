"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from starmart.sources.scratch import materialize_with_counts

# Maximum number of hot keys to broadcast. Any less frequent key has under 1/100,000 of the rows.
BROADCAST_KEYS = 100_000

# Keys with fewer rows than this do not cause significant skew.
MIN_HOT_KEY_ROWS = 100

# Broadcast threshold for numeric tables, in number of values (32 MB).
BROADCAST_NUMBERS = 4_000_000


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots."""
    return col(f"`{name.replace('`', '``')}`")


def text_column(name: str) -> Column:
    """Alias the column to ``text``, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(name), lit(""))).alias("text")


def id_column(name: str) -> Column:
    return column(name).cast("bigint").alias("id")


def is_held_out(key: str, folds: int) -> Column:
    """Flag rows in one of ``folds`` deterministic folds, using the CRC32 of the key as a string."""
    return crc32(column(key).cast("string")) % folds == 0


def skew_aware_left_join(
    rows: DataFrame, table: DataFrame, key: str, frequency: str
) -> DataFrame:
    """Left-join a lookup ``table`` with one small row per ``key``, handling skewed join keys.

    ``frequency`` names the column of ``table`` that holds each key's row count. Rows with hot keys
    use a broadcast join and are never shuffled. Both inputs are read twice.
    """
    frequent_keys_df = table.filter(col(frequency) >= MIN_HOT_KEY_ROWS)
    hot_keys_df = broadcast(
        frequent_keys_df.orderBy(desc(frequency), key).limit(BROADCAST_KEYS)
    )
    cold_joined_df = rows.join(hot_keys_df, key, "left_anti").join(table, key, "left")
    return rows.join(hot_keys_df, key).unionByName(cold_joined_df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a numeric table and add a broadcast hint if it is within the size threshold."""
    materialized_df, counts = materialize_with_counts(df, total=lit(True))
    is_small = counts["total"] * len(df.columns) <= BROADCAST_NUMBERS
    return broadcast(materialized_df) if is_small else materialized_df


def sample_texts(rows: DataFrame, max_bytes: int, total: int) -> DataFrame:
    """Sample rows by hash, keeping at most ``max_bytes`` of the ``total`` bytes of ``text``.

    Each row counts as its text length plus one byte. Duplicate rows are removed.
    """
    size = octet_length("text") + 1
    text_hash = xxhash64("text")
    is_sampled = (
        pmod(text_hash, lit(2**40)) <= min(1.0, max_bytes / max(total, 1)) * 2**40
    )
    cumulative_size = F.sum(size).over(Window.orderBy(text_hash))
    sampled_df = rows.filter(is_sampled & (size <= max_bytes)).distinct()
    return (
        sampled_df.withColumn("_so_far", cumulative_size)
        .filter(col("_so_far") <= max_bytes)
        .drop("_so_far")
    )
