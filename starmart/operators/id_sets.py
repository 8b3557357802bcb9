"""Exact set operations on integer ids, packed into 64-bit bitmaps before the shuffle.

Sequential ids are dense, so a set compresses by up to 64x. Sparse ids cost no more than a plain
``distinct`` would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
)


def build_id_bitmaps(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per ``block`` of 64 ids, with a bit set in ``present`` for each id found.

    Each block also gets its ``row_count`` and any extra ``aggregates``. Null ids are grouped into
    a null block.
    """
    return df.groupBy(*by, _block_index(column).alias("block")).agg(
        bit_or(_bit_mask(column)).alias("present"),
        count("*").alias("row_count"),
        *aggregates,
    )


def count_distinct_in_block() -> Column:
    """Count the distinct non-null ids in a row returned by ``build_id_bitmaps``."""
    return coalesce(bit_count("present"), lit(0))


def exclude_ids(df: DataFrame, column: str, bitmaps: DataFrame) -> DataFrame:
    """Drop rows whose id is in ``bitmaps``, which may union several ``build_id_bitmaps`` results."""
    return _join_id_bitmaps(df, column, bitmaps, "left_anti")


def filter_by_ids(df: DataFrame, column: str, bitmaps: DataFrame) -> DataFrame:
    """Keep rows whose id is in ``bitmaps``."""
    return _join_id_bitmaps(df, column, bitmaps, "left_semi")


def find_missing_ids(df: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null ids in ``column`` that are in ``df`` but not ``reference_df``."""
    reference_bitmaps = build_id_bitmaps(reference_df, column).selectExpr(
        "block", "present AS held"
    )
    joined_bitmaps = build_id_bitmaps(df, column).join(
        reference_bitmaps, "block", "left"
    )
    missing_bitmaps = joined_bitmaps.selectExpr(
        "block", "present & ~coalesce(held, 0) AS absent"
    ).filter("absent != 0")
    bits_df = missing_bitmaps.withColumn("bit", explode(sequence(lit(0), lit(63))))
    decoded_id = shiftleft("block", 6).bitwiseOR(col("bit"))
    return bits_df.filter(getbit("absent", "bit") == 1).select(decoded_id.alias(column))


def _join_id_bitmaps(
    df: DataFrame, column: str, bitmaps: DataFrame, how: str
) -> DataFrame:
    renamed_bitmaps = bitmaps.selectExpr("block AS _block", "present AS _present")
    join_conditions = [
        _block_index(column) == col("_block"),
        col("_present").bitwiseAND(_bit_mask(column)) != 0,
    ]
    return df.join(renamed_bitmaps, join_conditions, how)


def _block_index(column: str) -> Column:
    return shiftright(column, 6)


def _bit_mask(column: str) -> Column:
    return expr(f"shiftleft(1L, CAST(`{column}` & 63 AS int))")
