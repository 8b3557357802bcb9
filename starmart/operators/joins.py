"""Skew-tolerant joins for data in which one key accounts for a large share of the rows.

Spark broadcasts a side of these joins only if it is small enough. Otherwise, a join that is given
an ``origin`` salts the keys that are hot in it. The origin is the stored table that the rows' join
key comes from, and the rows must still include its first column, the row id. A join without an
origin is planned so that adaptive query execution (AQE) can split its skewed partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, pmod, sequence

from starmart.functions.dates import month_index
from starmart.operators.skew import (
    Salt,
    compute_salt,
    fits_broadcast,
    compute_salt_grids,
    get_shuffle_partitions,
)

# Each key has few versions valid for longer than this; shorter ones are joined by month.
SHORT_VERSION_DAYS = 31

# Approximate maximum number of build-side rows per task in a shuffle hash join.
HASHED_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    origin: DataFrame | None = None,
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table``, handling skew in the first join key of ``rows``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. For a narrow table with unique
    keys, pass its row count as ``table_rows`` along with ``origin``. This enables a shuffle hash
    join with bounded partition sizes, which streams ``rows`` without sorting or spilling.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if origin is None:
        return _clear_partitioning(
            rows.join(_clear_partitioning(table, keys[0]), keys, how), keys[0]
        )
    use_hash_join = table_rows is not None and not fits_broadcast(table)
    if salt := _resolve_salt(rows, origin, keys[0], table):
        rows = salt.split(rows)
        table = salt.repeat(table)
        keys = [*keys, salt.column]
    if use_hash_join:
        num_partitions = max(
            get_shuffle_partitions(rows.sparkSession),
            math.ceil(table_rows / HASHED_ROWS),
        )
        rows = rows.repartition(num_partitions, *keys)
        table = table.repartition(num_partitions, *keys).hint("shuffle_hash")
    joined_df = rows.join(table, keys, how)
    return joined_df.drop(salt.column) if salt else joined_df


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: str,
    *,
    left_origin: DataFrame,
    right_origin: DataFrame,
) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either side or only in the output."""
    salt_grids = compute_salt_grids(left_origin, right_origin, on)
    if salt_grids is None:
        return left.join(right, on)
    keys = [on, "_left_piece", "_right_piece"]

    def salt_and_replicate(
        rows: DataFrame, origin: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        with_salt_counts = rows.join(broadcast(salt_grids), on, "left").fillna(
            1, salt_grids.columns[1:]
        )
        salted_df = with_salt_counts.select(
            *rows.columns,
            pmod(F.hash(origin.columns[0]), f"_{side}_pieces").alias(f"_{side}_piece"),
            explode(sequence(lit(0), col(f"_{other_side}_pieces") - 1)).alias(
                f"_{other_side}_piece"
            ),
        )
        # A fixed partition count stops AQE from coalescing small inputs that produce large outputs.
        return salted_df.repartition(get_shuffle_partitions(rows.sparkSession), *keys)

    left = salt_and_replicate(left, left_origin, "left", "right")
    right = salt_and_replicate(right, right_origin, "right", "left")
    return left.join(right, keys).drop(*keys[1:])


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the keys that occur in ``rows``.

    A left outer or anti join cannot broadcast its left side. Prefiltering the right side lets Spark
    broadcast the keys of a small batch, so that the large table is scanned but not shuffled.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return table.join(rows.select(*keys).distinct(), keys, "left_semi").select(
        *table.columns
    )


def join_valid_at(
    rows: DataFrame,
    versions: DataFrame,
    on: str,
    at: str,
    how: str = "inner",
    *,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the version of its key that is valid at ``at`` (a point-in-time join).

    ``valid_from`` and ``valid_to`` are inclusive, and the versions of a key must not overlap.
    ``how`` is ``inner`` or ``left``.

    A plain join would compare every row of a hot key with all of its versions. Here a row is
    compared only with the key's long versions, of which there is at most one per month, and the
    short ones that overlap the row's month. AQE eliminates the second join if none are short.
    """
    row_columns, version_columns, keys = (
        rows.columns,
        [name for name in versions.columns if name != on],
        [on],
    )
    if origin is not None and (salt := _resolve_salt(rows, origin, on, versions)):
        rows, versions, keys = (
            salt.split(rows),
            salt.repeat(versions),
            [on, salt.column],
        )

    duration_sql = "datediff(valid_to, valid_from)"
    long_versions = versions.filter(f"{duration_sql} > {SHORT_VERSION_DAYS}")
    short_versions = versions.filter(
        f"{duration_sql} BETWEEN 0 AND {SHORT_VERSION_DAYS}"
    )
    months = sequence(month_index("valid_from"), month_index("valid_to"))
    short_versions = short_versions.withColumn("_month", explode(months))

    def join_versions(
        left: DataFrame, right: DataFrame, prefix: str, *conditions: Column
    ) -> DataFrame:
        right = _clear_partitioning(right, on).toDF(
            *[prefix + name for name in right.columns]
        )
        key_conditions = [expr(f"`{key}` = `{prefix}{key}`") for key in keys]
        in_validity_range = expr(
            f"`{at}` >= {prefix}valid_from AND `{at}` <= {prefix}valid_to"
        )
        return left.join(
            right, [*key_conditions, in_validity_range, *conditions], "left"
        )

    joined_df = join_versions(rows, long_versions, "_lasting_")
    joined_df = join_versions(
        joined_df, short_versions, "_brief_", month_index(at) == col("_brief__month")
    )
    version_exprs = [
        f"coalesce(`_lasting_{name}`, `_brief_{name}`) AS `{name}`"
        for name in version_columns
    ]
    result_df = _clear_partitioning(
        joined_df.select(*row_columns, *map(expr, version_exprs)), on
    )
    return result_df if how == "left" else result_df.filter("valid_from IS NOT NULL")


def _resolve_salt(
    rows: DataFrame, origin: DataFrame, key: str, partners: DataFrame
) -> Salt | None:
    """Compute the salt, failing fast on a missing id column even if no key is hot yet."""
    if origin.columns[0] not in rows.columns:
        raise ValueError(
            f"the rows lack {origin.columns[0]}, the first column of their origin"
        )
    return compute_salt(origin, key, partners)


def _clear_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Hide any partitioning by ``key`` from the query planner without changing the data.

    AQE splits a skewed join only if both sides come directly from their own shuffles and no
    downstream operator relies on the join's partitioning. An adjacent aggregation or join on the
    same key would silently disable the splitting. ``greatest(key, null)`` always equals the key.
    """
    return rows.withColumn(key, expr(f"greatest(`{key}`, null)"))
