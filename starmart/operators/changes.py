"""Operators for change data capture (CDC) feeds, where each row is a full after-image."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct, when

from starmart.functions.dates import date_literal

# Updates are ordered by timestamp, with ties going to the highest update id.
UPDATE_ORDER = ("changed_at", "update_id")
CHANGED_ON = "changed_on"


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = UPDATE_ORDER
) -> DataFrame:
    """Return the last row of each group according to ``order_by``, with nulls sorting first."""
    return _select_row_per_group(df, keys, order_by, "max_by")


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return _select_row_per_group(df, keys, order_by, "min_by")


def get_latest_daily_updates(
    updates: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the ``columns`` of the latest update for each key and ``changed_on`` date.

    This limits even a hot key to one row per day.
    """
    change_date = col("changed_at").cast("date").alias(CHANGED_ON)
    return get_latest_records(
        updates.select(key, *columns, *UPDATE_ORDER, change_date), [key, CHANGED_ON]
    )


def filter_updates_before(updates: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the updates made before the start of ``cutoff_date``."""
    return updates.filter(col("changed_at") < date_literal(cutoff_date))


def get_recently_changed_keys(updates: DataFrame, key: str, limit: int) -> list[int]:
    """Return the ``limit`` most recently updated keys, with ties going to the smaller key."""
    latest = updates.groupBy(key).agg(F.max("changed_at").alias("changed_at"))
    return [row[key] for row in latest.orderBy(desc("changed_at"), key).take(limit)]


def apply_updates(base: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert the latest update for each key into ``base``. Duplicate updates have no effect."""
    unchanged = base.join(updates.select(key).distinct(), key, "left_anti")
    return (
        get_latest_records(updates, [key]).select(*base.columns).unionByName(unchanged)
    )


def apply_column_updates(
    base: DataFrame, updates: DataFrame, key: str, column: str
) -> DataFrame:
    """Overwrite ``column`` in ``base`` from each key's latest update, even if the value is null.

    Updates for keys missing from ``base`` are ignored.
    """
    latest_updates = get_latest_records(
        updates.select(key, column, *UPDATE_ORDER), [key]
    )
    joined = base.join(
        latest_updates.select(key, struct(column).alias("_patch")), key, "left"
    )
    patch = col("_patch")
    value = when(patch.isNotNull(), patch[column]).otherwise(col(column))
    return joined.withColumn(column, value).select(*base.columns)


def _select_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_function: str
) -> DataFrame:
    """Select one row per group with ``agg_function``.

    Uses an aggregation instead of a window so that each task shuffles only one row per group.
    """
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    sort_columns = ", ".join(f"`{name}`" for name in order_by)
    aggregated = df.groupBy(*keys).agg(
        expr(f"{agg_function}(struct({value_columns}), struct({sort_columns})) AS _row")
    )
    return aggregated.selectExpr(
        *[f"`{c}`" if c in keys else f"_row.`{c}`" for c in df.columns]
    )
