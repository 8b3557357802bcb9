"""Slowly changing dimensions (SCD). Each merge applies a source to the stored dimension.

The source has one row per business key ``on``. Members missing from the source are left unchanged.
In the result, new rows have a null surrogate key for the caller to assign, and the extra column
``row_changed`` flags existing rows that were updated.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    date_sub,
    datediff,
    element_at,
    explode,
    get,
    inline,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from starmart.functions.dates import date_literal
from starmart.functions.logic import any_of

ROW_CHANGED = "row_changed"
HISTORY_START = date(1900, 1, 1)
OPEN_END_DATE = date(9999, 12, 31)


def find_new_rows(dimension: DataFrame, source: DataFrame, on: str) -> DataFrame:
    """Return the source rows whose key is not yet in an insert-only dimension."""
    return source.join(dimension.select(on), on, "left_anti").select(*source.columns)


def has_tracked_change(new: Column, old: Column, tracked: Iterable[str]) -> Column:
    """Check whether two structs differ in a tracked field. Nulls never count as a change."""
    return any_of(new[name] != old[name] for name in tracked)


def apply_scd1(dimension: DataFrame, source: DataFrame, on: str) -> DataFrame:
    """Apply SCD type 1: upsert the source rows, overwriting existing values even with nulls."""
    return _upsert(dimension, source, on, {})


def apply_scd3(
    dimension: DataFrame,
    source: DataFrame,
    on: str,
    *,
    tracked: str,
    previous: str,
    changed_on: str,
    day: date,
) -> DataFrame:
    """Apply SCD type 3: upsert, recording the previous ``tracked`` value and its change date."""
    old, new = col("old"), col("new")
    has_changed = has_tracked_change(new, old, [tracked])
    history_columns = {
        previous: when(has_changed, old[tracked]).otherwise(col(previous)),
        changed_on: when(has_changed, date_literal(day)).otherwise(col(changed_on)),
    }
    return _upsert(dimension, source, on, history_columns)


def apply_scd2(
    dimension: DataFrame,
    source: DataFrame,
    on: str,
    *,
    tracked: Iterable[str],
    day: date,
    fallbacks: Mapping[str, str] | None = None,
    history_start: date | None = HISTORY_START,
) -> DataFrame:
    """Apply SCD type 2: a ``tracked`` change expires the current version and adds one on ``day``.

    The dimension must have the columns ``valid_from``, ``valid_to`` and ``is_current``. Nulls in a
    new version are filled from ``fallbacks``. A key's first version is valid from
    ``history_start``, or from ``day`` if that is None. A version superseded on its first day gets
    a ``valid_to`` before its ``valid_from``, so no date matches it.
    """
    old, new, needs_version, is_new = map(col, ("old", "new", "_opens", "_is_new"))
    effective_date = date_literal(day)
    is_current = col("is_current").eqNullSafe(1)
    # Each key produces its existing version, a new version, or both.
    versions = (
        _join_old_and_new(dimension.filter(is_current), source, on)
        .withColumn(
            "_opens",
            new.isNotNull() & (old.isNull() | has_tracked_change(new, old, tracked)),
        )
        .withColumn("_is_new", explode(lit([False, True])))
        .filter(when(is_new, needs_version).otherwise(old.isNotNull()))
        .withColumn("_values", when(is_new, new).otherwise(old))
        .select("*", "_values.*")
    )

    inserts = {
        name: lit(None) for name in dimension.columns if name not in source.columns
    }
    inserts |= {
        name: coalesce(name, lit(value)) for name, value in (fallbacks or {}).items()
    }
    inserts["valid_from"] = when(
        old.isNull(), date_literal(history_start or day)
    ).otherwise(effective_date)
    values = {
        name: when(is_new, value).otherwise(col(name))
        for name, value in inserts.items()
    }
    old_valid_to = when(needs_version, date_sub(effective_date, 1)).otherwise(
        col("valid_to")
    )
    values |= {
        "valid_to": when(is_new, date_literal(OPEN_END_DATE)).otherwise(old_valid_to),
        "is_current": (is_new | ~needs_version).cast("int"),
        ROW_CHANGED: needs_version & ~is_new,
    }
    merged = versions.withColumns(values).select(*dimension.columns, ROW_CHANGED)
    return merged.unionByName(
        dimension.filter(~is_current).withColumn(ROW_CHANGED, lit(False))
    )


def build_scd2_history(
    snapshots: DataFrame,
    on: str,
    day: str,
    *,
    tracked: Iterable[str],
    fallbacks: Mapping[str, str],
    history_start: date = HISTORY_START,
) -> DataFrame:
    """Build, in a single pass, the history that running ``apply_scd2`` daily would produce.

    ``snapshots`` has at most one row per key and ``day``; a null day sorts first. Each version
    keeps the column values of the snapshot that started it.

    Whether a snapshot starts a version depends on the fallbacks applied to earlier versions, so
    each key's snapshots are reduced in date order. Even for a hot key, the collected array is
    bounded by the number of days.
    """
    attributes = [column for column in snapshots.columns if column not in (on, day)]

    def apply_fallbacks(row: Column) -> Column:
        for name in attributes:
            if name in fallbacks:
                row = row.withField(name, coalesce(row[name], lit(fallbacks[name])))
        return row

    def append_if_changed(acc: Column, row: Column) -> Column:
        has_changed = has_tracked_change(row, element_at(acc, -1), tracked)
        return when(has_changed, concat(acc, array(apply_fallbacks(row)))).otherwise(
            acc
        )

    sorted_snapshots = sort_array(collect_list(struct(day, *attributes)))
    grouped = snapshots.groupBy(on).agg(sorted_snapshots.alias("_states"))
    versions = aggregate(
        "_states", array(apply_fallbacks(col("_states")[0])), append_if_changed
    )
    start_date = date_literal(history_start)

    def add_validity_fields(version: Column, index: Column) -> Column:
        next_start = get("_opened", index + 1)[day]
        return (
            version.withField(
                "valid_from", when(index == 0, start_date).otherwise(version[day])
            )
            .withField(
                "valid_to",
                coalesce(date_sub(next_start, 1), date_literal(OPEN_END_DATE)),
            )
            .withField("is_current", next_start.isNull().cast("int"))
        )

    histories = grouped.select(on, versions.alias("_opened"))
    return histories.select(on, inline(transform("_opened", add_validity_fields)))


def build_history_checks(on: str) -> dict[str, Column]:
    """Return the SCD type 2 integrity checks by name. Each condition is true on a violation."""
    key_window = Window.partitionBy(on).orderBy("valid_from", "valid_to")
    days_to_next = datediff(lead("valid_from").over(key_window), "valid_to")
    is_open_ended = col("valid_to").eqNullSafe(date_literal(OPEN_END_DATE))
    return {
        "gap_after": days_to_next > 1,
        "overlaps_next": days_to_next < 1,
        "last_is_closed": days_to_next.isNull() & ~is_open_ended,
        "wrong_current_flag": col("is_current").eqNullSafe(1) != is_open_ended,
    }


def _join_old_and_new(dimension: DataFrame, source: DataFrame, on: str) -> DataFrame:
    """Full outer join the stored (``old``) and incoming (``new``) source columns as structs.

    Either struct can be null. Columns that exist only in the dimension stay at the top level.
    """
    source_struct = struct(*source.columns)
    existing = dimension.withColumn("old", source_struct).drop(
        *set(source.columns) - {on}
    )
    return existing.join(
        source.select(on, source_struct.alias("new")), on, "full_outer"
    ).drop(on)


def _upsert(
    dimension: DataFrame,
    source: DataFrame,
    on: str,
    derived_columns: Mapping[str, Column],
) -> DataFrame:
    """Upsert ``source`` into ``dimension``, setting ``derived_columns`` and flagging changed rows.

    Struct fields are compared null-safely, so a single comparison detects every change.
    """
    has_changed = any_of([col("new") != col("old")])
    return (
        _join_old_and_new(dimension, source, on)
        .withColumns(
            {
                **derived_columns,
                ROW_CHANGED: has_changed,
                "_values": coalesce("new", "old"),
            }
        )
        .select("*", "_values.*")
        .select(*dimension.columns, ROW_CHANGED)
    )
