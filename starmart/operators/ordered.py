"""Running totals and ranks over groups that are too large for one task.

A window function processes each group in a single task. Here the rows are range-partitioned into
slices of about equal size, regardless of group boundaries. A window runs within each slice, and a
summary with one row per slice and group provides the offsets from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from starmart.sources.scratch import materialize

_SLICE = "_slice"


def add_running_columns(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    *,
    position: str,
    sums: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Number the rows of each group from 1 in ascending ``order_by``, which must have no ties.

    ``sums`` and ``previous`` map new column names to existing columns. ``sums`` adds running totals
    that include the current row, and ``previous`` adds the value from the preceding row.
    """
    sums, previous = sums or {}, previous or {}
    sliced_df, offset_source = _range_partition(df, [*by, *order_by])

    summary = offset_source.groupBy(_SLICE, *by).agg(
        F.count("*").alias("_rows"),
        *[F.sum(column).alias(name) for name, column in sums.items()],
        *[
            max_by(column, struct(*order_by)).alias(name)
            for name, column in previous.items()
        ],
    )
    group_window = Window.partitionBy(*by).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_struct = struct(
        F.sum("_rows").over(preceding_window).alias("_rows"),
        *[F.sum(name).over(preceding_window).alias(name) for name in sums],
        *[lag(name).over(group_window).alias(name) for name in previous],
    )
    offsets_df = summary.select(_SLICE, *by, offset_struct.alias("_carry")).filter(
        "_carry._rows > 0"
    )

    slice_window = Window.partitionBy(_SLICE, *by).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_row_number = row_number().over(slice_window)
    offset = col("_carry")
    new_columns = {position: _null_safe_add(offset["_rows"], local_row_number)}
    for name, column in sums.items():
        new_columns[name] = _null_safe_add(
            offset[name], F.sum(column).over(running_window)
        )
    for name, column in previous.items():
        new_columns[name] = when(local_row_number == 1, offset[name]).otherwise(
            lag(column).over(slice_window)
        )
    return (
        _join_slice_offsets(sliced_df, offsets_df, by)
        .withColumns(new_columns)
        .select(*df.columns, *new_columns)
    )


def add_ranks(
    df: DataFrame, by: Sequence[str], measure: str, tiebreak: Sequence[str]
) -> DataFrame:
    """Rank the rows of each group by a non-null ``measure`` in descending order.

    Adds ``rnk`` (rank with gaps), ``dense_rnk`` (rank without gaps), ``row_num`` (ties ordered by
    ``tiebreak``) and ``cumulative`` (the sum of all measures greater than or equal to the row's).
    Ties can span slices, so even a value shared by a third of the rows does not cause skew.
    """
    value = col(measure)
    sliced_df, offset_source = _range_partition(df, [*by, value.desc(), *tiebreak])

    slice_window = Window.partitionBy(_SLICE, *by).orderBy(value.desc())
    tiebreak_window = Window.partitionBy(_SLICE, *by).orderBy(value.desc(), *tiebreak)
    offset = col("_carry")
    tied_before = when(value == offset["top"], offset["tied_before"]).otherwise(0)
    tied_after = when(value == offset["bottom"], offset["tied_after"]).otherwise(0)
    new_columns = {
        "rnk": _null_safe_add(offset["rows"], F.rank().over(slice_window))
        - tied_before,
        "dense_rnk": _null_safe_add(offset["values"], dense_rank().over(slice_window)),
        "row_num": _null_safe_add(offset["rows"], row_number().over(tiebreak_window)),
        "cumulative": _null_safe_add(offset["total"], F.sum(value).over(slice_window))
        + value * tied_after,
    }
    offsets_df = _compute_rank_offsets(offset_source, by, measure)
    return (
        _join_slice_offsets(sliced_df, offsets_df, by)
        .withColumns(new_columns)
        .select(*df.columns, *new_columns)
    )


def filter_top_ranked(
    df: DataFrame, by: Sequence[str], measure: str, max_rank: int
) -> DataFrame:
    """Keep rows whose ``rnk`` by descending ``measure`` is at most ``max_rank``, including ties.

    Spark applies the rank limit in every task before the shuffle, so only each task's top rows of
    a large group are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*by).orderBy(desc(measure)))
    top_df = df.withColumn("rnk", rank).filter(col("rnk") <= max_rank)
    return top_df.withColumn("rnk", col("rnk").cast("bigint"))


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows partitioned into one slice per task, and the rows to compute offsets from.

    The second DataFrame is empty if there is only one slice. Range boundaries come from sampling,
    so the slices are materialized to give every consumer the same partitioning.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    observation = Observation()
    sliced_df = materialize(
        partitioned_df.observe(observation, F.max(_SLICE).alias("last"))
    )
    num_slices = (observation.get["last"] or 0) + 1
    return sliced_df.repartitionById(num_slices, _SLICE), (
        sliced_df if num_slices > 1 else sliced_df.filter("false")
    )


def _compute_rank_offsets(
    sliced_df: DataFrame, by: Sequence[str], measure: str
) -> DataFrame:
    """Compute each slice's offsets and boundary tie counts for groups that span several slices."""
    value, count = col(measure), col("_count")
    summary = (
        sliced_df.groupBy(_SLICE, *by, measure)
        .agg(F.count("*").alias("_count"))
        .groupBy(_SLICE, *by)
        .agg(
            F.sum(count).alias("_rows"),
            F.count("*").alias("_values"),
            F.sum(value * count).alias("_total"),
            F.max(value).alias("_top"),
            F.min(value).alias("_bottom"),
            max_by(count, value).alias("_at_top"),
            min_by(count, value).alias("_at_bottom"),
        )
    )
    group_window = Window.partitionBy(*by).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    same_min_window = Window.partitionBy(*by, "_bottom").orderBy(_SLICE)
    same_max_window = Window.partitionBy(*by, "_top").orderBy(desc(_SLICE))
    boundaries_df = summary.withColumns(
        {
            "_slices": F.count("*").over(Window.partitionBy(*by)),
            "_continued": lag("_bottom").over(group_window).eqNullSafe(col("_top")),
            "_continues": lead("_top").over(group_window).eqNullSafe(col("_bottom")),
        }
    ).withColumns(
        {
            "_bottom_so_far": F.sum("_at_bottom").over(same_min_window),
            "_top_from_here": F.sum("_at_top").over(same_max_window),
        }
    )
    tied_with_prev = col("_continued")
    tied_with_next = col("_continues")
    offset_struct = struct(
        F.sum("_rows").over(preceding_window).alias("rows"),
        (
            F.sum("_values").over(preceding_window)
            - count_if(tied_with_prev).over(group_window)
        ).alias("values"),
        F.sum("_total").over(preceding_window).alias("total"),
        col("_top").alias("top"),
        col("_bottom").alias("bottom"),
        when(tied_with_prev, lag("_bottom_so_far").over(group_window))
        .otherwise(0)
        .alias("tied_before"),
        when(tied_with_next, lead("_top_from_here").over(group_window))
        .otherwise(0)
        .alias("tied_after"),
    )
    return boundaries_df.filter("_slices > 1").select(
        _SLICE, *by, offset_struct.alias("_carry")
    )


def _join_slice_offsets(
    sliced_df: DataFrame, offsets_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Broadcast join the offsets. Each slice has at most two, for its first and last group."""
    keys = [_SLICE, *by]
    renamed_offsets = offsets_df.withColumnsRenamed(
        {key: f"_carry_{key}" for key in keys}
    )
    join_conditions = [col(key).eqNullSafe(col(f"_carry_{key}")) for key in keys]
    return sliced_df.join(broadcast(renamed_offsets), join_conditions, "left")


def _null_safe_add(offset: Column, local_value: Column) -> Column:
    """Add two columns, ignoring nulls as ``sum`` does."""
    return coalesce(offset + local_value, local_value, offset)
