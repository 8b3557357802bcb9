"""Detect outliers in decimal values by z-score, using each group's sample standard deviation.

Both operators add the same columns: ``group_size`` and ``group_sum``; ``mean``, ``deviation``
(0 for a single value) and ``z_score`` (absolute, null if the deviation is 0) as doubles; and
``is_outlier``, true for values strictly more than ``limit`` standard deviations from the mean.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sqrt,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    var_samp,
    when,
)

from starmart.operators.joins import join_lookup

# Well above the relative rounding error of a few double-precision operations.
_DOUBLE_TOLERANCE = 1e-9


def score_series(
    rows: DataFrame, by: Sequence[str], measure: str, limit: int = 2
) -> DataFrame:
    """Score time series of bounded length, such as a store's daily values for one year."""
    group_window = Window.partitionBy(*by)
    moments = {
        name: moment.over(group_window)
        for name, moment in _build_moment_aggregates(measure).items()
    }
    return _score_outliers(
        _add_mean_and_stddev(rows.withColumns(moments)), rows.columns, measure, limit
    )


def score_groups(
    rows: DataFrame, by: Sequence[str], measure: str, limit: int = 2
) -> DataFrame:
    """Score groups of any size. The ``by`` columns must not be null.

    ``rows`` is read more than once, and its first column must be a unique row id.
    """
    moments = [
        moment.alias(name) for name, moment in _build_moment_aggregates(measure).items()
    ]
    group_stats = _add_mean_and_stddev(rows.groupBy(*by).agg(*moments))
    return _score_outliers(
        join_lookup(rows, group_stats, by, origin=rows), rows.columns, measure, limit
    )


def _build_moment_aggregates(measure: str) -> dict[str, Column]:
    value = col(measure)
    square = try_multiply(value, value)
    return {
        "group_size": count(value),
        "group_sum": F.sum(value),
        "_squares": try_sum(square),
        "_squared": count(square),
        "_variance": var_samp(value),
    }


def _add_mean_and_stddev(moments_df: DataFrame) -> DataFrame:
    """Add ``mean``, ``deviation`` and ``_spread``, which is the exact variance times n(n - 1)."""
    group_size = col("group_size")
    group_sum = col("group_sum")
    sum_of_squares = when(col("_squared") == group_size, col("_squares"))
    scaled_variance = try_subtract(
        _try_multiply_all(group_size, sum_of_squares),
        _try_multiply_all(group_sum, group_sum),
    )
    n = group_size.cast("double")
    variance = try_divide(col("_spread").cast("double"), n * (n - 1))
    return moments_df.withColumn("_spread", scaled_variance).withColumns(
        {
            "mean": try_divide(group_sum.cast("double"), n),
            "deviation": sqrt(coalesce(variance, "_variance", lit(0.0))),
        }
    )


def _score_outliers(
    rows: DataFrame, input_columns: Sequence[str], measure: str, limit: int
) -> DataFrame:
    """Add ``z_score`` and ``is_outlier``, using exact decimal arithmetic for the threshold check.

    Values in small groups can fall exactly on the limit. Doubles are the fast path for the many
    values well within it, and the fallback when products overflow 38 digits of precision.
    """
    group_size = col("group_size")
    group_sum = col("group_sum")
    # The distance from the mean, times n.
    scaled_distance = F.abs(group_size * col(measure) - group_sum)
    z_score = try_divide(scaled_distance.cast("double"), group_size * col("deviation"))
    exact_threshold = _try_multiply_all(col("_spread"), group_size, lit(limit**2))
    exceeds_threshold = (
        _try_multiply_all(scaled_distance, scaled_distance, group_size - 1)
        > exact_threshold
    )

    mean = col("mean")
    max_distance = limit * col("deviation")
    margin = max_distance - F.abs(col(measure).cast("double") - mean)
    is_clear_inlier = margin > _DOUBLE_TOLERANCE * (F.abs(mean) + max_distance)
    is_outlier = coalesce(
        when(is_clear_inlier, False), exceeds_threshold, z_score > limit, lit(False)
    )
    scored_df = rows.withColumns({"z_score": z_score, "is_outlier": is_outlier})
    return scored_df.select(
        *input_columns,
        group_size,
        group_sum,
        mean,
        "deviation",
        "z_score",
        "is_outlier",
    )


def _try_multiply_all(*factors: Column) -> Column:
    return reduce(try_multiply, factors)
