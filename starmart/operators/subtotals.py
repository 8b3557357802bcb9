"""Subtotals and percentage shares.

The input is pre-aggregated to the finest grain, and every column that is not a grouping level is an
additive measure. Spark copies each row once per grouping set, so pre-aggregating keeps a cube from
expanding the fact rows eightfold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starmart.functions.money import percentage
from starmart.operators.joins import join_lookup


def reaggregate(totals: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Group by ``levels`` and sum the measures, preserving their data types."""
    return totals.groupBy(*levels).agg(*_build_sum_aggregates(totals, levels))


def rollup(totals: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add a subtotal for every prefix of ``levels``, including the grand total."""
    return totals.rollup(*map(col, levels)).agg(*_build_sum_aggregates(totals, levels))


def cube(
    totals: DataFrame,
    levels: Sequence[str],
    grouping_flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a subtotal for every subset of ``levels``.

    ``grouping_flags`` maps levels to new columns that are 1 where the level is aggregated away,
    which distinguishes a subtotal from a group whose value is actually null.
    """
    flags = [
        F.grouping(level).cast("int").alias(name)
        for level, name in (grouping_flags or {}).items()
    ]
    return totals.cube(*map(col, levels)).agg(
        *_build_sum_aggregates(totals, levels), *flags
    )


def aggregate_grouping_sets(
    totals: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Sum the measures for each grouping set. The empty set produces the grand total."""
    levels = list(
        dict.fromkeys(level for grouping in grouping_sets for level in grouping)
    )
    columns = [[col(level) for level in grouping] for grouping in grouping_sets]
    return totals.groupingSets(columns, *map(col, levels)).agg(
        *_build_sum_aggregates(totals, levels)
    )


def share_of_total(numerator: Column, totals: DataFrame, measure: str) -> Column:
    """Return ``numerator`` as a percentage of the sum of ``measure`` over all of ``totals``.

    The sum is a scalar subquery, because an unpartitioned window would move all rows to one task.
    """
    return percentage(numerator, totals.agg(F.sum(measure)).scalar())


def with_group_share(
    totals: DataFrame, by: Sequence[str], measure: str, name: str
) -> DataFrame:
    """Add each row's percentage of its group total. Scales to groups of any size."""
    keyed = totals.withColumn("_group", struct(*by))
    group_totals = keyed.groupBy("_group").agg(F.sum(measure).alias("_whole"))
    share = percentage(col(measure), col("_whole"))
    return join_lookup(keyed, group_totals, "_group").select(
        *totals.columns, share.alias(name)
    )


def _build_sum_aggregates(totals: DataFrame, levels: Sequence[str]) -> list[Column]:
    measures = [field for field in totals.schema if field.name not in levels]
    return [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    ]
