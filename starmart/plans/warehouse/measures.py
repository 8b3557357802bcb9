"""Additive fact measures and the functions that aggregate them.

A fact's contribution to a measure is an integer *partial*: cents, thousandths of a unit, or a
count. A null partial marks an overflow. A partial sum over many facts uses two columns, for its
high and low bits. ``aggregate_measures`` converts partials to decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, raise_error, try_multiply

from starmart.functions.minor_units import split_high_low, sum_high_low, to_minor_units
from starmart.model.schema import MONEY, MONEY_TOTAL, QUANTITY, QUANTITY_TOTAL
from starmart.plans.warehouse.facts import AMOUNT_COLUMNS

# Count measures, mapped to the SQL predicate that a fact must match.
COUNT_MEASURES = {
    "fact_count": "true",
    "loss_count": "profit < 0",
    "surcharged_count": "soul_fraction != 0",
}

# Sum measures, mapped to (fact column, column type, result type).
SUM_MEASURES = {
    "units": ("quantity", QUANTITY, QUANTITY_TOTAL),
    **{amount: (amount, MONEY, MONEY_TOTAL) for amount in AMOUNT_COLUMNS},
}


def project_measures(
    facts: DataFrame, keep_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and each fact's partial for each of the ``measures``."""

    def partial_expr(measure: str) -> Column:
        if measure in COUNT_MEASURES:
            return expr(f"if({COUNT_MEASURES[measure]}, 1L, 0L)")
        column, data_type, _ = SUM_MEASURES[measure]
        return to_minor_units(col(column), data_type)

    return facts.select(
        *keep_cols, *[partial_expr(name).alias(name) for name in measures]
    )


def pre_aggregate_measures(
    partials: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the partials to one row per group.

    An overflow yields null instead of an error, because a later join may still drop the group.
    """
    partials, partial_cols = _split_sum_columns(partials, measures)
    agg_exprs = [
        f"if(count({name}) = count(*), try_sum({name}), NULL) AS {name}"
        for name in partial_cols
    ]
    return partials.groupBy(*group_cols).agg(*map(expr, agg_exprs))


def weight_measures(
    partials: DataFrame, weight_col: str, measures: Sequence[str]
) -> DataFrame:
    """Multiply each row's partials by ``weight_col``, the number of rows it represents."""
    partials, partial_cols = _split_sum_columns(partials, measures)
    return partials.withColumns(
        {name: try_multiply(name, weight_col) for name in partial_cols}
    )


def aggregate_measures(
    partials: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the total of each measure per group. An overflow fails the job."""

    def total_expr(measure: str) -> Column:
        if measure in COUNT_MEASURES:
            return F.sum(measure)
        _, data_type, total_type = SUM_MEASURES[measure]
        limits = f"{data_type.simpleString()}, or its total {total_type.simpleString()}"
        overflow_error = raise_error(f"{measure} exceeds {limits}")
        high, low = (
            coalesce(name, overflow_error)
            for name in (_high_column_name(measure), measure)
        )
        return sum_high_low(high, low, total_type)

    return (
        _split_sum_columns(partials, measures)[0]
        .groupBy(*group_cols)
        .agg(*[total_expr(m).alias(m) for m in measures])
    )


def _split_sum_columns(
    partials: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Split each sum measure into high and low columns, unless it is already split.

    Returns the DataFrame and the names of all its partial columns.
    """
    sum_measures = [name for name in measures if name in SUM_MEASURES]
    split_cols = {}
    for name in sum_measures:
        if _high_column_name(name) not in partials.columns:
            split_cols[_high_column_name(name)], split_cols[name] = split_high_low(
                col(name)
            )
    return partials.withColumns(split_cols), [
        *measures,
        *map(_high_column_name, sum_measures),
    ]


def _high_column_name(measure: str) -> str:
    return f"_{measure}_high"
