"""Exact and sketch-based column statistics. Tables are passed as DataFrames keyed by name."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from starmart.operators.id_sets import count_distinct_in_block, build_id_bitmaps
from starmart.operators.joins import union_all
from starmart.sources.tables import literal_table

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14

_LABEL_COLUMNS = ["table_name", "column_name"]
_PROFILE_AGGREGATES = (
    "sum(row_count) AS row_count",
    "sum(row_count) FILTER (WHERE low IS NULL) AS null_count",
    "sum(distinct_count) AS distinct_count",
    "string(min(low)) AS min_value",
    "string(max(high)) AS max_value",
)


def compute_exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row, null and distinct counts and the min and max value of every column.

    Every column is read once. Values are pre-aggregated before the shuffle, so low-cardinality or
    heavily skewed columns are very cheap. Columns of the same type share a shuffle.
    """
    labels = [(name, column) for name, df in tables.items() for column in df.columns]
    exprs_by_type: dict[str, dict[str, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for name, df in tables.items():
        for column, dtype in df.dtypes:
            label = labels.index((name, column))
            exprs_by_type[dtype][name].append(
                f"struct({label} AS label, `{column}` AS value)"
            )

    def profile_columns(
        dtype: str, exprs_by_table: Mapping[str, list[str]]
    ) -> DataFrame:
        values_df = union_all(
            tables[name].selectExpr(f"inline(array({', '.join(exprs_by_table[name])}))")
            for name in exprs_by_table
        )
        return (
            _preaggregate_values(values_df, dtype)
            .groupBy("label")
            .agg(*map(expr, _PROFILE_AGGREGATES))
        )

    stats_df = union_all(
        profile_columns(dtype, exprs_by_table)
        for dtype, exprs_by_table in exprs_by_type.items()
    )
    labels_df = literal_table(
        stats_df.sparkSession,
        [(index, *label) for index, label in enumerate(labels)],
        "label int, table_name string, column_name string",
    )
    return labels_df.join(stats_df, "label", "left").drop("label").fillna(0)


def compute_approx_profile(
    tables: Mapping[str, DataFrame], value_range: bool = True
) -> DataFrame:
    """Compute the same statistics as ``compute_exact_profile``, with approximate distinct counts.

    Each table is scanned once and only sketches are shuffled. Setting ``value_range`` to false
    omits the min and max values, which halves the work.
    """

    def build_column_stats(column: str) -> Column:
        estimate_sql = (
            f"hll_sketch_estimate({distinct_sketch_sql(column, SKETCH_BITS)})"
        )
        stat_exprs = [
            f"'{column}' AS column_name",
            "count(*) AS row_count",
            f"count(*) - count(`{column}`) AS null_count",
            f"least({estimate_sql}, count(`{column}`)) AS distinct_count",
        ]
        if value_range:
            stat_exprs += [
                f"string({agg}(`{column}`)) AS {agg}_value" for agg in ("min", "max")
            ]
        return expr(f"struct({', '.join(stat_exprs)})")

    return union_all(
        df.agg(array(*map(build_column_stats, df.columns)).alias("columns")).select(
            lit(name).alias("table_name"), inline("columns")
        )
        for name, df in tables.items()
    )


def distinct_sketch_sql(column: str, bits: int) -> str:
    """Return SQL for a mergeable HLL sketch of non-null values of any type, even empty strings."""
    return f"hll_sketch_agg(nvl2(`{column}`, xxhash64(`{column}`), NULL), {bits})"


def find_frequent_values(
    tables: Mapping[str, DataFrame], min_frequency: float
) -> DataFrame:
    """Find each column's values with a relative frequency of at least ``min_frequency``.

    Values below half that frequency are never returned. A fixed-size frequent-items sketch replaces
    a count per value, so no keys are shuffled. Its error is less than a tenth of ``min_frequency``,
    and the cutoff lies midway between the two guarantees.
    """
    top_k = math.ceil(2 / min_frequency)
    max_items_tracked = math.ceil(40 / min_frequency)

    def build_top_k_sketch(column: str) -> Column:
        top_values = expr(f"approx_top_k(`{column}`, {top_k}, {max_items_tracked})")
        return struct(lit(column).alias("column_name"), top_values.alias("top"))

    candidates_df = union_all(
        df.agg(
            count("*").alias("row_count"),
            array(*map(build_top_k_sketch, df.columns)).alias("all"),
        )
        .select(lit(name).alias("table_name"), "row_count", inline("all"))
        .select(
            *_LABEL_COLUMNS,
            inline("top").alias("key_value", "count_estimate"),
            "row_count",
        )
        for name, df in tables.items()
    )
    return candidates_df.filter(
        col("count_estimate") >= col("row_count") * (0.75 * min_frequency)
    )


def _preaggregate_values(values_df: DataFrame, dtype: str) -> DataFrame:
    """Pre-aggregate each label's values into disjoint groups.

    Bigint ids are mostly unique, so they are grouped into 64-id bitmaps instead of by value.
    """
    if dtype == "bigint":
        min_max_aggs = F.min("value").alias("low"), F.max("value").alias("high")
        bitmaps = build_id_bitmaps(values_df, "value", ["label"], min_max_aggs)
        return bitmaps.withColumn("distinct_count", count_distinct_in_block())
    value_counts = values_df.groupBy("label", "value").agg(
        count("*").alias("row_count")
    )
    return value_counts.selectExpr(
        "*", "value AS low", "value AS high", "nvl2(value, 1, 0) AS distinct_count"
    )
