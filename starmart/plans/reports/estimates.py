"""Reports on non-additive measures: distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hll_sketch_estimate, hll_union_agg, when

from starmart.operators.joins import join_lookup
from starmart.operators.ordered import add_running_columns
from starmart.operators.profiling import distinct_sketch_sql
from starmart.plans.reports.standard import CUBE_GROUPING_FLAGS
from starmart.plans.warehouse.star import Star

# Gives a standard error of 1.2% and uses at most 4 kB per sketch.
CELL_SKETCH_BITS = 13

PERCENTILES = (50, 90, 99)


def buyers_cube(star: Star) -> DataFrame:
    """Estimate distinct buyers and orders for every cell of the year, category and location cube.

    HyperLogLog sketches are built once, at the finest grain, and merged for all subtotals.
    """
    cube_cols = list(CUBE_GROUPING_FLAGS)
    distinct_cols = {"buyer_estimate": "customer_id", "order_estimate": "order_id"}
    cell_sketches = (
        star.weighted(*cube_cols, *distinct_cols.values())
        .groupBy(*cube_cols)
        .agg(
            F.sum("fact_count").alias("fact_count"),
            *[
                expr(distinct_sketch_sql(c, CELL_SKETCH_BITS)).alias(c)
                for c in distinct_cols.values()
            ],
        )
    )
    return cell_sketches.cube(*map(col, cube_cols)).agg(
        F.sum("fact_count").alias("fact_count"),
        *[
            hll_sketch_estimate(hll_union_agg(c)).alias(name)
            for name, c in distinct_cols.items()
        ],
    )


def revenue_quantiles(star: Star) -> DataFrame:
    """Compute the median and upper quantiles of revenue per fact, by year and store location.

    Each order line is weighted by its fact count, which avoids joining lines to payments. A
    quantile is the lowest revenue at which the cumulative weight reaches that share of the total.
    """
    group_cols = ["year", "dimension"]
    weights = (
        star.lines(*group_cols)
        .groupBy(*group_cols, "revenue")
        .agg(F.sum("fact_count").alias("weight"))
    )
    cumulative_weights = add_running_columns(
        weights, group_cols, ["revenue"], position="place", sums={"so_far": "weight"}
    )
    totals = cumulative_weights.groupBy(*group_cols).agg(
        F.sum("weight").alias("fact_count")
    )

    def percentile(percent: int) -> Column:
        meets_threshold = 100 * col("so_far") >= percent * col("fact_count")
        return F.min(when(meets_threshold, col("revenue"))).alias(f"p{percent}")

    return (
        join_lookup(cumulative_weights, totals, group_cols)
        .groupBy(*group_cols, "fact_count")
        .agg(*map(percentile, PERCENTILES))
    )
