"""Reports on revenue over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starmart.functions.money import growth_pct, ratio
from starmart.model.star_tables import DIM_DATE
from starmart.operators import series
from starmart.operators.outliers import score_series
from starmart.plans.reports.standard import MONTH_COLUMNS
from starmart.plans.warehouse.star import Star


def year_growth(star: Star) -> DataFrame:
    """Return monthly revenue with its year-over-year growth."""
    return (
        star.totals(MONTH_COLUMNS, "revenue")
        .withColumn("prior_revenue", series.prior_year_value("revenue"))
        .withColumn("yoy_pct", growth_pct(col("revenue"), col("prior_revenue")))
        .orderBy(*MONTH_COLUMNS)
    )


def revenue_by_kind_of_day(star: Star) -> DataFrame:
    """Return revenue per day by year and calendar flags, counting days with no sales."""
    group_cols = ["year", "is_weekend", "is_full_moon", "is_cursed_day"]
    day_counts_df = (
        star.dimension(DIM_DATE).groupBy(*group_cols).agg(count("*").alias("day_count"))
    )
    joined_df = day_counts_df.join(
        star.totals(group_cols, "fact_count", "revenue"), group_cols, "left"
    ).fillna(0)
    return joined_df.withColumn(
        "revenue_per_day", ratio(col("revenue"), col("day_count"))
    )


def unusual_store_days(star: Star) -> DataFrame:
    """Return days when a store's revenue is over two standard deviations from its yearly mean."""
    daily_df = star.totals(["store_id", "year", "order_date"], "revenue")
    scored_df = score_series(daily_df, ["store_id", "year"], "revenue")
    return scored_df.filter("is_outlier").select(
        "store_id",
        "order_date",
        "revenue",
        col("mean").alias("mean_revenue"),
        col("deviation").alias("std_revenue"),
        "z_score",
    )
