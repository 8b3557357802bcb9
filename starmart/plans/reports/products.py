"""Reports on products and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from starmart.functions.money import growth_pct, total
from starmart.model.schema import MONEY_TOTAL
from starmart.model.star_tables import DIM_PRODUCT
from starmart.operators import series
from starmart.operators.hierarchy import resolve_root_paths, add_subtree_totals
from starmart.operators.ordered import filter_top_ranked
from starmart.plans.reports.standard import MONTH_COLUMNS
from starmart.plans.warehouse.star import Star


def best_sellers(star: Star, places: int = 10) -> DataFrame:
    """Return the top ``places`` products by revenue for each year and category, including ties."""
    revenue_df = star.totals(
        ["year", "category_name", "product_id", "product_name"], "revenue"
    )
    return filter_top_ranked(revenue_df, ["year", "category_name"], "revenue", places)


def monthly_trend(star: Star) -> DataFrame:
    """Return each product's monthly revenue, year-to-date total and month-over-month growth."""
    partition_cols = ["product_id"]
    # Apply the per-product window first so the (product, year) window needs no extra shuffle.
    return (
        star.totals([*partition_cols, *MONTH_COLUMNS], "revenue")
        .withColumn(
            "prev_revenue", series.previous_month_value("revenue", partition_cols)
        )
        .select(
            *partition_cols,
            *MONTH_COLUMNS,
            "revenue",
            series.year_to_date("revenue", partition_cols)
            .cast(MONEY_TOTAL)
            .alias("ytd_revenue"),
            "prev_revenue",
            growth_pct(col("revenue"), col("prev_revenue")).alias("mom_pct"),
        )
    )


def find_unsold_products(star: Star, year: int) -> DataFrame:
    """Return active products with no sales in or after ``year``, with any last sale date."""
    sales_df = (
        star.weighted("product_id", "order_date")
        .groupBy("product_id")
        .agg(
            F.sum("fact_count").alias("fact_count"),
            F.max("order_date").alias("last_sold"),
        )
    )
    active_df = star.dimension(DIM_PRODUCT).filter(col("is_active") == 1)
    return (
        active_df.select("product_id", "product_name", "category_name")
        .join(sales_df, "product_id", "left")
        .filter(col("last_sold").isNull() | (F.year("last_sold") < year))
        .fillna(0, ["fact_count"])
    )


def reclassified_revenue(star: Star) -> DataFrame:
    """Return revenue by current and previous category, and the amount earned before the change."""
    category_cols = ["category_name", "prev_category_name"]
    revenue_before_change = when(
        col("order_date") < col("category_changed_at"), col("revenue")
    )
    return (
        star.facts(
            *category_cols, "product_id", "order_date", "category_changed_at", "revenue"
        )
        .groupBy(*category_cols)
        .agg(
            count_distinct("product_id").alias("product_count"),
            total("revenue").alias("revenue"),
            total(revenue_before_change).alias("revenue_before_change"),
        )
    )


def category_paths(categories_df: DataFrame) -> DataFrame:
    """Return each category's root, depth, path and maximum danger level along that path.

    These are null if the parent chain has a cycle or a missing ancestor.
    """
    paths_df = resolve_root_paths(
        categories_df, "category_id", "parent_id", "name", "danger_level"
    )
    return paths_df.withColumnRenamed("max_level", "max_danger")


def category_tree_revenue(categories_df: DataFrame, revenue_df: DataFrame) -> DataFrame:
    """Roll up revenue per ``category_id`` so each category includes all its descendants."""
    nodes_df = categories_df.join(revenue_df, "category_id", "left").select(
        "category_id",
        "parent_id",
        "name",
        lit(1).cast("bigint").alias("size"),
        coalesce("revenue", lit(0)).alias("revenue"),
    )
    return add_subtree_totals(
        nodes_df, "category_id", "parent_id", ["size", "revenue"]
    ).select(
        "category_id",
        col("name").alias("category_name"),
        "tree_size",
        col("revenue").alias("own_revenue"),
        col("tree_revenue").cast(MONEY_TOTAL).alias("tree_revenue"),
    )
