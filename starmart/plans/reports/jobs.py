"""Report jobs that take only a source folder. Most read it directly, persisting no warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.changes import CHANGED_ON
from starmart.plans.history.versions import build_customer_history
from starmart.plans.reports import (
    customers,
    estimates,
    finance,
    periods,
    products,
    standard,
)
from starmart.plans.reports.baskets import product_affinity
from starmart.plans.reports.export import summarize_exported_reports, refresh_and_export
from starmart.plans.warehouse.policy import DEFAULT_POLICY, YEARLY_LOAD_DAYS
from starmart.plans.warehouse.source_star import SourceStar
from starmart.plans.warehouse.star import StoredStar
from starmart.plans.warehouse.temporary import build_yearly_load_warehouse
from starmart.sources.scratch import materialize, create_scratch_folder
from starmart.sources.tables import SourceFolder


def yearly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return line count, units, revenue, profit and average line revenue by year."""
    return standard.yearly_summary(SourceStar.over(spark, source_dir))


def rollup_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and profit by year, quarter and month, with subtotals."""
    return standard.rollup_time(SourceStar.over(spark, source_dir))


def rollup_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and units by category and product, with subtotals."""
    return standard.rollup_product(SourceStar.over(spark, source_dir))


def cube_year_category_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and line count for all groupings of year, category and store location."""
    return standard.cube_year_category_location(SourceStar.over(spark, source_dir))


def grouping_sets_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by quarter, by category, by loyalty tier as of the sale date, and in total."""
    return standard.grouping_sets_revenue(_build_star_with_history(spark, source_dir))


def product_ranks_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's rank, dense rank and row number by revenue within each year."""
    return standard.product_ranks_by_year(SourceStar.over(spark, source_dir))


def revenue_year_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue with its year-to-date total."""
    return standard.revenue_year_to_date(SourceStar.over(spark, source_dir))


def revenue_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue with its growth over the previous month that had sales."""
    return standard.revenue_month_growth(SourceStar.over(spark, source_dir))


def product_revenue_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's share of total revenue and of its category's revenue."""
    return standard.product_revenue_shares(SourceStar.over(spark, source_dir))


def monthly_revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each month's revenue z-score, flagging outliers beyond two standard deviations."""
    return standard.monthly_revenue_anomalies(SourceStar.over(spark, source_dir))


def report_pack_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a warehouse, export all ten standard reports, and summarize the output."""
    scratch_dirs = create_scratch_folder(spark, "warehouse"), create_scratch_folder(
        spark, "reports"
    )
    return summarize_exported_reports(
        refresh_and_export(spark, source_dir, *scratch_dirs, YEARLY_LOAD_DAYS)
    )


def revenue_year_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue with its year-over-year growth."""
    return periods.year_growth(SourceStar.over(spark, source_dir))


def calendar_flag_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue per day on weekends, full moons, Fridays the 13th and ordinary days."""
    return periods.revenue_by_kind_of_day(SourceStar.over(spark, source_dir))


def store_daily_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the days on which a store's revenue is an outlier for that store and year."""
    return periods.unusual_store_days(SourceStar.over(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and year, including ties."""
    return products.best_sellers(SourceStar.over(spark, source_dir))


def product_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's monthly revenue, year-to-date total and month-over-month growth."""
    return products.monthly_trend(SourceStar.over(spark, source_dir))


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active products with no sales in the calendar's final year."""
    return products.find_unsold_products(
        SourceStar.over(spark, source_dir), DEFAULT_POLICY.calendar_end.year
    )


def revenue_by_previous_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue that changed category as products were reclassified across yearly loads."""
    return products.reclassified_revenue(
        StoredStar(build_yearly_load_warehouse(spark, source_dir))
    )


def category_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each category's root, depth and path, flagging cycles and missing ancestors."""
    return products.category_paths(SourceFolder(spark, source_dir)["categories"])


def category_tree_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each category's own revenue and the total for its subtree."""
    sources = SourceFolder(spark, source_dir)
    revenue_df = SourceStar(sources).totals(["category_id"], "revenue")
    return products.category_tree_revenue(sources["categories"], revenue_df)


def customer_revenue_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all customers by lifetime revenue, with their cumulative share."""
    return customers.revenue_ranks(SourceStar.over(spark, source_dir))


def customer_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's order sequence, running revenue and days since the previous order."""
    return customers.order_histories(SourceStar.over(spark, source_dir))


def revenue_by_age_and_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return buyer count and revenue by region and age group, with subtotals and grouping flags."""
    return customers.revenue_by_age_and_region(SourceStar.over(spark, source_dir))


def revenue_status_then_and_now(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by the customer's status as of the sale date and their current status."""
    return customers.status_then_and_now(_build_star_with_history(spark, source_dir))


def margin_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, cost, profit and margin by year and price currency."""
    return finance.margin_by_currency(SourceStar.over(spark, source_dir))


def payment_risk_surcharge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and surcharge value by year and payment method, with its risk level."""
    return finance.surcharge_by_method(SourceStar.over(spark, source_dir))


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into new and lost products, volume and price."""
    return finance.revenue_bridge(SourceStar.over(spark, source_dir))


def approx_buyers_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct buyer and order counts for each cell of the sales cube."""
    return estimates.buyers_cube(SourceStar.over(spark, source_dir))


def approx_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line revenue by year and store location."""
    return estimates.revenue_quantiles(SourceStar.over(spark, source_dir))


def product_basket_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return support, confidence and lift for product pairs found in at least two orders."""
    return product_affinity(SourceStar.over(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts by first purchase month."""
    return customers.cohort_retention(SourceStar.over(spark, source_dir))


def _build_star_with_history(spark: SparkSession, source_dir: str) -> SourceStar:
    sources = SourceFolder(spark, source_dir)
    return SourceStar(
        sources, history=materialize(build_customer_history(sources).drop(CHANGED_ON))
    )
