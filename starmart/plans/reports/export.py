"""Export the standard reports as one consistent snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starmart.model.schema import MONEY_TOTAL
from starmart.operators.joins import union_all
from starmart.plans.reports.standard import STANDARD_REPORTS
from starmart.plans.warehouse.lifecycle import refresh
from starmart.plans.warehouse.policy import DEFAULT_POLICY, LoadPolicy
from starmart.plans.warehouse.star import Star, StoredStar, SummarizedStar
from starmart.session import run_concurrently
from starmart.sources.store import TableStore, open_sources

# These two pre-aggregations serve eight of the ten reports, so the facts are scanned four times.
SHARED_GRAINS = {
    ("year", "quarter", "month_num"): ("fact_count", "units", "revenue", "profit"),
    ("year", "category_name", "product_name"): ("units", "revenue"),
}


def refresh_and_export(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    output_dir: str,
    load_dates: Sequence[date],
    policy: LoadPolicy = DEFAULT_POLICY,
) -> TableStore:
    """Refresh the warehouse for each of ``load_dates``, then export the reports from the result."""
    warehouse = TableStore(spark, warehouse_dir)
    refresh(warehouse, open_sources(spark, source_dir), load_dates, policy)
    output_store = TableStore(spark, output_dir)
    export_reports(StoredStar(warehouse), output_store)
    return output_store


def export_reports(star: Star, output_store: TableStore) -> None:
    """Write each report to its own folder in a single commit, replacing any previous export.

    Reading a report's files in filename order preserves the report's sort order.
    """
    summarized_star = SummarizedStar(output_store.spark, star, SHARED_GRAINS)
    changes = run_concurrently(
        output_store.spark,
        lambda name: output_store.stage(name, STANDARD_REPORTS[name](summarized_star)),
        STANDARD_REPORTS,
    )
    output_store.commit(*changes)


def summarize_exported_reports(output_store: TableStore) -> DataFrame:
    """Return the row count, revenue sum and maximum revenue of each exported report."""
    return union_all(
        output_store.read(name).agg(
            lit(name).alias("report_name"),
            count("*").alias("row_count"),
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue_sum"),
            F.max("revenue").alias("revenue_max"),
        )
        for name in STANDARD_REPORTS
    )
