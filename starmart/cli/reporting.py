"""Commands for queries, reports and analytics."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.cli.options import (
    LOAD_OPTIONS,
    POLICY_OPTIONS,
    RESULT_OPTIONS,
    SELECTION_OPTIONS,
    Command,
    policy_from_args,
    selection_from_args,
)
from starmart.jobs import JOBS
from starmart.plans.learning.cancellations import (
    score_cancellation_risk,
    build_order_features,
)
from starmart.plans.learning.forecast import forecast_by_location
from starmart.plans.learning.segments import (
    RFM_COLUMNS,
    compute_rfm_features,
    assign_segments,
)
from starmart.plans.reports.catalog import REPORTS
from starmart.plans.reports.export import (
    export_reports,
    summarize_exported_reports,
    refresh_and_export,
)
from starmart.plans.warehouse.selection import select_facts
from starmart.plans.warehouse.star import READABLE_FACT_COLUMNS, StoredStar
from starmart.sources.store import TableStore, open_sources


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one report on the warehouse, optionally filtering the facts."""
    return REPORTS[args.report](_load_filtered_star(spark, args))


def _facts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up facts by date range, order, customer, product, store or payment method."""
    return _load_filtered_star(spark, args).facts(*READABLE_FACT_COLUMNS)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement over the stored tables."""
    TableStore(spark, args.warehouse).register_views()
    return spark.sql(args.statement)


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all ten standard reports, overwriting any previous export."""
    output_store = TableStore(spark, args.output)
    export_reports(_load_filtered_star(spark, args), output_store)
    return summarize_exported_reports(output_store)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the warehouse and export the standard reports in one run."""
    paths = args.source, args.warehouse, args.output
    return summarize_exported_reports(
        refresh_and_export(spark, *paths, [args.day], policy_from_args(args))
    )


def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast a year's monthly revenue for each store location from prior years."""
    return forecast_by_location(_load_filtered_star(spark, args), args.since, args.year)


def _segment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    rfm_features = compute_rfm_features(_load_filtered_star(spark, args), args.day)
    return assign_segments(rfm_features, RFM_COLUMNS, args.segments)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a year's orders for cancellation risk with a model trained on all earlier orders."""
    order_features = build_order_features(open_sources(spark, args.source))
    return score_cancellation_risk(
        order_features, date(args.year, 1, 1), date(args.year, 12, 31)
    )


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a standalone job that only needs a source directory."""
    return JOBS[args.job](spark, args.source)


def _load_filtered_star(spark: SparkSession, args: Namespace) -> StoredStar:
    store = TableStore(spark, args.warehouse)
    return StoredStar(store, select_facts(store, selection_from_args(args)))


COMMANDS: dict[str, Command] = {
    "report": (_report, ("report", "--warehouse", *SELECTION_OPTIONS, *RESULT_OPTIONS)),
    "facts": (_facts, ("--warehouse", *SELECTION_OPTIONS, *RESULT_OPTIONS)),
    "sql": (_sql, ("statement", "--warehouse", *RESULT_OPTIONS)),
    "export": (
        _export,
        ("--warehouse", "--output", *SELECTION_OPTIONS, *RESULT_OPTIONS),
    ),
    "publish": (
        _publish,
        (*LOAD_OPTIONS, *POLICY_OPTIONS, "--output", *RESULT_OPTIONS),
    ),
    "forecast": (
        _forecast,
        ("--warehouse", "--year", "--since", *SELECTION_OPTIONS, *RESULT_OPTIONS),
    ),
    "segment": (
        _segment,
        ("--warehouse", "--day", "--segments", *SELECTION_OPTIONS, *RESULT_OPTIONS),
    ),
    "score": (_score, ("--source", "--year", *RESULT_OPTIONS)),
    "job": (_run_job, ("job", "--source", *RESULT_OPTIONS)),
}
