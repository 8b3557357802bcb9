"""Commands that validate the sources and the warehouse, or reconcile the two."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from starmart.cli.options import (
    CALENDAR_OPTIONS,
    LOAD_OPTIONS,
    RESULT_OPTIONS,
    Command,
    read_sources_from_args,
)
from starmart.plans.audits.catalog import AUDITS, AuditContext
from starmart.plans.quality.audit import audit_sources, audit_star
from starmart.plans.warehouse.policy import LoadPolicy
from starmart.plans.warehouse.statistics import gather_statistics
from starmart.sources.store import TableStore, open_sources


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show data quality violations in the source tables and store the offending ids."""
    counts = audit_sources(
        open_sources(spark, args.source), TableStore(spark, args.output)
    )
    return counts.filter("violations > 0")


def _verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show data quality violations in the warehouse tables and store the offending ids."""
    counts = audit_star(
        TableStore(spark, args.warehouse), TableStore(spark, args.output)
    )
    return counts.filter("violations > 0")


def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit the warehouse for stale data or drift from its sources."""
    store = TableStore(spark, args.warehouse)
    sources = open_sources(spark, args.source)
    policy = LoadPolicy(args.calendar_start, args.calendar_end)
    snapshot = sources if args.no_feeds else read_sources_from_args(spark, args)
    return AUDITS[args.audit](AuditContext(store, sources, snapshot, args.day, policy))


def _statistics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and store statistics for the fact and dimension tables."""
    return gather_statistics(TableStore(spark, args.warehouse), args.exact)


def _tables(spark: SparkSession, args: Namespace) -> None:
    """List the stored tables with their row counts and Parquet paths for external tools."""
    store = TableStore(spark, args.warehouse)
    for name in sorted(store):
        print(
            f"{name}: {store.state(name).rows} rows", *store.folders(name), sep="\n  "
        )


def _show_commit_log(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the commit log, newest first."""
    return TableStore(spark, args.warehouse).log().orderBy("version", ascending=False)


COMMANDS: dict[str, Command] = {
    "audit": (_audit, ("--source", "--output", *RESULT_OPTIONS)),
    "verify": (_verify, ("--warehouse", "--output", *RESULT_OPTIONS)),
    "inspect": (
        _inspect,
        ("audit", *LOAD_OPTIONS, *CALENDAR_OPTIONS, "--no-feeds", *RESULT_OPTIONS),
    ),
    "statistics": (_statistics, ("--warehouse", "--exact", *RESULT_OPTIONS)),
    "tables": (_tables, ("--warehouse",)),
    "log": (_show_commit_log, ("--warehouse", *RESULT_OPTIONS)),
}
