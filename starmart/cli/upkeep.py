"""Commands for warehouse maintenance, layout optimization and catalog registration."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from starmart.cli.options import (
    LOAD_OPTIONS,
    RESULT_OPTIONS,
    Command,
    read_sources_from_args,
)
from starmart.model.star_tables import (
    FACT_SALES_CLUSTERED,
    FACT_SALES_SLICED,
    STAR_TABLES,
)
from starmart.plans.quality.ingest import reset_sources
from starmart.plans.warehouse import layouts
from starmart.plans.warehouse.lifecycle import reset_warehouse
from starmart.plans.warehouse.summary import update_monthly_summary
from starmart.sources.catalog import publish_table
from starmart.sources.maintenance import compact, list_unreferenced_folders
from starmart.sources.store import TableStore, open_sources


def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Create and maintain a fact table copy for lookups by date, order, customer and product."""
    layouts.update_fact_copy(TableStore(spark, args.warehouse), FACT_SALES_CLUSTERED)


def _cluster_for_slicing(spark: SparkSession, args: Namespace) -> None:
    """Create and maintain a fact table copy for slicing by payment method and store."""
    layouts.update_fact_copy(TableStore(spark, args.warehouse), FACT_SALES_SLICED)


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Create and maintain a summary table of monthly totals per store."""
    update_monthly_summary(TableStore(spark, args.warehouse))


def _partition(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create and maintain a fact table partitioned by year range."""
    store = TableStore(spark, args.warehouse)
    layouts.partition_facts_by_year(
        store, read_sources_from_args(spark, args), args.day
    )
    return layouts.year_range_totals(store).orderBy("range_name")


def _copy_sources_by_order_id(spark: SparkSession, args: Namespace) -> None:
    """Copy the sources and change feeds to a store, clustering the order tables by order id."""
    layouts.build_clustered_sources(
        TableStore(spark, args.output), open_sources(spark, args.source)
    )


def _register_in_catalog(spark: SparkSession, args: Namespace) -> None:
    """Register the current snapshot of the six star schema tables in a Spark catalog database."""
    store = TableStore(spark, args.warehouse)
    for table in STAR_TABLES:
        publish_table(store, table.name, args.database, args.analyze)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table fragmented by many small appends, preserving its layout."""
    compact(
        TableStore(spark, args.warehouse), args.table, layouts.LAYOUTS.get(args.table)
    )


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the data folders that recent commits no longer reference. Nothing is deleted."""
    for folder in list_unreferenced_folders(
        TableStore(spark, args.warehouse), args.keep
    ):
        print(folder)


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Drop the warehouse tables and recreate them empty."""
    store = TableStore(spark, args.warehouse)
    reset_warehouse(store)
    if args.with_sources:
        reset_sources(store)


COMMANDS: dict[str, Command] = {
    "cluster": (_cluster, ("--warehouse",)),
    "slice": (_cluster_for_slicing, ("--warehouse",)),
    "summarize": (_summarize, ("--warehouse",)),
    "partition": (_partition, (*LOAD_OPTIONS, "--no-feeds", *RESULT_OPTIONS)),
    "arrange": (_copy_sources_by_order_id, ("--source", "--output")),
    "catalog": (_register_in_catalog, ("--warehouse", "--database", "--analyze")),
    "compact": (_compact, ("table", "--warehouse")),
    "unused": (_list_unused_folders, ("--warehouse", "--keep")),
    "reset": (_reset, ("--warehouse", "--with-sources")),
}
