"""Commands that load data into a warehouse."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from starmart.cli.options import (
    LOAD_OPTIONS,
    POLICY_OPTIONS,
    RESULT_OPTIONS,
    Command,
    policy_from_args,
    read_sources_from_args,
)
from starmart.model.source_tables import INPUT_TABLES, INTAKE_ROWS
from starmart.model.star_tables import FACT_SALES
from starmart.plans.quality.ingest import INTAKE_LOG, copy_sources, ingest
from starmart.plans.warehouse.checked import validate_and_merge_dimensions
from starmart.plans.warehouse.facts import FactBuilder
from starmart.plans.warehouse.lifecycle import build_warehouse, refresh_warehouse
from starmart.plans.warehouse.rekey import rebuild_customer_versions, rekey_customers
from starmart.plans.warehouse.reload import (
    compare_order_totals,
    reload_orders,
    find_changed_orders,
)
from starmart.plans.warehouse.reversals import net_sales, post_reversals
from starmart.plans.warehouse.statistics import control_totals
from starmart.sources.store import TableStore, open_sources
from starmart.sources.tables import read_table
from starmart.streaming import intake, payments, sales, updates
from starmart.streaming.runner import read_stream


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw records into the stored source tables and quarantine those that fail validation."""
    store = TableStore(spark, args.warehouse)
    if args.start_from:
        copy_sources(store, open_sources(spark, args.start_from))
    ingest(store, read_table(spark, args.intake, INTAKE_ROWS))
    return store.read(INTAKE_LOG.name).groupBy("outcome").count().orderBy("outcome")


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a full build of the star schema from the seven source tables."""
    store = build_warehouse(
        spark, args.source, args.warehouse, args.day, policy_from_args(args)
    )
    return control_totals(store)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the dimensions and append new facts. Rerun to resume a failed refresh."""
    store = refresh_warehouse(
        spark,
        args.source,
        args.warehouse,
        args.day,
        policy_from_args(args),
        not args.no_feeds,
    )
    return store.log().filter(f"load_date = DATE '{args.day}'").orderBy("version")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming load on the files that have landed since its last run."""
    store = TableStore(spark, args.warehouse)
    sources = open_sources(spark, args.source)
    interval = args.interval

    def read_landing(name: str) -> DataFrame:
        return read_stream(
            spark, f"{args.landing}/{name}", INPUT_TABLES[name], args.batch_bytes
        )

    def create_fact_builder() -> FactBuilder:
        return FactBuilder.of(store, open_sources(spark, args.source)).materialized()

    match args.stream:
        case "facts":
            query = sales.start_fact_load(
                read_landing("order_items"),
                store,
                create_fact_builder(),
                args.day,
                interval,
            )
        case "revenue":
            get_cached_builder = sales.cache_with_ttl(create_fact_builder, seconds=3600)
            query = sales.start_location_revenue(
                read_landing("order_items"), store, get_cached_builder, interval
            )
        case "intake":
            query = intake.start_intake_validation(
                read_landing("intake_rows"), store, interval
            )
        case "customers":
            change_feed = read_landing("customer_updates")
            base_df = sources["customers"]
            query = updates.start_customer_history(
                change_feed, store, base_df, interval
            )
        case "products":
            change_feed = read_landing("product_updates")
            base_df = sources["products"]
            query = updates.start_upsert(
                change_feed, updates.open_current_products(store), base_df, interval
            )
        case "payments":
            query = payments.start_order_payment_join(
                read_landing("sales_orders"), read_landing("payments"), store, interval
            )
    query.awaitTermination()


def _reverse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Post reversal entries for cancelled and returned orders, and show net sales."""
    store = TableStore(spark, args.warehouse)
    post_reversals(store, read_sources_from_args(spark, args)["sales_orders"], args.day)
    return net_sales(store).orderBy("year", "month_num")


def _reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the facts of recently changed orders and compare their totals before and after."""
    store = TableStore(spark, args.warehouse)
    sources = open_sources(spark, args.source)
    previous_facts = store.read(FACT_SALES.name)
    changed_orders = find_changed_orders(sources, args.since_day)
    reload_orders(store, sources, changed_orders)
    return compare_order_totals(
        previous_facts, store.read(FACT_SALES.name), changed_orders
    ).filter("touched")


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge raw stores, products and customers into the dimensions, quarantining invalid rows."""
    records = read_table(spark, args.intake, INTAKE_ROWS)
    sources = open_sources(spark, args.source)
    store = TableStore(spark, args.warehouse)
    outcomes = validate_and_merge_dimensions(
        store, records, sources["categories"], args.day
    )
    return (
        outcomes.groupBy("target_table", "outcome")
        .count()
        .orderBy("target_table", "outcome")
    )


def _rekey(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the customer history day by day and update the customer keys in the facts."""
    versions = rebuild_customer_versions(open_sources(spark, args.source), args.day)
    return rekey_customers(TableStore(spark, args.warehouse), versions)


COMMANDS: dict[str, Command] = {
    "ingest": (_ingest, ("--intake", "--warehouse", "--start-from", *RESULT_OPTIONS)),
    "build": (_build, (*LOAD_OPTIONS, *POLICY_OPTIONS, *RESULT_OPTIONS)),
    "refresh": (
        _refresh,
        (*LOAD_OPTIONS, *POLICY_OPTIONS, "--no-feeds", *RESULT_OPTIONS),
    ),
    "stream": (
        _stream,
        ("stream", "--landing", *LOAD_OPTIONS, "--interval", "--batch-bytes"),
    ),
    "reload": (_reload, ("--source", "--warehouse", "--since-day", *RESULT_OPTIONS)),
    "merge": (_merge, ("--intake", *LOAD_OPTIONS, *RESULT_OPTIONS)),
    "reverse": (_reverse, (*LOAD_OPTIONS, "--no-feeds", *RESULT_OPTIONS)),
    "rekey": (_rekey, (*LOAD_OPTIONS, *RESULT_OPTIONS)),
}
