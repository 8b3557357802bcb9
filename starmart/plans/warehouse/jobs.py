"""Warehouse jobs that need only a source folder.

Each job creates its own temporary warehouse in the cluster's shared folder and returns results read
back from it. For a persistent warehouse, use ``lifecycle`` with a folder of your choice.
"""

from __future__ import annotations

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, trunc

from starmart.functions.dates import date_literal
from starmart.functions.money import total
from starmart.model.schema import Table
from starmart.model.star_tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PAYMENT_METHOD,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_REJECTS,
    FACT_SALES,
    FACT_SALES_CLUSTERED,
    FACT_SALES_SLICED,
    MONTHLY_SUMMARY,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)
from starmart.operators.changes import get_recently_changed_keys
from starmart.operators.joins import join_lookup, union_all
from starmart.plans.warehouse import dimensions, layouts
from starmart.plans.warehouse.checked import validate_and_merge_dimensions
from starmart.plans.warehouse.extract import SourceSnapshot
from starmart.plans.warehouse.facts import FactBuilder, load_atomic_batches
from starmart.plans.warehouse.key_registry import assign_surrogate_keys
from starmart.plans.warehouse.lifecycle import (
    build_warehouse,
    load_dimensions,
    refresh,
    refresh_warehouse,
    reset_warehouse,
)
from starmart.plans.warehouse.policy import (
    BUILD_DAY,
    DEFAULT_POLICY,
    YEARLY_LOAD_DAYS,
    LoadPolicy,
)
from starmart.plans.warehouse.recovery import summarize_loads, simulate_restarts
from starmart.plans.warehouse.rekey import rebuild_customer_versions, rekey_customers
from starmart.plans.warehouse.reload import (
    compare_order_totals,
    reload_orders,
    find_changed_orders,
)
from starmart.plans.warehouse.reversals import net_sales, post_reversals
from starmart.plans.warehouse.selection import look_up_facts
from starmart.plans.warehouse.star import READABLE_FACT_COLUMNS, StoredStar
from starmart.plans.warehouse.statistics import control_totals, gather_statistics
from starmart.plans.warehouse.summary import update_monthly_summary
from starmart.plans.warehouse.temporary import (
    build_yearly_load_dimension,
    build_single_load_warehouse,
    build_yearly_load_warehouse,
)
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.store import TableStore
from starmart.sources.tables import SourceFolder

# Fact columns, including the load that inserted the row and the customer version it references.
_FACT_LINEAGE_COLUMNS = (
    "sale_key",
    "item_id",
    "load_date",
    "date_key",
    "customer_id",
    "valid_from",
    "product_id",
    "store_id",
    "method_code",
    "revenue",
    "cost",
    "profit",
)

_FULL_HISTORY_POLICY = LoadPolicy(history_start=date.min)

_INTAKE_DAY = date(2026, 2, 1)
_IDS_PER_LOOKUP = 10


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema in one run and return the control totals of its six tables."""
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    return control_totals(build_warehouse(spark, source_dir, warehouse_dir, BUILD_DAY))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the yearly refreshes and return the rows added and changed per load and table."""
    warehouse_dir = create_scratch_folder(spark, "warehouse")
    for day in YEARLY_LOAD_DAYS:
        refresh_warehouse(spark, source_dir, warehouse_dir, day)
    is_star_table = col("table_name").isin([table.name for table in STAR_TABLES])
    commit_log = TableStore(spark, warehouse_dir).log()
    return commit_log.filter(is_star_table & col("load_date").isNotNull()).drop(
        "version"
    )


def warehouse_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interrupt and resume two refreshes, then summarize the loads.

    One refresh is interrupted at the customer dimension and the other at the fact table.
    """
    _, second_load_day, third_load_day = YEARLY_LOAD_DAYS
    store = simulate_restarts(
        spark,
        SourceFolder(spark, source_dir),
        create_scratch_folder(spark, "warehouse"),
        YEARLY_LOAD_DAYS,
        stops={second_load_day: DIM_CUSTOMER.name, third_load_day: FACT_SALES.name},
    )
    return summarize_loads(store)


def warehouse_reset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reset a loaded warehouse twice and return each table's row count before and after."""
    store = build_single_load_warehouse(spark, source_dir)
    pre_reset_store = store.reopened()
    reset_warehouse(store)
    reset_warehouse(store)

    def compare_row_counts(table: Table) -> DataFrame:
        reset_df = store.read(table.name)
        rows_before = lit(None)
        if table.name in pre_reset_store:
            rows_before = pre_reset_store.read(table.name).agg(count("*")).scalar()
        return reset_df.agg(count("*").alias("rows_after")).select(
            lit(table.name).alias("table_name"),
            rows_before.cast("bigint").alias("rows_before"),
            "rows_after",
            lit(len(reset_df.columns) - len(table.stamps)).alias("column_count"),
        )

    return union_all(map(compare_row_counts, WAREHOUSE_TABLES))


def warehouse_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute and store exact statistics for every column of the fact table and four dimensions."""
    return gather_statistics(build_single_load_warehouse(spark, source_dir), exact=True)


def calendar_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the default calendar, then extend it to cover all order dates."""
    store = TableStore.temporary(spark)
    policy = DEFAULT_POLICY
    store.create(DIM_DATE)
    store.commit(
        dimensions.stage_calendar(store, policy.calendar_start, policy.calendar_end)
    )
    orders = SourceFolder(spark, source_dir)["sales_orders"]
    min_date, max_date = orders.agg(F.min("order_date"), F.max("order_date")).first()
    if min_date:
        store.commit(dimensions.stage_calendar(store, min_date, max_date))
    return store.read(DIM_DATE.name)


def payment_method_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the payment methods twice and return each method with its payment count."""
    store = TableStore.temporary(spark)
    store.create(DIM_PAYMENT_METHOD)
    store.commit(dimensions.stage_payment_methods(store))
    store.commit(dimensions.stage_payment_methods(store))
    payment_counts = (
        SourceFolder(spark, source_dir)["payments"]
        .groupBy(col("method").alias("method_code"))
        .agg(count("*").alias("payment_count"))
    )
    joined_df = store.read(DIM_PAYMENT_METHOD.name).join(
        payment_counts, "method_code", "left"
    )
    return joined_df.select(*DIM_PAYMENT_METHOD.columns, "payment_count").fillna(
        0, ["payment_count"]
    )


def store_scd1_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the store dimension after yearly SCD Type 1 loads of the open stores."""
    store = build_yearly_load_dimension(
        spark,
        source_dir,
        DIM_STORE,
        lambda store, snapshot, _: dimensions.stage_stores(store, snapshot),
    )
    return store.read(DIM_STORE.name)


def product_scd3_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product dimension after yearly SCD Type 3 loads that track the previous category."""
    store = build_yearly_load_dimension(
        spark, source_dir, DIM_PRODUCT, dimensions.stage_products
    )
    return store.read(DIM_PRODUCT.name)


def customer_scd2_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer dimension after yearly SCD Type 2 loads that track status and tier."""
    store = build_yearly_load_dimension(
        spark, source_dir, DIM_CUSTOMER, dimensions.stage_customers
    )
    return store.read(DIM_CUSTOMER.name)


def dimension_snapshot_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count versions by tier in every committed snapshot of the customer dimension.

    One additional snapshot is staged but never committed, so it is not visible to readers.
    """
    table_name = DIM_CUSTOMER.name
    writer = build_yearly_load_dimension(
        spark, source_dir, DIM_CUSTOMER, dimensions.stage_customers
    )
    next_load_day = BUILD_DAY.replace(year=BUILD_DAY.year + 1)
    next_sources = SourceSnapshot(SourceFolder(spark, source_dir), next_load_day)
    dimensions.stage_customers(writer, next_sources, next_load_day)

    reader = writer.reopened()
    versions = union_all(
        snapshot.read(table_name).withColumns(
            {
                "load_date": date_literal(snapshot.state(table_name).load_date),
                "is_latest": lit(
                    snapshot.state(table_name) == reader.state(table_name)
                ),
            }
        )
        for snapshot in reader.snapshots(table_name)
        if snapshot.state(table_name).load_date
    )
    return (
        versions.groupBy("load_date", "loyalty_tier", "is_latest")
        .agg(
            count_if(col("is_current") == 1).alias("current_versions"),
            count_if(col("is_current") == 0).alias("closed_versions"),
        )
        .select(
            "load_date",
            "loyalty_tier",
            "current_versions",
            "closed_versions",
            "is_latest",
        )
    )


def fact_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load one fact per line and payment of each paid, uncancelled order, with exact amounts."""
    return StoredStar(build_single_load_warehouse(spark, source_dir)).facts(
        *READABLE_FACT_COLUMNS
    )


def fact_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rows rejected by the fact load, with their reject reason and revenue."""
    rejects = build_single_load_warehouse(spark, source_dir).read(FACT_REJECTS)
    return rejects.select(
        "item_id", "payment_id", "order_id", "date_key", "quantity", "revenue", "fault"
    )


def fact_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append facts yearly, each referencing the customer version valid on its order date."""
    return StoredStar(build_yearly_load_warehouse(spark, source_dir)).facts(
        *_FACT_LINEAGE_COLUMNS
    )


def fact_load_unbackdated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append facts yearly, with each customer's history starting on its first load date."""
    store = build_yearly_load_warehouse(
        spark, source_dir, LoadPolicy(history_start=None)
    )
    return StoredStar(store).facts(*_FACT_LINEAGE_COLUMNS)


def fact_load_first_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load one fact per line using its order's first payment, so instalments do not inflate revenue."""
    store = build_single_load_warehouse(
        spark, source_dir, LoadPolicy(first_payment_only=True)
    )
    return StoredStar(store).facts(
        "item_id",
        "order_id",
        "payment_id",
        *READABLE_FACT_COLUMNS[1:6],
        "revenue",
        "cost",
        "profit",
    )


def fact_load_all_or_nothing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load lines in atomic batches by arrival month and return each batch's outcome and totals."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, source_dir)
    load_dimensions(store, sources, BUILD_DAY, _FULL_HISTORY_POLICY)
    arrival_month = trunc(col("recorded_at").cast("date"), "month")
    lines = sources["order_items"].withColumn("batch_month", arrival_month)
    builder = FactBuilder.of(store, sources)
    batch_results = load_atomic_batches(store, builder, lines, "batch_month", BUILD_DAY)
    stored_totals = (
        join_lookup(
            store.read(FACT_SALES.name),
            lines.select("item_id", "batch_month"),
            "item_id",
        )
        .groupBy("batch_month")
        .agg(count("*").alias("stored_count"), total("revenue").alias("stored_revenue"))
    )
    return batch_results.join(stored_totals, "batch_month", "left").fillna(0)


def monthly_summary_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert each yearly load's new facts into the monthly summary per store and return it."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, source_dir)
    for day in YEARLY_LOAD_DAYS:
        refresh(store, sources, [day])
        update_monthly_summary(store)
    return store.read(MONTHLY_SUMMARY.name)


def fact_reversal_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reverse cancelled and returned orders after each yearly load and return net sales."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, source_dir)
    for day in YEARLY_LOAD_DAYS:
        refresh(store, sources, [day])
        post_reversals(store, SourceSnapshot(sources, day)["sales_orders"], day)
    return net_sales(store)


def fact_customer_rekey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rekey the facts from the yearly to the daily customer history and return the tier changes."""
    versions = rebuild_customer_versions(SourceFolder(spark, source_dir), BUILD_DAY)
    return rekey_customers(build_yearly_load_warehouse(spark, source_dir), versions)


def surrogate_key_assign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to the lines as of the previous load, then to the rest."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, source_dir)
    for batch_sources in (SourceSnapshot(sources, YEARLY_LOAD_DAYS[-2]), sources):
        assign_surrogate_keys(
            store, "line_keys", batch_sources["order_items"], "item_id", "line_key"
        )
    return store.read("line_keys")


def fact_year_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partition the facts for all dates into nine year ranges and return the totals per range."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, source_dir)
    load_dimensions(store, sources, BUILD_DAY, _FULL_HISTORY_POLICY)
    layouts.partition_facts_by_year(store, sources, BUILD_DAY)
    return layouts.year_range_totals(store)


def fact_clustered_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster the facts for lookups by date, order, customer and product, and return daily totals."""
    store = build_single_load_warehouse(spark, source_dir)
    layouts.update_fact_copy(store, FACT_SALES_CLUSTERED)
    # A customer has only one version per day, so counting distinct keys counts distinct customers.
    return (
        store.read(FACT_SALES_CLUSTERED)
        .groupBy("date_key")
        .agg(
            count("*").alias("fact_count"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("customer_key").alias("customer_count"),
            count_distinct("product_key").alias("product_count"),
            F.sum("revenue").alias("revenue"),
        )
    )


def fact_store_method_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the facts, partitioned by payment method and sorted by store, and return totals by both."""
    store = build_single_load_warehouse(spark, source_dir)
    layouts.update_fact_copy(store, FACT_SALES_SLICED)
    sliced_star = StoredStar(store, store.read(FACT_SALES_SLICED))
    return sliced_star.totals(["method_code", "store_id"], "fact_count", "revenue")


def source_order_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster orders, lines and payments by order id, and count the lines and payments per order."""
    store = TableStore.temporary(spark)
    layouts.cluster_order_tables(store, SourceFolder(spark, source_dir))
    return (
        union_all(map(store.read, layouts.ORDER_TABLE_LAYOUTS))
        .groupBy("order_id")
        .agg(
            F.max("order_date").alias("order_date"),
            count("item_id").alias("line_count"),
            count("payment_id").alias("payment_count"),
        )
    )


def changed_orders_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the facts of orders changed since the last yearly load and compare totals per order."""
    store = build_yearly_load_warehouse(spark, source_dir)
    source_folder = SourceFolder(spark, source_dir)
    layouts.cluster_order_tables(store, source_folder)
    sources = ChainMap(
        {name: store.read(name) for name in layouts.ORDER_TABLE_LAYOUTS}, source_folder
    )
    facts_before = store.read(FACT_SALES.name)
    changed_orders = find_changed_orders(sources, BUILD_DAY)
    reload_orders(store, sources, changed_orders)
    return compare_order_totals(
        facts_before, store.read(FACT_SALES.name), changed_orders
    )


def dimension_checked_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge raw stores, products and customers into the dimensions, rejecting invalid rows."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, source_dir)
    load_dimensions(store, sources, BUILD_DAY)
    return validate_and_merge_dimensions(
        store, sources["intake_rows"], sources["categories"], _INTAKE_DAY
    )


def fact_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Query the clustered facts for the ten most recently changed orders, customers and products."""
    store = build_single_load_warehouse(spark, source_dir)
    sources = SourceFolder(spark, source_dir)
    layouts.update_fact_copy(store, FACT_SALES_CLUSTERED)
    lookup_ids = {
        entity: get_recently_changed_keys(
            sources[f"{entity}_updates"], f"{entity}_id", _IDS_PER_LOOKUP
        )
        for entity in ("order", "customer", "product")
    }
    return look_up_facts(store, **lookup_ids)
