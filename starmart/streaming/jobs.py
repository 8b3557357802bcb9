"""Streaming jobs that replay the tables in a source folder and return the resulting output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from starmart.model.source_tables import (
    CUSTOMER_UPDATES,
    INTAKE_ROWS,
    ORDER_ITEMS,
    PAYMENTS,
    PRODUCT_UPDATES,
    SALES_ORDERS,
)
from starmart.plans.warehouse.facts import FactBuilder
from starmart.plans.warehouse.lifecycle import load_dimensions
from starmart.plans.warehouse.policy import BUILD_DAY
from starmart.plans.warehouse.star import READABLE_FACT_COLUMNS, StoredStar
from starmart.sources.store import TableStore
from starmart.sources.tables import SourceFolder, Sources
from starmart.streaming.intake import get_validation_outcomes, start_intake_validation
from starmart.streaming.payments import ORDER_PAYMENTS, start_order_payment_join
from starmart.streaming.replay import replay
from starmart.streaming.sales import (
    LOCATION_REVENUE,
    start_fact_load,
    start_location_revenue,
)
from starmart.streaming.updates import (
    open_current_products,
    start_customer_history,
    start_upsert,
    open_customer_history,
)


def stream_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load facts from a stream of order lines, exactly once across restarts."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, source_dir)
    builder = _materialize_fact_builder(store, sources)
    replay(
        spark,
        sources,
        {ORDER_ITEMS: _epoch_day("recorded_at")},
        lambda stream: start_fact_load(stream, store.reopened(), builder, BUILD_DAY),
    )
    return StoredStar(store.reopened()).facts(*READABLE_FACT_COLUMNS)


def stream_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally aggregate monthly revenue per store location from a stream of order lines."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, source_dir)
    builder = _materialize_fact_builder(store, sources)
    replay(
        spark,
        sources,
        {ORDER_ITEMS: _epoch_day("recorded_at")},
        lambda stream: start_location_revenue(
            stream, store.reopened(), lambda: builder
        ),
    )
    return store.reopened().read(LOCATION_REVENUE.name)


def stream_intake_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate a stream of raw records, routing valid and invalid ones to separate tables."""
    store = TableStore.temporary(spark)
    replay(
        spark,
        SourceFolder(spark, source_dir),
        {INTAKE_ROWS: col("intake_id")},
        lambda stream: start_intake_validation(stream, store.reopened()),
    )
    return get_validation_outcomes(store.reopened())


def stream_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the customer history from a stream of updates, correcting it for late arrivals."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, source_dir)
    replay(
        spark,
        sources,
        {CUSTOMER_UPDATES: col("update_id")},
        lambda stream: start_customer_history(
            stream, store.reopened(), sources["customers"]
        ),
    )
    return open_customer_history(store.reopened()).read()


def stream_product_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert a stream of product updates. An older update never overwrites a newer one."""
    store = TableStore.temporary(spark)
    sources = SourceFolder(spark, source_dir)
    base_df = sources["products"]
    replay(
        spark,
        sources,
        {PRODUCT_UPDATES: col("update_id")},
        lambda stream: start_upsert(
            stream, open_current_products(store.reopened()), base_df
        ),
    )
    return open_current_products(store.reopened()).read()


def stream_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join the order and payment streams, regardless of which side arrives first."""
    store = TableStore.temporary(spark)
    replay(
        spark,
        SourceFolder(spark, source_dir),
        {SALES_ORDERS: _epoch_day("order_date"), PAYMENTS: _epoch_day("payment_date")},
        lambda orders, payments: start_order_payment_join(
            orders, payments, store.reopened()
        ),
    )
    return store.reopened().read(ORDER_PAYMENTS.name)


def _materialize_fact_builder(store: TableStore, sources: Sources) -> FactBuilder:
    load_dimensions(store, sources, BUILD_DAY)
    return FactBuilder.of(store, sources).materialized()


def _epoch_day(column: str) -> Column:
    return unix_date(col(column).cast("date"))
