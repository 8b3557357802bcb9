"""Streaming tests that write their own input files to control the order of arrival."""

from datetime import datetime
from itertools import chain, repeat

import pytest
from pyspark.errors import StreamingQueryException

from starmart.errors import LostCheckpointError
from starmart.model.source_tables import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    INTAKE_ROWS,
    ORDER_ITEMS,
    PAYMENTS,
    PRODUCT_UPDATES,
    PRODUCTS,
    SALES_ORDERS,
)
from starmart.plans.warehouse.facts import FactBuilder
from starmart.plans.warehouse.lifecycle import load_dimensions, refresh, reset_warehouse
from starmart.plans.warehouse.policy import BUILD_DAY
from starmart.sources import maintenance
from starmart.sources.store import TableStore
from starmart.streaming.intake import (
    STAGING,
    get_validation_outcomes,
    start_intake_validation,
)
from starmart.streaming.payments import start_order_payment_join
from starmart.streaming.runner import read_stream
from starmart.streaming.sales import (
    cache_with_ttl,
    start_fact_load,
    start_location_revenue,
)
from starmart.streaming.updates import (
    open_current_products,
    start_customer_history,
    start_upsert,
    open_customer_history,
)
from tests.small_shop import (
    customer,
    day,
    line,
    order,
    payment_row,
    product_row,
    make_small_sources,
    update,
)
from tests.support import make_df, collect_sorted


class FailAfterCommitStore(TableStore):
    """Raises after committing a fact batch but before Spark checkpoints it, forcing a replay."""

    def commit(self, *changes, load_date=None):
        super().commit(*changes, load_date=load_date)
        if any(change.table == "fact_sales" for change in changes):
            raise ConnectionError("lost")


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends rows to a table's landing folder and streams that folder."""

    def append_and_read_stream(table, *rows, **options):
        folder = str(tmp_path / table.name)
        make_df(spark, table, rows).write.mode("append").parquet(folder)
        return read_stream(spark, folder, table, **options)

    return append_and_read_stream


def test_batch_replay_is_idempotent_and_reset_reprocesses_all_input(
    spark, store, arrive
):
    sources = make_small_sources(spark)

    def run_fact_load(target_store, *lines):
        builder = FactBuilder.of(target_store, sources)
        start_fact_load(
            arrive(ORDER_ITEMS, *lines), target_store, builder, BUILD_DAY
        ).awaitTermination()
        facts = collect_sorted(target_store.read("fact_sales"), "item_id", "sale_key")
        assert len({key for _, key in facts}) == len(facts)
        return [item_id for item_id, _ in facts], collect_sorted(
            target_store.read("fact_rejects"), "item_id"
        )

    load_dimensions(store, sources, BUILD_DAY)
    with pytest.raises(StreamingQueryException):
        run_fact_load(
            FailAfterCommitStore(spark, store.root), line(1), line(2, quantity="0")
        )
    assert collect_sorted(store.reopened().read("fact_sales"), "item_id") == [(1,)]
    assert run_fact_load(store.reopened(), line(3)) == ([1, 3], [(2,)])

    store = store.reopened()
    reset_warehouse(store)
    load_dimensions(store, sources, BUILD_DAY)
    assert run_fact_load(store, line(4)) == ([1, 3, 4], [(2,)])


def test_lines_are_deduplicated_across_stream_and_batch_refresh(spark, store, arrive):
    sources = make_small_sources(spark)
    refresh(store, sources, [BUILD_DAY])
    for lines in ([line(1), line(2)], [line(2), line(3)]):
        stream = arrive(ORDER_ITEMS, *lines)
        builder = FactBuilder.of(store, sources)
        start_fact_load(stream, store, builder, BUILD_DAY).awaitTermination()
    refresh(
        store, make_small_sources(spark, order_items=[line(3), line(4)]), [BUILD_DAY]
    )
    assert collect_sorted(store.read("fact_sales"), "item_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_stream_compacts_only_small_folders(spark, store, arrive, monkeypatch):
    monkeypatch.setattr(maintenance, "SMALL_FOLDER_ROWS", 4)
    monkeypatch.setattr(maintenance, "MAX_SMALL_FOLDERS", 1)
    sources = make_small_sources(spark, order_items=[line(key) for key in range(4)])
    refresh(store, sources, [BUILD_DAY])
    [large_folder], builder = store.folders("fact_sales"), FactBuilder.of(
        store, sources
    )
    for key in (4, 5, 6):
        stream = arrive(ORDER_ITEMS, line(key - 1), line(key))
        start_fact_load(stream, store, builder, BUILD_DAY).awaitTermination()

    assert collect_sorted(store.read("fact_sales"), "item_id") == [
        (key,) for key in range(7)
    ]
    assert store.folders("fact_sales")[:-1] == [large_folder]


def test_backlog_is_processed_in_bounded_micro_batches(spark, store, arrive):
    load_dimensions(store, make_small_sources(spark), BUILD_DAY)
    builder = FactBuilder.of(store, make_small_sources(spark)).materialized()
    backlog = [arrive(ORDER_ITEMS, line(key), batch_bytes=1) for key in range(3)][-1]
    start_location_revenue(backlog, store, lambda: builder).awaitTermination()
    assert store.state("location_revenue").marks["batch_id"] >= 2
    assert collect_sorted(store.read("location_revenue")) == [
        (2024, 3, "Upper", 3, 3, 30)
    ]


def test_unmatched_line_is_counted_after_its_order_arrives(spark, store, arrive):
    def make_builder(*order_ids):
        tables = dict(
            sales_orders=list(map(order, order_ids)),
            payments=[payment_row(n, n) for n in order_ids],
        )
        return FactBuilder.of(store, make_small_sources(spark, **tables))

    def run_location_revenue(stream, *builders):
        get_builder = cache_with_ttl(
            chain(builders, repeat(builders[-1])).__next__, seconds=1e-6
        )
        start_location_revenue(stream, store, get_builder).awaitTermination()
        unmatched_ids = collect_sorted(store.read("unmatched_lines"), "item_id")
        return (
            collect_sorted(store.read("location_revenue"), "fact_count"),
            unmatched_ids,
        )

    load_dimensions(store, make_small_sources(spark), BUILD_DAY)
    stream = arrive(ORDER_ITEMS, line(1), line(2, 2), line(3, 3))
    assert run_location_revenue(stream, make_builder(1)) == ([(1,)], [(2,), (3,)])
    assert run_location_revenue(stream, make_builder(1, 2)) == ([(2,)], [(3,)])
    assert run_location_revenue(
        arrive(ORDER_ITEMS, line(4)), make_builder(1, 2), make_builder(1, 2, 3)
    ) == ([(4,)], [])


def test_stream_raises_when_checkpoint_is_missing(store, arrive):
    store.create(STAGING)
    store.commit(
        store.unchanged(STAGING.name).marked(checkpoint="vanished", batch_id=7)
    )
    with pytest.raises(LostCheckpointError):
        start_intake_validation(arrive(INTAKE_ROWS), store)


def test_late_update_does_not_overwrite_newer_record(spark, store, arrive):
    base_df = make_df(spark, PRODUCTS, [product_row(key) for key in range(50)])
    newest_update = update(
        5, "2025-03-01", product_row(1, name="newest", currency=None)
    )
    late_updates = [
        update(6, "2025-02-01", product_row(1)),
        update(4, "2025-03-01", product_row(1)),
        newest_update,
    ]
    for batch in (
        [newest_update],
        [*late_updates, update(7, "2025-01-01", product_row(99))],
    ):
        stream = arrive(PRODUCT_UPDATES, *batch)
        start_upsert(stream, open_current_products(store), base_df).awaitTermination()

    current_df = open_current_products(store).read()
    updated_rows = collect_sorted(
        current_df.dropna(subset="update_id"), "product_id", "update_id", "currency"
    )
    assert (updated_rows, current_df.count()) == ([(1, 5, None), (99, 7, "SMOCZE")], 51)


def test_late_updates_split_and_remove_existing_scd2_versions(spark, store, arrive):
    base_df = make_df(spark, CUSTOMERS, [customer(key) for key in range(50)])
    batches = [
        [
            update(1, "2025-06-01 10:00", customer(1, loyalty_tier="gold_apostate")),
            update(2, "2025-06-01 10:00", customer(99)),
        ],
        [
            update(3, "2025-02-01 10:00", customer(1, loyalty_tier="silver_sinner")),
            update(4, "2025-06-01 11:00", customer(99, is_banned=1)),
        ],
    ]
    for batch in batches:
        start_customer_history(
            arrive(CUSTOMER_UPDATES, *batch), store, base_df
        ).awaitTermination()

    history_df = open_customer_history(store).read().filter("customer_id IN (1, 99)")
    assert collect_sorted(history_df, "customer_id", "valid_to", "loyalty_tier") == [
        (1, day("2025-01-31"), "cursed_newcomer"),
        (1, day("2025-05-31"), "silver_sinner"),
        (1, day("9999-12-31"), "gold_apostate"),
    ]


def test_orders_and_payments_join_regardless_of_arrival_order(store, arrive):
    batches = [
        ([order(1)], [payment_row(20, 2), payment_row(30, 3), payment_row(40, 4)]),
        ([], [payment_row(10, 1)]),
        ([order(2), order(3, status="cancelled")], [payment_row(11, 1, method=None)]),
    ]
    for orders, payments in batches:
        streams = arrive(SALES_ORDERS, *orders), arrive(PAYMENTS, *payments)
        start_order_payment_join(*streams, store).awaitTermination()

    assert collect_sorted(store.read("order_payments"), "payment_id") == [
        (10,),
        (11,),
        (20,),
    ]
    assert collect_sorted(store.read("waiting_payments"), "payment_id") == [(40,)]


def test_intake_rows_are_deduplicated_across_runs(store, arrive):
    def make_intake_row(intake_id, payload):
        metadata = dict(target_table="categories", received_at=datetime(2025, 11, 1))
        return dict(intake_id=intake_id, payload=payload, **metadata)

    # The second payload is intentionally truncated JSON.
    valid = make_intake_row(1, '{"category_id": "1", "name": "Charms"}')
    malformed = make_intake_row(2, '{"category_id": "2"')
    for batch in (
        [valid, valid, malformed],
        [malformed, valid, make_intake_row(3, "{}")],
    ):
        start_intake_validation(arrive(INTAKE_ROWS, *batch), store).awaitTermination()

    assert collect_sorted(
        get_validation_outcomes(store), "intake_id", "outcome", "column_name"
    ) == [
        (1, "passed", None),
        (2, "unreadable", None),
        (3, "required", "category_id"),
    ]
