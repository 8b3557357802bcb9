from decimal import Decimal
from pathlib import Path

import pytest

from starmart.errors import ConstraintError, GrainError, LoadOrderError
from starmart.model.star_tables import FACT_SALES, STAR_TABLES, WAREHOUSE_TABLES
from starmart.operators.constraints import validate_foreign_keys
from starmart.plans.warehouse import facts as fact_load
from starmart.plans.warehouse.facts import FactBuilder, load_atomic_batches
from starmart.plans.warehouse.lifecycle import (
    build_warehouse,
    load_dimensions,
    refresh,
    reset_warehouse,
)
from starmart.plans.warehouse.policy import BUILD_DAY, YEARLY_LOAD_DAYS, LoadPolicy
from starmart.plans.warehouse.recovery import (
    SimulatedFailure,
    FaultInjectingStore,
    simulate_restarts,
)
from starmart.plans.warehouse.rekey import rebuild_customer_versions, rekey_customers
from starmart.plans.warehouse.reversals import net_sales, post_reversals
from starmart.plans.warehouse.star import StoredStar
from starmart.plans.warehouse.statistics import control_totals
from starmart.plans.warehouse.summary import update_monthly_summary
from starmart.sources.tables import SourceFolder
from tests.small_shop import (
    customer,
    day,
    line,
    order,
    payment_row,
    product_row,
    store_row,
    make_small_shop,
    make_small_sources,
    update,
)
from tests.support import collect_sorted, write_tables

OVERFLOW_PRICE = "999999999999.99"


def collect_star_tables(store):
    return {table.name: collect_sorted(store.read(table.name)) for table in STAR_TABLES}


def test_refresh_preserves_keys_and_facts_and_is_idempotent(spark, store, awkward_dir):
    sources, (_, second_load_day, third_load_day) = (
        SourceFolder(spark, awkward_dir),
        YEARLY_LOAD_DAYS,
    )
    refresh(store, sources, [second_load_day])
    before = collect_star_tables(store)
    fact_folders = store.folders("fact_sales")
    refresh(store, sources, [third_load_day])
    after = collect_star_tables(store)

    assert set(before["fact_sales"]) < set(after["fact_sales"])
    assert store.folders("fact_sales")[:1] == fact_folders
    for name, rows in after.items():
        assert {row[:2] for row in before[name]} <= {row[:2] for row in rows}
        assert len({row[0] for row in rows}) == len(rows)

    refresh(store, sources, [third_load_day])
    assert collect_star_tables(store) == after
    with pytest.raises(LoadOrderError):
        refresh(store, sources, [second_load_day])


def test_interrupted_refresh_is_atomic_per_table_and_resumable(spark, store):
    sources = make_small_sources(
        spark,
        order_items=[line(1), line(2, recorded="2025-06-01")],
        store_updates=[update(1, "2025-02-01", store_row(1, dimension="Lower"))],
        customer_updates=[update(1, "2025-02-01", customer(1, soul_status="sold"))],
    )
    refresh(store, sources, [day("2025-01-01")])
    snapshots = [collect_star_tables(store)]
    for failing_table in ("dim_customer", "fact_sales"):
        with pytest.raises(SimulatedFailure):
            refresh(
                FaultInjectingStore(spark, store.root, failing_table),
                sources,
                [BUILD_DAY],
            )
        snapshots.append(collect_star_tables(store.reopened()))
    refresh(store.reopened(), sources, [BUILD_DAY])
    snapshots.append(collect_star_tables(store.reopened()))

    changed_tables = [
        [name for name in a if a[name] != b[name]]
        for a, b in zip(snapshots, snapshots[1:])
    ]
    assert changed_tables == [["dim_store"], ["dim_customer"], ["fact_sales"]]
    assert [len(snapshots[-1][name]) for name in ("dim_customer", "fact_sales")] == [
        2,
        2,
    ]


def test_restart_ignores_partially_written_folder(spark, store):
    sources = make_small_sources(spark, customers=list(map(customer, range(1, 201))))
    with pytest.raises(SimulatedFailure):
        refresh(
            FaultInjectingStore(spark, store.root, "dim_customer"), sources, [BUILD_DAY]
        )
    [uncommitted_dir] = Path(store.root, "tables", "dim_customer").iterdir()
    assert 0 < spark.read.parquet(str(uncommitted_dir)).count() < 200
    # Simulate a truncated Parquet file left behind by a crashed writer.
    (uncommitted_dir / "part-99999.parquet").write_bytes(b"PAR1\x15\x04")

    refresh(store.reopened(), sources, [BUILD_DAY])
    recovered_tables = collect_star_tables(store.reopened())
    assert [len(recovered_tables[name]) for name in ("dim_customer", "fact_sales")] == [
        200,
        1,
    ]
    with pytest.raises(ValueError, match="never stops"):
        simulate_restarts(
            spark, sources, store.root, [BUILD_DAY], {BUILD_DAY: "dim_misspelt"}
        )


def test_fully_loaded_orders_skip_dimension_joins(spark, store, monkeypatch):
    sources = make_small_sources(
        spark,
        sales_orders=[order(1), order(2), order(3)],
        order_items=[
            line(1),
            line(2, 2),
            line(3, 2, recorded="2025-06-01"),
            line(4, 3),
        ],
        payments=[
            payment_row(1),
            payment_row(2, 2),
            payment_row(3, 3, on="2025-06-01"),
        ],
    )
    joined_order_ids = []
    original_join = fact_load.join_valid_at

    def spy_join(orders_df, *args, **kwargs):
        joined_order_ids.append(
            [order_id for (order_id,) in collect_sorted(orders_df, "order_id")]
        )
        return original_join(orders_df, *args, **kwargs)

    monkeypatch.setattr(fact_load, "join_valid_at", spy_join)
    refresh(store, sources, [day("2025-01-01"), BUILD_DAY, BUILD_DAY])
    assert joined_order_ids == [[1, 2, 3], [2, 3], []]
    assert collect_sorted(store.read("fact_sales"), "item_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


@pytest.mark.parametrize("second_id", [1, None])
def test_primary_key_violation_fails_build_before_any_write(spark, tmp_path, second_id):
    source_dir = write_tables(
        tmp_path / "in",
        make_small_shop(products=[product_row(1), product_row(second_id)]),
    )
    with pytest.raises(ConstraintError, match="1 in products"):
        build_warehouse(spark, source_dir, str(tmp_path / "warehouse"), BUILD_DAY)
    assert not (tmp_path / "warehouse").exists()


def test_rebuild_gives_same_totals_and_reset_leaves_empty_tables_with_schemas(
    spark, tmp_path
):
    source_dir = write_tables(tmp_path / "in", make_small_shop())
    warehouse_dir = str(tmp_path / "warehouse")
    initial_totals = collect_sorted(
        control_totals(build_warehouse(spark, source_dir, warehouse_dir, BUILD_DAY))
    )
    store = build_warehouse(spark, source_dir, warehouse_dir, day("2025-06-01"))
    assert collect_sorted(control_totals(store)) == initial_totals
    assert store.state("table_statistics").rows == 63

    reset_warehouse(store)
    assert set(store) == {table.name for table in WAREHOUSE_TABLES}
    for table in WAREHOUSE_TABLES:
        assert (store.read(table.name).schema, store.read(table.name).count()) == (
            table.schema,
            0,
        )


def test_profit_is_rounded_once_and_invalid_lines_are_quarantined(spark, store):
    sources = make_small_sources(
        spark,
        products=[product_row(1, cost="1")],
        sales_orders=[order(1), order(2, on="2026-01-01")],
        order_items=[
            line(1, price="0.05", discount="50"),
            line(2, quantity="0"),
            line(3, 2),
        ],
        payments=[payment_row(1), payment_row(2, 2)],
    )
    refresh(store, sources, [BUILD_DAY])
    amounts = collect_sorted(store.read("fact_sales"), "revenue", "cost", "profit")
    assert amounts == [(Decimal("0.03"), Decimal("1.00"), Decimal("-0.98"))]
    rejects = collect_sorted(store.read("fact_rejects"), "item_id", "fault")
    assert rejects == [(2, "bad_quantity"), (3, "outside_calendar")]

    refresh(store, sources, [BUILD_DAY], LoadPolicy(calendar_end=day("2026-12-31")))
    assert collect_sorted(store.read("fact_sales"), "item_id") == [(1,), (3,)]
    assert collect_sorted(store.read("fact_rejects"), "item_id") == [(2,)]


@pytest.mark.parametrize(
    ("faulty", "policy"),
    [
        (line(2, quantity="0"), LoadPolicy(strict=True)),
        (line(2, quantity="2", price=OVERFLOW_PRICE), LoadPolicy()),
    ],
    ids=["strict", "overflow"],
)
def test_fatal_validation_error_commits_no_facts(spark, store, faulty, policy):
    with pytest.raises(ConstraintError, match="1 rows"):
        refresh(
            store,
            make_small_sources(spark, order_items=[line(1), faulty]),
            [BUILD_DAY],
            policy,
        )
    assert store.reopened().read("fact_sales").count() == 0


def test_changing_fact_grain_requires_warehouse_reset(spark, store):
    sources = make_small_sources(spark, payments=[payment_row(1), payment_row(2)])
    refresh(store, sources, [BUILD_DAY], LoadPolicy(first_payment_only=True))
    assert (
        FactBuilder.of(store.reopened(), sources)
        .candidates(sources["order_items"])
        .count()
        == 1
    )
    with pytest.raises(GrainError, match="one fact per line$"):
        refresh(store, sources, [BUILD_DAY])

    reset_warehouse(store)
    refresh(store, sources, [BUILD_DAY])
    assert store.state("fact_sales").rows == 2


def test_overflow_rejects_only_the_affected_batch(spark, store):
    lines = [
        line(1),
        line(2, quantity="2", price=OVERFLOW_PRICE),
        line(3, recorded="2021-01-01"),
    ]
    sources = make_small_sources(spark, order_items=lines)
    load_dimensions(store, sources, BUILD_DAY)
    rejected_batch = (2, 1, "refused")
    for expected in (
        [(1, 0, "committed"), rejected_batch],
        [(0, 0, "committed"), rejected_batch],
    ):
        batch_results_df = load_atomic_batches(
            store,
            FactBuilder.of(store, sources),
            sources["order_items"],
            "recorded_at",
            BUILD_DAY,
        )
        assert collect_sorted(batch_results_df.drop("recorded_at")) == expected
        assert collect_sorted(store.read("fact_sales"), "item_id") == [(3,)]


def test_foreign_key_validation_detects_orphaned_fact(spark, store):
    refresh(store, make_small_sources(spark), [BUILD_DAY])
    tables = {name: store.read(name) for name in store}
    tables["dim_store"] = tables["dim_store"].filter("store_id <> 1")
    with pytest.raises(ConstraintError, match="1 in dim_store"):
        validate_foreign_keys(FACT_SALES, tables["fact_sales"], tables)


def test_monthly_summary_update_is_idempotent(spark, store):
    sources = make_small_sources(
        spark, order_items=[line(1), line(2, recorded="2025-06-01")]
    )
    for load_day in YEARLY_LOAD_DAYS[1:]:
        refresh(store, sources, [load_day])
        update_monthly_summary(store)
        update_monthly_summary(store)
    expected_row = (2024, 3, 1, 2, 2, 20, 12, *YEARLY_LOAD_DAYS[1:])
    assert collect_sorted(store.read("monthly_summary")) == [expected_row]


def test_rekeying_changes_only_customer_keys_and_keeps_unmatched_facts(spark, store):
    sources = make_small_sources(
        spark,
        customers=[customer(1), customer(2)],
        customer_updates=[
            update(1, "2024-06-10 08:00", customer(1, loyalty_tier="gold_apostate"))
        ],
        sales_orders=[
            order(1, "2024-06-09"),
            order(2, "2024-06-10"),
            order(3, customer_id=2),
        ],
        order_items=[line(n, n) for n in (1, 2, 3)],
        payments=[payment_row(n, n) for n in (1, 2, 3)],
    )
    refresh(store, sources, [day("2024-01-01")])
    before = collect_sorted(store.read("fact_sales").drop("customer_key"))
    version = store.version

    transitions_df = rekey_customers(
        store, rebuild_customer_versions(sources, BUILD_DAY).filter("customer_id = 1")
    )
    assert store.version == version + 1
    assert collect_sorted(store.read("fact_sales").drop("customer_key")) == before
    tiers = collect_sorted(StoredStar(store).facts("item_id", "loyalty_tier"))
    assert tiers == [(1, "cursed_newcomer"), (2, "gold_apostate")]
    assert collect_sorted(transitions_df, "new_tier") == [
        (None,),
        ("cursed_newcomer",),
        ("gold_apostate",),
    ]
    with pytest.raises(LoadOrderError, match="2024-06-10"):
        refresh(store, sources, [day("2024-06-01")])


def test_cancelled_or_returned_order_is_reversed_once_and_reinstated_once(spark, store):
    refresh(store, make_small_sources(spark), [BUILD_DAY])
    original_facts = collect_sorted(store.read("fact_sales"))
    net_totals = []
    for status in ("cancelled", "returned", "completed", None):
        orders_df = make_small_sources(spark, sales_orders=[order(1, status=status)])[
            "sales_orders"
        ]
        post_reversals(store, orders_df, BUILD_DAY)
        net_totals += collect_sorted(
            net_sales(store), "reversal_count", "reinstatement_count", "net_revenue"
        )
    assert net_totals == [(1, 0, 0), (1, 0, 0), (1, 1, 10), (1, 1, 10)]
    assert collect_sorted(store.read("fact_sales")) == original_facts
