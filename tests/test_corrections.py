"""Tests for correcting loaded warehouse data: reloads, rekeying and validated merges."""

import json
from datetime import datetime

from starmart.plans.warehouse import layouts
from starmart.plans.warehouse.checked import validate_and_merge_dimensions
from starmart.plans.warehouse.extract import SourceSnapshot
from starmart.plans.warehouse.lifecycle import load_dimensions, refresh
from starmart.plans.warehouse.policy import BUILD_DAY
from starmart.plans.warehouse.rekey import rebuild_customer_versions, rekey_customers
from starmart.plans.warehouse.reload import reload_orders, find_changed_orders
from starmart.plans.warehouse.reversals import post_reversals
from starmart.plans.warehouse.star import StoredStar
from starmart.plans.warehouse.summary import update_monthly_summary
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
from tests.support import collect_sorted

PARTITIONED_FACT_TABLE = "fact_sales_partitioned"


def test_reload_replaces_only_changed_orders_in_every_table(spark, store):
    sources = make_small_sources(
        spark,
        sales_orders=[order(n) for n in (1, 2, 3, 4)],
        order_items=[line(1), *(line(n, n, recorded="2025-05-05") for n in (2, 3, 4))],
        payments=[
            *(payment_row(n, n) for n in (1, 2, 3, 4)),
            payment_row(5, 3, on="2026-01-01"),
        ],
        product_updates=[update(1, "2026-01-02", product_row(1, cost="9"))],
        order_updates=[
            update(1, "2025-06-01", dict(order_id=2, status="returned")),
            update(2, "2026-01-05", dict(order_id=2, status="cancelled")),
        ],
    )
    refresh(store, sources, [day("2025-01-01"), BUILD_DAY])
    layouts.partition_facts_by_year(
        store, SourceSnapshot(sources, BUILD_DAY), BUILD_DAY
    )
    post_reversals(store, SourceSnapshot(sources, BUILD_DAY)["sales_orders"], BUILD_DAY)
    update_monthly_summary(store)
    rows_before, (first_folder, _) = collect_sorted(
        store.read("fact_sales")
    ), store.folders("fact_sales")

    for _ in range(2):
        version, last_key = store.version, store.state("fact_sales").last_key
        reload_orders(store, sources, find_changed_orders(sources, BUILD_DAY))
        facts_df = store.reopened(version + 1).read("fact_sales")
        expected = [(1, 1, 4), (3, 3, 4), (3, 5, 4), (4, 4, 4)]
        for df in (facts_df, store.read(PARTITIONED_FACT_TABLE)):
            assert collect_sorted(df, "order_id", "payment_id", "cost") == expected
        assert set(collect_sorted(facts_df.filter("order_id <> 3"))) < set(rows_before)
        assert all(
            key > last_key
            for (key,) in collect_sorted(facts_df.filter("order_id = 3"), "sale_key")
        )
    assert store.folders("fact_sales")[0] == first_folder
    assert collect_sorted(store.read("monthly_summary"), "fact_count", "revenue") == [
        (4, 40)
    ]
    assert store.state("fact_reversals").rows == 0


def test_year_partitions_are_preserved_by_rekey_and_extended_by_refresh(spark, store):
    sources = make_small_sources(
        spark,
        customer_updates=[
            update(1, "2024-06-10 08:00", customer(1, loyalty_tier="gold_apostate"))
        ],
        product_updates=[update(1, "2024-06-10", product_row(1, cost="9"))],
        sales_orders=[order(1, "2017-06-09"), order(2, "2024-06-10")],
        order_items=[line(1), line(2, 2), line(3, recorded="2025-06-01")],
        payments=[payment_row(1), payment_row(2, 2)],
    )
    first_load_date = day("2024-01-01")
    refresh(store, sources, [first_load_date])
    layouts.partition_facts_by_year(
        store, SourceSnapshot(sources, first_load_date), first_load_date
    )
    rows_before = collect_sorted(
        store.read(PARTITIONED_FACT_TABLE).drop("customer_key")
    )

    rekey_customers(store, rebuild_customer_versions(sources, BUILD_DAY))
    assert (
        collect_sorted(store.read(PARTITIONED_FACT_TABLE).drop("customer_key"))
        == rows_before
    )
    refresh(store, sources, [BUILD_DAY])
    facts_df = StoredStar(store, store.read(PARTITIONED_FACT_TABLE)).facts(
        "item_id", "cost", "loyalty_tier"
    )
    expected_tiers = ["cursed_newcomer", "gold_apostate", "cursed_newcomer"]
    assert collect_sorted(facts_df) == list(zip((1, 2, 3), (4, 4, 9), expected_tiers))
    assert len(set(collect_sorted(store.read(PARTITIONED_FACT_TABLE), "sale_key"))) == 3


def test_rejected_customer_keeps_current_version_and_is_quarantined_once(spark, store):
    def make_intake_row(intake_id, customer_id, **overrides):
        payload = json.dumps(customer(str(customer_id), soul_status="sold") | overrides)
        metadata = dict(target_table="customers", received_at=datetime(2026, 1, 9))
        return dict(intake_id=intake_id, payload=payload, **metadata)

    cases = [
        (make_intake_row(1, 1, last_name="Early"), "superseded", "Nowak"),
        (make_intake_row(2, 1, last_name="ż" * 26), "length", "Nowak"),
        (
            make_intake_row(3, 2, last_name="ż" * 25, country="x" * 99),
            "updated",
            "ż" * 25,
        ),
        (make_intake_row(4, 3, email="", soul_status=None), "kept", "Nowak"),
        (make_intake_row(5, 4, email="", city="x" * 99), "required", None),
        (make_intake_row(6, 5, is_banned="maybe"), "skipped", None),
        (make_intake_row(7, "006", last_name="New"), "inserted", "New"),
    ]
    sources = make_small_sources(
        spark,
        customers=list(map(customer, (1, 2, 3))),
        intake_rows=[row for row, *_ in cases] * 2,
    )
    load_dimensions(store, sources, BUILD_DAY)
    merge_args = store, sources["intake_rows"], sources["categories"], day("2026-02-01")

    assert [
        row[2:] for row in collect_sorted(validate_and_merge_dimensions(*merge_args))
    ] == [row[1:] for row in cases]
    validate_and_merge_dimensions(*merge_args)
    versions = collect_sorted(store.read("dim_customer"), "customer_id", "is_current")
    assert versions == [(1, 1), (2, 0), (2, 1), (3, 1), (6, 1)]
    quarantined = collect_sorted(
        store.read("dimension_quarantine"), "intake_id", "outcome"
    )
    assert quarantined == [(2, "length"), (5, "required")]
