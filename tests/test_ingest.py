import json
from datetime import datetime
from decimal import Decimal

from starmart.model.source_tables import INTAKE_ROWS
from starmart.plans.quality.audit import SOURCE_VIOLATIONS, audit_sources
from starmart.plans.quality.ingest import copy_sources, ingest
from tests.small_shop import customer, line, make_small_sources
from tests.support import make_df, collect_sorted

RECEIVED_AT = datetime(2025, 11, 3, 9, 30)


def customer_record(customer_id, email):
    return "customers", dict(
        customer_id=customer_id, first_name="Ola", last_name="Lis", email=email
    )


def order_record(order_id, customer_id):
    return "sales_orders", dict(
        order_id=order_id,
        customer_id=customer_id,
        store_id="1",
        order_date="2025-11-01",
    )


def item_record(item_id, order_id, quantity="1.0005"):
    return "order_items", dict(
        item_id=item_id,
        order_id=order_id,
        product_id="1",
        quantity=quantity,
        unit_price="2",
    )


# Synthetic records in arrival order, each paired with its expected outcome.
RECORDS = [
    (item_record("2", "2"), "accepted"),
    (order_record("2", "002"), "accepted"),
    (customer_record("2", "new@shop.example"), "accepted"),
    (customer_record("2", "other@shop.example"), "duplicate_key"),
    (customer_record("3", "other@shop.example"), "accepted"),
    (customer_record("4", "c1@shop.example"), "duplicate_email"),
    (customer_record("4", "fourth@shop.example"), "duplicate_key"),
    (order_record("3", "4"), "missing_parent"),
    (item_record("3", "3"), "missing_parent"),
    (item_record("3", "1"), "accepted"),
    (item_record("1", "1"), "duplicate_key"),
    (item_record("4", "1", quantity="0.0004"), "range"),
    (item_record("", "x"), "type"),
    (("categories", dict(category_id="2", name="Rings", parent_id="1")), "accepted"),
    (
        ("categories", dict(category_id="3", name="Bands", parent_id="2")),
        "missing_parent",
    ),
    (
        ("stores", dict(store_id="2", name="", dimension="Upper", is_open="2")),
        "required",
    ),
    (
        ("stores", dict(store_id="2", name=" ", dimension="Upper", is_open="2")),
        "domain",
    ),
    (("Stores", {}), "unreadable"),
]


def test_ingest_validates_parent_tables_first_and_is_idempotent(spark, store):
    rows = [
        dict(
            intake_id=n,
            target_table=table,
            payload=json.dumps(record),
            received_at=RECEIVED_AT,
        )
        for n, ((table, record), _) in enumerate(RECORDS)
    ]
    intake_df = make_df(spark, INTAKE_ROWS, rows + rows[:3])
    copy_sources(store, make_small_sources(spark))
    ingest(store, intake_df)

    expected_outcomes = [(n, outcome) for n, (_, outcome) in enumerate(RECORDS)]
    assert (
        collect_sorted(store.read("intake_log"), "intake_id", "outcome")
        == expected_outcomes
    )
    assert collect_sorted(store.read("intake_quarantine"), "intake_id", "payload") == [
        (n, rows[n]["payload"])
        for n, outcome in expected_outcomes
        if outcome != "accepted"
    ]
    assert collect_sorted(store.read("order_items"))[1:] == [
        (2, 2, 1, Decimal("1.001"), 2, 0, 0, RECEIVED_AT),
        (3, 1, 1, Decimal("1.001"), 2, 0, 0, RECEIVED_AT),
    ]

    row_counts = {name: store.state(name).rows for name in store}
    ingest(store, intake_df)
    assert {name: store.state(name).rows for name in store} == row_counts


def test_audit_stores_one_violation_per_row_and_failed_rule(spark, store):
    sources = make_small_sources(
        spark,
        customers=[
            customer(1),
            customer(1, first_name=None),
            customer(None, loyalty_tier="x" * 31),
        ],
        order_items=[line(1), line(2, order_id=9, discount="100.01")],
    )
    counts_df = audit_sources(sources, store)
    assert collect_sorted(
        store.read(SOURCE_VIOLATIONS), "column_name", "rule_name", "row_id"
    ) == [
        ("customer_id", "primary_key", 1),
        ("customer_id", "primary_key", 1),
        ("customer_id", "required", None),
        ("discount_pct", "range", 2),
        ("email", "unique", 1),
        ("email", "unique", 1),
        ("first_name", "required", 1),
        ("loyalty_tier", "domain", None),
        ("loyalty_tier", "length", None),
        ("order_id", "foreign_key", 2),
    ]
    assert counts_df.count() == 83
