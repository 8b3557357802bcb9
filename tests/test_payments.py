from decimal import Decimal

import pytest

from starmart.model.source_tables import PAYMENTS
from starmart.plans.payments.allocation import allocate_revenue
from starmart.plans.payments.receivables import (
    compute_aging,
    compute_balances,
    compute_settlements,
)
from tests.small_shop import day, line, order, payment_row, make_small_sources, update
from tests.support import make_df, collect_sorted

METHODS = ("blik", "dark_card", "wish_token")


@pytest.mark.parametrize(
    ("revenue", "paid", "shares"),
    [
        ("100.00", "5 5 5", "33.33 33.33 33.34"),
        ("100.00", "30 -4 10", "75.00 0 25.00"),
        ("0.02", "0 -4 0", "0 0.01 0.01"),
        ("-1.00", "1 1 1", "-0.33 -0.33 -0.34"),
    ],
)
def test_revenue_is_allocated_by_net_amount_without_rounding_loss(
    spark, revenue, paid, shares
):
    orders_df = spark.createDataFrame(
        [(1, Decimal(revenue))], "order_id long, revenue decimal(24,2)"
    )
    amounts = [*zip(METHODS, map(Decimal, paid.split())), ("unlisted", Decimal(99))]
    rows = [
        payment_row(n, method=method, amount=amount)
        for n, (method, amount) in enumerate(amounts)
    ]
    actual = collect_sorted(
        allocate_revenue(orders_df, make_df(spark, PAYMENTS, rows)),
        "method_code",
        "revenue",
    )
    assert actual == list(zip(METHODS, map(Decimal, shares.split())))


def test_refund_reopens_balance_of_settled_order(spark):
    amount_by_date = {
        "2024-01-05": 20,
        "2024-02-29": 80,
        "2024-04-30": -30,
        "2024-05-01": 30,
    }
    sources = make_small_sources(
        spark,
        sales_orders=[order(1, "2024-01-20"), order(2, status="cancelled")],
        order_items=[line(1, price="100"), line(2, 2), line(3, 404)],
        payments=[
            payment_row(n, on=on, amount=Decimal(amount_by_date[on]))
            for n, on in enumerate(amount_by_date)
        ],
    )
    balances_df = compute_balances(sources)
    assert collect_sorted(compute_settlements(balances_df)) == [
        (1, day("2024-01-20"), 80, 0, day("2024-05-01"), 102)
    ]
    assert collect_sorted(
        compute_aging(balances_df, day("2023-01-01"), day("2024-12-31"))
    ) == [
        (day("2024-01-31"), "current", 1, 80),
        (day("2024-04-30"), "3-11 months", 1, 30),
    ]


def test_order_has_no_amount_due_from_cancellation_or_return_date(spark):
    payments = [(1, "2024-01-20", 10), (1, "2024-03-09", -10)]
    payments += [(3, "2024-01-25", 6), (3, "2024-02-02", -6)]
    status_changes = [
        (1, "2024-03-05T12:00", "returned"),
        (2, "2024-03-31T23:59", "cancelled"),
        (4, "2024-02-01", "cancelled"),
        (4, "2024-04-01", "pending"),
    ]
    statuses = {1: "completed", 2: "pending", 3: "returned", 4: "pending"}
    sources = make_small_sources(
        spark,
        sales_orders=[
            order(key, "2024-01-20", status=status) for key, status in statuses.items()
        ],
        order_items=[line(key, key) for key in statuses],
        payments=[
            payment_row(n, key, on, amount=Decimal(x))
            for n, (key, on, x) in enumerate(payments)
        ],
        order_updates=[
            update(n, ts, dict(order_id=key, status=s))
            for n, (key, ts, s) in enumerate(status_changes)
        ],
    )
    balances_df = compute_balances(sources)
    assert collect_sorted(compute_settlements(balances_df), "order_id", "balance") == [
        (1, 0),
        (3, 0),
        (4, 10),
    ]
    assert collect_sorted(
        compute_aging(balances_df, day("2024-01-01"), day("2024-04-30"))
    ) == [
        (day("2024-01-31"), "current", 2, 20),
        (day("2024-02-29"), "1-2 months", 1, 10),
        (day("2024-04-30"), "3-11 months", 1, 10),
    ]
