"""Audits must detect errors that a correct load never produces, so these tests inject them."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from starmart.model.star_tables import FACT_SALES
from starmart.plans.audits.costs import build_cost_history, restate_costs
from starmart.plans.audits.customers import (
    find_drifted_values,
    count_history_violations,
)
from starmart.plans.audits.orders import find_duplicate_entries
from starmart.plans.audits.reconciliation import reconcile_load
from starmart.plans.warehouse.extract import SourceSnapshot
from starmart.plans.warehouse.lifecycle import refresh
from starmart.plans.warehouse.policy import BUILD_DAY, LoadPolicy
from starmart.plans.warehouse.star import StoredStar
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


def make_facts_df(spark, *facts):
    """Build fact rows for order 1 from (item_id, payment_id[, amount overrides]) tuples."""
    rows = [
        dict(
            sale_key=sale_key,
            order_id=1,
            item_id=item_id,
            payment_id=payment_id,
            load_date=BUILD_DAY,
        )
        | {
            column: Decimal(amount)
            for column, amount in (
                dict(revenue=10, cost=4, profit=6) | dict(*overrides)
            ).items()
        }
        for sale_key, (item_id, payment_id, *overrides) in enumerate(facts)
    ]
    return make_df(spark, FACT_SALES, rows)


def test_reconciliation_classifies_every_mismatch_type(spark):
    lines = [
        line(3, quantity="0"),
        line(5, order_id=9),
        *map(line, (1, 2, 4, 7, 8, 9, 10, 11, 12)),
    ]
    facts_df = make_facts_df(
        spark,
        *[(1, 1), (1, 2), (3, 1, dict(revenue=0)), (6, 1, dict(revenue=7))],
        *[(4, 1, dict(revenue=11)), (4, 2, dict(revenue=9))],
        *[(7, 1), (7, 2), (7, 1), (7, 2), (8, 2), (9, 1), (9, 3), (12, 1), (12, 1)],
        *[(10, payment_id, dict(cost=36, profit=-26)) for payment_id in (1, 2)],
        *[(11, 1), (11, 2, dict(profit=7))],
    )
    payments = [payment_row(1), payment_row(2), payment_row(3, order_id=2)]
    sources = make_small_sources(spark, order_items=lines, payments=payments)
    assert collect_sorted(reconcile_load(facts_df, sources)) == [
        ("doubled", 2, 20, 6, 60),
        ("loaded", 1, 10, 2, 20),
        ("missing", 1, 10, 0, 0),
        ("no_line", 0, 0, 1, 7),
        ("no_order", 1, 10, 0, 0),
        ("partly_missing", 1, 10, 1, 10),
        ("unexpected", 1, 0, 1, 0),
        ("wrong_cost", 2, 20, 4, 40),
        ("wrong_payment", 1, 10, 2, 20),
        ("wrong_revenue", 1, 10, 2, 20),
    ]


def test_reconciliation_expects_only_first_payment_at_line_grain(spark):
    lines = list(map(line, range(1, 6)))
    payments = [payment_row(1), payment_row(2)]
    facts_df = make_facts_df(spark, (1, 1), (2, 1), (2, 1), (3, 1), (3, 2), (4, 2))
    sources = make_small_sources(spark, order_items=lines, payments=payments)
    result_df = reconcile_load(facts_df, sources, LoadPolicy(first_payment_only=True))
    expected = [("doubled", 1), ("loaded", 1), ("missing", 1), ("wrong_payment", 2)]
    assert collect_sorted(result_df, "outcome", "line_count") == expected


@pytest.mark.parametrize("first_payment_only", [False, True])
def test_refreshed_lines_are_reconciled_as_of_their_load_date(
    spark, store, first_payment_only
):
    sources = make_small_sources(
        spark,
        order_items=[line(1), line(2, recorded="2025-06-01")],
        payments=[
            payment_row(1),
            payment_row(2, on="2024-12-31"),
            payment_row(3, on="2025-01-01"),
        ],
        product_updates=[update(1, "2025-01-01", product_row(1, cost="7"))],
    )
    policy = LoadPolicy(first_payment_only=first_payment_only)
    refresh(store, sources, [day("2025-01-01"), BUILD_DAY], policy)

    def collect_outcomes(facts_df):
        result_df = reconcile_load(
            facts_df,
            SourceSnapshot(sources, BUILD_DAY),
            policy,
            build_cost_history(sources),
        )
        return collect_sorted(result_df, "outcome", "line_count")

    facts_df = store.read("fact_sales")
    assert collect_outcomes(facts_df) == [("loaded", 2)]
    expected_outcome = "missing" if first_payment_only else "partly_missing"
    assert collect_outcomes(facts_df.filter(col("payment_id") != 1)) == [
        (expected_outcome, 2)
    ]


def test_detects_scd2_violations_but_allows_same_day_replacement(spark):
    start_date = date(1900, 1, 1)
    change_date = day("2024-06-10")
    versions_df = spark.createDataFrame(
        [
            (1, start_date, day("2024-06-09"), 0),
            (1, change_date, day("2024-06-09"), 0),
            (1, change_date, date.max, 1),
            (2, start_date, day("2024-06-08"), 0),
            (2, change_date, date.max, 1),
            (3, start_date, change_date, 0),
            (3, change_date, date.max, 1),
            (4, start_date, change_date, 0),
            (5, start_date, date.max, None),
        ],
        "customer_id long, valid_from date, valid_to date, is_current int",
    )
    assert collect_sorted(count_history_violations(versions_df)) == [
        ("gap_after", 9, 1, 2),
        ("last_is_closed", 9, 1, 4),
        ("overlaps_next", 9, 1, 3),
        ("wrong_current_flag", 9, 1, 5),
    ]


def test_detects_drift_from_untracked_changes_aging_and_bans(spark, store):
    loaded_customer = customer(1, city="Old Town", birth_date=day("1999-06-01"))
    refresh(
        store,
        make_small_sources(spark, customers=[loaded_customer]),
        [day("2025-01-01")],
    )
    current_df = make_small_sources(
        spark, customers=[loaded_customer | dict(city=None, is_banned=1)]
    )["customers"]
    assert collect_sorted(
        find_drifted_values(store.read("dim_customer"), current_df, BUILD_DAY)
    ) == [
        (1, "age_group", "18-25", "26-35"),
        (1, "city", "Old Town", None),
        (1, "is_banned", "0", "1"),
    ]


def test_restates_cost_that_increased_after_sale(spark, store):
    sources = make_small_sources(
        spark,
        sales_orders=[order(1, "2024-03-01"), order(2, "2024-03-02")],
        order_items=[line(1), line(2, order_id=2)],
        payments=[payment_row(1), payment_row(2, order_id=2)],
        product_updates=[update(1, "2024-03-02T18:00", product_row(1, cost="7"))],
    )
    refresh(store, sources, [BUILD_DAY])
    restated_df = restate_costs(StoredStar(store), build_cost_history(sources))
    assert collect_sorted(restated_df) == [(2024, "Charms", 2, 1, 14, 11)]


def test_duplicate_detection_ignores_arrival_time_and_is_null_safe(spark):
    sources = make_small_sources(
        spark,
        order_items=[
            line(1),
            line(2, price="11"),
            line(3, recorded="2025-01-01"),
            line(4),
        ],
        payments=[
            payment_row(1),
            payment_row(2, method=None),
            payment_row(3, method=None),
        ],
    )
    assert collect_sorted(find_duplicate_entries(sources)) == [
        ("order_items", 1, 1, 4, 3, Decimal(20)),
        ("payments", 1, 2, 3, 2, Decimal(10)),
    ]
