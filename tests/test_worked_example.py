"""End-to-end tests that load six orders and compare the reports with hand-calculated values."""

from decimal import Decimal

import pytest

from starmart.plans.reports import standard
from starmart.plans.warehouse.lifecycle import refresh
from starmart.plans.warehouse.policy import BUILD_DAY, LoadPolicy
from starmart.plans.warehouse.star import StoredStar
from starmart.sources.store import TableStore
from tests import small_shop as shop
from tests.support import collect_sorted

# Category and unit cost for products 1 to 7. Product 7 has no sales.
PRODUCTS = [
    (6, "1000"),
    (7, "50000"),
    (7, "15"),
    (3, "0"),
    (8, "150"),
    (5, "0"),
    (5, "18000"),
]

# Loyalty tiers for customers 1 to 4.
TIERS = ["silver_sinner", "platinum_heretic", "gold_apostate", "regular_damned"]

# Date, customer and store for orders 1 to 6. Each order has one payment.
ORDERS = [
    ("2022-03-13", 1, 1),
    ("2023-01-01", 2, 3),
    ("2023-06-21", 3, 1),
    ("2024-05-01", 4, 2),
    ("2024-10-13", 1, 2),
    ("2025-01-13", 3, 3),
]

# Order, product, quantity, price and discount for order lines 1 to 7.
LINES = [
    (1, 5, "1", "1999", "0"),
    (2, 1, "1", "9999.99", "0"),
    (3, 4, "1", "250000", "0"),
    (3, 3, "2", "1299.99", "5"),
    (4, 2, "1", "99999.99", "0"),
    (5, 5, "1", "1999", "10"),
    (6, 6, "1", "500000", "0"),
]


@pytest.fixture(scope="module")
def sources(spark):
    return shop.make_small_sources(
        spark,
        categories=[shop.category_row(n, f"Category {n}") for n in range(1, 9)],
        products=[
            shop.product_row(n, cost, category_id=category_id)
            for n, (category_id, cost) in enumerate(PRODUCTS, 1)
        ],
        customers=[
            shop.customer(n, loyalty_tier=tier) for n, tier in enumerate(TIERS, 1)
        ],
        stores=[shop.store_row(n, dimension=f"Place {n}") for n in (1, 2, 3)],
        sales_orders=[
            shop.order(n, order_date, customer_id=customer_id, store_id=store_id)
            for n, (order_date, customer_id, store_id) in enumerate(ORDERS, 1)
        ],
        order_items=[
            shop.line(n, order_id, *amounts, product_id=product_id)
            for n, (order_id, product_id, *amounts) in enumerate(LINES, 1)
        ],
        payments=[shop.payment_row(n, n) for n in range(1, 7)],
    )


@pytest.fixture(scope="module")
def star(spark, sources):
    store = TableStore.temporary(spark)
    refresh(store, sources, [BUILD_DAY])
    return StoredStar(store)


def parse_decimals(text):
    return [None if token == "-" else Decimal(token) for token in text.split()]


def column(report_df, column_name):
    return [row[column_name] for row in report_df.collect()]


def test_yearly_summary(star):
    assert [list(row) for row in standard.yearly_summary(star).collect()] == [
        parse_decimals("2022 1 1 1999.00 1849.00 1999.00"),
        parse_decimals("2023 3 4 262469.97 261439.97 87489.99"),
        parse_decimals("2024 2 2 101799.09 51649.09 50899.55"),
        parse_decimals("2025 1 1 500000.00 500000.00 500000.00"),
    ]


def test_ytd_revenue_and_month_over_month_growth(star):
    ytd_revenue = column(standard.revenue_year_to_date(star), "ytd_revenue")
    assert ytd_revenue == parse_decimals(
        "1999.00 9999.99 262469.97 99999.99 101799.09 500000.00"
    )
    mom_growth = column(standard.revenue_month_growth(star), "mom_pct")
    assert mom_growth == parse_decimals("- 400.25 2424.70 -60.39 -98.20 27691.67")


def test_monthly_revenue_has_no_anomalies(star):
    monthly_df = standard.monthly_revenue_anomalies(star)
    assert column(monthly_df, "z_score") == parse_decimals(
        "1.78 0.72 0.71 0.67 0.54 0.22"
    )
    distinct_stats = set(
        collect_sorted(monthly_df, "mean_revenue", "std_revenue", "status")
    )
    assert distinct_stats == {(*parse_decimals("144378.01 199388.20"), "OK")}


def test_product_revenue_shares(star):
    shares_df = standard.product_revenue_shares(star).orderBy("product_name")
    assert column(shares_df, "global_share_pct") == parse_decimals(
        "1.15 11.54 0.29 28.86 0.44 57.72"
    )
    assert column(shares_df, "category_share_pct") == parse_decimals(
        "100 97.59 2.41 100 100 100"
    )


@pytest.mark.parametrize(
    ("name", "row_count", "groupings"),
    [
        ("rollup_time", 17, 4),
        ("rollup_product", 12, 3),
        ("cube_year_category_location", 39, 8),
        ("grouping_sets_revenue", 16, 4),
        ("product_ranks_by_year", 7, 1),
    ],
)
def test_each_grouping_set_sums_to_total_revenue(star, name, row_count, groupings):
    revenue = column(standard.STANDARD_REPORTS[name](star), "revenue")
    assert (len(revenue), sum(revenue)) == (row_count, groupings * Decimal("866268.06"))


def test_historical_orders_match_no_customer_version_without_backdating(sources, store):
    refresh(store, sources, [BUILD_DAY], LoadPolicy(history_start=None))
    assert (store.state("dim_customer").rows, store.state("fact_sales").rows) == (4, 0)
