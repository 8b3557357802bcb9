from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import explode, lit, sequence

from starmart.operators.outliers import score_groups, score_series
from starmart.plans.audits.loads import payment_fanout
from starmart.plans.reports import customers, finance, periods, products, standard
from starmart.plans.reports.export import export_reports
from starmart.plans.warehouse.source_star import SourceStar
from starmart.plans.warehouse.star import StoredStar
from starmart.plans.warehouse.temporary import build_single_load_warehouse
from starmart.sources.store import TableStore
from tests.small_shop import (
    category_row,
    line,
    order,
    payment_row,
    product_row,
    make_small_sources,
)
from tests.support import collect_sorted, settings


def nulls_last_key(value):
    """Return a sort key that orders nulls last."""
    return value is None, value


REPORT_SORT_KEYS = {
    "yearly_summary": lambda r: r["year"],
    "rollup_time": lambda r: [
        nulls_last_key(r[name]) for name in ("year", "quarter", "month_num")
    ],
    "rollup_product": lambda r: (nulls_last_key(r["category_name"]), -r["revenue"]),
    "cube_year_category_location": lambda r: (
        nulls_last_key(r["year"]),
        nulls_last_key(r["category_name"]),
    ),
    "grouping_sets_revenue": lambda r: (
        nulls_last_key(r["year"]),
        nulls_last_key(r["quarter"]),
    ),
    "product_ranks_by_year": lambda r: (r["year"], r["rnk"]),
    "revenue_year_to_date": lambda r: (r["year"], r["month_num"]),
    "revenue_month_growth": lambda r: (r["year"], r["month_num"]),
    "product_revenue_shares": lambda r: (r["category_name"], -r["revenue"]),
    "monthly_revenue_anomalies": lambda r: -r["z_score"],
}


@pytest.fixture(scope="module")
def stored(spark, awkward_dir):
    return StoredStar(build_single_load_warehouse(spark, awkward_dir))


@pytest.fixture(scope="module")
def pack(spark, stored, tmp_path_factory):
    """Return a store of reports that overwrote an earlier export, with several files per report."""
    output_store = TableStore(spark, str(tmp_path_factory.mktemp("pack")))
    output_store.commit(output_store.stage("yearly_summary", spark.range(3)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_reports(stored, output_store)
    return output_store


def make_monthly_star(spark, revenue_by_month):
    """Build a star schema with one sale in each of the given months."""
    indexed_sales = list(enumerate(revenue_by_month.items()))
    return SourceStar(
        make_small_sources(
            spark,
            sales_orders=[order(n, f"{month}-15") for n, (month, _) in indexed_sales],
            order_items=[line(n, n, price=price) for n, (_, price) in indexed_sales],
            payments=[payment_row(n, n) for n, _ in indexed_sales],
        )
    )


@pytest.mark.parametrize("name", standard.STANDARD_REPORTS)
def test_exported_files_are_sorted_and_match_report_computed_from_sources(
    spark, awkward_dir, pack, name
):
    [folder] = pack.folders(name)
    files = sorted(Path(folder).glob("*.parquet"))
    exported_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert exported_rows == sorted(exported_rows, key=REPORT_SORT_KEYS[name])
    expected_df = standard.STANDARD_REPORTS[name](SourceStar.over(spark, awkward_dir))
    assert exported_rows == [row.asDict() for row in expected_df.collect()]


@pytest.mark.parametrize(
    "report",
    [
        customers.revenue_by_age_and_region,
        customers.status_then_and_now,
        finance.margin_by_currency,
        finance.surcharge_by_method,
        finance.revenue_bridge,
        periods.revenue_by_kind_of_day,
        payment_fanout,
        lambda star: products.find_unsold_products(star, 2026),
    ],
)
def test_other_reports_match_between_stored_and_source_star(
    spark, awkward_dir, stored, report
):
    assert collect_sorted(report(stored)) == collect_sorted(
        report(SourceStar.over(spark, awkward_dir))
    )


def test_report_scans_only_required_tables_and_columns(
    spark, awkward_dir, stored, capsys
):
    standard.revenue_year_to_date(stored).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 2
    assert "struct<date_key:int,revenue:decimal(14,2)>" in plan

    standard.revenue_year_to_date(SourceStar.over(spark, awkward_dir)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "struct<customer_id:bigint,is_banned:int>" in plan
    assert "GreaterThanOrEqual(order_date,2018-01-01)" in plan
    assert "Python" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("by", ["year", "category_name", "product_name"])
def test_amount_overflow_fails_report_only_if_line_counts_as_sale(spark, by):
    def collect_revenue(second_order):
        sources = make_small_sources(
            spark,
            sales_orders=[order(1), second_order],
            order_items=[line(1), line(2, 2), line(3, 2, "999999999", "999999999999")],
            payments=[payment_row(1), payment_row(2, 2)],
        )
        return collect_sorted(SourceStar(sources).totals([by], "revenue"), "revenue")

    assert collect_revenue(order(2, status="cancelled")) == [(10,)]
    with pytest.raises(PySparkException, match="revenue exceeds"):
        collect_revenue(order(2))


def test_growth_skips_missing_months_and_is_null_after_zero_revenue(spark):
    star = make_monthly_star(
        spark, {"2023-01": "0", "2023-03": "10", "2024-01": "15", "2025-03": "5"}
    )
    mom_growth = standard.revenue_month_growth(star).collect()
    assert [row.mom_pct for row in mom_growth] == [
        None,
        None,
        Decimal("50.00"),
        Decimal("-66.67"),
    ]
    yoy_growth = [row[3:] for row in periods.year_growth(star).collect()]
    assert yoy_growth == [(None, None), (None, None), (0, None), (None, None)]


def test_single_month_has_null_z_score_and_spike_is_flagged(spark):
    single_month_df = standard.monthly_revenue_anomalies(
        make_monthly_star(spark, {"2024-01": "7"})
    )
    assert collect_sorted(single_month_df) == [(2024, 1, 7, 7, 0, None, "OK")]
    revenue_by_month = {f"2024-0{month}": "100" for month in range(1, 6)} | {
        "2024-06": "1000"
    }
    spike = standard.monthly_revenue_anomalies(
        make_monthly_star(spark, revenue_by_month)
    ).first()
    assert spike[1:] == (6, 1000, 250, Decimal("367.42"), Decimal("2.04"), "ANOMALIA!")


def test_category_with_zero_revenue_has_null_shares(spark):
    sources = make_small_sources(
        spark,
        categories=[category_row(1, "Charms"), category_row(2, "Gifts")],
        products=[product_row(1), product_row(2), product_row(3, category_id=2)],
        order_items=[
            line(1),
            line(2, price="20", product_id=2),
            line(3, price="0", product_id=3),
        ],
    )
    assert [
        row[2:]
        for row in standard.product_revenue_shares(SourceStar(sources)).collect()
    ] == [
        (20, Decimal("66.67"), Decimal("66.67")),
        (10, Decimal("33.33"), Decimal("33.33")),
        (0, 0, None),
    ]


@pytest.mark.parametrize("score", [score_series, score_groups])
def test_outlier_detection_is_exact_at_threshold_and_handles_large_values(spark, score):
    groups = {
        "on the limit": ["0.20", "0.40", *["0.30"] * 7],
        "just beyond": ["0.20", "0.40", *["0.30"] * 8],
        "equal": ["0.10"] * 7,
        "single": ["5"],
        "huge": ["9e20", *["1e20"] * 8],
    }
    rows = [
        (name, Decimal(value)) for name, values in groups.items() for value in values
    ]
    scored_df = score(
        spark.createDataFrame(rows, "name string, x decimal(24,2)"), ["name"], "x"
    )
    assert collect_sorted(scored_df.filter("is_outlier"), "name", "x") == [
        ("huge", Decimal("9e20")),
        ("just beyond", Decimal("0.20")),
        ("just beyond", Decimal("0.40")),
    ]


@pytest.mark.parametrize(
    "report",
    [
        standard.STANDARD_REPORTS["rollup_product"],
        standard.STANDARD_REPORTS["product_ranks_by_year"],
        standard.STANDARD_REPORTS["product_revenue_shares"],
        standard.yearly_summary,
        products.best_sellers,
        products.monthly_trend,
    ],
)
def test_total_per_product_and_order_can_exceed_64_bits(spark, report):
    price = Decimal("999999999999.99")
    sources = make_small_sources(spark, order_items=[line(1, price=price)])
    item_ids = explode(sequence(lit(1).cast("bigint"), lit(100_000)))
    sources["order_items"] = sources["order_items"].withColumn("item_id", item_ids)
    assert set(collect_sorted(report(SourceStar(sources)), "revenue")) == {
        (100_000 * price,)
    }


def test_revenue_bridge_separates_new_and_lost_products_from_volume_and_price_effects(
    spark,
):
    sources = make_small_sources(
        spark,
        products=[product_row(key) for key in (1, 2, 3)],
        sales_orders=[order(1, "2018-06-01"), order(2, "2019-06-01")],
        payments=[payment_row(1, 1), payment_row(2, 2)],
        order_items=[
            line(1, 1, quantity="2", price="10"),
            line(2, 1, price="7", product_id=2),
            line(3, 2, quantity="3.5", price="12"),
            line(4, 2, price="5", product_id=3),
        ],
    )
    assert collect_sorted(finance.revenue_bridge(SourceStar(sources))) == [
        (2019, "Charms", 27, 5, -7, 15, 7, 47),
        (2020, "Charms", 47, 0, -47, 0, 0, 0),
    ]
