"""Compare the approximate, sketch-based jobs with exact results."""

from bisect import bisect_left, bisect_right

from starmart.model.source_tables import SOURCE_TABLES
from starmart.operators.profiling import compute_approx_profile, find_frequent_values
from starmart.plans.quality import jobs as quality
from starmart.plans.quality.sql import build_profile_sql
from starmart.plans.reports import jobs as reports
from starmart.plans.reports.sql import EXACT_BUYERS_CUBE, SORTED_LINE_REVENUES
from tests.support import sort_rows, collect_sorted, run_sql


def zip_with_sql_rows(result_df, sql, source_dir):
    return zip(
        collect_sorted(result_df), sort_rows(run_sql(sql, source_dir)[1]), strict=True
    )


def test_distinct_estimates_are_within_five_percent(spark, source_dir):
    exact_sql = build_profile_sql(
        {table.name: table.schema.names for table in SOURCE_TABLES}
    )
    result_df = quality.approx_column_statistics(spark, source_dir)
    for (*exact_fields, estimate), expected in zip_with_sql_rows(
        result_df, exact_sql, source_dir
    ):
        row_count, null_count, distinct_count = expected[2:5]
        assert tuple(exact_fields) == expected[:4]
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count
        assert estimate <= row_count - null_count


def test_buyer_and_order_estimates_are_within_tolerance_in_every_cube_cell(
    spark, source_dir
):
    result_df = reports.approx_buyers_cube(spark, source_dir)
    for actual, expected in zip_with_sql_rows(result_df, EXACT_BUYERS_CUBE, source_dir):
        assert actual[:4] == expected[:4]
        for estimate, exact in zip(actual[4:], expected[4:]):
            assert estimate >= 1 and abs(estimate - exact) <= max(1, 0.05 * exact)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, source_dir):
    result_df = reports.approx_revenue_quantiles(spark, source_dir)
    for actual, (*group_key, revenues) in zip_with_sql_rows(
        result_df, SORTED_LINE_REVENUES, source_dir
    ):
        assert actual[:3] == (*group_key, len(revenues))
        assert list(actual[3:]) == sorted(actual[3:])
        for value, probability in zip(actual[3:], (0.5, 0.9, 0.99)):
            assert value in revenues
            assert bisect_left(revenues, value) <= (probability + 0.005) * len(revenues)
            assert bisect_right(revenues, value) >= (probability - 0.005) * len(
                revenues
            )


def test_reports_all_frequent_keys_and_no_rare_keys(spark, source_dir):
    actual = collect_sorted(quality.approx_frequent_keys(spark, source_dir))
    table_by_column = dict(
        product_id="order_items", customer_id="sales_orders", store_id="sales_orders"
    )
    for column, table in table_by_column.items():
        exact_counts = dict(
            run_sql(f"SELECT {column}, count(*) FROM {table} GROUP BY 1", source_dir)[1]
        )
        total_rows = sum(exact_counts.values())
        reported = [row[2:] for row in actual if row[:2] == (table, column)]
        assert {
            key for key in exact_counts if exact_counts[key] >= 0.01 * total_rows
        } <= {row[0] for row in reported}
        for key, estimate, row_count in reported:
            assert row_count == total_rows and exact_counts[key] >= 0.005 * total_rows
            assert abs(estimate - exact_counts[key]) <= 0.005 * total_rows


def test_sketches_stay_accurate_when_cardinality_far_exceeds_sketch_size(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 150 < 3 THEN -2 WHEN id % 300 = 4 THEN -3 "
        "ELSE id END"
    )
    tables = {"t": spark.range(600_000).selectExpr(f"{key_expr} AS key")}
    frequent_counts = dict(
        collect_sorted(
            find_frequent_values(tables, 0.01), "key_value", "count_estimate"
        )
    )
    assert set(frequent_counts) == {-1, -2}
    assert (
        abs(frequent_counts[-1] - 200_000) < 600
        and abs(frequent_counts[-2] - 8_000) < 600
    )
    assert (
        abs(compute_approx_profile(tables).first().distinct_count - 390_003)
        < 0.03 * 390_003
    )
