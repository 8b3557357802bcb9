"""Compare every job that has an exact result with its reference SQL on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.plans.audits import jobs as audits
from starmart.plans.audits import sql as audits_sql
from starmart.plans.history import jobs as history
from starmart.plans.history import sql as history_sql
from starmart.plans.learning import jobs as learning
from starmart.plans.learning import sql as learning_sql
from starmart.plans.payments import jobs as payments
from starmart.plans.payments import sql as payments_sql
from starmart.plans.quality import jobs as quality
from starmart.plans.quality import sql as quality_sql
from starmart.plans.reports import jobs as reports
from starmart.plans.reports import sql as reports_sql
from starmart.plans.warehouse import jobs as warehouse
from starmart.plans.warehouse import sql as warehouse_sql
from starmart.streaming import jobs as streaming
from starmart.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

EXACT_MATCH_JOBS = [
    (warehouse.warehouse_build, warehouse_sql.WAREHOUSE_BUILD),
    (warehouse.warehouse_refresh, warehouse_sql.WAREHOUSE_REFRESH),
    (warehouse.warehouse_restart, warehouse_sql.WAREHOUSE_RESTART),
    (warehouse.warehouse_reset, warehouse_sql.WAREHOUSE_RESET),
    (warehouse.warehouse_statistics, warehouse_sql.WAREHOUSE_STATISTICS),
    (warehouse.calendar_load, warehouse_sql.CALENDAR_LOAD),
    (warehouse.dimension_snapshot_publish, warehouse_sql.DIMENSION_SNAPSHOT_PUBLISH),
    (warehouse.fact_load_rejects, warehouse_sql.FACT_LOAD_REJECTS),
    (warehouse.fact_load_first_payment, warehouse_sql.FACT_LOAD_FIRST_PAYMENT),
    (warehouse.fact_load_all_or_nothing, warehouse_sql.FACT_LOAD_ALL_OR_NOTHING),
    (warehouse.monthly_summary_upsert, warehouse_sql.MONTHLY_SUMMARY_UPSERT),
    (warehouse.fact_reversal_load, warehouse_sql.NET_SALES),
    (warehouse.fact_customer_rekey, warehouse_sql.FACT_CUSTOMER_REKEY),
    (warehouse.surrogate_key_assign, warehouse_sql.SURROGATE_KEY_ASSIGN),
    (warehouse.fact_year_partitions, warehouse_sql.FACT_YEAR_PARTITIONS),
    (warehouse.fact_clustered_layout, warehouse_sql.FACT_CLUSTERED_LAYOUT),
    (warehouse.fact_store_method_slices, warehouse_sql.FACT_STORE_METHOD_SLICES),
    (warehouse.source_order_layout, warehouse_sql.SOURCE_ORDER_LAYOUT),
    (warehouse.changed_orders_reload, warehouse_sql.CHANGED_ORDERS_RELOAD),
    (warehouse.dimension_checked_load, warehouse_sql.DIMENSION_CHECKED_LOAD),
    (warehouse.fact_lookup, warehouse_sql.FACT_LOOKUP),
    (reports.yearly_summary, reports_sql.YEARLY_SUMMARY),
    (reports.rollup_time, reports_sql.ROLLUP_TIME),
    (reports.rollup_product, reports_sql.ROLLUP_PRODUCT),
    (reports.cube_year_category_location, reports_sql.CUBE_YEAR_CATEGORY_LOCATION),
    (reports.grouping_sets_revenue, reports_sql.GROUPING_SETS_REVENUE),
    (reports.product_ranks_by_year, reports_sql.PRODUCT_RANKS_BY_YEAR),
    (reports.revenue_year_to_date, reports_sql.REVENUE_YEAR_TO_DATE),
    (reports.revenue_month_growth, reports_sql.REVENUE_MONTH_GROWTH),
    (reports.product_revenue_shares, reports_sql.PRODUCT_REVENUE_SHARES),
    (reports.monthly_revenue_anomalies, reports_sql.MONTHLY_REVENUE_ANOMALIES),
    (reports.report_pack_export, reports_sql.REPORT_PACK_EXPORT),
    (reports.revenue_year_growth, reports_sql.REVENUE_YEAR_GROWTH),
    (reports.calendar_flag_revenue, reports_sql.CALENDAR_FLAG_REVENUE),
    (reports.store_daily_anomalies, reports_sql.STORE_DAILY_ANOMALIES),
    (reports.top_products_per_category, reports_sql.TOP_PRODUCTS_PER_CATEGORY),
    (reports.product_monthly_trend, reports_sql.PRODUCT_MONTHLY_TREND),
    (reports.unsold_products, reports_sql.UNSOLD_PRODUCTS),
    (reports.revenue_by_previous_category, reports_sql.REVENUE_BY_PREVIOUS_CATEGORY),
    (reports.category_paths, reports_sql.CATEGORY_PATHS),
    (reports.category_tree_revenue, reports_sql.CATEGORY_TREE_REVENUE),
    (reports.customer_revenue_ranks, reports_sql.CUSTOMER_REVENUE_RANKS),
    (reports.customer_running_revenue, reports_sql.CUSTOMER_RUNNING_REVENUE),
    (reports.revenue_by_age_and_region, reports_sql.REVENUE_BY_AGE_AND_REGION),
    (reports.revenue_status_then_and_now, reports_sql.REVENUE_STATUS_THEN_AND_NOW),
    (reports.margin_by_currency, reports_sql.MARGIN_BY_CURRENCY),
    (reports.payment_risk_surcharge, reports_sql.PAYMENT_RISK_SURCHARGE),
    (reports.revenue_bridge, reports_sql.REVENUE_BRIDGE),
    (reports.product_basket_affinity, reports_sql.PRODUCT_BASKET_AFFINITY),
    (reports.customer_cohort_retention, reports_sql.CUSTOMER_COHORT_RETENTION),
    (history.customer_history_backfill, history_sql.CUSTOMER_HISTORY),
    (history.orders_point_in_time, history_sql.ORDERS_POINT_IN_TIME),
    (history.customer_change_detection, history_sql.CUSTOMER_CHANGE_DETECTION),
    (history.tier_transitions, history_sql.TIER_TRANSITIONS),
    (history.tier_headcount_by_month, history_sql.TIER_HEADCOUNT_BY_MONTH),
    (audits.unloaded_lines_audit, audits_sql.UNLOADED_LINES_AUDIT),
    (audits.stale_facts_audit, audits_sql.STALE_FACTS_AUDIT),
    (audits.payment_fanout_audit, audits_sql.PAYMENT_FANOUT_AUDIT),
    (audits.payment_reconciliation, audits_sql.PAYMENT_RECONCILIATION),
    (audits.late_lines_profile, audits_sql.LATE_LINES_PROFILE),
    (audits.line_price_outliers, audits_sql.LINE_PRICE_OUTLIERS),
    (audits.double_entry_audit, audits_sql.DOUBLE_ENTRY_AUDIT),
    (audits.load_reconciliation, audits_sql.LOAD_RECONCILIATION),
    (audits.cost_restatement, audits_sql.COST_RESTATEMENT),
    (audits.customer_history_audit, audits_sql.CUSTOMER_HISTORY_AUDIT),
    (audits.customer_drift_audit, audits_sql.CUSTOMER_DRIFT_AUDIT),
    (payments.allocated_revenue_by_method, payments_sql.ALLOCATED_REVENUE_BY_METHOD),
    (payments.order_settlement, payments_sql.ORDER_SETTLEMENT),
    (payments.receivables_aging, payments_sql.RECEIVABLES_AGING),
    (quality.source_ingest, quality_sql.SOURCE_INGEST),
    (quality.intake_typed_customers, quality_sql.INTAKE_TYPED_CUSTOMERS),
    (quality.intake_typed_lines, quality_sql.INTAKE_TYPED_LINES),
    (quality.check_required, quality_sql.CHECK_REQUIRED),
    (quality.check_types, quality_sql.CHECK_TYPES),
    (quality.check_ranges, quality_sql.CHECK_RANGES),
    (quality.check_domains, quality_sql.CHECK_DOMAINS),
    (quality.check_primary_keys, quality_sql.CHECK_PRIMARY_KEYS),
    (quality.check_unique_email, quality_sql.CHECK_UNIQUE_EMAIL),
    (quality.check_foreign_keys, quality_sql.CHECK_FOREIGN_KEYS),
    (quality.source_constraint_audit, quality_sql.SOURCE_CONSTRAINT_AUDIT),
    (quality.warehouse_constraint_audit, warehouse_sql.WAREHOUSE_CONSTRAINT_AUDIT),
    (quality.source_profile, quality_sql.SOURCE_PROFILE),
    (learning.seasonal_revenue_forecast, learning_sql.SEASONAL_REVENUE_FORECAST),
    (streaming.stream_monthly_revenue, streaming_sql.MONTHLY_LOCATION_REVENUE),
    (streaming.stream_intake_validation, quality_sql.VALIDATED_INTAKE),
    (streaming.stream_customer_history, history_sql.CUSTOMER_HISTORY),
    (streaming.stream_product_upsert, streaming_sql.CURRENT_PRODUCTS),
    (streaming.stream_order_payments, streaming_sql.ORDER_PAYMENTS),
]

# These jobs also return a surrogate key, whose values only need to be unique.
SURROGATE_KEY_JOBS = [
    (
        warehouse.payment_method_load,
        warehouse_sql.PAYMENT_METHOD_LOAD,
        "payment_method_key",
    ),
    (warehouse.store_scd1_load, warehouse_sql.STORE_SCD1_LOAD, "store_key"),
    (warehouse.product_scd3_load, warehouse_sql.PRODUCT_SCD3_LOAD, "product_key"),
    (warehouse.customer_scd2_load, warehouse_sql.CUSTOMER_SCD2_LOAD, "customer_key"),
    (warehouse.fact_sales_load, warehouse_sql.FACT_SALES_LOAD, "sale_key"),
    (warehouse.fact_incremental_load, warehouse_sql.FACT_INCREMENTAL_LOAD, "sale_key"),
    (warehouse.fact_load_unbackdated, warehouse_sql.FACT_LOAD_UNBACKDATED, "sale_key"),
    (streaming.stream_fact_load, warehouse_sql.FACT_SALES_LOAD, "sale_key"),
]


# Together, these jobs cover every join that salts its hot keys.
SALTED_JOBS = {
    warehouse.fact_sales_load,
    warehouse.fact_reversal_load,
    warehouse.fact_customer_rekey,
    warehouse.changed_orders_reload,
    warehouse.dimension_checked_load,
    reports.product_basket_affinity,
    reports.yearly_summary,
    reports.rollup_product,
    reports.grouping_sets_revenue,
    reports.margin_by_currency,
    history.orders_point_in_time,
    audits.unloaded_lines_audit,
    audits.payment_fanout_audit,
    audits.line_price_outliers,
    audits.cost_restatement,
    quality.source_ingest,
    quality.source_constraint_audit,
    streaming.stream_monthly_revenue,
    streaming.stream_order_payments,
}

CASES = [
    pytest.param(
        (job, sql, key, session_fixture, data_fixture),
        id=f"{job.__name__}-{data_fixture}",
    )
    for job, sql, key in [
        *((job, sql, None) for job, sql in EXACT_MATCH_JOBS),
        *SURROGATE_KEY_JOBS,
    ]
    for session_fixture, data_fixture in [
        ("spark", "sample_dir"),
        ("spark", "awkward_dir"),
        *([("unbroadcast", "lopsided_dir")] if job in SALTED_JOBS else []),
    ]
]


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected cases concurrently, since one job on small tables leaves cores idle."""

    def run_comparison(job, sql, surrogate_key, session, source_dir):
        assert_matches_sql(
            job(session, source_dir), sql, source_dir, free_key=surrogate_key
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params["case"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case: pool.submit(
                run_comparison, *case[:3], *map(request.getfixturevalue, case[3:])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()
