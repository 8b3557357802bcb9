"""Registry of the reports that require only a ``Star``, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.plans.reports import (
    baskets,
    customers,
    estimates,
    finance,
    periods,
    products,
)
from starmart.plans.reports.standard import STANDARD_REPORTS
from starmart.plans.warehouse.star import Star

REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    **STANDARD_REPORTS,
    "revenue_year_growth": periods.year_growth,
    "calendar_flag_revenue": periods.revenue_by_kind_of_day,
    "store_daily_anomalies": periods.unusual_store_days,
    "top_products_per_category": products.best_sellers,
    "product_monthly_trend": products.monthly_trend,
    "revenue_by_previous_category": products.reclassified_revenue,
    "product_basket_affinity": baskets.product_affinity,
    "customer_cohort_retention": customers.cohort_retention,
    "customer_revenue_ranks": customers.revenue_ranks,
    "customer_running_revenue": customers.order_histories,
    "revenue_by_age_and_region": customers.revenue_by_age_and_region,
    "revenue_status_then_and_now": customers.status_then_and_now,
    "margin_by_currency": finance.margin_by_currency,
    "payment_risk_surcharge": finance.surcharge_by_method,
    "revenue_bridge": finance.revenue_bridge,
    "approx_buyers_cube": estimates.buyers_cube,
    "approx_revenue_quantiles": estimates.revenue_quantiles,
}
