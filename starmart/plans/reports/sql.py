"""DuckDB SQL equivalents of the reports over the input tables. Row order is unspecified."""

from starmart.plans.history.sql import DAILY_HISTORY, rounded_ratio_sql
from starmart.plans.warehouse.sql import (
    CALENDAR_LOAD,
    FACTS,
    YEARLY_LOAD_CTES,
    age_group_sql,
)


def build_outliers_sql(query: str, partition_by: str, measure: str) -> str:
    """Build SQL that adds the group mean, standard deviation, z-score and an outlier flag.

    The flag uses exact integer arithmetic to test for more than two standard deviations.
    """
    return f"""
    SELECT *, total::DOUBLE / n AS mean,
           coalesce(sqrt((spread * 0.0001)::DOUBLE / nullif(n * (n - 1), 0)), 0) AS deviation,
           (distance * 0.01)::DOUBLE / (n * nullif(deviation, 0)) AS z_score,
           distance * distance * (n - 1) > 4 * n * spread AS is_outlier
    FROM (SELECT *, count(*) OVER peers AS n, sum({measure}) OVER peers AS total,
                 abs(n * cents - sum(cents) OVER peers) AS distance,
                 n * sum(cents * cents) OVER peers
                     - sum(cents) OVER peers * sum(cents) OVER peers AS spread
          FROM (SELECT *, ({measure} * 100)::HUGEINT AS cents FROM ({query}))
          WINDOW peers AS (PARTITION BY {partition_by}))"""


_REVENUE = "sum(revenue)::DECIMAL(24,2) AS revenue"
_PROFIT = "sum(profit)::DECIMAL(24,2) AS profit"
_UNITS = "sum(quantity)::DECIMAL(22,3) AS units"
_MONTHLY_REVENUE = f"SELECT year, month_num, {_REVENUE} FROM facts GROUP BY ALL"


def _growth_pct_sql(prev_col: str) -> str:
    return rounded_ratio_sql(f"(revenue - {prev_col}) * 100", prev_col)


# The standard reports read the relations ``facts`` and ``tiered_facts`` (facts plus loyalty tier).
_STANDARD_QUERIES = {
    "yearly_summary": f"""
SELECT year, count(*) AS line_count, {_UNITS}, {_REVENUE}, {_PROFIT},
       {rounded_ratio_sql("sum(revenue)", "count(*)")}::DECIMAL(14,2) AS avg_line_revenue
FROM facts GROUP BY year""",
    "rollup_time": f"""
SELECT year, quarter, month_num, {_REVENUE}, {_PROFIT}
FROM facts GROUP BY ROLLUP (year, quarter, month_num) HAVING count(*) > 0""",
    "rollup_product": f"""
SELECT category_name, product_name, {_REVENUE}, {_UNITS}
FROM facts GROUP BY ROLLUP (category_name, product_name) HAVING count(*) > 0""",
    "cube_year_category_location": f"""
SELECT year, category_name, dimension, {_REVENUE}, count(*) AS line_count,
       (year IS NULL)::INT AS g_year, (category_name IS NULL)::INT AS g_category,
       (dimension IS NULL)::INT AS g_dimension
FROM facts GROUP BY CUBE (year, category_name, dimension) HAVING count(*) > 0""",
    "grouping_sets_revenue": f"""
SELECT year, quarter, NULL::VARCHAR AS category_name, NULL::VARCHAR AS loyalty_tier, {_REVENUE}
FROM facts GROUP BY year, quarter
UNION ALL BY NAME SELECT category_name, {_REVENUE} FROM facts GROUP BY ALL
UNION ALL BY NAME SELECT loyalty_tier, {_REVENUE} FROM tiered_facts GROUP BY ALL
UNION ALL BY NAME SELECT {_REVENUE} FROM facts HAVING count(*) > 0""",
    "product_ranks_by_year": f"""
SELECT *, rank() OVER best AS rnk, dense_rank() OVER best AS dense_rnk,
       row_number() OVER (PARTITION BY year ORDER BY revenue DESC, product_name) AS row_num
FROM (SELECT year, product_name, {_REVENUE} FROM facts GROUP BY ALL)
WINDOW best AS (PARTITION BY year ORDER BY revenue DESC)""",
    "revenue_year_to_date": f"""
SELECT m.*, sum(e.revenue)::DECIMAL(24,2) AS ytd_revenue
FROM ({_MONTHLY_REVENUE}) m JOIN ({_MONTHLY_REVENUE}) e ON e.year = m.year AND e.month_num <= m.month_num
GROUP BY ALL""",
    "revenue_month_growth": f"""
SELECT *, {_growth_pct_sql("prev_revenue")} AS mom_pct
FROM (SELECT m.*, e.revenue AS prev_revenue FROM ({_MONTHLY_REVENUE}) m
      ASOF LEFT JOIN ({_MONTHLY_REVENUE}) e ON m.year * 12 + m.month_num > e.year * 12 + e.month_num)""",
    "product_revenue_shares": f"""
SELECT category_name, product_name, revenue,
       {rounded_ratio_sql("revenue * 100", "SELECT sum(revenue) FROM facts")} AS global_share_pct,
       {rounded_ratio_sql("revenue * 100", "category_revenue")} AS category_share_pct
FROM (SELECT category_name, product_name, {_REVENUE} FROM facts GROUP BY ALL)
JOIN (SELECT category_name, sum(revenue) AS category_revenue FROM facts GROUP BY ALL)
    USING (category_name)""",
    "monthly_revenue_anomalies": f"""
SELECT year, month_num, revenue, {rounded_ratio_sql("total", "n")} AS mean_revenue,
       deviation::DECIMAL(24,2) AS std_revenue, z_score::DECIMAL(10,2) AS z_score,
       if(is_outlier, 'ANOMALIA!', 'OK') AS status
FROM ({build_outliers_sql(_MONTHLY_REVENUE, "true", "revenue")})""",
}

_TIERED_FACTS = f"""{FACTS}, {DAILY_HISTORY},
tiered_facts AS (
    SELECT facts.*, loyalty_tier, soul_status FROM facts JOIN history USING (customer_id)
    WHERE order_date BETWEEN valid_from AND valid_to
)"""

YEARLY_SUMMARY = f"WITH {FACTS} {_STANDARD_QUERIES['yearly_summary']}"
ROLLUP_TIME = f"WITH {FACTS} {_STANDARD_QUERIES['rollup_time']}"
ROLLUP_PRODUCT = f"WITH {FACTS} {_STANDARD_QUERIES['rollup_product']}"
CUBE_YEAR_CATEGORY_LOCATION = (
    f"WITH {FACTS} {_STANDARD_QUERIES['cube_year_category_location']}"
)
GROUPING_SETS_REVENUE = (
    f"WITH RECURSIVE {_TIERED_FACTS} {_STANDARD_QUERIES['grouping_sets_revenue']}"
)
PRODUCT_RANKS_BY_YEAR = f"WITH {FACTS} {_STANDARD_QUERIES['product_ranks_by_year']}"
REVENUE_YEAR_TO_DATE = f"WITH {FACTS} {_STANDARD_QUERIES['revenue_year_to_date']}"
REVENUE_MONTH_GROWTH = f"WITH {FACTS} {_STANDARD_QUERIES['revenue_month_growth']}"
PRODUCT_REVENUE_SHARES = f"WITH {FACTS} {_STANDARD_QUERIES['product_revenue_shares']}"
MONTHLY_REVENUE_ANOMALIES = (
    f"WITH {FACTS} {_STANDARD_QUERIES['monthly_revenue_anomalies']}"
)

REPORT_PACK_EXPORT = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES},
facts AS MATERIALIZED (
    SELECT f.*, p.name AS product_name, category_name, dimension
    FROM loaded_facts f JOIN final_products p USING (product_id) JOIN final_stores USING (store_id)
),
tiered_facts AS (FROM facts)
""" + "UNION ALL".join(
    f"""
SELECT '{name}' AS report_name, count(*) AS row_count, sum(revenue)::DECIMAL(24,2) AS revenue_sum,
       max(revenue) AS revenue_max FROM ({query})
""" for name, query in _STANDARD_QUERIES.items()
)

REVENUE_YEAR_GROWTH = f"""
WITH {FACTS}, months AS ({_MONTHLY_REVENUE})
SELECT *, {_growth_pct_sql("prior_revenue")} AS yoy_pct
FROM months
LEFT JOIN (SELECT year + 1 AS year, month_num, revenue AS prior_revenue FROM months)
    USING (year, month_num)
"""

CALENDAR_FLAG_REVENUE = f"""
WITH {FACTS},
kinds AS (
    SELECT d.year, is_weekend, is_full_moon, is_cursed_day, count(DISTINCT full_date) AS day_count,
           count(item_id) AS fact_count, coalesce(sum(revenue), 0)::DECIMAL(24,2) AS revenue
    FROM ({CALENDAR_LOAD}) d LEFT JOIN facts ON order_date = full_date
    WHERE d.year BETWEEN 2018 AND 2025 GROUP BY ALL
)
SELECT *, {rounded_ratio_sql("revenue", "day_count")} AS revenue_per_day FROM kinds
"""

_STORE_DAILY_REVENUE = (
    f"SELECT store_id, year, order_date, {_REVENUE} FROM facts GROUP BY ALL"
)

STORE_DAILY_ANOMALIES = f"""
WITH {FACTS}
SELECT store_id, order_date, revenue, mean AS mean_revenue, deviation AS std_revenue, z_score
FROM ({build_outliers_sql(_STORE_DAILY_REVENUE, "store_id, year", "revenue")}) WHERE is_outlier
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {FACTS}
SELECT *, rank() OVER (PARTITION BY year, category_name ORDER BY revenue DESC) AS rnk
FROM (SELECT year, category_name, product_id, product_name, {_REVENUE} FROM facts GROUP BY ALL)
QUALIFY rnk <= 10
"""

PRODUCT_MONTHLY_TREND = f"""
WITH {FACTS},
trend AS (
    SELECT *, (sum(revenue) OVER in_year)::DECIMAL(24,2) AS ytd_revenue,
           lag(revenue) OVER (PARTITION BY product_id ORDER BY year, month_num) AS prev_revenue
    FROM (SELECT product_id, year, month_num, {_REVENUE} FROM facts GROUP BY ALL)
    WINDOW in_year AS (PARTITION BY product_id, year ORDER BY month_num)
)
SELECT *, {_growth_pct_sql("prev_revenue")} AS mom_pct FROM trend
"""

UNSOLD_PRODUCTS = f"""
WITH {FACTS}
SELECT p.product_id, p.name AS product_name, g.name AS category_name,
       count(item_id) AS fact_count, max(order_date) AS last_sold
FROM products p JOIN categories g USING (category_id)
LEFT JOIN facts f ON f.product_id = p.product_id
WHERE is_active = 1 GROUP BY ALL HAVING count(*) FILTER (year = 2025) = 0
"""

REVENUE_BY_PREVIOUS_CATEGORY = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES}
SELECT category_name, prev_category_name, count(DISTINCT product_id) AS product_count, {_REVENUE},
       sum(if(order_date < category_changed_at, revenue, 0))::DECIMAL(24,2) AS revenue_before_change
FROM loaded_facts JOIN final_products USING (product_id) GROUP BY ALL
"""

_ANCESTORS = """
ancestors(category_id, ancestor_id) AS (
    SELECT category_id, category_id FROM categories
    UNION
    SELECT a.category_id, g.parent_id
    FROM ancestors a JOIN categories g ON g.category_id = a.ancestor_id
    WHERE g.parent_id IS NOT NULL
)"""

CATEGORY_PATHS = f"""
WITH RECURSIVE {_ANCESTORS},
rooted(category_id, root_id, depth, path, max_danger) AS (
    SELECT category_id, category_id, 0, name, danger_level FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT g.category_id, root_id, depth + 1, path || ' > ' || name,
           greatest(max_danger, danger_level)
    FROM rooted r JOIN categories g ON g.parent_id = r.category_id
),
broken AS (
    SELECT category_id FROM ancestors WHERE ancestor_id NOT IN (SELECT category_id FROM categories)
)
SELECT category_id,
       if(depth IS NOT NULL, 'rooted', if(category_id IN (FROM broken), 'broken', 'loop')) outcome,
       root_id, depth, path, max_danger
FROM categories LEFT JOIN rooted USING (category_id)
"""

CATEGORY_TREE_REVENUE = f"""
WITH RECURSIVE {FACTS}, {_ANCESTORS}
SELECT g.category_id, g.name AS category_name, count(*) AS tree_size,
       coalesce(sum(revenue) FILTER (a.category_id = g.category_id), 0)::DECIMAL(24,2) own_revenue,
       coalesce(sum(revenue), 0)::DECIMAL(24,2) AS tree_revenue
FROM categories g
JOIN ancestors a ON a.ancestor_id = g.category_id
LEFT JOIN (SELECT category_id, {_REVENUE} FROM facts GROUP BY ALL) f
    ON f.category_id = a.category_id
GROUP BY g.category_id, g.name
"""

CUSTOMER_REVENUE_RANKS = f"""
WITH {FACTS},
ranks AS (
    SELECT *, rank() OVER best AS rnk, dense_rank() OVER best AS dense_rnk,
           (sum(revenue) OVER best)::DECIMAL(24,2) AS cumulative_revenue
    FROM (SELECT customer_id, {_REVENUE} FROM facts GROUP BY ALL)
    WINDOW best AS (ORDER BY revenue DESC)
)
SELECT *, {rounded_ratio_sql("cumulative_revenue * 100", "sum(revenue) OVER ()")} AS cumulative_pct
FROM ranks
"""

CUSTOMER_RUNNING_REVENUE = f"""
WITH {FACTS}
SELECT order_id, customer_id, order_date, row_number() OVER so_far AS order_no, revenue,
       (sum(revenue) OVER so_far)::DECIMAL(24,2) AS running_revenue,
       (order_date - lag(order_date) OVER so_far)::INT AS days_since_previous
FROM (SELECT order_id, customer_id, order_date, {_REVENUE} FROM facts GROUP BY ALL)
WINDOW so_far AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

REVENUE_BY_AGE_AND_REGION = f"""
WITH {FACTS},
buyers AS (
    SELECT customer_id, region, {age_group_sql("DATE '2026-01-01'")} AS age_group FROM customers
)
SELECT region, age_group, grouping(region)::INT AS g_region, grouping(age_group)::INT AS g_age,
       count(DISTINCT customer_id) AS buyer_count, {_REVENUE}
FROM facts JOIN buyers USING (customer_id) GROUP BY CUBE (region, age_group) HAVING count(*) > 0
"""

REVENUE_STATUS_THEN_AND_NOW = f"""
WITH RECURSIVE {_TIERED_FACTS}
SELECT f.soul_status AS status_then, h.soul_status AS status_now, count(*) AS fact_count,
       count(DISTINCT customer_id) AS customer_count, {_REVENUE}
FROM tiered_facts f JOIN history h USING (customer_id) WHERE h.is_current = 1 GROUP BY ALL
"""

MARGIN_BY_CURRENCY = f"""
WITH {FACTS}
SELECT year, currency, count(*) AS fact_count, count(*) FILTER (profit < 0) AS loss_count,
       {_REVENUE}, sum(cost)::DECIMAL(24,2) AS cost, {_PROFIT},
       {rounded_ratio_sql("sum(profit) * 100", "sum(revenue)")} AS margin_pct
FROM facts GROUP BY year, currency
"""

PAYMENT_RISK_SURCHARGE = f"""
WITH {FACTS}
SELECT year, method_code,
       CASE method_code WHEN 'blik' THEN 'low' WHEN 'golden_coins' THEN 'medium'
            WHEN 'karma_points' THEN 'high' WHEN 'dark_card' THEN 'high'
            ELSE 'eternal' END AS risk_level,
       count(*) AS fact_count, count(*) FILTER (soul_fraction <> 0) AS surcharged_count, {_REVENUE},
       sum(soul_equivalent_usd)::DECIMAL(24,2) AS soul_equivalent_usd
FROM facts GROUP BY ALL
"""

# Exact baselines for the two sketch-based approximate reports.
EXACT_BUYERS_CUBE = f"""
WITH {FACTS}
SELECT year, category_name, dimension, count(*) AS fact_count,
       count(DISTINCT customer_id) AS buyers, count(DISTINCT order_id) AS orders
FROM facts GROUP BY CUBE (year, category_name, dimension) HAVING count(*) > 0
"""

SORTED_LINE_REVENUES = f"""
WITH {FACTS}
SELECT year, dimension, list(revenue ORDER BY revenue) AS revenues FROM facts GROUP BY ALL
"""

PRODUCT_BASKET_AFFINITY = f"""
WITH {FACTS},
baskets AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders,
           count(DISTINCT order_id) OVER () AS all_orders
    FROM (SELECT DISTINCT order_id, product_id FROM facts)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b, pair_orders / a.all_orders AS support,
       pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
       pair_orders * a.all_orders / (orders_a * orders_b) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b, a.all_orders HAVING pair_orders >= 2
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {FACTS},
bought AS (
    SELECT customer_id, revenue, date_trunc('month', order_date)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM facts
),
months AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(cohort_month, DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month
    FROM bought GROUP BY cohort_month
),
active AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, coalesce(sum(revenue), 0) AS takings
    FROM months LEFT JOIN bought USING (cohort_month, month) GROUP BY ALL
)
SELECT * EXCLUDE (takings),
       ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5,2)
           AS retention_pct,
       takings::DECIMAL(24,2) AS revenue,
       (sum(takings) OVER (PARTITION BY cohort_month ORDER BY months_since))::DECIMAL(24,2)
           AS cumulative_revenue
FROM active
"""

REVENUE_BRIDGE = f"""
WITH {FACTS},
sales AS (SELECT category_name, product_id, year, {_UNITS}, {_REVENUE} FROM facts GROUP BY ALL),
earlier AS (
    SELECT category_name, product_id, year + 1 AS year, units AS prev_units, revenue AS was,
           {rounded_ratio_sql("revenue * 1000", "units * 1000")} AS price
    FROM sales
),
paired AS (
    SELECT *, round(price * (units - prev_units), 2) AS volume
    FROM sales FULL JOIN earlier USING (category_name, product_id, year)
)
SELECT year, category_name, coalesce(sum(was), 0)::DECIMAL(24,2) AS prev_revenue,
       sum(if(was IS NULL, revenue, 0))::DECIMAL(24,2) AS new_products,
       sum(if(revenue IS NULL, -was, 0))::DECIMAL(24,2) AS lost_products,
       coalesce(sum(volume), 0)::DECIMAL(24,2) AS volume_effect,
       coalesce(sum(revenue - was - volume), 0)::DECIMAL(24,2) AS price_effect,
       coalesce(sum(revenue), 0)::DECIMAL(24,2) AS revenue
FROM paired WHERE year BETWEEN 2019 AND 2025 GROUP BY ALL
"""
