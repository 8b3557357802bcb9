"""Expected results of the audit jobs, as DuckDB SQL over the source tables."""

from starmart.model.source_tables import METHOD_CODES
from starmart.plans.audits.customers import FROZEN_COLUMNS
from starmart.plans.reports.sql import build_outliers_sql
from starmart.plans.warehouse.sql import (
    FACTS,
    LINE_VALUE,
    YEARLY_LOAD_CTES,
    age_group_sql,
)

UNLOADED_LINES_AUDIT = f"""
WITH {FACTS}
SELECT i.item_id, i.order_id, i.product_id,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN o.status IS NULL THEN 'null_status'
            WHEN o.status = 'cancelled' THEN 'cancelled'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN g.category_id IS NULL THEN 'no_category'
            WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN c.is_banned IS DISTINCT FROM 0 THEN 'banned_customer'
            WHEN s.store_id IS NULL THEN 'no_store'
            WHEN s.is_open IS DISTINCT FROM 1 THEN 'closed_store'
            WHEN i.order_id NOT IN (SELECT order_id FROM payments) THEN 'unpaid'
            WHEN i.order_id NOT IN (SELECT order_id FROM payments WHERE method IN {METHOD_CODES})
                THEN 'no_method'
            WHEN year(o.order_date) NOT BETWEEN 2018 AND 2025 THEN 'outside_calendar'
            WHEN i.quantity <= 0 THEN 'bad_quantity' END AS reason
FROM order_items i
LEFT JOIN sales_orders o ON o.order_id = i.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN categories g ON g.category_id = p.category_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN stores s ON s.store_id = o.store_id
WHERE i.item_id NOT IN (SELECT item_id FROM facts)
"""

STALE_FACTS_AUDIT = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES},
present AS (
    SELECT o.order_id, if(u.update_id IS NULL, o.status, u.status) AS status, u.changed_at
    FROM sales_orders o LEFT JOIN order_updates u ON u.order_id = o.order_id
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT order_id, status, changed_at, min(load_date) AS first_load_date, count(*) AS fact_count,
       sum(revenue)::DECIMAL(24,2) AS revenue, sum(profit)::DECIMAL(24,2) AS profit
FROM loaded_facts JOIN present USING (order_id)
WHERE status IN ('cancelled', 'returned') GROUP BY ALL
"""

PAYMENT_FANOUT_AUDIT = f"""
WITH {FACTS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY item_id) AS nth FROM facts)
SELECT year, month_num, count(*) AS fact_count, count(DISTINCT item_id) AS line_count,
       count(*) FILTER (nth = 2) AS repeated_lines, sum(revenue)::DECIMAL(24,2) AS revenue,
       sum(if(nth = 1, revenue, 0))::DECIMAL(24,2) AS revenue_once,
       sum(if(nth > 1, revenue, 0))::DECIMAL(24,2) AS overstated
FROM numbered GROUP BY ALL
"""

PAYMENT_RECONCILIATION = f"""
WITH orders AS (
    SELECT order_id, status, order_date, coalesce(worth, 0)::DECIMAL(24,2) AS due,
           coalesce(received, 0)::DECIMAL(24,2) AS paid, coalesce(n, 0) AS payment_count
    FROM sales_orders
    FULL JOIN (SELECT order_id, sum(round({LINE_VALUE}, 2)) AS worth
               FROM order_items i GROUP BY ALL) USING (order_id)
    FULL JOIN (SELECT order_id, sum(amount) AS received, count(*) AS n
               FROM payments GROUP BY ALL) USING (order_id)
)
SELECT order_id, status, due, paid, payment_count, (paid - due)::DECIMAL(24,2) AS balance,
       CASE WHEN order_date IS NULL THEN 'no_order' WHEN paid = due THEN 'settled'
            WHEN payment_count = 0 THEN 'unpaid' WHEN paid < due THEN 'underpaid'
            ELSE 'overpaid' END AS outcome
FROM orders
"""

LATE_LINES_PROFILE = """
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
       count(*) FILTER (recorded_at::DATE > last_day(order_date)) AS late_count,
       max(delay) AS max_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay
FROM (SELECT *, (recorded_at::DATE - order_date)::INT AS delay
      FROM order_items JOIN sales_orders USING (order_id))
GROUP BY order_month
"""

_YEARLY_PRICES = """
SELECT item_id, product_id, year(order_date)::INT AS year, unit_price
FROM order_items JOIN sales_orders USING (order_id)"""

LINE_PRICE_OUTLIERS = f"""
SELECT item_id, product_id, year, unit_price, mean AS mean_price, deviation AS std_price, z_score
FROM ({build_outliers_sql(_YEARLY_PRICES, "product_id, year", "unit_price")}) WHERE is_outlier
"""

DOUBLE_ENTRY_AUDIT = f"""
SELECT 'order_items' AS table_name, order_id, min(item_id) AS first_id, max(item_id) AS last_id,
       count(*) AS entry_count, (sum(worth) - min(worth))::DECIMAL(24,2) AS excess
FROM (SELECT *, round({LINE_VALUE}, 2) AS worth FROM order_items i)
GROUP BY order_id, product_id, quantity, unit_price, discount_pct, soul_fraction
HAVING count(*) > 1
UNION ALL
SELECT 'payments', order_id, min(payment_id), max(payment_id),
       count(*), (sum(amount) - amount)::DECIMAL(24,2)
FROM payments GROUP BY order_id, payment_date, amount, currency, method HAVING count(*) > 1
"""

LOAD_RECONCILIATION = f"""
WITH {FACTS},
stored AS (SELECT item_id, count(*) AS n, sum(revenue) AS revenue FROM facts GROUP BY item_id)
SELECT coalesce(reason, 'loaded') AS outcome, count(*) AS line_count,
       sum(round({LINE_VALUE}, 2))::DECIMAL(24,2) AS line_value,
       coalesce(sum(n), 0)::BIGINT AS fact_count,
       coalesce(sum(revenue), 0)::DECIMAL(24,2) AS stored_revenue
FROM order_items i
LEFT JOIN stored USING (item_id)
LEFT JOIN ({UNLOADED_LINES_AUDIT}) USING (item_id)
GROUP BY outcome
"""

COST_RESTATEMENT = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES},
costs AS (
    SELECT product_id, unit_cost, DATE '1900-01-01' AS since FROM products
    UNION ALL
    SELECT product_id, unit_cost, changed_at::DATE AS since FROM product_updates
    QUALIFY row_number() OVER (
        PARTITION BY product_id, since ORDER BY changed_at DESC, update_id DESC) = 1
),
first_costs AS (SELECT product_id, arg_min(unit_cost, since) AS first_cost FROM costs GROUP BY ALL),
restated AS (
    SELECT f.year, f.product_id, f.cost,
           round(f.quantity::DECIMAL(38,3) * coalesce(c.unit_cost, first_cost), 2) AS restated
    FROM loaded_facts f
    JOIN first_costs USING (product_id)
    ASOF LEFT JOIN costs c ON c.product_id = f.product_id AND f.order_date >= c.since
)
SELECT year, category_name, count(*) AS fact_count,
       count(*) FILTER (restated <> cost) AS restated_count,
       sum(cost)::DECIMAL(24,2) AS stored_cost, sum(restated)::DECIMAL(24,2) AS restated_cost
FROM restated JOIN final_products USING (product_id) GROUP BY ALL
"""

CUSTOMER_HISTORY_AUDIT = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES},
linked AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS next_from,
           valid_to = DATE '9999-12-31' AS is_open
    FROM versions
)""" + "UNION ALL".join(
    f"""
SELECT '{fault}' AS fault, count(*) AS version_count, count(*) FILTER ({condition}) AS violations,
       min(customer_id) FILTER ({condition}) AS first_customer_id FROM linked
"""
    for fault, condition in {
        "gap_after": "next_from > valid_to + 1",
        "overlaps_next": "next_from <= valid_to",
        "last_is_closed": "next_from IS NULL AND NOT is_open",
        "wrong_current_flag": "(is_current = 1) <> is_open",
    }.items()
)

CUSTOMER_DRIFT_AUDIT = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES},
stored AS MATERIALIZED (
    SELECT * REPLACE (coalesce(how_found_us, 'forbidden_grimoire') AS how_found_us),
           {age_group_sql("day")} AS age_group
    FROM versions WHERE is_current = 1
),
present AS MATERIALIZED (
    SELECT * REPLACE (coalesce(how_found_us, 'forbidden_grimoire') AS how_found_us),
           {age_group_sql("day")} AS age_group
    FROM seen_customers WHERE day = DATE '2026-01-01'
)""" + "UNION ALL".join(
    f"""
SELECT customer_id, '{name}' AS column_name,
       s.{name}::VARCHAR AS stored_value, p.{name}::VARCHAR AS source_value
FROM stored s JOIN present p USING (customer_id) WHERE s.{name} IS DISTINCT FROM p.{name}
""" for name in (*FROZEN_COLUMNS, "is_banned")
)
