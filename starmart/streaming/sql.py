"""DuckDB reference queries that compute the streaming jobs' expected output from the input tables.

The fact load, customer history and intake validation match their batch versions and reuse those
queries.
"""

from starmart.plans.warehouse.sql import FACTS

MONTHLY_LOCATION_REVENUE = f"""
WITH {FACTS}
SELECT year, month_num, dimension, count(*) AS fact_count, sum(quantity)::DECIMAL(22,3) AS units,
       sum(revenue)::DECIMAL(24,2) AS revenue
FROM facts GROUP BY ALL
"""

CURRENT_PRODUCTS = """
SELECT *, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS changed_at
FROM products ANTI JOIN product_updates USING (product_id)
UNION ALL BY NAME
FROM product_updates
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

ORDER_PAYMENTS = """
SELECT payment_id, order_id, customer_id, store_id, order_date, payment_date, amount, method,
       (payment_date - order_date)::INT AS days_to_pay
FROM payments JOIN sales_orders USING (order_id) WHERE status <> 'cancelled'
"""
