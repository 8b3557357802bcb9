"""Expected results of the payment jobs, as DuckDB SQL over the source tables."""

from starmart.model.source_tables import METHOD_CODES
from starmart.plans.warehouse.sql import FACTS, LINE_VALUE

ALLOCATED_REVENUE_BY_METHOD = f"""
WITH {FACTS},
sold AS (
    SELECT order_id, year, (sum(revenue) * 100)::HUGEINT AS cents
    FROM (SELECT DISTINCT item_id, order_id, year, revenue FROM facts) GROUP BY ALL
),
weighed AS (
    SELECT order_id, method AS method_code, sum(amount) AS paid,
           if(max(paid) OVER (PARTITION BY order_id) > 0, greatest(paid * 100, 0), 1)::HUGEINT
               AS weight
    FROM payments WHERE method IN {METHOD_CODES} GROUP BY order_id, method
),
reached AS (
    SELECT *, cents * sum(weight) OVER (PARTITION BY order_id ORDER BY method_code)
                  // sum(weight) OVER (PARTITION BY order_id) AS so_far
    FROM weighed JOIN sold USING (order_id)
)
SELECT year, method_code, count(*) AS order_count, sum(paid)::DECIMAL(24,2) AS paid,
       (sum(share)::DECIMAL(26,0) * 0.01)::DECIMAL(24,2) AS revenue
FROM (SELECT *, so_far - lag(so_far, 1, 0) OVER methods AS share
      FROM reached WINDOW methods AS (PARTITION BY order_id ORDER BY method_code))
GROUP BY ALL
"""

_BILLED = f"""
billed AS (
    SELECT o.order_id, order_date, status, coalesce(sum(round({LINE_VALUE}, 2)), 0) AS due
    FROM sales_orders o LEFT JOIN order_items i USING (order_id) GROUP BY ALL
)"""

# End-of-day status and balance of billed orders, for each row of a preceding ``days`` CTE.
_OWED = """
paid AS (
    SELECT d.*, coalesce(sum(amount), 0) AS amount
    FROM days d LEFT JOIN payments p ON p.order_id = d.order_id AND payment_date <= day GROUP BY ALL
),
owed AS (
    SELECT p.order_id, order_date, day, if(update_id IS NULL, p.status, u.status) AS standing,
           if(standing NOT IN ('cancelled', 'returned'), due - amount, least(-amount, 0))
               ::DECIMAL(24,2) AS balance
    FROM paid p LEFT JOIN order_updates u ON u.order_id = p.order_id AND changed_at::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY p.order_id, day ORDER BY changed_at DESC, update_id DESC) = 1
)"""

ORDER_SETTLEMENT = f"""
WITH {_BILLED},
days AS (
    SELECT *, order_date AS day FROM billed
    UNION
    SELECT b.*, greatest(order_date, payment_date) FROM billed b JOIN payments USING (order_id)
    UNION
    SELECT b.*, greatest(order_date, changed_at::DATE)
    FROM billed b JOIN order_updates USING (order_id)
),{_OWED}
SELECT order_id, order_date, arg_min(balance, day) AS opening_balance,
       arg_max(balance, day) AS balance, min(day) FILTER (worst <= 0) AS settled_on,
       (settled_on - order_date)::INT AS days_to_settle
FROM (SELECT *, max(balance) OVER (PARTITION BY order_id ORDER BY day DESC) AS worst FROM owed)
GROUP BY order_id, order_date HAVING arg_max_null(standing, day) <> 'cancelled'
"""

RECEIVABLES_AGING = f"""
WITH {_BILLED},
days AS (
    SELECT b.*, last_day(moment::DATE) AS day
    FROM billed b
    JOIN generate_series(DATE '2018-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) months(moment)
        ON last_day(moment::DATE) >= order_date
),{_OWED},
aged AS (SELECT day AS month_end, date_diff('month', order_date, day) AS months, balance FROM owed)
SELECT month_end,
       CASE WHEN months = 0 THEN 'current' WHEN months <= 2 THEN '1-2 months'
            WHEN months <= 11 THEN '3-11 months' ELSE '12+ months' END AS age,
       count(*) AS order_count, sum(balance)::DECIMAL(24,2) AS outstanding
FROM aged WHERE balance > 0 GROUP BY ALL
"""
