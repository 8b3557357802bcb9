"""Expected results of the customer history jobs, as DuckDB SQL over the source tables."""


def rounded_ratio_sql(dividend: str, divisor: str) -> str:
    """Return SQL for a ratio rounded to two decimals with integer math; null if divisor is 0."""
    a = f"(({dividend}) * 100)::HUGEINT"
    b = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    cents = f"sign({a}) * sign({b}) * ((abs({a}) * 200 + abs({b})) // (abs({b}) * 2))"
    return f"(({cents})::DECIMAL(36,0) * 0.01)::DECIMAL(24,2)"


def customer_versions_sql(
    name: str, states: str, first_valid_from: str = "DATE '1900-01-01'"
) -> str:
    """Return CTEs that build SCD2 table ``name`` from customer ``states`` ordered by ``day``."""
    return f"""
{name}_steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day NULLS FIRST) AS step
    FROM {states} WHERE is_banned = 0
),
{name}_walk(customer_id, step, opens, status, tier) AS (
    SELECT customer_id, step, true,
           coalesce(soul_status, 'intact'), coalesce(loyalty_tier, 'cursed_newcomer')
    FROM {name}_steps WHERE step = 1
    UNION ALL
    SELECT s.customer_id, s.step,
           coalesce(s.soul_status <> w.status OR s.loyalty_tier <> w.tier, false) AS differs,
           if(differs, coalesce(s.soul_status, 'intact'), w.status),
           if(differs, coalesce(s.loyalty_tier, 'cursed_newcomer'), w.tier)
    FROM {name}_walk w
    JOIN {name}_steps s ON s.customer_id = w.customer_id AND s.step = w.step + 1
),
{name} AS (
    SELECT s.* EXCLUDE (soul_status, loyalty_tier),
           w.status AS soul_status, w.tier AS loyalty_tier,
           if(s.step = 1, {first_valid_from}, day) AS valid_from,
           coalesce(lead(day) OVER versions - 1, DATE '9999-12-31') AS valid_to,
           (lead(day) OVER versions IS NULL)::INT AS is_current
    FROM {name}_steps s
    JOIN {name}_walk w ON w.customer_id = s.customer_id AND w.step = s.step AND w.opens
    WINDOW versions AS (PARTITION BY s.customer_id ORDER BY s.step)
)"""


DAILY_HISTORY = f"""
daily_states AS (
    SELECT *, NULL::DATE AS day FROM customers
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id, changed_at), changed_at::DATE AS day FROM customer_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, changed_at::DATE ORDER BY changed_at DESC, update_id DESC) = 1
),{customer_versions_sql("history", "daily_states")}"""

CUSTOMER_HISTORY = f"""
WITH RECURSIVE {DAILY_HISTORY}
SELECT customer_id, valid_from, valid_to, is_current, soul_status, loyalty_tier, city FROM history
"""

ORDERS_POINT_IN_TIME = f"""
WITH RECURSIVE {DAILY_HISTORY}
SELECT order_id, customer_id, order_date, valid_from, valid_to, soul_status, loyalty_tier
FROM sales_orders JOIN history USING (customer_id)
WHERE order_date BETWEEN valid_from AND valid_to
"""

CUSTOMER_CHANGE_DETECTION = """
WITH latest AS (
    SELECT customer_id, is_banned, soul_status AS new_status, loyalty_tier AS new_tier
    FROM customer_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
), loaded AS (
    SELECT customer_id, coalesce(soul_status, 'intact') AS old_status,
           coalesce(loyalty_tier, 'cursed_newcomer') AS old_tier
    FROM customers WHERE is_banned = 0
)
SELECT customer_id,
       CASE WHEN is_banned IS DISTINCT FROM 0 THEN 'skip'
            WHEN old_status IS NULL THEN 'insert'
            WHEN new_status <> old_status OR new_tier <> old_tier THEN 'new_version'
            ELSE 'keep' END AS load_action,
       old_status, new_status, old_tier, new_tier
FROM latest LEFT JOIN loaded USING (customer_id)
"""

TIER_TRANSITIONS = f"""
WITH RECURSIVE {DAILY_HISTORY},
moves AS (
    SELECT year(b.valid_from)::INT AS year, a.loyalty_tier AS from_tier, b.loyalty_tier AS to_tier,
           count(*) AS move_count, count(DISTINCT a.customer_id) AS customer_count
    FROM history a JOIN history b ON a.customer_id = b.customer_id AND a.valid_to + 1 = b.valid_from
    WHERE a.loyalty_tier <> b.loyalty_tier
    GROUP BY ALL
)
SELECT *, {rounded_ratio_sql("move_count * 100", "sum(move_count) OVER out_of_tier")} AS share_pct
FROM moves WINDOW out_of_tier AS (PARTITION BY year, from_tier)
"""

TIER_HEADCOUNT_BY_MONTH = f"""
WITH RECURSIVE {DAILY_HISTORY},
months AS (SELECT last_day(DATE '2018-01-01' + to_months(n::INT)) AS month_end FROM range(96) t(n))
SELECT month_end, loyalty_tier, soul_status, count(*) AS customer_count,
       count(*) FILTER (last_day(valid_from) = month_end) AS opened_count
FROM months JOIN history ON month_end BETWEEN valid_from AND valid_to
GROUP BY ALL
"""
