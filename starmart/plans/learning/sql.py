"""Reference features and baselines for the models, as DuckDB SQL over the source tables."""

from starmart.plans.warehouse.sql import FACTS

# With one intercept per calendar month, the trend is the slope after subtracting monthly means.
SEASONAL_REVENUE_FORECAST = f"""
WITH {FACTS},
months AS (
    SELECT dimension, (year - 2018) * 12 + month_num - 1 AS t, sum(revenue) AS revenue
    FROM facts GROUP BY ALL
),
filled AS (
    SELECT dimension, t, t % 12 AS season, coalesce(revenue, 0)::DOUBLE AS y,
           avg(t) OVER same_season AS mean_t, avg(y) OVER same_season AS mean_y
    FROM (SELECT dimension, unnest(range(84)) AS t FROM months WHERE t < 84 GROUP BY dimension)
    LEFT JOIN months USING (dimension, t)
    WINDOW same_season AS (PARTITION BY dimension, t % 12)
),
fits AS (
    SELECT DISTINCT ON (dimension, season) dimension, season, 84 + season AS t, mean_t, mean_y,
           regr_slope(y - mean_y, filled.t - mean_t) OVER (PARTITION BY dimension) AS slope
    FROM filled
)
SELECT dimension, (season + 1)::INT AS month_num, mean_y + slope * (t - mean_t) AS forecast,
       coalesce(revenue, 0)::DECIMAL(24,2) AS revenue
FROM fits LEFT JOIN months USING (dimension, t)
"""

BUYING_HABITS = f"""
WITH {FACTS}
SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INT AS recency_days,
       count(DISTINCT order_id) AS order_count, sum(revenue)::DECIMAL(24,2) AS revenue
FROM facts GROUP BY ALL
"""

# Orders in the final year, each with the historical cancellation rate for its tier and overall.
TIER_CANCELLATION_RATES = """
WITH labelled AS (
    SELECT order_id, year(order_date) AS year, loyalty_tier,
           (status = 'cancelled')::INT AS is_cancelled
    FROM sales_orders LEFT JOIN customers USING (customer_id)
)
SELECT order_id, is_cancelled, avg(is_cancelled) FILTER (year < 2025) OVER () AS overall_rate,
       coalesce(avg(is_cancelled) FILTER (year < 2025) OVER (PARTITION BY loyalty_tier),
                overall_rate) AS tier_rate
FROM labelled QUALIFY year = 2025
"""
