"""Expected results of the warehouse jobs, expressed in DuckDB SQL over the input tables.

Surrogate key columns are omitted because their values can be any unique numbers.
"""

from dataclasses import replace

from starmart.model.schema import Table
from starmart.model.source_tables import CUSTOMERS, METHOD_CODES, PRODUCTS, STORES
from starmart.model.star_tables import PAYMENT_METHODS, STAR_TABLES
from starmart.operators.calendar import DAY_NAMES, MONTH_NAMES
from starmart.plans.history.sql import DAILY_HISTORY, customer_versions_sql
from starmart.plans.quality.sql import (
    INTAKE,
    build_audit_sql,
    build_profile_sql,
    typed_columns_sql,
)
from starmart.plans.warehouse.statistics import PROFILED_TABLES


def age_group_sql(as_of_date: str) -> str:
    """Return a SQL expression for a customer's age group as of the given date."""
    age = f"(strftime({as_of_date}, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT) // 10000"
    bucket_index = " + ".join(
        f"({age} >= {threshold})::INT" for threshold in (26, 36, 51, 66)
    )
    return f"coalesce(['18-25', '26-35', '36-50', '51-65', '66+'][1 + {bucket_index}], 'Nieznany')"


def _calendar_sql(date_series: str) -> str:
    return f"""
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, day(d)::INT AS day_of_month,
           {list(DAY_NAMES)}[dayofweek(d) + 1] AS day_name,
           (dayofweek(d) + 1)::INT AS day_of_week, week(d)::INT AS week_of_year,
           month(d)::INT AS month_num, {list(MONTH_NAMES)}[month(d)] AS month_name,
           quarter(d)::INT AS quarter, year(d)::INT AS year, (isodow(d) > 5)::INT AS is_weekend,
           (greatest(d - DATE '2018-01-02', 0) % 29 = 0)::INT AS is_full_moon,
           (strftime(d, '%a %d') = 'Fri 13')::INT AS is_cursed_day
    FROM (SELECT moment::DATE AS d FROM ({date_series}) days(moment))"""


def _snapshot_cte(table: str, change_feed: str, key: str) -> str:
    return f"""
seen_{table} AS (
    SELECT s.*, day
    FROM (FROM {table} UNION ALL BY NAME FROM {change_feed}) s
    JOIN loads ON changed_at IS NULL OR changed_at < day
    QUALIFY row_number() OVER (
        PARTITION BY day, {key} ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)"""


def _typed_intake_cte(table: Table) -> str:
    fields = tuple(replace(f, max_bytes=f.max_bytes and 2**31) for f in table.fields)
    return f"""
offered_{table.name} AS (
    SELECT intake_id, target_table, {typed_columns_sql(replace(table, fields=fields))}
    FROM cells WHERE target_table = '{table.name}' GROUP BY intake_id, target_table
)"""


def _recently_changed_ids_sql(kind: str) -> str:
    return f"""
    (SELECT '{kind}' AS lookup_by, {kind}_id AS lookup_id FROM {kind}_updates
     GROUP BY {kind}_id ORDER BY max(changed_at) DESC, {kind}_id LIMIT 10)"""


_DEFAULT_DATE_SERIES = (
    "FROM generate_series(DATE '2018-01-01', DATE '2025-12-31', INTERVAL 1 DAY)"
)

_PAYMENT_METHOD_VALUES = f"""(VALUES {", ".join(map(str, PAYMENT_METHODS))})
    methods(method_code, method_name, currency, is_soul_based, risk_level)"""

LINE_VALUE = "i.quantity::DECIMAL(38,3) * i.unit_price * (100 - coalesce(i.discount_pct, 0)) * 0.01"

_FACT_COLUMNS = f"""
           i.item_id, i.order_id, i.product_id, o.customer_id, o.store_id, o.order_date,
           strftime(o.order_date, '%Y%m%d')::INT AS date_key, year(o.order_date)::INT AS year,
           quarter(o.order_date)::INT AS quarter, month(o.order_date)::INT AS month_num,
           y.payment_id, y.payment_date, y.method AS method_code, i.recorded_at,
           i.quantity, i.unit_price, coalesce(i.discount_pct, 0)::DECIMAL(5,2) AS discount_pct,
           round({LINE_VALUE}, 2) AS revenue,
           round(i.quantity::DECIMAL(38,3) * p.unit_cost, 2) AS cost,
           round({LINE_VALUE} - i.quantity::DECIMAL(38,3) * p.unit_cost, 2) AS profit,
           coalesce(i.soul_fraction, 0)::DECIMAL(5,4) AS soul_fraction,
           (coalesce(i.soul_fraction, 0) * 666000)::DECIMAL(14,2) AS soul_equivalent_usd"""

_AMOUNT_CASTS = ", ".join(
    f"{name}::DECIMAL(14,2) AS {name}" for name in ("revenue", "cost", "profit")
)

# Fact rows from a full load of the source tables, without applying the change feeds.
FACTS = f"""
candidates AS (
    SELECT {_FACT_COLUMNS},
           p.name AS product_name, p.currency, g.category_id, g.name AS category_name, s.dimension
    FROM order_items i
    JOIN sales_orders o ON o.order_id = i.order_id AND o.status <> 'cancelled'
    JOIN payments y ON y.order_id = i.order_id AND y.method IN {METHOD_CODES}
    JOIN products p ON p.product_id = i.product_id
    JOIN categories g ON g.category_id = p.category_id
    JOIN customers c ON c.customer_id = o.customer_id AND c.is_banned = 0
    JOIN stores s ON s.store_id = o.store_id AND s.is_open = 1
),
facts AS (FROM candidates WHERE quantity > 0 AND year BETWEEN 2018 AND 2025)"""

_STAR_CTES = f"""{FACTS},
dim_date AS ({_calendar_sql(_DEFAULT_DATE_SERIES)}),
dim_payment_method AS (
    SELECT row_number() OVER (ORDER BY method_code) AS payment_method_key, * FROM {_PAYMENT_METHOD_VALUES}
),
dim_store AS (SELECT store_id AS store_key, * FROM stores WHERE is_open = 1),
dim_product AS (
    SELECT product_id AS product_key, p.*, g.name AS category_name, g.danger_level,
           NULL::VARCHAR AS prev_category_name, NULL::DATE AS category_changed_at
    FROM products p JOIN categories g USING (category_id)
),
dim_customer AS (
    SELECT customer_id AS customer_key, customer_id, first_name, last_name, email, city, region,
           {age_group_sql("DATE '2026-01-01'")} AS age_group,
           coalesce(soul_status, 'intact') AS soul_status,
           coalesce(loyalty_tier, 'cursed_newcomer') AS loyalty_tier,
           coalesce(how_found_us, 'forbidden_grimoire') AS how_found_us,
           DATE '1900-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, 1 AS is_current
    FROM customers WHERE is_banned = 0
),
fact_sales AS MATERIALIZED (
    SELECT row_number() OVER () AS sale_key, customer_id AS customer_key,
           product_id AS product_key, store_id AS store_key, payment_method_key, facts.*
    FROM facts JOIN dim_payment_method USING (method_code)
)"""

# Dimensions and facts after three yearly loads, each run on January 1.
YEARLY_LOAD_CTES = f"""
loads(day) AS (VALUES (DATE '2024-01-01'), (DATE '2025-01-01'), (DATE '2026-01-01')),
{_snapshot_cte("stores", "store_updates", "store_id")},
{_snapshot_cte("products", "product_updates", "product_id")},
{_snapshot_cte("customers", "customer_updates", "customer_id")},
{_snapshot_cte("sales_orders", "order_updates", "order_id")},
store_loads AS (
    SELECT day, store_id, name, dimension, access_method, store_type, danger_rating,
           manager_name, manager_species
    FROM seen_stores WHERE is_open = 1
),
product_loads AS (
    SELECT day, product_id, p.name, g.name AS category_name, origin_realm, currency, is_cursed,
           danger_level, is_active
    FROM seen_products p JOIN categories g USING (category_id)
),
last_moves AS (
    SELECT product_id, arg_max(earlier, day) AS prev_category_name, max(day) AS category_changed_at
    FROM (SELECT *, lag(category_name) OVER (PARTITION BY product_id ORDER BY day) AS earlier
          FROM product_loads)
    WHERE earlier <> category_name GROUP BY product_id
),
final_stores AS (
    SELECT * EXCLUDE (day) FROM store_loads QUALIFY day = max(day) OVER (PARTITION BY store_id)
),
final_products AS (
    SELECT product_id, name, category_name, prev_category_name, category_changed_at, origin_realm,
           currency, is_cursed, danger_level, is_active
    FROM product_loads LEFT JOIN last_moves USING (product_id)
    QUALIFY day = max(day) OVER (PARTITION BY product_id)
),{customer_versions_sql("versions", "seen_customers")},
loaded_facts AS MATERIALIZED (
    SELECT {_FACT_COLUMNS},
           s.day AS load_date, v.valid_from, v.day AS version_loaded, v.loyalty_tier
    FROM order_items i
    JOIN sales_orders o ON o.order_id = i.order_id
    JOIN seen_sales_orders s ON s.order_id = i.order_id AND i.recorded_at < s.day
    JOIN payments y ON y.order_id = i.order_id AND y.payment_date < s.day
    JOIN seen_products p ON p.product_id = i.product_id AND p.day = s.day
    JOIN versions v ON v.customer_id = o.customer_id AND v.day <= s.day
    SEMI JOIN product_loads dp ON dp.product_id = i.product_id AND dp.day <= s.day
    SEMI JOIN store_loads ds ON ds.store_id = o.store_id AND ds.day <= s.day
    WHERE s.status <> 'cancelled' AND y.method IN {METHOD_CODES}
      AND i.quantity > 0 AND year(o.order_date) BETWEEN 2018 AND 2025
      AND least(o.order_date, s.day) BETWEEN v.valid_from AND v.valid_to
    QUALIFY s.day = min(s.day) OVER (PARTITION BY i.item_id)
)"""

WAREHOUSE_BUILD = f"""
WITH {_STAR_CTES}
SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(DISTINCT item_id) AS id_count,
       coalesce(sum(revenue), 0)::DECIMAL(24,2) AS revenue,
       coalesce(sum(profit), 0)::DECIMAL(24,2) AS profit
FROM fact_sales
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_key), NULL, NULL FROM dim_date
UNION ALL SELECT 'dim_payment_method', 7, 7, NULL, NULL
UNION ALL SELECT 'dim_store', count(*), count(DISTINCT store_id), NULL, NULL FROM dim_store
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_id), NULL, NULL FROM dim_product
UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_id), NULL, NULL FROM dim_customer
"""

WAREHOUSE_RESET = f"""
SELECT table_name, row_count AS rows_before, 0::BIGINT AS rows_after, column_count
FROM (VALUES ('dim_date', 13), ('dim_payment_method', 6), ('dim_store', 9), ('dim_product', 11),
             ('dim_customer', 14), ('fact_sales', 16), ('fact_sales_partitioned', 17)
     ) declared(table_name, column_count)
LEFT JOIN ({WAREHOUSE_BUILD}) USING (table_name)
"""

WAREHOUSE_STATISTICS = f"""
WITH {_STAR_CTES},
profile AS ({build_profile_sql({table.name: table.columns for table in PROFILED_TABLES})})
SELECT * EXCLUDE (meaningful)
         REPLACE (if(meaningful, min_value, NULL) AS min_value,
                  if(meaningful, max_value, NULL) AS max_value)
FROM (SELECT *, column_name = 'date_key' OR NOT suffix(column_name, '_key') AS meaningful
      FROM profile)
"""

WAREHOUSE_CONSTRAINT_AUDIT = f"""
WITH {_STAR_CTES}
SELECT * EXCLUDE (first_id) FROM ({build_audit_sql(STAR_TABLES)})
"""

WAREHOUSE_REFRESH = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES},
overwritten AS (
    SELECT table_name, day, content, lag(content) OVER member AS earlier
    FROM (SELECT 'dim_store' AS table_name, store_id AS id, day,
                 json_array(name, dimension, access_method, store_type, danger_rating,
                            manager_name, manager_species)::VARCHAR AS content
          FROM store_loads
          UNION ALL
          SELECT 'dim_product', product_id, day,
                 json_array(name, category_name, origin_realm, currency, is_cursed, danger_level,
                            is_active)::VARCHAR
          FROM product_loads)
    WINDOW member AS (PARTITION BY table_name, id ORDER BY day)
),
effects(table_name, load_date, added, changed) AS (
    SELECT unnest({[table.name for table in STAR_TABLES]}), day, false, false FROM loads
    UNION ALL SELECT 'dim_date', DATE '2024-01-01', true, false {_DEFAULT_DATE_SERIES}
    UNION ALL SELECT 'dim_payment_method', DATE '2024-01-01', true, false FROM {_PAYMENT_METHOD_VALUES}
    UNION ALL SELECT table_name, day, earlier IS NULL, earlier <> content FROM overwritten
    UNION ALL SELECT 'dim_customer', day, true, step > 1 FROM versions
    UNION ALL SELECT 'fact_sales', load_date, true, false FROM loaded_facts
)
SELECT load_date, table_name, count(*) FILTER (added) AS rows_added,
       count(*) FILTER (changed) AS rows_changed,
       (sum(rows_added) OVER (PARTITION BY table_name ORDER BY load_date))::BIGINT AS rows_total
FROM effects GROUP BY load_date, table_name
"""

WAREHOUSE_RESTART = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES}
SELECT load_date, year, count(*) AS fact_count, count(DISTINCT item_id) AS line_count,
       count(DISTINCT (customer_id, valid_from)) AS version_count,
       sum(revenue)::DECIMAL(24,2) AS revenue, sum(profit)::DECIMAL(24,2) AS profit
FROM loaded_facts GROUP BY ALL
"""

CALENDAR_LOAD = _calendar_sql(f"""{_DEFAULT_DATE_SERIES}
    UNION SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))
    FROM sales_orders""")

PAYMENT_METHOD_LOAD = f"""
SELECT methods.*, (SELECT count(*) FROM payments WHERE method = method_code) AS payment_count
FROM {_PAYMENT_METHOD_VALUES}
"""

STORE_SCD1_LOAD = f"WITH RECURSIVE {YEARLY_LOAD_CTES} FROM final_stores"

PRODUCT_SCD3_LOAD = f"WITH RECURSIVE {YEARLY_LOAD_CTES} FROM final_products"

CUSTOMER_SCD2_LOAD = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES}
SELECT customer_id, first_name, last_name, email, city, region, {age_group_sql("day")} AS age_group,
       soul_status, loyalty_tier, coalesce(how_found_us, 'forbidden_grimoire') AS how_found_us,
       valid_from, valid_to, is_current
FROM versions
"""

DIMENSION_SNAPSHOT_PUBLISH = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES}
SELECT loads.day AS load_date, loyalty_tier,
       count(*) FILTER (valid_to >= loads.day) AS current_versions,
       count(*) FILTER (valid_to < loads.day) AS closed_versions,
       loads.day = DATE '2026-01-01' AS is_latest
FROM loads JOIN versions ON versions.day <= loads.day GROUP BY ALL
"""

FACT_SALES_LOAD = f"""
WITH {FACTS}
SELECT date_key, customer_id, product_id, store_id, method_code, order_id, item_id, quantity,
       unit_price, discount_pct, {_AMOUNT_CASTS}, soul_fraction, soul_equivalent_usd
FROM facts
"""

FACT_LOAD_REJECTS = f"""
WITH {FACTS}
SELECT item_id, payment_id, order_id, date_key, quantity,
       TRY_CAST(revenue AS DECIMAL(14,2)) AS revenue,
       CASE WHEN year NOT BETWEEN 2018 AND 2025 THEN 'outside_calendar'
            WHEN quantity <= 0 THEN 'bad_quantity' END AS fault
FROM candidates WHERE fault IS NOT NULL AND year >= 1900
"""

FACT_INCREMENTAL_LOAD = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES}
SELECT item_id, load_date, date_key, customer_id, valid_from, product_id, store_id, method_code,
       {_AMOUNT_CASTS}
FROM loaded_facts
"""

FACT_LOAD_UNBACKDATED = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES}
SELECT item_id, load_date, date_key, customer_id, version_loaded AS valid_from, product_id,
       store_id, method_code, {_AMOUNT_CASTS}
FROM loaded_facts WHERE order_date >= version_loaded
"""

FACT_LOAD_FIRST_PAYMENT = f"""
WITH {FACTS}
SELECT item_id, order_id, payment_id, date_key, customer_id, product_id, store_id, method_code,
       {_AMOUNT_CASTS}
FROM facts QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY payment_date, payment_id) = 1
"""

FACT_LOAD_ALL_OR_NOTHING = f"""
WITH {FACTS},
batches AS (
    SELECT date_trunc('month', i.recorded_at)::DATE AS batch_month,
           count(c.item_id) AS candidate_count, coalesce(sum(revenue), 0) AS worth,
           count(*) FILTER (year NOT BETWEEN 2018 AND 2025 OR c.quantity <= 0
                            OR greatest(abs(revenue), abs(cost), abs(profit)) >= 1000000000000
           ) AS bad_count
    FROM order_items i LEFT JOIN candidates c ON c.item_id = i.item_id GROUP BY ALL
)
SELECT batch_month, candidate_count, bad_count,
       if(bad_count > 0, 'refused', 'committed') AS outcome,
       if(bad_count > 0, 0, candidate_count) AS stored_count,
       if(bad_count > 0, 0, worth)::DECIMAL(24,2) AS stored_revenue
FROM batches
"""

MONTHLY_SUMMARY_UPSERT = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES}
SELECT year, month_num, store_id, count(*) AS fact_count, sum(quantity)::DECIMAL(22,3) AS units,
       sum(revenue)::DECIMAL(24,2) AS revenue, sum(profit)::DECIMAL(24,2) AS profit,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM loaded_facts GROUP BY ALL
"""

FACT_CUSTOMER_REKEY = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES}, {DAILY_HISTORY}
SELECT f.loyalty_tier AS old_tier, h.loyalty_tier AS new_tier, count(*) AS fact_count,
       sum(revenue)::DECIMAL(24,2) AS revenue
FROM loaded_facts f
LEFT JOIN history h
    ON h.customer_id = f.customer_id AND f.order_date BETWEEN h.valid_from AND h.valid_to
GROUP BY ALL
"""

SURROGATE_KEY_ASSIGN = """
SELECT item_id, row_number() OVER (ORDER BY batch_no, item_id) AS line_key, batch_no
FROM (SELECT item_id, if(recorded_at < DATE '2025-01-01', 1, 2) AS batch_no FROM order_items)
"""

FACT_YEAR_PARTITIONS = f"""
WITH {FACTS}
SELECT if(bound = 2026, 'p_future', 'p' || bound) AS range_name, count(year) AS fact_count,
       coalesce(sum(revenue), 0)::DECIMAL(24,2) AS revenue,
       min(year) AS min_year, max(year) AS max_year
FROM range(2018, 2027) ranges(bound)
LEFT JOIN candidates ON quantity > 0 AND bound = least(greatest(year, 2018), 2026)
GROUP BY ALL
"""

FACT_CLUSTERED_LAYOUT = f"""
WITH {FACTS}
SELECT date_key, count(*) AS fact_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT product_id) AS product_count,
       sum(revenue)::DECIMAL(24,2) AS revenue
FROM facts GROUP BY ALL
"""

FACT_STORE_METHOD_SLICES = f"""
WITH {FACTS}
SELECT method_code, store_id, count(*) AS fact_count, sum(revenue)::DECIMAL(24,2) AS revenue
FROM facts GROUP BY ALL
"""

SOURCE_ORDER_LAYOUT = """
SELECT order_id, order_date, coalesce(lines, 0) AS line_count, coalesce(paid, 0) AS payment_count
FROM sales_orders
FULL JOIN (SELECT order_id, count(*) AS lines FROM order_items GROUP BY ALL) USING (order_id)
FULL JOIN (SELECT order_id, count(*) AS paid FROM payments GROUP BY ALL) USING (order_id)
"""

NET_SALES = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES},
standing AS (
    SELECT f.*, s.day, coalesce(s.status IN ('cancelled', 'returned'), false) AS withdrawn,
           lag(withdrawn, 1, false) OVER (PARTITION BY item_id, payment_id ORDER BY s.day) AS was
    FROM loaded_facts f
    JOIN seen_sales_orders s ON s.order_id = f.order_id AND s.day >= f.load_date
),
remaining AS (SELECT *, day = DATE '2026-01-01' AND NOT withdrawn AS remains FROM standing)
SELECT year, month_num, (sum(revenue) FILTER (day = load_date))::DECIMAL(24,2) AS gross_revenue,
       count(*) FILTER (withdrawn AND NOT was) AS reversal_count,
       count(*) FILTER (was AND NOT withdrawn) AS reinstatement_count,
       sum(if(remains, revenue, 0))::DECIMAL(24,2) AS net_revenue,
       sum(if(remains, profit, 0))::DECIMAL(24,2) AS net_profit
FROM remaining GROUP BY ALL
"""

CHANGED_ORDERS_RELOAD = f"""
WITH RECURSIVE {YEARLY_LOAD_CTES},
touched AS (
    SELECT DISTINCT order_id
    FROM (SELECT order_id, recorded_at AS moment FROM order_items
          UNION ALL SELECT order_id, payment_date FROM payments
          UNION ALL SELECT order_id, changed_at FROM order_updates)
    WHERE moment >= DATE '2026-01-01'
),
statuses AS (
    FROM (FROM sales_orders UNION ALL BY NAME FROM order_updates)
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
),
remade AS (
    SELECT {_FACT_COLUMNS}
    FROM order_items i
    JOIN touched t ON t.order_id = i.order_id
    JOIN sales_orders o ON o.order_id = i.order_id
    JOIN statuses s ON s.order_id = i.order_id AND s.status <> 'cancelled'
    JOIN payments y ON y.order_id = i.order_id AND y.method IN {METHOD_CODES}
    JOIN seen_products p ON p.product_id = i.product_id AND p.day = DATE '2026-01-01'
    JOIN final_products dp ON dp.product_id = i.product_id
    JOIN final_stores ds ON ds.store_id = o.store_id
    JOIN versions v
        ON v.customer_id = o.customer_id AND o.order_date BETWEEN v.valid_from AND v.valid_to
    WHERE i.quantity > 0 AND year(o.order_date) BETWEEN 2018 AND 2025
),
states(order_id, was, stays, revenue, profit) AS (
    SELECT order_id, true, order_id NOT IN (FROM touched), revenue, profit FROM loaded_facts
    UNION ALL SELECT order_id, false, true, revenue, profit FROM remade
    UNION ALL SELECT order_id, false, false, 0, 0 FROM touched
)
SELECT order_id, order_id IN (FROM touched) AS touched,
       count(*) FILTER (was) AS facts_before, count(*) FILTER (stays) AS facts_after,
       sum(if(was, revenue, 0))::DECIMAL(24,2) AS revenue_before,
       sum(if(stays, revenue, 0))::DECIMAL(24,2) AS revenue_after,
       sum(if(was, profit, 0))::DECIMAL(24,2) AS profit_before,
       sum(if(stays, profit, 0))::DECIMAL(24,2) AS profit_after
FROM states GROUP BY order_id
"""

DIMENSION_CHECKED_LOAD = f"""
WITH {_STAR_CTES}, {INTAKE},{",".join(map(_typed_intake_cte, (STORES, PRODUCTS, CUSTOMERS)))},
offers(intake_id, target_table, id, name, old_name, wanted, settled, complete, excess) AS (
    SELECT intake_id, target_table, store_id, o.name, d.name, o.is_open = 1, false,
           store_id || o.name || o.dimension IS NOT NULL,
           greatest(strlen(o.name) - 100, strlen(o.dimension) - 80, strlen(o.access_method) - 80,
                    strlen(o.store_type) - 30, strlen(o.manager_name) - 100,
                    strlen(o.manager_species) - 50)
    FROM offered_stores o LEFT JOIN dim_store d USING (store_id)
    UNION ALL
    SELECT intake_id, target_table, product_id, o.name, d.name, g.name IS NOT NULL, false,
           product_id || o.name IS NOT NULL,
           greatest(strlen(o.name) - 150, strlen(g.name) - 100, strlen(o.origin_realm) - 50,
                    strlen(o.currency) - 10)
    FROM offered_products o
    LEFT JOIN categories g USING (category_id) LEFT JOIN dim_product d USING (product_id)
    UNION ALL
    SELECT intake_id, target_table, customer_id, o.last_name, d.last_name, o.is_banned = 0,
           coalesce(o.soul_status, d.soul_status) = d.soul_status
               AND coalesce(o.loyalty_tier, d.loyalty_tier) = d.loyalty_tier,
           customer_id || o.first_name || o.last_name || o.email IS NOT NULL,
           greatest(strlen(o.first_name) - 50, strlen(o.last_name) - 50, strlen(o.email) - 100,
                    strlen(o.city) - 50, strlen(o.region) - 50, strlen(o.soul_status) - 20,
                    strlen(o.loyalty_tier) - 30, strlen(o.how_found_us) - 50)
    FROM offered_customers o LEFT JOIN dim_customer d USING (customer_id)
),
outcomes AS (
    SELECT *, CASE WHEN id IS NOT NULL AND intake_id < max(intake_id) OVER same THEN 'superseded'
                   WHEN wanted IS NOT TRUE THEN 'skipped' WHEN settled THEN 'kept'
                   WHEN NOT complete THEN 'required' WHEN excess > 0 THEN 'length'
                   WHEN old_name IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM offers WINDOW same AS (PARTITION BY target_table, id)
)
SELECT intake_id, target_table, outcome,
       coalesce(max(name) FILTER (outcome IN ('inserted', 'updated')) OVER same, old_name)
           AS stored_name
FROM outcomes WINDOW same AS (PARTITION BY target_table, id)
"""

FACT_LOOKUP = f"""
WITH {FACTS},
sought AS ({" UNION ALL".join(map(_recently_changed_ids_sql, ("order", "customer", "product")))})
SELECT lookup_by, lookup_id, order_id, item_id, order_date, customer_id, product_id, product_name,
       stores.name AS store_name, method_code, quantity, revenue::DECIMAL(14,2) AS revenue
FROM facts JOIN stores USING (store_id)
JOIN sought ON lookup_id = CASE lookup_by WHEN 'order' THEN order_id
                                          WHEN 'customer' THEN customer_id ELSE product_id END
"""
