"""Star schema definitions: the sales fact table and its five dimensions."""

from __future__ import annotations

from starmart.model.schema import (
    DATE,
    FRACTION,
    ID,
    INT,
    MONEY,
    MONEY_TOTAL,
    PERCENT,
    QUANTITY,
    QUANTITY_TOTAL,
    TEXT,
    Field,
    Table,
    flag,
    id_field,
    text,
)

# Payment method risk levels, from lowest to highest.
RISK_LEVELS = ("low", "medium", "high", "eternal")

# Payment method seed rows: (method_code, method_name, currency, is_soul_based, risk_level).
PAYMENT_METHODS = (
    ("soul_transfer", "Przelew Smoczymi Monetami", "SMOCZE", 1, "eternal"),
    ("golden_coins", "Zlote Monety", "GOLD", 0, "medium"),
    ("karma_points", "Punkty Karmiczne", "KARMA", 0, "high"),
    ("blood_oath", "Przysiega Krwi", "SMOCZE", 1, "eternal"),
    ("blik", "BLIK", "USD", 0, "low"),
    ("dark_card", "Ciemna Karta", "USD", 0, "high"),
    ("wish_token", "Talary Wyspy Wielkanocnej", "TALARY", 0, "eternal"),
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", INT, required=True),
        Field("full_date", DATE, required=True),
        Field("day_of_month", INT, required=True),
        text("day_name", 15, required=True),
        Field("day_of_week", INT, required=True),
        Field("week_of_year", INT, required=True),
        Field("month_num", INT, required=True),
        text("month_name", 15, required=True),
        Field("quarter", INT, required=True),
        Field("year", INT, required=True),
        flag("is_weekend", required=True),
        flag("is_full_moon", default=0),
        flag("is_cursed_day", default=0),
    ),
)

DIM_PAYMENT_METHOD = Table(
    "dim_payment_method",
    (
        id_field("payment_method_key"),
        text("method_code", 30, required=True, unique=True),
        text("method_name", 50, required=True),
        text("currency", 10),
        flag("is_soul_based", default=0),
        text("risk_level", 10, default="medium", allowed=RISK_LEVELS),
    ),
)

DIM_STORE = Table(
    "dim_store",
    (
        id_field("store_key"),
        id_field("store_id"),
        text("name", 100, required=True),
        text("dimension", 80, required=True),
        text("access_method", 80),
        text("store_type", 30),
        Field("danger_rating", INT),
        text("manager_name", 100),
        text("manager_species", 50),
    ),
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        id_field("product_key"),
        id_field("product_id"),
        text("name", 150, required=True),
        text("category_name", 100, required=True),
        text("prev_category_name", 100),
        Field("category_changed_at", DATE),
        text("origin_realm", 50),
        text("currency", 10),
        Field("is_cursed", INT),
        Field("danger_level", INT),
        Field("is_active", INT),
    ),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        id_field("customer_key"),
        id_field("customer_id"),
        text("first_name", 50, required=True),
        text("last_name", 50, required=True),
        text("email", 100, required=True),
        text("city", 50),
        text("region", 50),
        text("age_group", 20),
        text("soul_status", 20, required=True),
        text("loyalty_tier", 30, required=True),
        text("how_found_us", 50),
        Field("valid_from", DATE, required=True),
        Field("valid_to", DATE, default="9999-12-31"),
        flag("is_current", default=1),
    ),
)

# Grain: one row per order line and payment of that order.
FACT_SALES = Table(
    "fact_sales",
    (
        id_field("sale_key"),
        Field("date_key", INT, required=True, parent="dim_date"),
        id_field("customer_key", parent="dim_customer"),
        id_field("product_key", parent="dim_product"),
        id_field("store_key", parent="dim_store"),
        id_field("payment_method_key", parent="dim_payment_method"),
        id_field("order_id"),
        id_field("item_id"),
        Field("quantity", QUANTITY, required=True, above=0),
        Field("unit_price", MONEY, required=True),
        Field("discount_pct", PERCENT, default=0),
        Field("revenue", MONEY, required=True),
        Field("cost", MONEY, required=True),
        Field("profit", MONEY, required=True),
        Field("soul_fraction", FRACTION, default=0),
        Field("soul_equivalent_usd", MONEY, default=0),
    ),
    stamps=(Field("payment_id", ID), Field("load_date", DATE)),
)

# Facts partitioned by year range. This copy has no foreign key to dim_date, so it accepts any date.
FACT_SALES_PARTITIONED = Table(
    "fact_sales_partitioned",
    (
        *(Field(f.name, f.type, f.required, f.default) for f in FACT_SALES.fields),
        Field("sale_year", INT, required=True),
    ),
    stamps=(*FACT_SALES.stamps, Field("range_name", TEXT)),
)

DIMENSIONS = (DIM_DATE, DIM_PAYMENT_METHOD, DIM_STORE, DIM_PRODUCT, DIM_CUSTOMER)
STAR_TABLES = (*DIMENSIONS, FACT_SALES)
WAREHOUSE_TABLES = (*STAR_TABLES, FACT_SALES_PARTITIONED)

# Bitmap of the order line ids that have been loaded as facts, in 64-bit blocks.
LOADED_LINES = Table("loaded_lines", (id_field("block"), Field("present", ID)))

# Entries that reverse a fact (sign -1) or reinstate it (sign 1).
FACT_REVERSALS = Table(
    "fact_reversals",
    (
        id_field("sale_key", parent="fact_sales"),
        Field("date_key", INT),
        Field("revenue", MONEY),
        Field("profit", MONEY),
        Field("sign", INT, allowed=(-1, 1)),
        Field("load_date", DATE),
    ),
)

# Grain: one row per order month and store.
MONTHLY_SUMMARY = Table(
    "monthly_summary",
    (
        Field("year", INT),
        Field("month_num", INT),
        Field("store_id", ID),
        Field("fact_count", ID),
        Field("units", QUANTITY_TOTAL),
        Field("revenue", MONEY_TOTAL),
        Field("profit", MONEY_TOTAL),
        Field("first_load_date", DATE),
        Field("last_load_date", DATE),
    ),
)

# Tables that jobs derive from the star schema and store alongside it.
FACT_REJECTS = "fact_rejects"
FACT_SALES_CLUSTERED = "fact_sales_clustered"
FACT_SALES_SLICED = "fact_sales_sliced"
TABLE_STATISTICS = "table_statistics"
DIMENSION_QUARANTINE = "dimension_quarantine"
DERIVED_TABLES = (
    LOADED_LINES.name,
    FACT_REVERSALS.name,
    FACT_REJECTS,
    FACT_SALES_CLUSTERED,
    FACT_SALES_SLICED,
    MONTHLY_SUMMARY.name,
    TABLE_STATISTICS,
    DIMENSION_QUARANTINE,
)
