"""Schemas of the seven source tables, their change feeds and the raw intake table."""

from __future__ import annotations

from starmart.model.schema import (
    DATE,
    FRACTION,
    ID,
    INT,
    MONEY,
    PERCENT,
    QUANTITY,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
    flag,
    id_field,
    text,
)

# Allowed values for each enumerated column, as defined by the source systems.
CURRENCIES = ("SMOCZE", "GOLD", "KARMA", "USD", "TALARY")
SOUL_STATUSES = ("intact", "partially_sold", "sold", "disputed", "on_layaway")
LOYALTY_TIERS = (
    "cursed_newcomer",
    "regular_damned",
    "silver_sinner",
    "gold_apostate",
    "platinum_heretic",
)
STORE_TYPES = (
    "interdimensional",
    "dreamscape",
    "void_kiosk",
    "pocket_universe",
    "cursed_popup",
)
ORDER_STATUSES = ("pending", "completed", "cancelled", "returned", "cursed_pending")
METHOD_CODES = (
    "soul_transfer",
    "golden_coins",
    "karma_points",
    "blood_oath",
    "blik",
    "dark_card",
    "wish_token",
)

CATEGORIES = Table(
    "categories",
    (
        id_field("category_id"),
        text("name", 100, required=True),
        Field("parent_id", ID, parent="categories"),
        Field("danger_level", INT, default=1, at_least=1, at_most=5),
    ),
)

PRODUCTS = Table(
    "products",
    (
        id_field("product_id"),
        text("name", 150, required=True),
        id_field("category_id", parent="categories"),
        Field("unit_price", MONEY, required=True, at_least=0),
        Field("unit_cost", MONEY, required=True, at_least=0),
        text("currency", 10, default="SMOCZE", allowed=CURRENCIES),
        flag("is_cursed", default=0),
        flag("is_active", default=1),
        text("origin_realm", 50),
        flag("requires_ritual", default=0),
    ),
)

CUSTOMERS = Table(
    "customers",
    (
        id_field("customer_id"),
        text("first_name", 50, required=True),
        text("last_name", 50, required=True),
        text("email", 100, required=True, unique=True),
        Field("birth_date", DATE),
        text("city", 50),
        text("region", 50),
        text("country", 50, default="Polska"),
        text("soul_status", 20, default="intact", allowed=SOUL_STATUSES),
        text("loyalty_tier", 30, default="cursed_newcomer", allowed=LOYALTY_TIERS),
        text("how_found_us", 50, default="forbidden_grimoire"),
        flag("is_banned", default=0),
    ),
)

STORES = Table(
    "stores",
    (
        id_field("store_id"),
        text("name", 100, required=True),
        text("dimension", 80, required=True),
        text("access_method", 80),
        text("store_type", 30, default="interdimensional", allowed=STORE_TYPES),
        Field("danger_rating", INT, default=2, at_least=1, at_most=5),
        text("manager_name", 100),
        text("manager_species", 50, default="Unknown Entity"),
        flag("is_open", default=1),
    ),
)

SALES_ORDERS = Table(
    "sales_orders",
    (
        id_field("order_id"),
        id_field("customer_id", parent="customers"),
        id_field("store_id", parent="stores"),
        Field("order_date", DATE, required=True),
        text("status", 20, default="completed", allowed=ORDER_STATUSES),
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        id_field("item_id"),
        id_field("order_id", parent="sales_orders"),
        id_field("product_id", parent="products"),
        Field("quantity", QUANTITY, required=True, above=0),
        Field("unit_price", MONEY, required=True, at_least=0),
        Field("discount_pct", PERCENT, default=0, at_least=0, at_most=100),
        Field("soul_fraction", FRACTION, default=0),
    ),
    stamps=(Field("recorded_at", TIMESTAMP),),
)

PAYMENTS = Table(
    "payments",
    (
        id_field("payment_id"),
        id_field("order_id", parent="sales_orders"),
        Field("payment_date", DATE, required=True),
        Field("amount", MONEY, required=True),
        text("currency", 10, default="SMOCZE", allowed=CURRENCIES),
        text("method", 30, default="soul_transfer", allowed=METHOD_CODES),
    ),
)


def _build_change_feed(name: str, fields: tuple[Field, ...]) -> Table:
    """Define a change feed in which each row is the after-image of a changed source row."""
    return Table(name, (id_field("update_id"), *fields, Field("changed_at", TIMESTAMP)))


CUSTOMER_UPDATES = _build_change_feed("customer_updates", CUSTOMERS.fields)
PRODUCT_UPDATES = _build_change_feed("product_updates", PRODUCTS.fields)
STORE_UPDATES = _build_change_feed("store_updates", STORES.fields)
ORDER_UPDATES = _build_change_feed(
    "order_updates", (id_field("order_id"), Field("status", TEXT))
)

INTAKE_ROWS = Table(
    "intake_rows",
    (
        id_field("intake_id"),
        Field("target_table", TEXT),
        Field("payload", TEXT),
        Field("received_at", TIMESTAMP, required=True),
    ),
)

# Listed in dependency order: parent tables precede the tables that reference them.
SOURCE_TABLES = (
    CATEGORIES,
    PRODUCTS,
    CUSTOMERS,
    STORES,
    SALES_ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
)
CHANGE_FEEDS = (CUSTOMER_UPDATES, PRODUCT_UPDATES, STORE_UPDATES, ORDER_UPDATES)
INPUT_TABLES = {
    table.name: table for table in (*SOURCE_TABLES, *CHANGE_FEEDS, INTAKE_ROWS)
}
