"""Row builders for a synthetic retail dataset small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

from starmart.model.source_tables import INPUT_TABLES
from tests.support import make_df


def day(text):
    return date.fromisoformat(text)


def category_row(key, name="Charms", **more):
    return dict(category_id=key, name=name, **more)


def product_row(key, cost="4", **more):
    defaults = dict(name=f"Product {key}", category_id=1, unit_price=Decimal(10))
    return defaults | dict(product_id=key, unit_cost=Decimal(cost)) | more


def customer(key, **more):
    defaults = dict(first_name="Ada", last_name="Nowak", email=f"c{key}@shop.example")
    return defaults | dict(customer_id=key, **more)


def store_row(key, **more):
    return dict(store_id=key, name=f"Store {key}", dimension="Upper") | more


def order(key, on="2024-03-01", **more):
    return dict(order_id=key, customer_id=1, store_id=1, order_date=day(on)) | more


def line(
    key,
    order_id=1,
    quantity="1",
    price="10",
    discount="0",
    recorded="2020-01-01",
    **more,
):
    return (
        dict(
            item_id=key,
            order_id=order_id,
            product_id=1,
            quantity=Decimal(quantity),
            unit_price=Decimal(price),
            discount_pct=Decimal(discount),
            recorded_at=datetime.fromisoformat(recorded),
        )
        | more
    )


def payment_row(key, order_id=1, on="2020-01-01", **more):
    return (
        dict(
            payment_id=key, order_id=order_id, payment_date=day(on), amount=Decimal(10)
        )
        | more
    )


def update(update_id, changed_at, row):
    return row | dict(
        update_id=update_id, changed_at=datetime.fromisoformat(changed_at)
    )


def make_small_shop(**tables):
    """Return source rows for one paid, single-line order. Keyword arguments override tables."""
    return (
        dict(
            categories=[category_row(1)],
            products=[product_row(1)],
            customers=[customer(1)],
            stores=[store_row(1)],
            sales_orders=[order(1)],
            order_items=[line(1)],
            payments=[payment_row(1)],
        )
        | tables
    )


def make_small_sources(spark, **tables):
    rows_by_table = make_small_shop(**tables)
    return {
        name: make_df(spark, table, rows_by_table.get(name, []))
        for name, table in INPUT_TABLES.items()
    }
