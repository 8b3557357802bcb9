"""Edge-case test data for a small shop. All names, addresses and malformed payloads are synthetic.

The data meets only the input tables' guarantees: non-null required columns, unique primary keys,
and identical duplicates. Values come from short lists, so ties and repeated values are common.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from starmart.model.source_tables import METHOD_CODES, SOURCE_TABLES

NAMES = [
    "Amulet",
    "amulet",
    "Amulet ",
    "",
    "Café",
    "Café",
    'a, "b"',
    "￮",
    "😀",
    "ż" * 80,
]
SOUL_STATUSES = ["intact", "intact", "sold", "Sold", "disputed", "", None, None]
TIERS = [
    "cursed_newcomer",
    "cursed_newcomer",
    "silver_sinner",
    "gold_apostate",
    "tin",
    None,
    None,
]
ORDER_STATUSES = ["completed"] * 6 + [
    "pending",
    "returned",
    "cancelled",
    "Cancelled",
    "",
    None,
]
BIRTH_DATES = [
    None,
    date(1, 1, 1),
    date(1960, 1, 1),
    date(1960, 1, 2),
    date(1974, 12, 31),
    date(1988, 2, 29),
    date(1999, 1, 1),
    date(2000, 1, 1),
    date(2000, 1, 2),
    date(2090, 5, 5),
]
BOUNDARY_DATES = [
    date(1899, 12, 31),
    date(2017, 12, 31),
    date(2018, 1, 1),
    date(2023, 10, 13),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 12, 31),
    date(2026, 1, 1),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "007",
    "-0",
    "+1",
    "1\n",
    "１",
    "2",
    "6",
    "-1",
    "1.",
    ".5",
    "1e2",
    "0.0004",
    "0.0005",
    "-0.004",
    "-0.005",
    "100.004",
    "100.005",
    "9.99995",
    "2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "999999999999.995",
    "0000-01-01",
    "0001-01-01",
    "2023-02-29",
    "2024-02-29",
    "2024-2-9",
    "usd",
    "USD ",
    "ż" * 26,
    "x" * 151,
    7,
    True,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    '"text"',
    "{",
    '{"name": "a"} more',
    "{}{}",
    "{'a': 1}",
]


class _ShopGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def id_up_to(self, max_id):
        return self.random.randint(-1, max_id)

    def flag(self, common_value):
        return self.pick([common_value] * 12 + [1 - common_value, 2, None])

    def amount(self, *choices):
        value = self.pick(choices)
        return None if value is None else Decimal(value)

    def day(self, boundary_dates=BOUNDARY_DATES):
        if self.random.random() < 0.25:
            return self.pick(boundary_dates)
        return date(2023, 1, 1) + timedelta(self.random.randrange(0, 1120, 7))

    def moment(self, day):
        return datetime.combine(day, self.pick([time.min, time(2, 30), time.max]))

    def categories(self, key):
        parent_id = self.pick(
            [None, key, key - 1, key - 1, key - 1, self.id_up_to(30), 99]
        )
        level = self.pick([None, 0, 1, 3, 5, 6])
        return dict(
            category_id=key,
            name=self.pick(NAMES),
            parent_id=parent_id,
            danger_level=level,
        )

    def products(self, key):
        return dict(
            product_id=key,
            name=self.pick(NAMES),
            category_id=self.pick([3, self.id_up_to(33)]),
            unit_price=self.amount("0", "9.99", "-1"),
            unit_cost=self.amount("0", "0.01", "1", "3.33", "-2"),
            currency=self.pick(["USD", "GOLD", "usd", None]),
            is_cursed=self.flag(0),
            is_active=self.flag(1),
            origin_realm=self.pick([None, "", "North"]),
            requires_ritual=self.flag(0),
        )

    def customers(self, key):
        return dict(
            customer_id=key,
            first_name=self.pick(NAMES[:6]),
            last_name=self.pick(NAMES),
            email=f"{self.pick('aA')}{self.id_up_to(40)}@shop.example",
            birth_date=self.pick(BIRTH_DATES),
            city=self.pick([None, "", "Ash", "Birch", "Cedar"]),
            region=self.pick([None, "", "East", "east"]),
            country=self.pick([None, "Polska"]),
            soul_status=self.pick(SOUL_STATUSES),
            loyalty_tier=self.pick(TIERS),
            how_found_us=self.pick([None, "", "poster"]),
            is_banned=self.flag(0),
        )

    def stores(self, key):
        return dict(
            store_id=key,
            name=self.pick(NAMES[:2]),
            dimension=self.pick(["Upper", "upper", "", "Lower"]),
            access_method=self.pick([None, "door"]),
            store_type=self.pick([None, "dreamscape", "dreamscape", "shed"]),
            danger_rating=self.pick([None, 2, 2, 9]),
            is_open=self.flag(1),
        )

    def sales_orders(self, key):
        return dict(
            order_id=key,
            customer_id=self.pick([1, self.id_up_to(44), self.id_up_to(44)]),
            store_id=self.pick([1, self.id_up_to(9), self.id_up_to(9)]),
            order_date=self.day(),
            status=self.pick(ORDER_STATUSES),
        )

    def order_items(self, key):
        return dict(
            item_id=key,
            order_id=self.id_up_to(505),
            product_id=self.pick([1, self.id_up_to(44), self.id_up_to(44)]),
            quantity=self.amount(
                *["1"] * 30, *["2", "0.001", "0.5", "2.675"] * 5, "0", "-1"
            ),
            unit_price=self.amount(
                *["10"] * 8, "0", "0.05", "0.01", "-3.35", "1234.56"
            ),
            discount_pct=self.amount(
                None, "0", "0", "0", "50", "33.33", "100", "150", "-5"
            ),
            soul_fraction=self.amount(None, "0", "0.0001", "-0.05", "9.9999"),
        )

    def payments(self, key):
        return dict(
            payment_id=key,
            order_id=self.id_up_to(510),
            payment_date=self.day(),
            amount=self.amount("0", "10", "10", "20", "-10"),
            currency=self.pick(["USD", "USD", "EUR", None]),
            method=self.pick([*METHOD_CODES, "BLIK", "", None]),
        )

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def feed(self, make_row, max_id, count):
        """Generate a change feed with duplicate rows and id 1 as a hot key."""
        keys = [
            self.pick([1, self.id_up_to(max_id), self.id_up_to(max_id)])
            for _ in range(count)
        ]
        timestamps = [self.moment(self.day(BOUNDARY_DATES[1:])) for _ in keys]
        return self.with_copies(
            [
                make_row(key) | dict(update_id=update_id, changed_at=timestamp)
                for update_id, (key, timestamp) in enumerate(zip(keys, timestamps))
            ]
        )

    def payload(self, table, max_ids):
        """Generate a JSON record with keys near the highest stored ids and some corrupt values."""
        record = getattr(self, table.name)(max_ids[table.name] + self.id_up_to(25))
        for field in table.foreign_keys:
            record[field.name] = max_ids[field.parent] + self.random.randint(-6, 6)
        members = [(name, None if v is None else str(v)) for name, v in record.items()]
        members = [m for m in members if self.random.random() < (0.97 if m[1] else 0.5)]
        if self.random.random() < 0.4:
            members.append(
                (
                    self.pick([*table.columns, "NAME", "note"]),
                    self.pick(EDGE_CASE_TEXTS),
                )
            )
        return (
            "{"
            + ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in members)
            + "} "
        )

    def intake_row(self, intake_id, max_ids):
        table = self.pick(SOURCE_TABLES)
        is_malformed = self.random.random() < 0.03
        return dict(
            intake_id=intake_id,
            target_table=self.pick([table.name] * 60 + [None, "", table.name.upper()]),
            payload=(
                self.pick(MALFORMED_PAYLOADS)
                if is_malformed
                else self.payload(table, max_ids)
            ),
            received_at=self.moment(self.day(BOUNDARY_DATES[1:])),
        )


def generate_edge_case_shop(seed=7):
    """Generate rows for all twelve input tables, keyed by table name."""
    generator = _ShopGenerator(seed)
    max_ids = dict(
        categories=30,
        products=40,
        customers=40,
        stores=8,
        sales_orders=500,
        order_items=1500,
        payments=800,
    )
    tables = {
        name: [getattr(generator, name)(key) for key in range(-1, max_id + 1)]
        for name, max_id in max_ids.items()
    }
    for item in tables["order_items"]:
        item["recorded_at"] = generator.moment(generator.day(BOUNDARY_DATES[1:]))
    return tables | dict(
        customer_updates=generator.feed(generator.customers, 44, 400),
        product_updates=generator.feed(generator.products, 44, 90),
        store_updates=generator.feed(generator.stores, 9, 25),
        order_updates=generator.feed(generator.sales_orders, 505, 300),
        intake_rows=generator.with_copies(
            [generator.intake_row(n, max_ids) for n in range(2500)]
        ),
    )


def generate_skewed_shop():
    """Generate edge-case data where one valid order has a third of the line items and payments."""
    tables = generate_edge_case_shop()
    valid_order = dict(
        customer_id=1, store_id=1, order_date=date(2024, 5, 5), status="completed"
    )
    for name, overrides in dict(
        customers=dict(is_banned=0), stores=dict(is_open=1)
    ).items():
        tables[name][2].update(overrides)
    tables["sales_orders"][2].update(valid_order)
    for row in tables["order_items"][::3]:
        row["order_id"] = 1
    for index, row in enumerate(tables["payments"][::3]):
        row.update(order_id=1, method=row["method"] if index < 8 else None)
    return tables
