"""Check reference data and constraints against values hard-coded independently of the model."""

from starmart.model.source_tables import SOURCE_TABLES
from starmart.model.star_tables import DIM_DATE, DIM_PAYMENT_METHOD
from starmart.plans.warehouse.dimensions import stage_calendar, stage_payment_methods
from tests.small_shop import day
from tests.support import make_df, collect_sorted

EXPECTED_PAYMENT_METHODS = [
    ("blik", "BLIK", "USD", 0, "low"),
    ("blood_oath", "Przysiega Krwi", "SMOCZE", 1, "eternal"),
    ("dark_card", "Ciemna Karta", "USD", 0, "high"),
    ("golden_coins", "Zlote Monety", "GOLD", 0, "medium"),
    ("karma_points", "Punkty Karmiczne", "KARMA", 0, "high"),
    ("soul_transfer", "Przelew Smoczymi Monetami", "SMOCZE", 1, "eternal"),
    ("wish_token", "Talary Wyspy Wielkanocnej", "TALARY", 0, "eternal"),
]
EXPECTED_DAY_NAMES = "NIEDZIELA PONIEDZIAŁEK WTOREK ŚRODA CZWARTEK PIĄTEK SOBOTA"
EXPECTED_MONTH_NAMES = """STYCZEŃ LUTY MARZEC KWIECIEŃ MAJ CZERWIEC
    LIPIEC SIERPIEŃ WRZESIEŃ PAŹDZIERNIK LISTOPAD GRUDZIEŃ"""

# Column suffixes: (max bytes), ! required, * unique, =default, bounds, {allowed values}, ->parent.
CURRENCY_RULE = "currency(10)=SMOCZE{SMOCZE,GOLD,KARMA,USD,TALARY}"
EXPECTED_RULES = {
    "categories": "category_id! name(100)! parent_id->categories danger_level=1>=1<=5",
    "products": f"""product_id! name(150)! category_id!->categories unit_price!>=0 unit_cost!>=0
        {CURRENCY_RULE} is_cursed=0{{0,1}} is_active=1{{0,1}} origin_realm(50)
        requires_ritual=0{{0,1}}""",
    "customers": """customer_id! first_name(50)! last_name(50)! email(100)!* birth_date city(50)
        region(50) country(50)=Polska
        soul_status(20)=intact{intact,partially_sold,sold,disputed,on_layaway}
        loyalty_tier(30)=cursed_newcomer
            {cursed_newcomer,regular_damned,silver_sinner,gold_apostate,platinum_heretic}
        how_found_us(50)=forbidden_grimoire is_banned=0{0,1}""",
    "stores": """store_id! name(100)! dimension(80)! access_method(80)
        store_type(30)=interdimensional
            {interdimensional,dreamscape,void_kiosk,pocket_universe,cursed_popup}
        danger_rating=2>=1<=5 manager_name(100) manager_species(50)=Unknown Entity
        is_open=1{0,1}""",
    "sales_orders": """order_id! customer_id!->customers store_id!->stores order_date!
        status(20)=completed{pending,completed,cancelled,returned,cursed_pending}""",
    "order_items": """item_id! order_id!->sales_orders product_id!->products quantity!>0
        unit_price!>=0 discount_pct=0>=0<=100 soul_fraction=0""",
    "payments": f"""payment_id! order_id!->sales_orders payment_date! amount! {CURRENCY_RULE}
        method(30)=soul_transfer
            {{soul_transfer,golden_coins,karma_points,blood_oath,blik,dark_card,wish_token}}""",
}


def spelled(field):
    constraints = {
        "({})": field.max_bytes,
        "!": field.required or None,
        "*": field.unique or None,
        "={}": field.default,
        ">{}": field.above,
        ">={}": field.at_least,
        "<={}": field.at_most,
        "{{{}}}": ",".join(map(str, field.allowed)) or None,
        "->{}": field.parent,
    }
    return field.name + "".join(
        template.format(x) for template, x in constraints.items() if x is not None
    )


def test_source_tables_declare_expected_constraints():
    declared = {
        table.name: "".join(map(spelled, table.fields)) for table in SOURCE_TABLES
    }
    assert declared.keys() == EXPECTED_RULES.keys()
    for table_name, rules in EXPECTED_RULES.items():
        assert "".join(declared[table_name].split()) == "".join(rules.split())


def test_payment_method_load_preserves_existing_rows_and_inserts_missing(spark, store):
    table_name = DIM_PAYMENT_METHOD.name
    store.create(DIM_PAYMENT_METHOD)
    store.commit(stage_payment_methods(store))
    assert (
        collect_sorted(store.read(table_name).drop("payment_method_key"))
        == EXPECTED_PAYMENT_METHODS
    )

    renamed_row = dict(
        zip(DIM_PAYMENT_METHOD.columns, (99, "blik", "Renamed", None, 1, "high"))
    )
    store.commit(
        store.stage(table_name, make_df(spark, DIM_PAYMENT_METHOD, [renamed_row]))
    )
    for _ in range(2):
        store.commit(stage_payment_methods(store))
    assert collect_sorted(store.read(table_name).filter("method_code = 'blik'")) == [
        tuple(renamed_row.values())
    ]
    assert (
        collect_sorted(store.read(table_name).drop("payment_method_key"))[1:]
        == EXPECTED_PAYMENT_METHODS[1:]
    )


def test_calendar_has_polish_names_and_backfills_missing_dates(store):
    date_range = day("2024-01-01"), day("2024-12-31")
    store.create(DIM_DATE)
    store.commit(stage_calendar(store, *date_range))
    store.commit(
        store.stage(DIM_DATE.name, store.read(DIM_DATE.name).filter("month_num > 2"))
    )
    store.commit(stage_calendar(store, *date_range))

    calendar_df = store.read(DIM_DATE.name)
    assert calendar_df.count() == 366
    assert set(collect_sorted(calendar_df, "day_of_week", "day_name")) == set(
        enumerate(EXPECTED_DAY_NAMES.split(), 1)
    )
    assert set(collect_sorted(calendar_df, "month_num", "month_name")) == set(
        enumerate(EXPECTED_MONTH_NAMES.split(), 1)
    )
