from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from starmart.functions.dates import date_literal
from starmart.functions.minor_units import split_high_low, sum_high_low, to_minor_units
from starmart.functions.money import cast_money, ratio
from starmart.functions.parsing import parse_json_members, misfit_reason, parse_field
from starmart.model.schema import DATE, INT, MONEY, MONEY_TOTAL, QUANTITY, Field, text
from starmart.operators.calendar import build_calendar
from starmart.plans.warehouse.dimensions import age_group
from starmart.plans.warehouse.facts import line_amounts
from tests import support


def exact_ratio(dividend, divisor):
    if not divisor:
        return None
    quotient = Fraction(dividend) / Fraction(divisor)
    cents = int(abs(quotient) * 100 + Fraction(1, 2))
    return Decimal(cents if quotient >= 0 else -cents).scaleb(-2)


AMOUNTS = st.integers(-(10**18), 10**18).map(lambda cents: Decimal(cents).scaleb(-2))
ROUNDING_BOUNDARY_CASES = [
    (Decimal("49999999.99"), Decimal("10000000000")),
    (Decimal("50000000"), Decimal("10000000000")),
    (Decimal("-0.01"), Decimal("2")),
    (Decimal("1"), Decimal("0")),
]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=30, max_size=60))
def test_ratio_is_rounded_once(spark, pairs):
    pairs = pairs + ROUNDING_BOUNDARY_CASES
    df = spark.createDataFrame(pairs, "a decimal(24,2), b decimal(24,2)")
    actual = [row[0] for row in df.select(ratio(col("a"), col("b"))).collect()]
    assert actual == [exact_ratio(*pair) for pair in pairs]


def decimals(precision, scale):
    return st.integers(1 - 10**precision, 10**precision - 1).map(
        lambda n: Decimal(n).scaleb(-scale)
    )


LINES = st.tuples(decimals(12, 3), decimals(14, 2), decimals(5, 2), decimals(14, 2))
JUST_UNDER_HALF_A_CENT = tuple(map(Decimal, ("0.5", "0.01", "0.01", "0")))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(LINES, min_size=30, max_size=60))
def test_line_amounts_keep_full_precision_before_rounding(spark, lines):
    lines = [JUST_UNDER_HALF_A_CENT, *lines]
    df = spark.createDataFrame(
        lines,
        "quantity decimal(12,3), unit_price decimal(14,2), "
        "discount_pct decimal(5,2), unit_cost decimal(14,2)",
    )
    amounts = line_amounts()
    for line, actual in zip(
        lines, df.select(amounts["revenue"], amounts["profit"]).collect()
    ):
        quantity, price, discount, cost = map(Fraction, line)
        revenue = quantity * price * (1 - discount / 100)
        assert tuple(map(Fraction, actual)) == (revenue, revenue - quantity * cost)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(decimals(14, 2), min_size=100, max_size=200))
def test_conversion_to_minor_units_is_exact(spark, amounts):
    amounts = [*amounts, Decimal("999999999999.99"), Decimal("-0.29"), Decimal("1.15")]
    df = spark.createDataFrame(
        [(amount,) for amount in amounts], "amount decimal(14,2)"
    )
    actual = df.select(to_minor_units(col("amount"), MONEY)).collect()
    assert [cents for (cents,) in actual] == [amount * 100 for amount in amounts]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_of_cents_is_exact_beyond_long_range(spark, ansi):
    cents = [2**63 - 1] * 5 + [-(2**63), -1, 12_345]
    df = spark.createDataFrame([(value,) for value in cents], "cents long")
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = df.agg(
            sum_high_low(*split_high_low(col("cents")), MONEY_TOTAL)
        ).first()[0]
    assert actual == Decimal(sum(cents)).scaleb(-2)


def test_money_overflow_fails_without_ansi_mode(spark):
    with support.settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(PySparkException, match="amount exceeds"):
            spark.range(1).select(
                cast_money(lit(Decimal("999999999999.995")))
            ).collect()


def test_age_group_uses_completed_years(spark):
    expected = {
        date(2030, 1, 1): "18-25",
        date(2008, 6, 10): "18-25",
        date(1999, 6, 11): "18-25",
        date(1999, 6, 10): "26-35",
        date(1989, 6, 10): "36-50",
        date(1959, 6, 11): "51-65",
        date(1959, 6, 10): "66+",
        None: "Nieznany",
    }
    birth_dates_df = spark.createDataFrame(
        [(birth_date,) for birth_date in expected], "birth_date date"
    )
    age_groups_df = birth_dates_df.select(
        "birth_date", age_group(date_literal(date(2025, 6, 10)))
    )
    assert dict(age_groups_df.collect()) == expected


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Sao_Paulo"])
def test_calendar_is_independent_of_session_time_zone(spark, zone):
    with support.settings(spark, {"spark.sql.session.timeZone": zone}):
        rows = build_calendar(spark, date(2018, 1, 1), date(2025, 12, 31)).collect()
    rows_by_date_key = {row.date_key: row for row in rows}
    flag_counts = [sum(row[flag] for row in rows) for flag in rows[0].__fields__[-3:]]
    assert (len(rows_by_date_key), flag_counts) == (2922, [834, 102, 13])
    assert [rows_by_date_key[20180100 + n].is_full_moon for n in (1, 2, 3, 31)] == [
        1,
        1,
        0,
        1,
    ]
    assert rows_by_date_key[20230101][2:10] == (
        1,
        "NIEDZIELA",
        1,
        52,
        1,
        "STYCZEŃ",
        1,
        2023,
    )
    assert rows_by_date_key[20231013].is_cursed_day == 1


def members_of(spark, documents):
    df = spark.createDataFrame(
        [(document,) for document in documents], "document string"
    )
    parsed = df.select(parse_json_members(col("document"))).collect()
    return [
        None if names is None else list(zip(names, raw_values))
        for names, raw_values in parsed
    ]


def test_json_parser_accepts_only_a_single_well_formed_object(spark):
    # These documents are intentionally invalid.
    invalid_documents = [
        None,
        "",
        "null",
        "[]",
        '[{"a": "1"}]',
        '{"a": "1"',
        '{"a": "1",}',
        "{'a': '1'}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "1"} x',
        '{"a": "1"}{"a": "2"}',
        '{"a": "1"}, {"seal": "1"}]',
    ]
    assert members_of(spark, [*invalid_documents, " {} "]) == [None] * len(
        invalid_documents
    ) + [[]]


def test_json_members_preserve_text_and_are_returned_in_reverse_order(spark):
    document = r'{"a": "x\": 1", "n": 12345678901.10, "e": -1e2, "o": {"k":1}, "t": true, "a": null}'
    assert members_of(spark, [document])[0] == [
        ("a", None),
        ("t", "true"),
        ("o", '{"k":1}'),
        ("e", "-1e2"),
        ("n", "12345678901.10"),
        ("a", 'x": 1'),
    ]


def test_long_json_document_is_parsed_without_truncation(spark):
    note = r"line \" 7\n" * 30_000
    [[number_member, note_member]] = members_of(
        spark, [f'{{"note": "{note}", "n": 1.50}}']
    )
    assert number_member == ("n", "1.50")
    assert note_member[1] == 'line " 7\n' * 30_000


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        (
            Field("n", INT),
            {
                "-007": -7,
                "2147483648": "overflow",
                " 1": "malformed",
                "1\n": "malformed",
            },
        ),
        (
            Field("n", QUANTITY),
            {
                "-1.0005": Decimal("-1.001"),
                "0." + "0" * 50 + "1": Decimal(0),
                "999999999.9995": "overflow",
                "1.": "malformed",
                "1e2": "malformed",
            },
        ),
        (
            Field("d", DATE),
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": "malformed",
                "0000-01-01": "malformed",
                "2024-2-09": "malformed",
            },
        ),
        (text("t", 4), {"żż": "żż", " a ": " a ", "żża": "too_long"}),
    ],
)
def test_field_parsing_yields_typed_value_or_failure_reason(spark, field, expected):
    raw_col = col("raw")
    df = spark.createDataFrame([(value,) for value in expected], "raw string")
    actual = df.select(
        raw_col, parse_field(raw_col, field), misfit_reason(raw_col, field)
    ).collect()
    assert {
        raw: reason if value is None else value for raw, value, reason in actual
    } == expected
