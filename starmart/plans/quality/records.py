"""Parse and validate raw intake rows as records of the source tables.

A row is a record if its target exactly matches a source table name and its payload is a single
JSON object. Keys must match exactly and unknown keys are ignored. An omitted column takes its
default; JSON nulls and empty strings become null. Values are not trimmed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    when,
)

from starmart.functions.logic import first_match
from starmart.functions.parsing import parse_json_members, parse_field
from starmart.model.schema import Field, Table
from starmart.model.source_tables import SOURCE_TABLES
from starmart.operators.changes import get_earliest_records

UNREADABLE = "unreadable"
PASSED = "passed"

# Row-level violation kinds, most severe first, each with a predicate for the fields it applies to.
VIOLATION_KINDS: dict[str, Callable[[Field], bool]] = {
    UNREADABLE: lambda field: False,
    "type": lambda field: True,
    "required": lambda field: field.required,
    "range": lambda field: field.has_range,
    "domain": lambda field: bool(field.allowed),
}

_RULES_BY_TABLE_TYPE = (
    "map<string, array<struct<name string, type string, required boolean, `default` string, "
    "max_bytes int, above int, at_least int, at_most int, allowed array<string>>>>"
)


def parse_payloads(
    intake: DataFrame, tables: Sequence[Table] = SOURCE_TABLES
) -> DataFrame:
    """Parse the intake payloads for use with the column functions of this module.

    Adds the ``names`` and ``texts`` of the payload's members. They are null unless the row is a
    record of one of the ``tables``.
    """
    return intake.select(
        "*", parse_json_members(when(_has_target_table(tables), col("payload")))
    )


def records(intake: DataFrame, tables: Sequence[Table] = SOURCE_TABLES) -> DataFrame:
    """Like ``parse_payloads``, but keep only the rows that are records of the ``tables``.

    Duplicates are kept, since deduplicating a narrow result is cheaper than shuffling payloads.
    """
    return parse_payloads(intake.filter(_has_target_table(tables)), tables).filter(
        col("names").isNotNull()
    )


def is_omitted(name: Column | str) -> Column:
    """Return whether the payload has no member with the given name."""
    return ~array_contains("names", name)


def get_raw_value(name: Column | str, default: Column | None = None) -> Column:
    """Return a column's raw text from the payload, or ``default`` if the column is omitted."""
    raw_value = get("texts", array_position("names", name).cast("int") - 1)
    return (
        raw_value
        if default is None
        else coalesce(raw_value, when(is_omitted(name), default))
    )


def switch_on_target_table(cases: Iterable[tuple[Table, Column]]) -> Column:
    """Select the expression in ``cases`` that matches each record's target table."""
    return first_match(
        (col("target_table") == table.name, expr) for table, expr in cases
    )


def switch_on_type(
    type_name: Column,
    build_expr: Callable[[Field], Column],
    tables: Sequence[Table] = SOURCE_TABLES,
) -> Column:
    """Select the result of ``build_expr`` for an unconstrained field of the named data type."""
    data_types = {
        field.type.simpleString(): field.type
        for table in tables
        for field in table.fields
    }
    return first_match(
        (type_name == name, build_expr(Field(name, data_types[name])))
        for name in data_types
    )


def explode_violations(
    intake: DataFrame,
    kinds: Collection[str] = tuple(VIOLATION_KINDS),
    tables: Sequence[Table] = SOURCE_TABLES,
) -> DataFrame:
    """Explode the parsed intake into one row per column with a violation of the given ``kinds``.

    Adds ``fault``, ``column_name``, ``column_type``, ``position`` and ``raw_value``. The rules are
    passed as a constant map and evaluated by one short expression, so the generated code stays
    small enough for the JVM to compile regardless of the number of columns.
    """
    rule = col("rule")
    raw_value = col("raw_value")
    value = col("value")
    numeric_value = value.try_cast("decimal(38,10)")
    too_low = (rule["above"] >= numeric_value) | (rule["at_least"] > numeric_value)
    violation_kind = (
        when(col("names").isNull(), UNREADABLE)
        .when(
            raw_value.isNull() | (raw_value == ""), when(rule["required"], "required")
        )
        .when(value.isNull() | (rule["max_bytes"] < octet_length(raw_value)), "type")
        .when(too_low | (rule["at_most"] < numeric_value), "range")
        .when(~array_contains(rule["allowed"], value), "domain")
    )
    rules = when(
        col("names").isNotNull(), _build_rules_map(tables, kinds)[col("target_table")]
    )
    return (
        parse_payloads(intake, tables)
        .select("*", posexplode_outer(rules).alias("position", "rule"))
        .withColumns({"column_name": rule["name"], "column_type": rule["type"]})
        .withColumn("raw_value", get_raw_value(rule["name"], rule["default"]))
        .withColumn(
            "value",
            switch_on_type(
                rule["type"], lambda f: parse_field(raw_value, f).cast("string"), tables
            ),
        )
        # The generator blocks predicate pushdown, which would make Spark parse every value again.
        .withColumn("fault", explode(array(violation_kind)))
        .filter(col("fault").isin(*kinds))
        .drop("rule", "value")
    )


def validate_intake(
    intake: DataFrame, tables: Sequence[Table] = SOURCE_TABLES
) -> DataFrame:
    """Add each row's most severe violation as ``outcome``, with the first ``column_name`` affected.

    The outcome is one of ``VIOLATION_KINDS``, or ``passed``.
    """
    severity_rank = array_position(lit(list(VIOLATION_KINDS)), col("fault")).alias(
        "gravity"
    )
    violations = explode_violations(intake, tables=tables).select(
        "intake_id",
        severity_rank,
        "position",
        col("fault").alias("outcome"),
        "column_name",
    )
    most_severe = get_earliest_records(
        violations, ["intake_id"], ["gravity", "position"]
    ).drop("gravity", "position")
    return intake.join(most_severe, "intake_id", "left").fillna(PASSED, ["outcome"])


def cast_records(
    intake: DataFrame, table: Table, *extra_cols: Column | str
) -> DataFrame:
    """Return the ``intake_id`` and typed values of a table's records, with null for failed casts.

    An order line's recorded timestamp is taken from ``received_at``.
    """

    def get_field_text(field: Field) -> Column:
        default = None if field.default is None else lit(str(field.default))
        return nullif(get_raw_value(field.name, default), lit("")).alias(field.name)

    timestamp_cols = [col("received_at").alias(stamp.name) for stamp in table.stamps]
    raw_df = records(intake, [table]).select(
        "intake_id", *map(get_field_text, table.fields), *timestamp_cols, *extra_cols
    )
    return raw_df.withColumns(
        {f.name: parse_field(col(f.name), f) for f in table.fields}
    )


def cast_records_with_default_count(intake: DataFrame, table: Table) -> DataFrame:
    """Cast and deduplicate a table's records, valid or not, and count the defaults each used."""
    default_flags = [
        is_omitted(f.name).cast("int") for f in table.fields if f.default is not None
    ]
    defaults_used = sum(default_flags, lit(0)).alias("defaults_used")
    return cast_records(intake, table, defaults_used).distinct()


def _has_target_table(tables: Sequence[Table]) -> Column:
    return col("target_table").isin([table.name for table in tables])


def _build_rules_map(tables: Sequence[Table], kinds: Collection[str]) -> Column:
    """Build a constant map from table name to the rules of the columns that ``kinds`` apply to."""
    rules_by_table = {
        table.name: [
            asdict(field)
            | {"type": field.type.simpleString(), "allowed": field.allowed or None}
            for field in table.fields
            if any(VIOLATION_KINDS[kind](field) for kind in kinds)
        ]
        for table in tables
    }
    return from_json(lit(json.dumps(rules_by_table)), _RULES_BY_TABLE_TYPE)
