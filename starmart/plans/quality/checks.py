"""One check per rule type. Each reports all its violations, even if a record fails other rules."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from starmart.functions.parsing import misfit_reason, parse_field
from starmart.model.schema import Field, Table
from starmart.model.source_tables import SOURCE_TABLES
from starmart.operators.joins import join_lookup, prefilter_by_keys, union_all
from starmart.plans.quality import records
from starmart.sources.scratch import materialize
from starmart.sources.tables import Sources

_KEY_COLUMNS = ["target_table", "key_value"]


def find_missing_values(intake: DataFrame) -> DataFrame:
    """Find required columns without a value: ``omitted``, ``null_value`` or ``empty``."""
    problem = (
        when(records.is_omitted(col("column_name")), "omitted")
        .when(col("raw_value").isNull(), "null_value")
        .otherwise("empty")
    )
    return _find_violations_by_kind(intake, "required", problem.alias("problem"))


def find_type_violations(intake: DataFrame) -> DataFrame:
    """Find values invalid for their column's type: ``too_long``, ``malformed`` or ``overflow``."""
    problem = records.switch_on_type(
        col("column_type"), partial(misfit_reason, col("raw_value"))
    )
    return _find_violations_by_kind(
        intake, "type", problem.alias("problem"), "raw_value"
    )


def find_range_violations(intake: DataFrame) -> DataFrame:
    """Find values that are outside their column's range after rounding to its scale."""
    return _find_violations_by_kind(intake, "range", "raw_value")


def find_domain_violations(intake: DataFrame) -> DataFrame:
    """Find values that are not in their column's allowed list, and flags other than 0 or 1."""
    return _find_violations_by_kind(intake, "domain", "raw_value")


def find_primary_key_violations(intake: DataFrame, sources: Sources) -> DataFrame:
    """Find records whose key is ``missing``, ``exists`` in the source table, or is ``repeated``."""
    incoming_keys = records.records(intake).select(
        "intake_id", "target_table", _key_value()
    )
    incoming_keys = materialize(incoming_keys.distinct())
    all_keys = union_all(
        [
            incoming_keys,
            prefilter_by_keys(
                _get_stored_keys(sources, SOURCE_TABLES), incoming_keys, _KEY_COLUMNS
            ),
        ]
    )
    duplicate_keys = (
        all_keys.groupBy(*_KEY_COLUMNS)
        .agg(count("*").alias("holders"), count("intake_id").alias("record_count"))
        .filter(col("holders") > 1)
    )
    problem = (
        when(col("key_value").isNull(), "missing")
        .when(col("holders") > col("record_count"), "exists")
        .when(col("record_count") > 1, "repeated")
    )
    joined = join_lookup(
        incoming_keys,
        duplicate_keys,
        ["key_value", "target_table"],
        "left",
        origin=incoming_keys,
    )
    return joined.select(
        *incoming_keys.columns, problem.alias("problem"), "record_count"
    ).dropna(subset="problem")


def find_foreign_key_violations(intake: DataFrame, sources: Sources) -> DataFrame:
    """Find foreign keys that match neither a stored row nor an incoming record of the parent."""

    def build_foreign_key_array(table: Table) -> Column:
        return array(
            *[
                struct(
                    lit(field.name).alias("column_name"),
                    lit(field.parent).alias("parent_table"),
                    _parse_intake_id_field(field).alias("missing_id"),
                )
                for field in table.foreign_keys
            ]
        )

    foreign_keys = records.switch_on_target_table(
        (t, build_foreign_key_array(t)) for t in SOURCE_TABLES if t.foreign_keys
    )
    parsed = records.records(intake).select(
        "intake_id", "target_table", _key_value(), foreign_keys.alias("links")
    )
    parsed = materialize(parsed.distinct())
    references = parsed.select("intake_id", "target_table", inline("links")).dropna()

    parent_names = {
        field.parent for table in SOURCE_TABLES for field in table.foreign_keys
    }
    stored_keys = _get_stored_keys(
        sources, (t for t in SOURCE_TABLES if t.name in parent_names)
    )
    parent_keys = union_all(
        [stored_keys, parsed.select(*_KEY_COLUMNS).distinct()]
    ).toDF("parent_table", "missing_id")
    join_keys = ["missing_id", "parent_table"]
    orphans = join_lookup(
        references,
        prefilter_by_keys(parent_keys, references, join_keys),
        join_keys,
        "left_anti",
        origin=references,
    )
    return orphans.select(*references.columns)


def find_unique_violations(
    intake: DataFrame, stored: DataFrame, table: Table, column: str
) -> DataFrame:
    """Find duplicate values of a unique text column across stored rows and incoming records."""
    incoming = records.records(intake, [table]).select(
        records.get_raw_value(column).alias(column), "intake_id"
    )
    all_values = union_all(
        [
            stored.select(column, table.key),
            incoming.filter(col(column) != "").distinct(),
        ]
    )
    return (
        all_values.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(
            count(table.key).alias("stored_count"),
            count("intake_id").alias("intake_count"),
            F.min(table.key).alias(f"first_{table.key}"),
            F.min("intake_id").alias("first_intake_id"),
        )
        .filter(col("stored_count") + col("intake_count") > 1)
    )


def _find_violations_by_kind(
    intake: DataFrame, kind: str, *detail_cols: Column | str
) -> DataFrame:
    """Return one row per record and column with a ``kind`` violation, in a scan of all tables."""
    violations = records.explode_violations(intake, [kind])
    return violations.select(
        "intake_id", "target_table", "column_name", *detail_cols
    ).distinct()


def _parse_intake_id_field(field: Field) -> Column:
    return parse_field(records.get_raw_value(field.name), field)


def _key_value() -> Column:
    key_exprs = (
        (table, _parse_intake_id_field(table.fields[0])) for table in SOURCE_TABLES
    )
    return records.switch_on_target_table(key_exprs).alias("key_value")


def _get_stored_keys(sources: Sources, tables: Iterable[Table]) -> DataFrame:
    return union_all(
        sources[t.name].select(lit(t.name), t.key).toDF(*_KEY_COLUMNS) for t in tables
    )
