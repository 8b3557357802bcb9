"""Validate typed tables against their declared constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NoReturn

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    octet_length,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starmart.errors import ConstraintError
from starmart.functions.logic import any_of
from starmart.model.schema import Field, Table
from starmart.operators.id_sets import (
    count_distinct_in_block,
    build_id_bitmaps,
    find_missing_ids,
    filter_by_ids,
)
from starmart.operators.joins import join_lookup, union_all
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.tables import literal_table

RULE_COLUMNS = ("table_name", "column_name", "rule_name")


def is_out_of_range(value: Column, field: Field) -> Column:
    """Check whether a value is outside the field's bounds. Nulls are not out of range."""
    conditions = []
    if field.above is not None:
        conditions.append(value <= field.above)
    if field.at_least is not None:
        conditions.append(value < field.at_least)
    if field.at_most is not None:
        conditions.append(value > field.at_most)
    return any_of(conditions)


def build_row_rules(value: Column, field: Field) -> dict[str, Column]:
    """Map each of the field's row-level rules to its violation condition."""
    rules = {}
    if field.required:
        rules["required"] = value.isNull()
    if field.max_bytes:
        rules["length"] = octet_length(value) > field.max_bytes
    if field.has_range:
        rules["range"] = is_out_of_range(value, field)
    if field.allowed:
        rules["domain"] = ~value.isin(*field.allowed)
    return rules


def list_declared_rules(table: Table) -> list[tuple[str, str, str]]:
    """Return the table, column and rule name of every rule that ``find_violations`` checks."""
    rules = [
        (f.name, rule) for f in table.fields for rule in build_row_rules(col(f.name), f)
    ]
    rules += _list_uniqueness_rules(table)
    rules += [(field.name, "foreign_key") for field in table.foreign_keys]
    return [(table.name, column, rule) for column, rule in rules]


def find_violations(
    tables: Iterable[Table], dataframes: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per invalid row and violated rule, with the primary key as ``row_id``.

    The values that violate each key constraint are materialized first. As long as there are few of
    them, the table is scanned for matching rows without a shuffle or a sort.
    """
    checks = []
    for table in tables:
        rows = dataframes[table.name]
        checks.append(partial(_find_row_violations, table, rows))
        checks += [
            partial(_find_uniqueness_violations, table, rows, *rule)
            for rule in _list_uniqueness_rules(table)
        ]
        checks += [
            partial(_find_foreign_key_violations, table, rows, f, dataframes[f.parent])
            for f in table.foreign_keys
        ]
    return union_all(run_concurrently(rows.sparkSession, lambda check: check(), checks))


def count_violations(
    tables: Sequence[Table],
    dataframes: Mapping[str, DataFrame],
    violations_df: DataFrame,
) -> DataFrame:
    """Return the violation count and lowest invalid row id per rule, including passing rules."""
    rules = [rule for table in tables for rule in list_declared_rules(table)]
    schema = ", ".join(f"{column} string" for column in RULE_COLUMNS)
    table_names = union_all(
        dataframes[t.name].select(lit(t.name).alias("table_name")) for t in tables
    )
    row_counts = table_names.groupBy("table_name").agg(F.count("*").alias("row_count"))
    violation_counts = violations_df.groupBy(*RULE_COLUMNS).agg(
        F.count("*").alias("violations"), F.min("row_id").alias("first_id")
    )
    return (
        literal_table(violations_df.sparkSession, rules, schema)
        .join(row_counts, "table_name", "left")
        .join(violation_counts, list(RULE_COLUMNS), "left")
        .fillna(0, ["row_count", "violations"])
        .select(*RULE_COLUMNS, "row_count", "violations", "first_id")
    )


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur in more than one row.

    Integer ids are counted individually only in bitmap blocks with more rows than distinct ids.
    """
    values_df = rows.select(column).filter(col(column).isNotNull())
    if _is_integral_column(values_df):
        blocks_with_duplicates = build_id_bitmaps(values_df, column).filter(
            col("row_count") > count_distinct_in_block()
        )
        values_df = filter_by_ids(
            values_df, column, materialize(blocks_with_duplicates)
        )
    return (
        values_df.groupBy(column)
        .agg(F.count("*").alias("_n"))
        .filter("_n > 1")
        .select(column)
    )


def find_orphan_rows(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the rows whose non-null ``column`` has no match in the first column of ``parent``."""
    parent_keys = parent.select(col(parent.columns[0]).alias(column))
    non_null_df = rows.filter(col(column).isNotNull())
    if not (
        _is_integral_column(parent_keys) and _is_integral_column(rows.select(column))
    ):
        return join_lookup(non_null_df, parent_keys, column, "left_anti", origin=rows)
    missing_keys = materialize(find_missing_ids(non_null_df, parent_keys, column))
    return join_lookup(non_null_df, missing_keys, column, "left_semi", origin=rows)


def validate_primary_keys(
    tables: Sequence[Table], dataframes: Mapping[str, DataFrame]
) -> None:
    """Raise on null or duplicate primary keys, which would make joins drop or duplicate rows."""
    keys = _union_key_columns([(dataframes[table.name], table.key) for table in tables])
    if (
        build_id_bitmaps(keys, "key", ["number"])
        .filter(col("row_count") > count_distinct_in_block())
        .count()
    ):
        invalid_keys = (
            keys.groupBy("number", "key").count().filter("key IS NULL OR count > 1")
        )
        _raise_key_violations(
            invalid_keys,
            [table.name for table in tables],
            "null or repeated primary keys",
        )


def validate_foreign_keys(
    table: Table, rows: DataFrame, dataframes: Mapping[str, DataFrame]
) -> None:
    """Raise if a foreign key is missing from its parent table. The check scans ``rows`` once."""
    parent_names = [field.parent for field in table.foreign_keys]
    foreign_keys = array(
        *[col(field.name).cast("bigint") for field in table.foreign_keys]
    )
    child_keys = rows.select(posexplode(foreign_keys).alias("number", "key")).filter(
        "key IS NOT NULL"
    )
    parent_keys = _union_key_columns(
        [
            (parent, parent.columns[0])
            for parent in (dataframes[n] for n in parent_names)
        ]
    )

    parent_bitmaps = build_id_bitmaps(parent_keys, "key", ["number"]).withColumnRenamed(
        "present", "held"
    )
    bitmaps = build_id_bitmaps(child_keys, "key", ["number"]).join(
        parent_bitmaps, ["number", "block"], "left"
    )
    if bitmaps.filter("present & ~coalesce(held, 0) != 0").count():
        missing_keys = child_keys.distinct().join(
            parent_keys, ["number", "key"], "left_anti"
        )
        _raise_key_violations(
            missing_keys, parent_names, f"{table.name} points to missing keys"
        )


def _list_uniqueness_rules(table: Table) -> list[tuple[str, str]]:
    return [
        (table.key, "primary_key"),
        *((f.name, "unique") for f in table.fields if f.unique),
    ]


def _is_integral_column(df: DataFrame) -> bool:
    return isinstance(df.schema[0].dataType, IntegralType)


def _find_uniqueness_violations(
    table: Table, rows: DataFrame, column: str, rule: str
) -> DataFrame:
    # Salt hot values by a row hash, since the primary key itself may contain duplicates.
    hashed_df = rows.select(xxhash64(*rows.columns).alias("_row_hash"), "*")
    duplicate_values = materialize(find_duplicate_values(rows, column))
    duplicates_df = join_lookup(
        hashed_df, duplicate_values, column, "left_semi", origin=hashed_df
    )
    return _label_violations(duplicates_df, table, column, rule)


def _find_foreign_key_violations(
    table: Table, rows: DataFrame, field: Field, parent: DataFrame
) -> DataFrame:
    return _label_violations(
        find_orphan_rows(rows, field.name, parent), table, field.name, "foreign_key"
    )


def _build_rule_label(table: Table, column: str, rule: str) -> Column:
    label_fields = zip((table.name, column, rule), RULE_COLUMNS)
    return expr(
        "struct({})".format(
            ", ".join(f"'{value}' AS {name}" for value, name in label_fields)
        )
    )


def _row_id(table: Table) -> Column:
    return col(table.key).cast("bigint").alias("row_id")


def _label_violations(
    invalid_df: DataFrame, table: Table, column: str, rule: str
) -> DataFrame:
    labelled_df = invalid_df.select(
        _build_rule_label(table, column, rule).alias("breach"), _row_id(table)
    )
    return labelled_df.select("breach.*", "row_id")


def _find_row_violations(table: Table, rows: DataFrame) -> DataFrame:
    """Check all row-level rules in one scan, filtering out valid rows before building labels."""
    rules = [
        (is_violated, _build_rule_label(table, field.name, rule))
        for field in table.fields
        for rule, is_violated in build_row_rules(col(field.name), field).items()
    ]
    violations = array(*[when(is_violated, label) for is_violated, label in rules])
    return (
        rows.filter(any_of(is_violated for is_violated, _ in rules))
        .select(explode(violations).alias("breach"), _row_id(table))
        .filter("breach IS NOT NULL")
        .select("breach.*", "row_id")
    )


def _union_key_columns(key_columns: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Union the columns into one ``key`` column, with each source's index as ``number``."""
    return union_all(
        rows.selectExpr(f"{index} AS number", f"CAST(`{column}` AS bigint) AS key")
        for index, (rows, column) in enumerate(key_columns)
    )


def _raise_key_violations(
    invalid_keys: DataFrame, table_names: Sequence[str], message: str
) -> NoReturn:
    """Raise an error summarizing the invalid keys. Collects only one row per table."""
    summary = invalid_keys.groupBy("number").agg(F.count("*"), F.min("key")).collect()
    details = [
        f"{count} in {table_names[index]} (such as {key})"
        for index, count, key in sorted(summary)
    ]
    raise ConstraintError(f"{message}: {', '.join(details)}")
