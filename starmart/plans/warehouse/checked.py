"""Validate raw intake records against column constraints and merge them into the dimensions.

The regular loads copy text without validation. This load enforces database-style constraints: it
rejects a row if a column stored in the dimension lacks a required value or exceeds its maximum
length.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from starmart.functions.logic import any_of, first_match
from starmart.model.schema import ID, TEXT, Field, Table
from starmart.model.source_tables import CUSTOMERS, INTAKE_ROWS, PRODUCTS, STORES
from starmart.model.star_tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    DIMENSION_QUARANTINE,
)
from starmart.operators.constraints import build_row_rules
from starmart.operators.joins import join_lookup, union_all
from starmart.operators.scd import has_tracked_change
from starmart.plans.quality.records import cast_records
from starmart.plans.warehouse import dimensions
from starmart.plans.warehouse.lifecycle import validate_load_order
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.store import Change, TableStore

ACCEPTED_OUTCOMES = ("inserted", "updated")
REJECTED_OUTCOMES = ("required", "length")

# Maps each source table to its target dimension and that dimension's name column.
_TARGET_DIMENSIONS = {
    STORES: (DIM_STORE, "name"),
    PRODUCTS: (DIM_PRODUCT, "name"),
    CUSTOMERS: (DIM_CUSTOMER, "last_name"),
}

# One row per rejected record, with its typed values serialized as JSON.
QUARANTINE = Table(
    DIMENSION_QUARANTINE,
    (
        *INTAKE_ROWS.fields[:2],
        Field("outcome", TEXT),
        Field("member_id", ID),
        Field("record", TEXT),
    ),
)


def validate_and_merge_dimensions(
    store: TableStore, intake_df: DataFrame, categories_df: DataFrame, load_date: date
) -> DataFrame:
    """Validate intake stores, products and customers and upsert the dimensions in one commit.

    Returns each record's ``outcome`` and the ``stored_name`` for its id after the merge. The
    outcome is the first of these that applies:

    - ``superseded``: a later record has the same id.
    - ``skipped``: a closed store, a product with an unknown category, or a banned customer.
    - ``kept``: an existing customer with no change in the tracked columns.
    - ``required`` or ``length``: the record violates that constraint and is quarantined.
    - ``inserted`` or ``updated``: the only outcomes that modify a dimension.
    """
    validate_load_order(store, load_date)
    store.create(QUARANTINE)

    def validate_and_stage(table: Table) -> tuple[DataFrame, Change]:
        validated_df = materialize(
            _validate_records(store, intake_df, categories_df, table)
        )
        accepted_df = validated_df.filter(
            col("outcome").isin(*ACCEPTED_OUTCOMES)
        ).select(*table.columns)
        sources = {table.name: accepted_df, "categories": categories_df}
        if table is STORES:
            return validated_df, dimensions.stage_stores(store, sources)
        stage_fn = (
            dimensions.stage_products
            if table is PRODUCTS
            else dimensions.stage_customers
        )
        return validated_df, stage_fn(store, sources, load_date)

    validated_dfs, changes = zip(
        *run_concurrently(store.spark, validate_and_stage, _TARGET_DIMENSIONS)
    )
    outcomes_by_table = {
        table: _to_quarantine_schema(df, table)
        for table, df in zip(_TARGET_DIMENSIONS, validated_dfs)
    }
    rejected_df = union_all(outcomes_by_table.values()).filter(
        col("outcome").isin(*REJECTED_OUTCOMES)
    )
    new_rejected_df = rejected_df.join(
        store.read(QUARANTINE.name), "intake_id", "left_anti"
    )
    store.commit(
        *changes,
        store.stage(QUARANTINE.name, new_rejected_df).appended(),
        load_date=load_date,
    )
    return union_all(
        _with_stored_names(store, df, table) for table, df in outcomes_by_table.items()
    )


def _validate_records(
    store: TableStore, intake_df: DataFrame, categories_df: DataFrame, table: Table
) -> DataFrame:
    """Return the table's intake records with their ``outcome``, without truncating long text."""
    unbounded_table = replace(
        table, fields=tuple(replace(f, max_bytes=None) for f in table.fields)
    )
    records_df = materialize(cast_records(intake_df, unbounded_table).distinct())
    latest_df = records_df.groupBy(table.key).agg(F.max("intake_id").alias("latest"))
    members_df = _current_members(store, table).select(
        table.key, struct("*").alias("stored")
    )
    lookup_df = latest_df.join(members_df, table.key, "left")
    joined_df = join_lookup(records_df, lookup_df, table.key, "left", origin=records_df)

    stored_row = col("stored")
    is_unchanged = lit(False)
    fields_to_check = [
        field
        for field in table.fields
        if field.name in _TARGET_DIMENSIONS[table][0].columns
    ]
    if table is STORES:
        is_eligible = dimensions.is_open_store()
    elif table is PRODUCTS:
        category_lookup_df = categories_df.selectExpr(
            "category_id", "name AS category_name", "true AS is_listed"
        )
        joined_df = join_lookup(joined_df, category_lookup_df, "category_id", "left")
        is_eligible = col("is_listed")
        fields_to_check += [
            field for field in DIM_PRODUCT.fields if field.name == "category_name"
        ]
    else:
        is_eligible = dimensions.is_eligible_customer()
        tracked_cols = dimensions.TRACKED_CUSTOMER_COLUMNS
        is_unchanged = stored_row.isNotNull() & ~has_tracked_change(
            struct(*tracked_cols), stored_row, tracked_cols
        )

    def violates_rule(rule: str) -> Column:
        rules_per_field = (
            build_row_rules(col(field.name), field) for field in fields_to_check
        )
        return any_of(rules[rule] for rules in rules_per_field if rule in rules)

    cases = [
        (col("intake_id") < col("latest"), "superseded"),
        (~any_of([is_eligible]), "skipped"),
        (is_unchanged, "kept"),
        *[(violates_rule(rule), rule) for rule in REJECTED_OUTCOMES],
        (stored_row.isNull(), "inserted"),
    ]
    return joined_df.select(
        "intake_id", *table.columns, first_match(cases, "updated").alias("outcome")
    )


def _to_quarantine_schema(validated_df: DataFrame, table: Table) -> DataFrame:
    record_json = to_json(struct(*table.columns), {"ignoreNullFields": "false"})
    outcomes_df = validated_df.select(
        "intake_id", lit(table.name), "outcome", table.key, record_json
    )
    return outcomes_df.toDF(*QUARANTINE.columns)


def _with_stored_names(
    store: TableStore, outcomes_df: DataFrame, table: Table
) -> DataFrame:
    members_df = _current_members(store, table).select(
        table.key, _TARGET_DIMENSIONS[table][1]
    )
    names_df = members_df.toDF("member_id", "stored_name")
    joined_df = join_lookup(
        outcomes_df, names_df, "member_id", "left", origin=outcomes_df
    )
    return joined_df.select("intake_id", "target_table", "outcome", "stored_name")


def _current_members(store: TableStore, table: Table) -> DataFrame:
    members_df = store.read(_TARGET_DIMENSIONS[table][0].name)
    return members_df.filter("is_current = 1") if table is CUSTOMERS else members_df
