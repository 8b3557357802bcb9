"""Ingest raw records into the stored source tables, enforcing all of their constraints."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from starmart.model.schema import TEXT, Field, Table
from starmart.model.source_tables import INTAKE_ROWS, SOURCE_TABLES
from starmart.operators.joins import join_lookup, prefilter_by_keys, union_all
from starmart.plans.quality.records import PASSED, validate_intake, cast_records
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.store import TableStore
from starmart.sources.tables import Sources, conform_to_schema

ACCEPTED = "accepted"

# The outcome of every intake row processed so far. Prevents a row from being processed twice.
INTAKE_LOG = Table("intake_log", (*INTAKE_ROWS.fields[:2], Field("outcome", TEXT)))

# Rejected rows in their raw form, with the rejection reason and the offending column.
QUARANTINE = Table(
    "intake_quarantine",
    (*INTAKE_ROWS.fields, Field("outcome", TEXT), Field("column_name", TEXT)),
)

_INGESTED_TABLES = (*SOURCE_TABLES, QUARANTINE, INTAKE_LOG)
_INVALID = "faulty"


def copy_sources(store: TableStore, sources: Sources) -> None:
    """Copy each source table into the store, unless it already exists there."""
    missing_tables = [table.name for table in SOURCE_TABLES if table.name not in store]
    if missing_tables:
        copies = run_concurrently(
            store.spark, lambda name: store.stage(name, sources[name]), missing_tables
        )
        store.commit(*copies)


def reset_sources(store: TableStore) -> None:
    """Truncate the store's source tables, quarantine and intake log."""
    store.drop(*(table.name for table in _INGESTED_TABLES))
    store.create(*_INGESTED_TABLES)


def get_unprocessed_rows(intake: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the intake rows whose id is not in ``processed``, deduplicated by id."""
    processed_ids = prefilter_by_keys(
        processed.select("intake_id"), intake, "intake_id"
    )
    return intake.dropDuplicates(["intake_id"]).join(
        processed_ids, "intake_id", "left_anti"
    )


def ingest(store: TableStore, intake: DataFrame) -> None:
    """Append valid records to their tables and all other rows to the quarantine.

    The rejection reason is the first that applies of: ``unreadable``, ``type``, ``required``,
    ``range``, ``domain``, ``missing_parent``, ``duplicate_key``, ``duplicate_email``. Parent tables
    are validated before their children, so a record may reference one accepted in the same run,
    unless both belong to the same table. Among records with the same key or email address, the
    first to arrive is kept. All changes are committed atomically, and reruns are idempotent.
    """
    store.create(*_INGESTED_TABLES)
    partition_value = when(col("outcome") == PASSED, col("target_table")).otherwise(
        _INVALID
    )
    new_rows = validate_intake(
        get_unprocessed_rows(intake, store.read(INTAKE_LOG.name))
    ).withColumn("lane", partition_value)
    new_rows = materialize(new_rows, partition_by=["lane"])
    invalid_rows = new_rows.filter(col("lane") == _INVALID)

    def read_candidates(table: Table) -> DataFrame:
        return materialize(
            cast_records(
                new_rows.filter(col("lane") == table.name), table, "target_table"
            )
        )

    def validate_table(table: Table) -> tuple[str, DataFrame]:
        return table.name, materialize(
            _judge(store, table, candidates[table], validated)
        )

    candidates = dict(
        zip(
            SOURCE_TABLES, run_concurrently(store.spark, read_candidates, SOURCE_TABLES)
        )
    )
    validated: dict[str, DataFrame] = {}
    for level in _group_by_dependency_level(SOURCE_TABLES):
        validated.update(run_concurrently(store.spark, validate_table, level))

    outcomes = union_all(
        df.select(*INTAKE_LOG.columns, "column_name") for df in validated.values()
    )
    rejected_rows = new_rows.select(*INTAKE_ROWS.columns).join(
        outcomes.filter(col("outcome") != ACCEPTED), ["intake_id", "target_table"]
    )
    rows_to_append = {
        table: _filter_accepted(validated[table.name]) for table in SOURCE_TABLES
    }
    rows_to_append[QUARANTINE] = union_all([invalid_rows, rejected_rows])
    rows_to_append[INTAKE_LOG] = union_all([invalid_rows, outcomes])
    changes = run_concurrently(
        store.spark,
        lambda table: store.stage(
            table.name, conform_to_schema(rows_to_append[table], table)
        ).appended(),
        rows_to_append,
    )
    store.commit(*changes)


def _group_by_dependency_level(tables: Sequence[Table]) -> Iterator[list[Table]]:
    """Yield groups of tables in topological order, with all parents in earlier groups."""
    sorter = TopologicalSorter(
        {t.name: {field.parent for field in t.foreign_keys} - {t.name} for t in tables}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [table for table in tables if table.name in ready]
        sorter.done(*ready)


def _judge(
    store: TableStore,
    table: Table,
    candidates: DataFrame,
    validated: Mapping[str, DataFrame],
) -> DataFrame:
    """Check foreign key, primary key and unique constraints after row-level validation."""
    df = candidates.withColumns(
        {"outcome": lit(ACCEPTED), "column_name": lit(None).cast(TEXT)}
    )
    for field in table.foreign_keys:
        stored = store.read(field.parent)
        parents = [stored]
        if field.parent != table.name:
            parents.append(_filter_accepted(validated[field.parent]))
        parent_keys = union_all(
            parent.select(stored.columns[0]) for parent in parents
        ).toDF(field.name)
        key_lookup = (
            prefilter_by_keys(parent_keys, candidates, field.name)
            .distinct()
            .withColumn("_found", lit(True))
        )
        is_orphan = col(field.name).isNotNull() & col("_found").isNull()
        df = join_lookup(df, key_lookup, field.name, "left", origin=candidates)
        df = _reject_where(df, is_orphan, "missing_parent", field).drop("_found")

    unique_outcomes = {f: f"duplicate_{f.name}" for f in table.fields if f.unique}
    for field, outcome in {table.fields[0]: "duplicate_key", **unique_outcomes}.items():
        stored_values = prefilter_by_keys(
            store.read(table.name).select(field.name), candidates, field.name
        )
        # Stored rows have no intake id, so ``_winner`` is null for a value that already exists.
        intake_id = col("intake_id")
        first_ids = (
            union_all(
                [_filter_accepted(df).select(field.name, intake_id), stored_values]
            )
            .groupBy(field.name)
            .agg(
                when(count("*") == count(intake_id), F.min(intake_id)).alias("_winner")
            )
        )
        is_duplicate = ~intake_id.eqNullSafe(col("_winner"))
        df = join_lookup(df, first_ids, field.name, "left", origin=candidates)
        df = _reject_where(df, is_duplicate, outcome, field).drop("_winner")
    return df


def _filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(col("outcome") == ACCEPTED)


def _reject_where(
    df: DataFrame, condition: Column, outcome: str, field: Field
) -> DataFrame:
    """Mark rows that meet the condition as rejected, preserving any earlier rejection."""
    should_reject = (col("outcome") == ACCEPTED) & condition
    return df.withColumns(
        {
            "outcome": when(should_reject, outcome).otherwise(col("outcome")),
            "column_name": when(should_reject, field.name).otherwise(
                col("column_name")
            ),
        }
    )
