"""Streaming validation of raw intake records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from starmart.model.schema import Table
from starmart.model.source_tables import INTAKE_ROWS
from starmart.operators.joins import union_all
from starmart.operators.key_ranges import KeySet
from starmart.plans.quality.ingest import QUARANTINE, get_unprocessed_rows
from starmart.plans.quality.records import PASSED, validate_intake
from starmart.sources.store import Change, TableStore
from starmart.streaming.runner import start_stream

# Valid records, kept in the intake schema so that the batch ingest can consume them.
STAGING = Table("intake_staging", INTAKE_ROWS.fields)


def start_intake_validation(
    intake_stream: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Apply row-level validation rules and route each row to the staging or quarantine table.

    Duplicates of rows already in either table are dropped, with no time limit on deduplication.
    """
    store.create(STAGING, QUARANTINE)

    def stage_batch(batch_df: DataFrame) -> list[Change]:
        processed_df = KeySet(batch_df, "intake_id").rows_in(
            get_validation_outcomes(store)
        )
        changes = store.stage_routed(
            validate_intake(get_unprocessed_rows(batch_df, processed_df)),
            when(col("outcome") == PASSED, STAGING.name).otherwise(QUARANTINE.name),
            {table.name: table.columns for table in (STAGING, QUARANTINE)},
            sort_by=["intake_id"],
        )
        return [change.appended().marked(sorted_by="intake_id") for change in changes]

    return start_stream(intake_stream, store, STAGING.name, stage_batch, interval)


def get_validation_outcomes(store: TableStore) -> DataFrame:
    """Return the outcome of every row validated so far, with the failing column if any."""
    valid_df = store.read(STAGING.name).withColumn("outcome", lit(PASSED))
    outcomes_df = union_all([store.read(QUARANTINE.name), valid_df])
    return outcomes_df.select("intake_id", "target_table", "outcome", "column_name")
