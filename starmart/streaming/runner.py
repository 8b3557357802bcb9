"""Write streams to stored tables with exactly-once semantics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.errors import LostCheckpointError
from starmart.model.schema import Table
from starmart.sources.files import HadoopFolder
from starmart.sources.maintenance import compact_small_appends
from starmart.sources.store import Change, TableStore
from starmart.sources.tables import schema_with_defaults

# Approximate input size per micro-batch. A larger backlog is split across batches, not dropped.
BATCH_BYTES = 4 * 1024**3


def read_stream(
    spark: SparkSession, folder: str, table: Table, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(schema_with_defaults(table))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(str(folder))


def start_stream(
    stream: DataFrame,
    store: TableStore,
    table: str,
    stage_batch: Callable[[DataFrame], Sequence[Change]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that commits the changes ``stage_batch`` returns per micro-batch.

    The batch ID is committed atomically with the rows, as a progress mark on ``table``, so a batch
    that Spark redelivers after a failure is detected and skipped. The checkpoint name is stored the
    same way, so dropping the table also resets its stream.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes all available data
    and stops.
    """
    checkpoint_root = HadoopFolder(store.spark, f"{store.root}/streams")
    saved_checkpoint = store.state(table).marks.get("checkpoint")
    if saved_checkpoint and not checkpoint_root.exists(f"{saved_checkpoint}/offsets"):
        raise LostCheckpointError(
            f"{table} was written from {checkpoint_root.path}/{saved_checkpoint}, now missing"
        )
    checkpoint = saved_checkpoint or f"{table}-{uuid.uuid4().hex}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.state(table).marks.get("batch_id", -1):
            progress_change = store.unchanged(table).marked(
                checkpoint=checkpoint, batch_id=batch_id
            )
            changes = stage_batch(batch_df)
            store.commit(progress_change, *changes)
            for change in changes:
                compact_small_appends(store, change.table)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{checkpoint_root.path}/{checkpoint}")
        .trigger(**trigger)
        .start()
    )
