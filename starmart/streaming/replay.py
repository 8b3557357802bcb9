"""Replay stored tables through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from starmart.model.schema import Table
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.tables import Sources
from starmart.streaming.runner import BATCH_BYTES, read_stream

DEFAULT_DELIVERY_COUNT = 3


def replay(
    spark: SparkSession,
    sources: Sources,
    arrival_order: Mapping[Table, Column],
    start_query: Callable[..., StreamingQuery],
    delivery_count: int = DEFAULT_DELIVERY_COUNT,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay all rows of the given tables unchanged, in deliveries by numeric ``arrival_order``.

    ``start_query`` takes one stream per table. Like a scheduled job, the query runs after each
    delivery and stops once it has caught up, so later runs resume from the checkpoint. A large
    delivery spans multiple micro-batches.
    """
    landing_dirs = {
        table: create_scratch_folder(spark, table.name) for table in arrival_order
    }
    splits = {
        t: _split_by_arrival(sources[t.name], col, delivery_count)
        for t, col in arrival_order.items()
    }
    for delivery_index in range(delivery_count):
        for table, folder in landing_dirs.items():
            splits[table][delivery_index].write.mode("append").parquet(folder)
        streams = [
            read_stream(spark, landing_dirs[table], table, batch_bytes)
            for table in landing_dirs
        ]
        start_query(*streams).awaitTermination()


def _split_by_arrival(
    df: DataFrame, arrival_col: Column, num_splits: int
) -> list[DataFrame]:
    """Split ``df`` into ranges of ``arrival_col`` of roughly equal size. Nulls go in the first."""
    quantiles = [index / num_splits for index in range(1, num_splits)]
    bounds = df.agg(percentile_approx(arrival_col, quantiles, 100)).first()[0] or [
        0
    ] * len(quantiles)
    conditions = [
        arrival_col.isNull() | (arrival_col < bounds[0]),
        *[
            (arrival_col >= low) & (arrival_col < high)
            for low, high in pairwise(bounds)
        ],
        arrival_col >= bounds[-1],
    ]
    return [df.filter(condition) for condition in conditions]
