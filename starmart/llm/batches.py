"""Helpers for running vectorized Arrow code in Spark tasks on size-bounded chunks of text.

The supplied functions return a dict of columns, which are cast to the declared schema.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from starmart.llm.arrays import slices_by_weight

Columns = Mapping[str, Iterable]

# Intermediate arrays use tens of bytes per byte of text, and a task holds them for one chunk.
CHUNK_BYTES = 1024**2

# The JVM and Python each hold several off-heap copies of a batch. Spark's default suits narrow
# rows, so this limit is applied unless the session sets its own.
BATCH_BYTES = 4 * 1024**2
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with at most ``size`` bytes in column ``by``, or with one oversized row."""
    for batch in batches:
        for row_slice in slices_by_weight(pc.binary_length(batch[by]).to_numpy(), size):
            yield batch[row_slice]


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts columns to a record batch with the given DDL schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def to_typed_array(values: Iterable, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def build_batch(columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            [to_typed_array(columns[f.name], f.type) for f in arrow_schema],
            schema=arrow_schema,
        )

    return build_batch


def map_tasks(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``function`` once per task, with an iterator over all of the task's batches."""
    build_batch = make_batch_builder(schema)
    _limit_arrow_batch_size(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, function(batches))
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Call ``function`` on each chunk of ``rows``, which must have a non-null ``text`` column."""
    return map_tasks(
        rows, lambda batches: map(function, iter_chunks(batches, size)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Call ``function`` on each group as a single batch. The caller must bound the group size."""
    build_batch = make_batch_builder(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(build_batch(function(group.combine_chunks().to_batches()[0])))

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def make_text_udf(
    function: Callable[[pa.Array], Columns], schema: str, size: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Return an Arrow UDF that maps non-null text to a struct. Other columns stay in the JVM."""
    build_batch = make_batch_builder(schema)
    _limit_arrow_batch_size(SparkSession.active())

    def process_texts(texts: pa.Array) -> pa.Array:
        row_slices = slices_by_weight(pc.binary_length(texts).to_numpy(), size)
        return pa.concat_arrays(
            [
                build_batch(function(texts[row_slice])).to_struct_array()
                for row_slice in row_slices
            ]
        )

    return arrow_udf(process_texts, DataType.fromDDL(schema))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
