"""Benchmark contamination detection. Items are sent to the tasks, so documents are not shuffled.

Tasks build one index per block of items and write it to the shared scratch folder, which they
access through Arrow's filesystem API.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    broadcast,
    col,
    collect_set,
    flatten,
    floor,
    length,
    lit,
    pmod,
    xxhash64,
)

from starmart.llm.batches import Columns, map_groups, make_text_udf
from starmart.llm.decontamination.qgrams import MATCH_SCHEMA, MatchConfig, WindowIndex
from starmart.llm.frames import column, id_column, text_column
from starmart.sources.scratch import materialize, create_scratch_folder

# A block's index takes less than 120 MB. The corpus is scanned once per block.
BLOCK_CHARACTERS = 4_000_000

_NUM_ITEM_BUCKETS = 1024


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row per ``key`` with a ``contaminated`` flag, ``item_ids`` and ``matches``.

    ``benchmark`` must have the columns ``item_id`` and ``text``. Each entry in ``matches`` holds
    the item ID, the ``start`` and ``end`` character offsets in the original text, and the edit
    distance (``edits``) of its best-matching window. Case, punctuation and whitespace are ignored.

    Null or empty texts on either side produce no matches, nor does an empty benchmark. Texts are
    never truncated. Matches are merged across rows with the same key, including a null key, and
    items with identical text are all reported. Other columns are ignored.
    """

    def find_block_matches(search_udf: Callable[[Column], Column]) -> DataFrame:
        matches_col = search_udf(text_column(text))["matches"].alias("matches")
        return materialize(docs.select(column(key).alias("key"), matches_col))

    # Materialize each block's matches before searching the next, so a task holds only one index.
    block_dfs = map(
        find_block_matches, _build_search_udfs(benchmark, config, block_characters)
    )
    merged_matches = array_sort(array_distinct(flatten(collect_set("matches"))))
    matches_df = (
        reduce(DataFrame.union, block_dfs)
        .groupBy("key")
        .agg(merged_matches.alias("matches"))
    )
    return matches_df.select(
        col("key").alias(key),
        (F.size("matches") > 0).alias("contaminated"),
        array_distinct("matches.item_id").alias("item_ids"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    text: str = "text",
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` would find a match, without shuffling them."""
    for block_idx, search_udf in enumerate(
        _build_search_udfs(benchmark, config, block_characters)
    ):
        docs = materialize(docs) if block_idx else docs
        docs = docs.filter(F.size(search_udf(text_column(text))["matches"]) == 0)
    return docs


def _build_search_udfs(
    benchmark: DataFrame, config: MatchConfig, block_characters: int
) -> Iterator[Callable]:
    """Index the benchmark and return one search UDF per block of items (always at least one)."""
    index_folder = create_scratch_folder(benchmark.sparkSession, "indexes")

    def write_index(block: pa.RecordBatch) -> Columns:
        index = WindowIndex(block["id"].to_pylist(), block["text"].to_pylist(), config)
        # Each task attempt writes to a unique path, so a partially written file is never read.
        index_uri = f"{index_folder}/{uuid.uuid4().hex}"
        fs, path = _resolve_filesystem(index_uri)
        with fs.open_output_stream(path) as stream:
            stream.write(cloudpickle.dumps(index))
        return {"address": [index_uri]}

    index_uris_df = map_groups(
        _assign_item_blocks(benchmark, block_characters),
        ["block"],
        write_index,
        "address string",
    )
    return (_make_search_udf(row.address) for row in index_uris_df.collect())


def _assign_item_blocks(benchmark: DataFrame, block_characters: int) -> DataFrame:
    """Deduplicate the items and assign each to a ``block`` by its cumulative start offset.

    A block has at most ``block_characters`` characters, excluding its last item. An empty
    placeholder item is always added so that there is at least one block.
    """
    placeholder_df = benchmark.sparkSession.range(1, numPartitions=1).select(
        "id", lit("").alias("text")
    )
    items_df = (
        benchmark.select(id_column("item_id"), text_column("text"))
        .union(placeholder_df)
        .distinct()
    )
    bucket = pmod(xxhash64("id", "text"), lit(_NUM_ITEM_BUCKETS))
    size = length("text") + 1
    items_df = materialize(items_df.withColumns({"lot": bucket, "size": size}))
    bucket_sizes_df = items_df.groupBy("lot").agg(F.sum("size").alias("size"))
    bucket_offset = F.sum("size").over(Window.orderBy("lot")) - col("size")
    joined_df = items_df.join(
        broadcast(bucket_sizes_df.select("lot", bucket_offset.alias("before"))), "lot"
    )
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("lot").orderBy("id", "text")
    ) - col("size")
    return joined_df.select(
        "id",
        "text",
        floor((col("before") + offset_in_bucket) / block_characters).alias("block"),
    )


def _make_search_udf(index_uri: str) -> Callable[[Column], Column]:
    """Return a UDF that searches a stored index, loading it lazily once per task."""
    index_cache = []

    def search(texts: pa.Array) -> Columns:
        if not index_cache:
            fs, path = _resolve_filesystem(index_uri)
            with fs.open_input_stream(path) as stream:
                index_cache.append(cloudpickle.loads(stream.read()))
        return {"matches": index_cache[0].search(texts.to_pylist())}

    return make_text_udf(search, f"matches {MATCH_SCHEMA}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
