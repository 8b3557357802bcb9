"""Write pages to WARC files and read them into DataFrames, one file at a time per task.

Tasks stream files through Arrow file systems, so folders must be accessible to all executors and
be given as a plain path or a ``file``, ``hdfs``, ``s3``, ``s3a``, ``gs`` or ``abfs`` URI.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    sha1,
    unhex,
    when,
)

from starmart.llm.batches import CHUNK_BYTES, Columns, iter_chunks, map_tasks
from starmart.llm.frames import skew_aware_left_join, column, id_column
from starmart.llm.warc.records import (
    Record,
    read_records,
    encode_record,
    format_sha1_digest,
)
from starmart.operators.skew import get_shuffle_partitions
from starmart.sources.files import HadoopFolder
from starmart.sources.scratch import materialize

# The standard WARC-Profile URI for a revisit whose payload duplicates that of another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = "path string, offset bigint, status string, headers map<string, string>, payload binary"
_HEADER_BYTES = 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1024**3,
    compression: int = 6,
) -> DataFrame:
    """Write one record per page to an empty ``folder``. Return ``path, records, bytes`` per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a ``response``, and the others as ``revisit`` records that refer to it. A null
    ``html`` is an empty payload. A null id or URL is omitted from the headers, and a null id sorts
    first. Line breaks in a URL are percent-encoded. Duplicate rows produce identical records. Other
    columns are ignored.

    Files are renamed to their final path once complete, and task retries are idempotent.
    """
    if HadoopFolder(pages.sparkSession, folder).entries():
        raise FileExistsError(f"{folder} is not empty")
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    warc_date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = coalesce(column(html), lit("")).cast("binary")
    target_uri = make_valid_utf8(column(url).cast("string"))
    captures = pages.select(id_column(key), target_uri, payload, unhex(sha1(payload)))
    deduplicated = _deduplicate_payloads(
        captures.toDF("id", "url", "payload", "digest"), min_revisit_bytes
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for chunk in iter_chunks(batches, by="payload")
            for row in chunk.to_pylist()
        )
        members = (_encode_page(row, warc_date, compression) for row in rows)
        prefix = f"{str(folder).rstrip('/')}/part-{TaskContext.get().partitionId():06d}"
        for file_index, first_member in zip(count(), members):
            yield _write_file(
                f"{prefix}-{file_index:03d}.warc.gz",
                chain([first_member], members),
                file_bytes,
            )

    sorted_df = deduplicated.sortWithinPartitions("id", "digest", "url")
    return materialize(
        map_tasks(
            sorted_df, write_partition, "path string, records bigint, bytes bigint"
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file in a folder."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(str(folder), pathGlobFilter="*.warc.gz")
    return files.select("path")


def read_archives(files: DataFrame) -> DataFrame:
    """Read the archives listed in the ``path`` column, returning one row per record.

    ``status`` is ``ok`` or a digest verification failure: ``bad_block_digest``,
    ``bad_payload_digest`` or ``unknown_digest``. A corrupt byte range produces one row without
    headers, with status ``bad_gzip``, ``bad_framing`` or ``truncated``, and reading resumes after
    it. ``payload`` is the block without its HTTP headers, and is null for a revisit.
    """
    paths = files.select("path").repartition(get_shuffle_partitions(files.sparkSession))
    records = map_tasks(paths.filter(isnotnull("path")), _read_files, _RECORD_SCHEMA)
    headers = col("headers")
    return records.withColumns(
        {
            "record_id": headers["warc-record-id"],
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("bigint"),
            "payload_digest": headers["warc-payload-digest"],
            "payload_bytes": length("payload").cast("bigint"),
            "original_id": headers["warc-refers-to"],
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build a record index, without headers or payloads, that links revisits to their responses.

    A revisit gets its response's ``payload_bytes``, and the response's page id as ``refers_to``.
    Both are null if the response is missing from ``records``.
    """
    index = materialize(records.drop("headers", "payload"))
    is_revisit = col("record_type").eqNullSafe("revisit") & isnotnull("original_id")
    original_id = when(is_revisit, col("original_id")).otherwise(col("record_id"))
    originals = index.groupBy(original_id.alias("original_id")).agg(
        count_if(is_revisit).alias("revisits"),
        F.max(when(~is_revisit, col("page_id"))).alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = index.filter(is_revisit).drop("payload_bytes")
    resolved = skew_aware_left_join(
        revisits,
        materialize(originals.filter("revisits > 0")),
        "original_id",
        "revisits",
    )
    return index.filter(~is_revisit).unionByName(
        resolved.drop("revisits"), allowMissingColumns=True
    )


def _deduplicate_payloads(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page id to each revisit and clear its duplicate payload."""
    payload_size = length("payload")
    by_digest = captures.filter(payload_size >= min_bytes).groupBy("digest")
    digest_counts = by_digest.agg(
        F.max("id").alias("original"), F.count("*").alias("copies")
    )
    joined = skew_aware_left_join(
        captures, materialize(digest_counts.filter("copies > 1")), "digest", "copies"
    )
    is_revisit = isnotnull("original") & ~col("id").eqNullSafe(col("original"))
    return joined.select(
        "id",
        "url",
        "digest",
        payload_size.alias("size"),
        when(is_revisit, col("original")).alias("original"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _encode_page(page: dict, warc_date: str, compression: int) -> bytes:
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"]
        and page["url"].replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": format_sha1_digest(page["digest"]),
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers, _HTTP_HEADER_TEMPLATE % page["size"] + page["payload"], compression
    )


def _record_id(page_id: int | None, digest: bytes) -> str:
    id_hash = hashlib.sha1(digest + str(page_id).encode()).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=id_hash[:16], version=5)}>"


def _write_file(uri: str, members: Iterator[bytes], target_bytes: int) -> Columns:
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    record_count = 0
    bytes_written = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        for member in members:
            stream.write(member)
            record_count, bytes_written = record_count + 1, bytes_written + len(member)
            if bytes_written >= target_bytes:
                break
    fs.move(temp_path, path)
    return {"path": [uri], "records": [record_count], "bytes": [bytes_written]}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for uri in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_file(path) as stream:
            for records in _batch_records(read_records(stream)):
                yield {
                    "path": [uri] * len(records),
                    "offset": [record.offset for record in records],
                    "status": [record.status for record in records],
                    "headers": [list(record.headers.items()) for record in records],
                    "payload": [record.payload for record in records],
                }


def _batch_records(records: Iterator[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += _HEADER_BYTES + len(record.payload or b"")
        if batch_bytes >= CHUNK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
