"""Run every job on empty tables and on tables where every column except the id is null."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm import jobs
from starmart.session import run_concurrently

TABLES = ("documents", "embeddings", "pages", "labels", "benchmark")
ROW_PRESERVING_JOBS = [
    job for job in jobs.JOBS.values() if job is not jobs.embedding_neighbours
]


@pytest.mark.parametrize("count", [0, 30])
def test_each_id_only_row_produces_one_output_row(spark, sample_dir, tmp_path, count):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        rows = [{schema.names[0]: key} for key in range(count)]
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")

    def collect_keys(job):
        return sorted(row[0] for row in job(spark, str(tmp_path)).collect())

    actual = run_concurrently(
        spark, collect_keys, [jobs.embedding_neighbours, *ROW_PRESERVING_JOBS]
    )
    assert actual == [[], *[list(range(count))] * len(ROW_PRESERVING_JOBS)]
