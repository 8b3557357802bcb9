"""Helpers for building test inputs and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.model.source_tables import INPUT_TABLES

DUCKDB_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts using the table's schema. Omitted columns get defaults."""
    defaults = {field.name: field.default for field in table.stored_fields}
    return pa.Table.from_pylist(
        [defaults | row for row in rows], to_arrow_schema(table.schema)
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(output_dir, tables):
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, table in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(table, tables.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def collect_sorted(df, *columns):
    """Collect rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(selected_df.collect())


def sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def run_sql(sql, source_dir):
    """Run a DuckDB query over the tables in `source_dir` and return its schema and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        relation = connection.sql(sql)
        types = [str(dtype).lower() for dtype in relation.types]
        types = [DUCKDB_TYPE_NAMES.get(dtype, dtype) for dtype in types]
        return list(zip(relation.columns, types)), relation.fetchall()


def assert_matches_sql(df, sql, source_dir, free_key=None):
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result.

    `free_key` names a leading surrogate key, which only has to be a unique, non-null bigint.
    """
    expected_dtypes, expected_rows = run_sql(sql, source_dir)
    actual_rows = df.collect()
    if free_key:
        assert df.dtypes[0] == (free_key, "bigint")
        assert len({row[0] for row in actual_rows} - {None}) == len(actual_rows)
    offset = 1 if free_key else 0
    assert df.dtypes[offset:] == expected_dtypes
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(
        sort_rows(row[offset:] for row in actual_rows), sort_rows(expected_rows)
    ):
        assert actual == tuple(_approx_if_float(value) for value in expected)


def count_scanned_rows(collected_df):
    """Count the rows output by Parquet scans. The DataFrame must have been collected without AQE."""
    leaves = collected_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    metrics = [scan.metrics() for scan in scans if "parquet" in scan.nodeName()]
    return sum(metric.apply("numOutputRows").value() for metric in metrics)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configs, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-6) if isinstance(value, float) else value
    )
