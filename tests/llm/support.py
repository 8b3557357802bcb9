"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.support import sort_rows

SYLLABLES = "ka lo mi ne su ré tö xa pin gor vel dush 語 ñu bri om".split()

# Names that collide with the operators' internal or output columns.
COLLIDING_COLUMN_NAMES = (
    "id key score result rest spans matches ids start size shard host a.b".split()
)

# Null, empty, whitespace-only, single-character, non-BMP and very long texts.
EDGE_CASE_TEXTS = [None, "", " \t\n ", "x", "🙂 İ ß ▁ \x00", "long" * 30_000]


def random_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed, count=60):
    return " ".join(random_words(seed, count))


def table(spark, rows, **columns):
    """Build a multi-partition DataFrame from Arrow types, adding columns with colliding names."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    extra_columns = {
        name: lit(name) for name in COLLIDING_COLUMN_NAMES if name not in columns
    }
    return spark.createDataFrame(arrow_table).withColumns(extra_columns).repartition(3)


def make_documents_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def run_corpus_sql(sql, corpus_dir, **extra_tables):
    """Run a DuckDB query on the corpus tables and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        for name, rows in extra_tables.items():
            connection.register(name, rows)
        relation = connection.sql(sql)
        return relation.columns, sort_rows(relation.fetchall())
