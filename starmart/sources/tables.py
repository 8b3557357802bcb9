"""Read tables using their declared schemas."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from starmart.model.schema import Field, Table
from starmart.model.source_tables import INPUT_TABLES

# Input tables by name. Loads and reports accept any mapping, so tables may come from any source.
Sources = Mapping[str, DataFrame]


class SourceFolder(Mapping[str, DataFrame]):
    """The input tables in a folder, each stored as a file or directory named ``<name>.parquet``.

    Tables are opened lazily, so only the tables that a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            path = f"{self._folder}/{name}.parquet"
            self._opened[name] = read_table(self._spark, path, INPUT_TABLES[name])
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_TABLES)

    def __len__(self) -> int:
        return len(INPUT_TABLES)


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet with the declared schema. Defaults fill missing columns, but not null values."""
    return spark.read.schema(schema_with_defaults(table)).parquet(path)


def schema_with_defaults(table: Table) -> StructType:
    """Return the table's schema with column default metadata for Spark's file readers."""

    def to_struct_field(field: Field) -> StructField:
        default_expr = f"CAST('{field.default}' AS {field.type.simpleString()})"
        metadata = {} if field.default is None else {"EXISTS_DEFAULT": default_expr}
        return StructField(field.name, field.type, metadata=metadata)

    return StructType([to_struct_field(field) for field in table.stored_fields])


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table's schema, filling missing ones with defaults."""
    fields = table.stored_fields
    input_columns = set(df.columns)
    filled_df = df.withColumns(
        {f.name: lit(f.default) for f in fields if f.name not in input_columns}
    )
    return filled_df.selectExpr(
        *[f"CAST(`{f.name}` AS {f.type.simpleString()})" for f in fields]
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows and a DDL schema.

    Unlike ``createDataFrame``, this starts no Python workers and the planner knows it is small.
    """
    struct_type = DataType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    parsed_rows = from_json(
        lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(inline(parsed_rows))
