"""Register stored tables in the Spark catalog for SQL clients and the cost-based optimizer."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starmart.errors import CatalogConflictError
from starmart.sources.store import TableStore

# Partition column added to a published table to identify the data folder each row comes from.
FOLDER_NUMBER = "folder_number"


def publish_table(
    store: TableStore, name: str, database: str, analyze: bool = False
) -> None:
    """Point the external table ``database.name`` at the committed files of an unpartitioned table.

    No data is copied or deleted: each data folder is registered as a partition. Call this again
    after each load. With ``analyze``, also compute statistics for the cost-based optimizer.
    """
    spark = store.spark
    table = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {table} ({store.state(name).schema}, {FOLDER_NUMBER} int) USING parquet "
            f"PARTITIONED BY ({FOLDER_NUMBER}) LOCATION {_quote_literal(f'{store.root}/catalog/{name}')}"
        )
    elif not _is_published_table(spark, table):
        raise CatalogConflictError(
            f"{database}.{name} exists and is not a published table"
        )

    partition_count = spark.sql(f"SHOW PARTITIONS {table}").count()
    folders = store.folders(name)
    for index in reversed(range(len(folders), partition_count)):
        spark.sql(f"ALTER TABLE {table} DROP {_partition_clause(index)}")
    for index, folder in enumerate(folders):
        action = (
            f"{_partition_clause(index)} SET"
            if index < partition_count
            else f"ADD {_partition_clause(index)}"
        )
        spark.sql(f"ALTER TABLE {table} {action} LOCATION {_quote_literal(folder)}")
    if analyze:
        spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")


def _is_published_table(spark: SparkSession, table: str) -> bool:
    partition_columns = [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ]
    return spark.catalog.getTable(
        table
    ).tableType == "EXTERNAL" and partition_columns == [FOLDER_NUMBER]


def _partition_clause(folder_number: int) -> str:
    return f"PARTITION ({FOLDER_NUMBER} = {folder_number})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
