"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from starmart.sources.files import HadoopFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that all executors can access and that is deleted on application exit."""
    return HadoopFolder(spark, _get_shared_folder(spark)).make_temporary(
        f"starmart-{purpose}"
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``df`` once by writing it to temporary Parquet files and reading it back.

    This truncates the lineage, freezes non-deterministic values, and gives the planner accurate
    size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_counts(
    df: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and count the rows matching each condition in the same pass."""
    observation = Observation()
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return materialize(df.observe(observation, *counts)), observation.get


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return context.getCheckpointDir()
