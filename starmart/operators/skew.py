"""Skew detection and key salting for joins.

The rows of a hot key are spread across salt buckets, and the matching rows on the other side are
replicated to each bucket. Sampling only determines which keys are salted, not the join result.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    grouping,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
)

from starmart.functions.logic import first_match
from starmart.sources.scratch import materialize

KeyValue = int | str | None

# Sample this fraction of the key column, or this many bytes of it, whichever is larger.
SAMPLE_FRACTION = 0.01
SAMPLE_BYTES = 16 * 1024

# Keys with fewer sampled rows than this are too rare to cause skew.
MIN_SAMPLED_ROWS = 10

# If the key column is smaller than this, a single task can handle all of its rows.
SMALL_KEYS_BYTES = 2 * 1024**2

# Several small buckets per task keep the load balanced after hash partitioning.
SALT_BUCKETS_PER_TASK = 8

# Keys that produce fewer joined rows than this are not worth salting.
MIN_HOT_PAIRS = 100


@dataclass(frozen=True)
class Salt:
    """Salting plan for a join ``key``. ``pieces`` maps each hot value to its bucket count."""

    key: str
    row_id: str
    pieces: Mapping[KeyValue, int]

    @property
    def column(self) -> str:
        """Name of the salt column that ``split`` and ``repeat`` add as an extra join key."""
        return f"_salt_{self.row_id}"

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to a salt bucket by hashing its id, so task retries are deterministic.

        Null keys never match, so their rows can be spread without replicating the other side.
        """
        num_buckets = when(isnull(self.key), self.pieces.get(None, 1)).otherwise(
            self._piece_count()
        )
        return df.withColumn(self.column, pmod(F.hash(self.row_id), num_buckets))

    def repeat(self, partners: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        bucket_ids = sequence(lit(0), self._piece_count() - 1)
        return partners.withColumn(self.column, explode(bucket_ids))

    def _piece_count(self) -> Column:
        keys_by_count = defaultdict(list)
        for value, count in self.pieces.items():
            keys_by_count[count].append(value)
        cases = [
            (col(self.key).isin(keys_by_count[count]), lit(count))
            for count in keys_by_count
        ]
        return first_match(cases, otherwise=lit(1))


def compute_salt(origin: DataFrame, key: str, partners: DataFrame) -> Salt | None:
    """Return the salt for joining rows of ``origin`` to ``partners``, or None if none is needed.

    The first column of ``origin`` must be a unique row id. No data is read if ``origin`` is small,
    or if ``partners`` is small enough for Spark to broadcast. Otherwise this scans the key column.
    """
    spark = origin.sparkSession
    size = _estimate_size_bytes(origin.select(key))
    threshold = _get_broadcast_threshold(spark)
    if (
        size <= min(threshold, SMALL_KEYS_BYTES)
        or _estimate_size_bytes(partners) <= threshold
    ):
        return None
    return _estimate_salt_from_sample(origin, key, size, get_shuffle_partitions(spark))


def compute_salt_grids(left: DataFrame, right: DataFrame, key: str) -> DataFrame | None:
    """Return the bucket counts ``_left_pieces`` and ``_right_pieces`` per hot key, or None.

    A key's workload is the product of its row counts on the two sides, which can dominate the
    output even when neither side looks skewed, so all keys are counted. A key is hot if it exceeds
    half the average workload per task, so there are fewer than two hot keys per task. Each one is
    split into the salt grid that minimizes row replication.
    """
    tasks = get_shuffle_partitions(left.sparkSession)
    tagged_keys = (
        left.select(key, lit(True))
        .union(right.select(key, lit(False)))
        .toDF(key, "_left")
    )
    left_count = count_if("_left")
    right_count = count_if(~col("_left"))
    workload = ((left_count + 1.0) * (right_count + 1) - 1).alias("work")
    key_stats = (
        tagged_keys.dropna()
        .groupBy(key)
        .agg(workload, (left_count / (right_count + 1e-9)).alias("shape"))
    )

    observation = Observation()
    observed = key_stats.observe(
        observation, F.sum("work").alias("total"), F.max("work").alias("most")
    )
    top_keys = materialize(observed.orderBy(desc("work")).limit(2 * tasks))
    workload_per_task = (observation.get.get("total") or 0) / tasks
    threshold = max(workload_per_task / 2, MIN_HOT_PAIRS)
    if (observation.get.get("most") or 0) <= threshold:
        return None
    num_buckets = ceil(col("work") / workload_per_task * SALT_BUCKETS_PER_TASK)
    left_buckets = least(
        num_buckets, greatest(ceil(sqrt(num_buckets * col("shape"))), lit(1))
    )
    return top_keys.filter(col("work") > threshold).select(
        key,
        left_buckets.alias("_left_pieces"),
        ceil(num_buckets / left_buckets).alias("_right_pieces"),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within Spark's broadcast join threshold."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


@lru_cache(maxsize=8)
def _estimate_salt_from_sample(
    origin: DataFrame, key: str, size: int, tasks: int
) -> Salt | None:
    """Give each key with over ``1 / tasks`` of the rows a bucket count proportional to its share.

    The total is then a few buckets per task, which bounds replication on the other side. Rounding
    to powers of two keeps the CASE expression short, and caching lets joins on the same column
    share the scan. Fewer than ``tasks`` keys can exceed that share, so the ``tasks`` most frequent
    keys include them all.
    """
    fraction = max(SAMPLE_FRACTION, SAMPLE_BYTES / max(size, SAMPLE_BYTES))
    shares = _get_top_key_shares(origin.select(key).sample(fraction, seed=0), tasks)
    bucket_counts = {
        value: 2 ** math.ceil(math.log2(share * tasks * SALT_BUCKETS_PER_TASK))
        for value, share in shares.items()
        if share * tasks > 1
    }
    return Salt(key, origin.columns[0], bucket_counts) if bucket_counts else None


def _get_top_key_shares(sample: DataFrame, limit: int) -> dict[KeyValue, float]:
    """Return a single column's most frequent values and their shares. The rollup adds the total."""
    counts = (
        sample.toDF("value")
        .rollup("value")
        .agg(grouping("value"), F.count("*").alias("n"))
    )
    top_rows = (
        counts.filter(col("n") >= MIN_SAMPLED_ROWS).orderBy(desc("n")).take(limit + 1)
    )
    size = sum(count for _, is_total, count in top_rows if is_total)
    return {value: count / size for value, is_total, count in top_rows if not is_total}


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan broadcasts, as shown by ``explain("cost")``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp])?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
