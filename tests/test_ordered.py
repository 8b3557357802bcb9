"""Compare range-partitioned ranks and running totals with native windows, using small partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    lag,
    lit,
    nullif,
    rank,
    row_number,
    spark_partition_id,
    when,
)

from starmart.operators.keys import with_consecutive_keys, with_unique_keys
from starmart.operators.ordered import add_ranks, add_running_columns, filter_top_ranked
from tests.support import collect_sorted, settings


@pytest.fixture(params=["3", "23"], autouse=True)
def slices(spark, request):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark, {**no_coalesce_conf, "spark.sql.shuffle.partitions": request.param}
    ):
        yield


@pytest.fixture
def rows(spark):
    """Return skewed data with a hot key (half the rows), a null key and a tied value (a third)."""
    rng = random.Random(5)
    data = [
        (
            rng.choice(["hot"] * 4 + ["a", None, f"g{n % 40}", "z"]),
            n,
            rng.choice([7, n % 5, -n]),
        )
        for n in range(500)
    ]
    rng.shuffle(data)
    return spark.createDataFrame(data, "grp string, id long, value long")


@pytest.mark.parametrize("by", [[], ["grp"]])
def test_ranks_match_native_window(rows, by):
    window = Window.partitionBy(*by).orderBy(desc("value"))
    expected_df = rows.select(
        "*",
        rank().over(window),
        dense_rank().over(window),
        row_number().over(window.orderBy(desc("value"), "id")),
        F.sum("value").over(window),
    )
    assert collect_sorted(add_ranks(rows, by, "value", ["id"])) == collect_sorted(
        expected_df
    )


def test_running_totals_match_native_window(rows):
    rows = rows.withColumn("value", nullif("value", lit(7)))
    window = Window.partitionBy("grp").orderBy("id")
    expected_df = rows.select(
        "*",
        row_number().over(window),
        F.sum("value").over(window),
        lag("value").over(window),
    )
    actual_df = add_running_columns(
        rows,
        ["grp"],
        ["id"],
        position="n",
        sums={"sum": "value"},
        previous={"last": "value"},
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_top_n_keeps_ties_and_applies_limit_before_shuffle(rows, capsys):
    top_df = filter_top_ranked(rows, ["grp"], "value", 2)
    assert (
        top_df.filter("grp = 'hot'").count()
        == rows.filter("grp = 'hot' AND value = 7").count()
        > 2
    )
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out


def test_consecutive_keys_are_independent_of_partitioning(rows):
    keyed_df = with_consecutive_keys(rows.repartition(7), "key", 40, ["id"])
    assert collect_sorted(keyed_df, "id", "key") == [(n, n + 41) for n in range(500)]


def test_unique_keys_preserve_existing_keys_and_avoid_collisions(rows):
    partially_keyed_df = rows.withColumn("key", when(col("id") < 100, col("id") + 1))
    keys_by_id = dict(
        with_unique_keys(partially_keyed_df, "key", 100).select("id", "key").collect()
    )
    assert len(set(keys_by_id.values())) == 500
    assert all(key == n + 1 if n < 100 else key > 100 for n, key in keys_by_id.items())
    with pytest.raises(OverflowError):
        with_unique_keys(rows, "key", 2**63 - 2)


def test_single_large_group_uses_all_shuffle_partitions(spark):
    numbered_df = add_running_columns(spark.range(5_000), [], ["id"], position="place")
    partitions = numbered_df.groupBy(spark_partition_id()).agg(F.max("place")).collect()
    assert len(partitions) == int(spark.conf.get("spark.sql.shuffle.partitions"))
