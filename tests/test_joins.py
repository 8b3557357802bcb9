import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, lit, rand, when

from starmart.operators.id_sets import (
    count_distinct_in_block,
    build_id_bitmaps,
    exclude_ids,
)
from starmart.operators.joins import join_valid_at, join_lookup
from tests.support import sort_rows, collect_sorted, settings

# These thresholds make Spark plan a few thousand rows like a table too large to broadcast.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, 60_000, numPartitions=8).select(
        key.alias("key"), rand(1).alias("x")
    )


def test_skew_join_applies_between_aggregations_on_the_join_key(spark, skewed, capsys):
    with settings(spark, LARGE_TABLE_SETTINGS):
        means_df = skewed.groupBy("key").agg(avg("x").alias("mean"))
        abs_deviation = F.sum(F.abs(col("x") - col("mean")))
        baseline_plan = get_final_plan(
            skewed.join(means_df, "key").groupBy("key").agg(abs_deviation), capsys
        )
        lookup_plan = get_final_plan(
            join_lookup(skewed, means_df, "key").groupBy("key").agg(abs_deviation),
            capsys,
        )
    assert "skew=true" not in baseline_plan
    assert "skew=true" in lookup_plan


def test_skew_join_applies_to_both_steps_of_point_in_time_join(spark, skewed, capsys):
    start_date = lit(date(2024, 1, 1))
    versions_df = spark.range(1000).select(
        col("id").alias("key"),
        start_date.alias("valid_from"),
        date_add(start_date, col("id").cast("int")).alias("valid_to"),
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        df = skewed.withColumn("day", date_add(start_date, (col("x") * 20).cast("int")))
        result_df = join_valid_at(df, versions_df, "key", "day").agg(F.sum("x"))
        plan = get_final_plan(result_df, capsys)
    assert plan.count("skew=true") == 2
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_point_in_time_join_matches_brute_force_search(spark, how):
    rng = random.Random(3)
    versions = []
    rows = [(None, date(2024, 1, 1)), (1, None)]
    for key in range(6):
        valid_from = date(2020, 1, 1)
        for _ in range(12):
            valid_to = valid_from + timedelta(
                rng.choice([-1, 0, 1, 30, 31, 32, 365, 366, 367, 900])
            )
            versions.append((key, valid_from, valid_to, rng.choice(["a", "b", None])))
            rows += [
                (key, bound + timedelta(offset))
                for bound in (valid_from, valid_to)
                for offset in (-1, 0, 1)
            ]
            valid_from = valid_to + timedelta(rng.choice([1, 1, 5]))
        versions.append((key, valid_from, date.max, "open"))

    expected = []
    for key, day in rows:
        matches = [
            v[1:] for v in versions if v[0] == key and day and v[1] <= day <= v[2]
        ]
        unmatched = [(None, None, None)] if how == "left" else []
        expected += [(key, day, *version) for version in matches or unmatched]

    joined_df = join_valid_at(
        spark.createDataFrame(rows, "key long, day date"),
        spark.createDataFrame(
            versions, "key long, valid_from date, valid_to date, label string"
        ),
        "key",
        "day",
        how,
    )
    assert collect_sorted(joined_df) == sort_rows(expected)


def test_id_bitmaps_are_exact_at_block_boundaries_and_long_limits(spark):
    known_ids = [-(2**63), -65, -1, 0, 0, 63, 64, 2**63 - 1, None]
    candidate_ids = [*known_ids, -64, -2, 1, 62, 127, 2**63 - 2]
    known_df, candidates_df = (
        spark.createDataFrame([(value,) for value in ids], "id long")
        for ids in (known_ids, candidate_ids)
    )
    expected = [
        (value,) for value in candidate_ids if value is None or value not in known_ids
    ]
    grouped_bitmaps_df = build_id_bitmaps(
        known_df.withColumn("half", col("id") % 2), "id", ["half"]
    )
    for bitmaps_df in (build_id_bitmaps(known_df, "id"), grouped_bitmaps_df):
        assert collect_sorted(
            exclude_ids(candidates_df, "id", bitmaps_df)
        ) == sort_rows(expected)
    assert (
        build_id_bitmaps(known_df, "id")
        .agg(F.sum(count_distinct_in_block()))
        .first()[0]
        == 7
    )
