"""Tests that salting spreads hot keys across tasks without changing join results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, spark_partition_id, xxhash64

from starmart.operators.joins import join_many_to_many, join_lookup
from starmart.operators.skew import compute_salt
from tests.support import collect_sorted, settings

AQE_DISABLED_SETTINGS = {"spark.sql.adaptive.enabled": "false"}


def make_skewed_df(spark, id_column, num_rows, hot):
    """Build a DataFrame where a third of the rows have the key ``hot`` and a few have null keys."""
    key_expr = (
        f"CASE WHEN id % 3 = 0 THEN {hot} WHEN id % 50 > 1 THEN id % 100 END AS key"
    )
    return spark.range(num_rows).selectExpr(f"id AS {id_column}", key_expr)


def largest_partition_share(df):
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salts_only_hot_keys_and_only_when_both_sides_are_large(spark, unbroadcast):
    large_df = make_skewed_df(spark, "line", 900_000, hot=7)
    small_df = make_skewed_df(spark, "line", 900, hot=7)
    assert list(compute_salt(large_df, "key", partners=large_df).pieces) == [7]
    assert compute_salt(large_df, "key", partners=small_df) is None
    assert compute_salt(small_df, "key", partners=large_df) is None

    uniform_df = make_skewed_df(unbroadcast, "line", 9_000, hot="id")
    empty_df = make_skewed_df(unbroadcast, "line", 0, 7)
    assert compute_salt(uniform_df, "key", partners=uniform_df) is None
    assert compute_salt(empty_df, "key", partners=uniform_df) is None


def test_salt_bucket_count_scales_with_key_frequency(unbroadcast):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN -2 ELSE id END AS key"
    )
    lines_df = unbroadcast.range(300_000).selectExpr("id AS line", key_expr)
    with settings(unbroadcast, {"spark.sql.shuffle.partitions": "150"}):
        salt = compute_salt(lines_df, "key", partners=lines_df)
    assert salt.pieces == {-1: 512, -2: 64}
    replicated_df = salt.repeat(unbroadcast.range(-2, 1).toDF("key"))
    assert collect_sorted(replicated_df.groupBy("key").count()) == [
        (-2, 64),
        (-1, 512),
        (0, 1),
    ]


@pytest.mark.parametrize(("hot", "how"), [(7, "inner"), ("NULL", "left")])
def test_salting_spreads_hot_key_across_partitions(unbroadcast, hot, how):
    lines_df = make_skewed_df(unbroadcast, "line", 30_000, hot)
    lookup_df = unbroadcast.range(100).toDF("key")
    with settings(unbroadcast, AQE_DISABLED_SETTINGS):
        assert (
            largest_partition_share(join_lookup(lines_df, lookup_df, "key", how))
            > 1 / 3
        )
        assert (
            largest_partition_share(
                join_lookup(lines_df, lookup_df, "key", how, origin=lines_df)
            )
            < 1 / 5
        )


def test_join_without_hot_keys_preserves_partitioning(unbroadcast, capsys):
    lines_df = make_skewed_df(unbroadcast, "line", 9_000, hot="id")
    join_lookup(
        lines_df, lines_df.groupBy("key").count(), "key", origin=lines_df
    ).groupBy("key").sum().explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_missing_id_column_raises_even_for_small_input(spark):
    lines_df = make_skewed_df(spark, "line", 9, hot=7)
    with pytest.raises(ValueError, match="lack line"):
        join_lookup(lines_df.drop("line"), lines_df, "key", origin=lines_df)


@pytest.mark.parametrize(
    "hot", [7, 99, "NULL"], ids=["with partners", "without", "null"]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(unbroadcast, how, hot):
    lines_df = make_skewed_df(unbroadcast, "line", 600, hot)
    lookup_df = unbroadcast.range(120).selectExpr("id % 60 AS key", "id AS label")
    salted_df = join_lookup(lines_df, lookup_df, "key", how, origin=lines_df)
    unsalted_df = lines_df.join(lookup_df, "key", how)
    assert (salted_df.columns, collect_sorted(salted_df)) == (
        unsalted_df.columns,
        collect_sorted(unsalted_df),
    )


@pytest.mark.parametrize("hot_payments", [7, 8], ids=["same key", "another key"])
def test_many_to_many_join_handles_skew_on_both_sides(unbroadcast, hot_payments):
    lines_df = make_skewed_df(unbroadcast, "line", 600, hot=7)
    payments_df = make_skewed_df(unbroadcast, "payment", 300, hot_payments)
    with settings(unbroadcast, AQE_DISABLED_SETTINGS):
        joined_df = join_many_to_many(
            lines_df, payments_df, "key", left_origin=lines_df, right_origin=payments_df
        )
        assert collect_sorted(joined_df) == collect_sorted(
            lines_df.join(payments_df, "key")
        )
        assert largest_partition_share(joined_df) < 1 / 4


def test_salts_key_that_is_skewed_only_in_join_output(unbroadcast):
    key_expr = "if(id % 100 = 0, -1, id) AS key"
    lines_df, payments_df = (
        unbroadcast.range(50_000).selectExpr(f"id AS {name}", key_expr) for name in "ab"
    )
    with settings(unbroadcast, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = join_many_to_many(
            lines_df, payments_df, "key", left_origin=lines_df, right_origin=payments_df
        )
        checksum = F.count("*"), bit_xor(xxhash64("key", "a", "b"))
        assert (
            joined_df.agg(*checksum).first()
            == lines_df.join(payments_df, "key").agg(*checksum).first()
        )
        assert largest_partition_share(joined_df) < 1 / 4


def test_number_of_salted_keys_is_not_capped(unbroadcast):
    lines_df = unbroadcast.range(6_000_000).selectExpr("id AS line", "id % 1200 AS key")
    with settings(unbroadcast, {"spark.sql.shuffle.partitions": "5000"}):
        assert len(compute_salt(lines_df, "key", partners=lines_df).pieces) == 1200
