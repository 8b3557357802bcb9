import pytest
from pyspark.sql.functions import col, count, count_if

from starmart.operators.key_ranges import MAX_RANGES, KeySet
from starmart.sources.upsert import UpsertTable
from tests.support import collect_sorted, count_scanned_rows, settings


@pytest.mark.parametrize(
    "keys",
    [[], [None], [5, 5, 6, None], [-(2**63), 0, 2**63 - 1], range(-900, 900, 7)],
    ids=len,
)
def test_key_set_covers_keys_within_max_ranges_and_returns_only_matching_rows(
    spark, keys
):
    key_set = KeySet(spark.createDataFrame([(key,) for key in keys], "id long"), "id")
    distinct_keys = sorted(set(keys) - {None})
    assert len(key_set.ranges) <= MAX_RANGES
    assert all(
        any(low <= key <= high for low, high in key_set.ranges) for key in distinct_keys
    )
    expected = [(key,) for key in distinct_keys if abs(key) < 999]
    assert collect_sorted(key_set.rows_in(spark.range(-999, 999))) == expected


def test_small_batch_read_skips_files_without_matching_keys(spark, store):
    table = UpsertTable(store, "state", "key")
    unsorted_df = spark.range(80_000).select(
        (col("id") * 7919 % 80_000).alias("key"), "id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store.commit(table.stage_whole(unsorted_df))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = table.read(spark.createDataFrame([(3,), (79_000,)], "key long"))
        assert len(result_df.collect()) == 2
        assert count_scanned_rows(result_df) < 80_000 * 3 / 8


def test_keys_over_broadcast_threshold_are_packed_to_avoid_shuffling_the_table(
    spark, capsys
):
    df = spark.range(-90_000, 90_000).selectExpr("nullif(id, 1) AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        key_set = KeySet(spark.range(-90_000, 90_000, 3), "id")
        matched_df = key_set.rows_in(df)
        matched_df.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        unmatched_df = key_set.rows_outside(df, origin=df)
        unmatched_df.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        count_exprs = count("*"), count_if(col("id") % 3 == 0)
        assert collect_sorted(matched_df.agg(*count_exprs)) == [(60_000, 60_000)]
        assert collect_sorted(unmatched_df.agg(*count_exprs)) == [(120_000, 0)]
