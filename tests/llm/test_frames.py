from pyspark.sql.functions import spark_partition_id

from starmart.llm import frames
from tests.support import collect_sorted


def test_skew_aware_join_matches_left_join_without_shuffling_hot_keys(
    unbroadcast, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 1)
    skewed_df = unbroadcast.range(0, 3000, 1, 6).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 11) AS key"
    )
    counts_df = skewed_df.groupBy("key").count().filter("key <> 5")
    joined_df = frames.skew_aware_left_join(skewed_df, counts_df, "key", "count")
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(counts_df, "key", "left")
    )
    assert (
        joined_df.filter("key = -1").select(spark_partition_id()).distinct().count()
        == 6
    )


def test_broadcasts_only_up_to_size_threshold(unbroadcast, monkeypatch, capsys):
    monkeypatch.setattr(frames, "BROADCAST_NUMBERS", 10)
    for size, is_broadcast in ((10, True), (11, False)):
        unbroadcast.range(99).join(
            frames.broadcast_if_small(unbroadcast.range(size)), "id"
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    texts_df = spark.range(500).selectExpr("lpad(id, 99, '-') AS text")
    samples = [
        collect_sorted(frames.sample_texts(df, 5000, 50_000))
        for df in (texts_df, texts_df.repartition(5))
    ]
    assert samples[0] == samples[1]
    assert 30 <= len(samples[0]) <= 50
