from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from starmart.errors import ConcurrentWriteError, MissingTableError
from starmart.model.source_tables import ORDER_ITEMS, STORES
from starmart.operators.keys import with_unique_keys
from starmart.sources.maintenance import compact, list_unreferenced_folders
from starmart.sources.scratch import materialize
from starmart.sources.tables import conform_to_schema, literal_table, read_table
from starmart.sources.upsert import UpsertTable
from tests.support import collect_sorted


def read_ids(store, table_name="t"):
    return sorted(row.id for row in store.read(table_name).collect())


def test_staged_changes_are_invisible_until_committed_atomically(spark, store):
    store.commit(store.stage("t", spark.range(2)))
    changes = store.stage("t", spark.range(5, 7)), store.stage("u", spark.range(1))
    pre_commit_reader = store.reopened()
    store.commit(*changes)

    assert (read_ids(pre_commit_reader), "u" in pre_commit_reader) == ([0, 1], False)
    assert (read_ids(store.reopened()), read_ids(store.reopened(), "u")) == (
        [5, 6],
        [0],
    )
    assert [read_ids(snapshot) for snapshot in store.snapshots("t")] == [[5, 6], [0, 1]]


def test_failed_write_leaves_table_unchanged(spark, store):
    store.commit(store.stage("t", spark.range(2)))
    failing_col = (
        when(col("id") == 99, raise_error("lost")).otherwise(col("id")).alias("id")
    )
    with pytest.raises(PySparkException):
        store.commit(store.stage("t", spark.range(100).select(failing_col)))
    assert read_ids(store.reopened()) == [0, 1]


def test_task_retries_do_not_duplicate_rows_or_corrupt_table_stats(spark, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    df = spark.range(0, 1000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    store.commit(store.stage("t", with_unique_keys(df, "key", after=0), key="key"))

    keys = [key for (key,) in collect_sorted(store.read("t"), "key")]
    assert read_ids(store) == list(range(1000)) and len(set(keys)) == 1000
    assert (store.state("t").rows, store.state("t").last_key) == (1000, max(keys))


def test_concurrent_write_is_rejected(spark, store):
    stale_writer = store.reopened()
    store.commit(store.stage("t", spark.range(1)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit(stale_writer.stage("t", spark.range(9)))
    assert read_ids(store.reopened()) == [0]


def test_reopened_store_finds_latest_version_after_each_commit(spark, store):
    store.commit(store.stage("t", spark.range(1)))
    for version in range(2, 19):
        store.commit(store.unchanged("t"))
        assert store.reopened().version == version


def test_append_keeps_existing_files_and_supports_incremental_reads(spark, store):
    for start_id in (1, 4):
        store.commit(
            store.stage("t", spark.range(start_id, start_id + 3), key="id").appended()
        )
    incremental_df = store.read_after("t", "id", 3)
    assert collect_sorted(incremental_df) == [(4,), (5,), (6,)]
    assert all(store.folders("t")[1] in path for path in incremental_df.inputFiles())

    compact(store, "t")
    assert (read_ids(store), len(store.folders("t"))) == ([1, 2, 3, 4, 5, 6], 1)
    assert collect_sorted(store.read_after("t", "id", 3)) == [(4,), (5,), (6,)]
    with pytest.raises(ValueError, match="cannot append"):
        store.commit(store.stage("t", spark.range(1).toDF("other")).appended())


def test_stage_routed_writes_multiple_tables_in_one_pass(spark, store):
    df = spark.range(5).withColumn("square", col("id") * col("id"))
    destination = when(col("id") < 2, "low").otherwise("high")
    columns_by_table = {"low": ["id"], "high": ["square"], "none": ["id"]}
    store.commit(*store.stage_routed(df, destination, columns_by_table))
    stored_rows = [collect_sorted(store.read(name)) for name in columns_by_table]
    assert stored_rows == [[(0,), (1,)], [(4,), (9,), (16,)], []]


def test_lists_only_folders_unreferenced_by_retained_versions(spark, store):
    assert list_unreferenced_folders(store) == []
    store.commit(store.stage("t", spark.range(1)))
    [replaced_folder] = store.folders("t")
    routed_changes = store.stage_routed(
        spark.range(2), lit("u"), {"t": ["id"], "u": ["id"]}
    )
    store.commit(*routed_changes)
    [uncommitted_segment] = store.stage("u", spark.range(1)).segments
    orphan_folder = f"{store.root}/{uncommitted_segment.folder}"

    assert list_unreferenced_folders(store, kept_versions=5) == [orphan_folder]
    assert list_unreferenced_folders(store) == [replaced_folder, orphan_folder]
    assert Path(replaced_folder).is_dir()


def test_drop_ignores_missing_tables_and_keeps_data_files(spark, store):
    store.commit(store.stage("t", spark.range(1)))
    [folder] = store.folders("t")
    store.drop("t", "never_made")
    with pytest.raises(MissingTableError):
        store.reopened().read("t")
    assert Path(folder).is_dir()


def test_upserts_do_not_rewrite_base_table_until_threshold_is_reached(spark, store):
    expected = {key: ["base"] for key in range(100)}
    store.commit(store.stage("t", spark.range(100).withColumn("value", lit("base"))))
    table = UpsertTable(store, "t", "id")
    original_folders = store.folders("t")
    batches = [
        {1: ["a", "b"], 2: [], 200: ["new"]},
        {1: ["c"], 3: []},
        {k: ["z"] for k in range(9)},
    ]

    for batch, expect_rewrite in zip(batches, (False, False, True)):
        keys_df = spark.createDataFrame([(key,) for key in batch], "id long")
        rows = [(key, value) for key, values in batch.items() for value in values]
        store.commit(
            *table.stage(keys_df, spark.createDataFrame(rows, "id long, value string"))
        )
        expected |= batch
        assert collect_sorted(table.read()) == [
            (k, v) for k, values in expected.items() for v in values
        ]
        assert collect_sorted(table.read(keys_df)) == rows
        assert (store.folders("t") != original_folders) == expect_rewrite


def test_missing_columns_get_defaults_and_nulls_are_preserved(spark, tmp_path):
    partial_df = spark.createDataFrame([(1, None)], "store_id long, danger_rating int")
    partial_df.write.parquet(str(tmp_path / "stores"))
    expected = [
        (1, None, None, None, "interdimensional", None, None, "Unknown Entity", 1)
    ]
    assert (
        collect_sorted(read_table(spark, str(tmp_path / "stores"), STORES)) == expected
    )
    assert collect_sorted(conform_to_schema(partial_df, STORES)) == expected
    lines_df = read_table(spark, str(tmp_path / "stores"), ORDER_ITEMS)
    assert collect_sorted(lines_df, "discount_pct") == [(Decimal(0),)]


def test_literal_table_preserves_exact_values(spark):
    rows = [
        (None, None, None),
        ('ż "q"', Decimal("123456789012.34"), date(2024, 2, 29)),
    ]
    assert (
        collect_sorted(literal_table(spark, rows, "a string, b decimal(14,2), c date"))
        == rows
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    [path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:").strip("/") in path
