"""Tests for primary and foreign key constraints on tables that are too large to broadcast."""

from starmart.model.schema import Table, id_field
from starmart.operators.constraints import (
    find_duplicate_values,
    find_violations,
    find_orphan_rows,
)
from tests.support import collect_sorted, settings

PARENTS = Table("parents", (id_field("parent_id"),))
CHILDREN = Table(
    "children", (id_field("child_id"), id_field("parent_id", parent="parents"))
)


def test_sparse_violations_are_found_without_shuffling_the_tables(
    spark, store, written_plans
):
    tables = {
        "parents": spark.range(50_000).union(spark.range(7, 8)).toDF("parent_id"),
        "children": spark.range(50_001).selectExpr("id AS child_id", "id AS parent_id"),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        violations_df = store.read_staged(
            store.stage("found", find_violations([PARENTS, CHILDREN], tables))
        )
    expected = [("foreign_key", 50_000), ("primary_key", 7), ("primary_key", 7)]
    assert collect_sorted(violations_df, "rule_name", "row_id") == expected
    assert "hashpartitioning" not in written_plans("found")[0]


def test_key_checks_are_exact_at_block_boundaries_and_long_limits(spark):
    parent_keys = [-(2**63), -64, 0, 63, None]
    orphan_keys = [-(2**63) + 1, -65, -1, 64, 2**63 - 1]
    parent_df, child_df = (
        spark.createDataFrame([(key,) for key in keys], "id long")
        for keys in (parent_keys, [*parent_keys, *orphan_keys, *orphan_keys, None])
    )
    assert collect_sorted(find_duplicate_values(child_df, "id")) == [
        (key,) for key in orphan_keys
    ]
    assert collect_sorted(find_orphan_rows(child_df, "id", parent_df)) == [
        (key,) for key in sorted(orphan_keys * 2)
    ]
