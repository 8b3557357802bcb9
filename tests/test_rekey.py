"""Tests for rekeying facts against a customer history that is too large to broadcast."""

from starmart.operators import joins
from starmart.plans.warehouse.lifecycle import refresh
from starmart.plans.warehouse.policy import BUILD_DAY
from starmart.plans.warehouse.rekey import rebuild_customer_versions, rekey_customers
from tests.small_shop import make_small_sources
from tests.support import collect_sorted, settings


def test_rekey_plan_has_one_join_and_no_sort(spark, store, written_plans):
    sources = make_small_sources(spark)
    refresh(store, sources, [BUILD_DAY])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        transitions_df = rekey_customers(
            store, rebuild_customer_versions(sources, BUILD_DAY)
        )
    assert collect_sorted(transitions_df) == [
        ("cursed_newcomer", "cursed_newcomer", 1, 10)
    ]
    plan = written_plans("fact_sales")[-1]
    assert plan.count("Join") == 1 and "Sort" not in plan


def test_hash_join_partition_count_scales_with_lookup_size(unbroadcast, monkeypatch):
    monkeypatch.setattr(joins, "HASHED_ROWS", 5)
    df = unbroadcast.range(900).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 70, 1)) AS key"
    )
    lookup_df = unbroadcast.range(60).selectExpr("id AS key", "-id AS label")
    joined_df = joins.join_lookup(
        df, lookup_df, "key", "left", origin=df, table_rows=60
    )
    assert collect_sorted(joined_df) == collect_sorted(
        df.join(lookup_df, "key", "left")
    )
    assert joined_df.rdd.getNumPartitions() == 12
