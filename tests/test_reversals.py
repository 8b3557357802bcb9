"""Tests for joining facts to cancelled or returned orders when the orders table is large."""

from starmart.plans.warehouse.lifecycle import refresh
from starmart.plans.warehouse.policy import BUILD_DAY
from starmart.plans.warehouse.reversals import post_reversals
from tests.small_shop import make_small_sources
from tests.support import collect_sorted, settings


def test_reversals_use_broadcast_join_to_avoid_shuffling_facts(
    spark, store, written_plans
):
    refresh(store, make_small_sources(spark), [BUILD_DAY])
    status_expr = "if(id % 2 = 1, 'returned', 'completed') AS status"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        post_reversals(
            store,
            spark.range(200_000).selectExpr("id AS order_id", status_expr),
            BUILD_DAY,
        )
    assert collect_sorted(store.read("fact_reversals"), "sign", "revenue") == [(-1, 10)]
    [plan] = written_plans("fact_reversals")
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1
