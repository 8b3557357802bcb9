"""Compare fact costs, which are fixed at load time, with the costs in effect on the order date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from starmart.functions.money import total
from starmart.model.schema import MONEY_TOTAL
from starmart.operators.changes import CHANGED_ON, get_latest_daily_updates
from starmart.operators.joins import join_valid_at, union_all
from starmart.operators.scd import build_scd2_history
from starmart.plans.warehouse.star import Star
from starmart.sources.scratch import materialize
from starmart.sources.tables import Sources


def build_cost_history(sources: Sources) -> DataFrame:
    """Build an SCD type 2 history of each product's ``unit_cost`` from its change feed."""
    changes = get_latest_daily_updates(
        sources["product_updates"], "product_id", ["unit_cost"]
    )
    snapshots = union_all([sources["products"], changes]).select(
        "product_id", CHANGED_ON, "unit_cost"
    )
    versions = build_scd2_history(
        snapshots, "product_id", CHANGED_ON, tracked=["unit_cost"], fallbacks={}
    )
    return versions.select("product_id", "unit_cost", "valid_from", "valid_to")


def restate_costs(star: Star, cost_history: DataFrame) -> DataFrame:
    """Compare stored costs with costs restated as of each order date, by year and category."""
    group_columns = ["year", "category_name"]
    facts = star.facts(
        "item_id", *group_columns, "product_id", "order_date", "quantity", "cost"
    )
    facts = materialize(facts)
    restated_cost = (col("quantity") * col("unit_cost")).cast(MONEY_TOTAL)
    return (
        join_valid_at(
            facts, materialize(cost_history), "product_id", "order_date", origin=facts
        )
        .groupBy(*group_columns)
        .agg(
            count("*").alias("fact_count"),
            count_if(restated_cost != col("cost")).alias("restated_count"),
            total("cost").alias("stored_cost"),
            total(restated_cost).alias("restated_cost"),
        )
    )
