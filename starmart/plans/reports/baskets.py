"""Market basket analysis: which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, max_by

from starmart.operators.joins import join_many_to_many, join_lookup
from starmart.plans.warehouse.star import Star
from starmart.sources.scratch import materialize

MIN_SHARED_ORDERS = 2


def product_affinity(star: Star) -> DataFrame:
    """Compute support, confidence and lift for product pairs that share at least two orders.

    The self-join is quadratic in basket size, so large baskets are spread over many tasks. The
    largest basket is excluded from the join: any qualifying pair also appears in another basket,
    so it is enough to flag the products in the largest one and adjust the pair counts.
    """
    items = materialize(
        star.weighted("order_id", "product_id").drop("fact_count").distinct()
    )
    basket_sizes = items.groupBy("order_id").count()
    order_count, largest_order_id = basket_sizes.agg(
        count("*"), max_by("order_id", "count")
    ).first()
    in_largest = col("order_id") == lit(largest_order_id)
    products = materialize(
        items.groupBy("product_id")
        .agg(count("*").alias("orders"), count_if(in_largest).alias("in_largest"))
        .filter(col("orders") >= MIN_SHARED_ORDERS)
    )

    remaining_items = items.filter(~in_largest).select("product_id", "order_id")
    left = remaining_items.toDF("product_a", "order_id")
    right = remaining_items.toDF("product_b", "order_id")
    joined = join_many_to_many(
        left, right, "order_id", left_origin=left, right_origin=right
    )
    pairs = (
        joined.filter("product_a < product_b").groupBy("product_a", "product_b").count()
    )
    for side in "ab":
        product_stats = products.toDF(
            f"product_{side}", f"orders_{side}", f"in_largest_{side}"
        )
        pairs = join_lookup(pairs, product_stats, f"product_{side}")

    pair_orders = col("count") + col("in_largest_a") * col("in_largest_b")
    orders_a = col("orders_a")
    orders_b = col("orders_b")
    return pairs.filter(pair_orders >= MIN_SHARED_ORDERS).select(
        "product_a",
        "product_b",
        pair_orders.alias("pair_orders"),
        orders_a,
        orders_b,
        (pair_orders / order_count).alias("support"),
        (pair_orders / orders_a).alias("confidence_ab"),
        (pair_orders / orders_b).alias("confidence_ba"),
        (pair_orders * float(order_count) / (orders_a.cast("double") * orders_b)).alias(
            "lift"
        ),
    )
