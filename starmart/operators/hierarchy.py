"""Traverse parent-child hierarchies that may be deep or contain missing parents or cycles.

Pointer jumping doubles the distance covered from each node in every iteration, so a depth of d
takes about log2(d) joins, and the working table always has one row per node. Each iteration is
materialized to shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    struct,
    when,
)

from starmart.operators.joins import join_lookup
from starmart.sources.scratch import materialize, materialize_with_counts


def resolve_root_paths(
    nodes: DataFrame,
    key: str,
    parent: str,
    label: str,
    level: str,
    separator: str = " > ",
) -> DataFrame:
    """Resolve each node's path to its root by following parent links.

    ``outcome`` is ``rooted``, ``broken`` if an ancestor is missing, or ``loop`` for a cycle. Rooted
    nodes get their ``root_id``, their ``depth`` in edges, the ``path`` of labels from the root
    down, and ``max_level``, the maximum ``level`` on that path.
    """
    is_root = col(parent).isNull()
    paths = nodes.select(
        col(key).alias("node"),
        col(parent).alias("next"),
        when(is_root, "rooted").alias("outcome"),
        col(key).alias("root_id"),
        (~is_root).cast("int").alias("depth"),
        col(label).alias("path"),
        col(level).alias("max_level"),
    )
    # Each iteration resolves at least one path until only those that run into cycles remain.
    prev_unfinished = None
    while True:
        paths, counts = materialize_with_counts(
            _extend_paths(paths, separator), unfinished=col("outcome").isNull()
        )
        if counts["unfinished"] in (0, prev_unfinished):
            break
        prev_unfinished = counts["unfinished"]

    is_rooted = col("outcome") == "rooted"
    return paths.select(
        col("node").alias(key),
        coalesce("outcome", lit("loop")).alias("outcome"),
        *[
            when(is_rooted, col(c)).alias(c)
            for c in ("root_id", "depth", "path", "max_level")
        ],
    )


def add_subtree_totals(
    nodes: DataFrame, key: str, parent: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``tree_<measure>``, the sum over each node and its descendants, each counted once.

    The measures must not be null. A node on a cycle gets the total of the whole cycle and all of
    its descendants.
    """
    nodes = materialize(nodes)
    sum_columns = [f"tree_{measure}" for measure in measures]
    node_values = nodes.select(
        col(key).alias("node"),
        col(parent).alias("next"),
        *[col(measure).alias(name) for measure, name in zip(measures, sum_columns)],
    )
    # Once the number of reached nodes stops decreasing, those still reached are on cycles.
    state = node_values.withColumn("least", col("node"))
    prev_reached = None
    while True:
        state, counts = materialize_with_counts(
            _propagate_sums(state, sum_columns),
            reached=col("reached"),
            renamed=col("renamed"),
        )
        if counts["reached"] in (0, prev_reached) and not counts["renamed"]:
            break
        prev_reached = counts["reached"]

    totals = (
        _resolve_cycle_totals(state, node_values, sum_columns)
        if counts["reached"]
        else state.select("node", *sum_columns)
    )
    return nodes.join(totals.withColumnRenamed("node", key), key)


def _extend_paths(paths: DataFrame, separator: str) -> DataFrame:
    """Extend each unfinished path with the path of its ``next`` ancestor."""
    is_finished = col("outcome").isNotNull()
    ancestor = col("above")
    ancestor_paths = paths.select(col("node").alias("next"), struct("*").alias("above"))
    extended_paths = join_lookup(
        paths.filter(~is_finished), ancestor_paths, "next", "left", origin=paths
    ).select(
        "node",
        ancestor["next"].alias("next"),
        when(ancestor.isNull(), "broken")
        .otherwise(ancestor["outcome"])
        .alias("outcome"),
        ancestor["root_id"].alias("root_id"),
        (col("depth") + ancestor["depth"]).alias("depth"),
        concat(ancestor["path"], lit(separator), "path").alias("path"),
        greatest("max_level", ancestor["max_level"]).alias("max_level"),
    )
    return paths.filter(is_finished).unionByName(extended_paths)


def _propagate_sums(state: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Add each node's sums to its ``next`` ancestor, then double the distance to ``next``.

    ``least`` tracks the minimum node id visited so far, which serves as the id of a cycle.
    """
    incoming_sums = state.groupBy(col("next").alias("node")).agg(
        struct(*[F.sum(name).alias(name) for name in sum_columns]).alias("pushed")
    )
    ancestors = state.select(
        col("node").alias("next"), struct("next", "least").alias("above")
    )
    is_reached = col("pushed").isNotNull()
    min_node_id = least("least", "above.least")
    return (
        join_lookup(state, ancestors, "next", "left", origin=state)
        .join(incoming_sums, "node", "left")
        .select(
            "node",
            col("above.next").alias("next"),
            *[
                coalesce(col(name) + col("pushed")[name], name).alias(name)
                for name in sum_columns
            ],
            min_node_id.alias("least"),
            is_reached.alias("reached"),
            (is_reached & (min_node_id < col("least"))).alias("renamed"),
        )
    )


def _resolve_cycle_totals(
    state: DataFrame, node_values: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    """Replace the overcounted sums on each cycle with the total of its connected component."""
    cycle_nodes = state.filter("reached").select("node", col("least").alias("loop"))
    component_nodes = join_lookup(
        state.select("node", "next"), cycle_nodes.toDF("next", "loop"), "next"
    )
    cycle_totals = (
        component_nodes.join(node_values.drop("next"), "node")
        .groupBy("loop")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
    )
    corrected_totals = join_lookup(cycle_nodes, cycle_totals, "loop").select(
        "node", *sum_columns
    )
    return (
        state.filter("NOT reached")
        .select("node", *sum_columns)
        .unionByName(corrected_totals)
    )
