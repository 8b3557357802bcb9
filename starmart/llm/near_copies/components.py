"""Connected components by hooking and pointer jumping, in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from starmart.llm.frames import skew_aware_left_join
from starmart.sources.scratch import materialize, materialize_with_counts


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each id to the smallest id in its connected component.

    Each input edge must point from an ``id`` to a smaller ``parent``. The result has the same
    columns and omits the root (smallest id) of each component.
    """
    while True:
        edges_df = materialize(edges_df.distinct())
        parent_edges_df = edges_df.select("id", "parent")
        endpoints_df = parent_edges_df.unionByName(
            edges_df.select(col("parent").alias("id")), True
        )
        nodes_df, counts = materialize_with_counts(
            endpoints_df.groupBy("id").agg(
                F.min("parent").alias("least"), count("*").alias("degree")
            ),
            unsettled=isnotnull("least") & (col("degree") > 1),
        )
        if not counts["unsettled"]:
            return edges_df
        # Hook each id's other parents to its smallest parent, then do one pointer-jumping step.
        child = when(col("parent") == col("least"), col("id")).otherwise(col("parent"))
        hooked_df = (
            skew_aware_left_join(edges_df, nodes_df, "id", "degree")
            .select(child, "least")
            .toDF("child", "id")
        )
        jumped_df = skew_aware_left_join(hooked_df, nodes_df, "id", "degree")
        edges_df = jumped_df.select("child", coalesce("least", "id")).toDF(
            "id", "parent"
        )
