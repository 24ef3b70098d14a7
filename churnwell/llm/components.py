"""Connected components for graphs of any size, in a number of iterations logarithmic in the path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from churnwell.llm.frames import materialize_and_clean_shuffle


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Edges are directed from the larger node to the smaller. Each iteration links a node's other targets to its smallest
    target, and repoints the node at that target's own smallest target. No adjacency lists are collected, and both sides
    of every join are materialized, so adaptive query execution can split the skewed partition of a high-degree root.
    """
    directed = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    edges = materialize_and_clean_shuffle(
        directed.filter(col("node") != col("root")).distinct()
    )
    while True:
        min_targets = materialize_and_clean_shuffle(
            edges.groupBy("node").agg(F.min("root").alias("smallest"))
        )
        next_hops = min_targets.select(
            col("node").alias("root"), col("smallest").alias("onward")
        )
        is_smallest = col("root") == col("smallest")
        updated = (
            edges.join(min_targets, "node")
            .join(next_hops, "root", "left")
            .select(
                when(is_smallest, col("node")).otherwise(col("root")).alias("node"),
                when(is_smallest, coalesce("onward", "root"))
                .otherwise(col("smallest"))
                .alias("root"),
                (~is_smallest | col("onward").isNotNull()).alias("moved"),
            )
        )
        edges = materialize_and_clean_shuffle(
            updated.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
