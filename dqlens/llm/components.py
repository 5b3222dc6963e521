"""Connected components of an undirected graph, as joins over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqlens.llm.storage import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for each end of an edge.

    ``edges`` has columns ``a`` and ``b``. In each step every node takes the smallest label among
    itself and its neighbours, and then that label's own label, so that paths shorten by half.
    The labels are stored after each step; none pass through the driver.
    """
    both = work.keep(
        edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct()
    )
    labels = work.keep(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        seen = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        lower = labels.select("node", "component", F.col("component").alias("old")).unionByName(
            seen.withColumn("old", F.lit(None).cast(labels.schema["component"].dataType))
        )
        lower = lower.groupBy("node").agg(F.min("component").alias("near"), F.min("old").alias("old"))
        further = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        stepped = work.keep(
            lower.join(further, "near", "left").select("node", F.least("near", "far").alias("component"), "old")
        )
        labels = stepped.select("node", "component")
        if stepped.where("component <> old").isEmpty():
            return labels
