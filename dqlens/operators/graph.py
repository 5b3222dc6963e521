"""Reachability over an edge list, by breadth-first joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    """Persist an iteration's result; also checkpoint it when the session names a folder for that."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    df = df.persist()
    df.count()
    return df


def reachable_pairs(sources: DataFrame, edges: DataFrame, max_hops: int | None = None) -> DataFrame:
    """(source_table, table_name, hops) for every node reachable from a source in >= 1 edges.

    ``sources`` has column source_table; ``edges`` has src -> dst. Each round joins the
    newly reached pairs with the edges and keeps pairs not reached before, so a pair gets
    its fewest hops and cycles end. The number of rounds is the longest shortest path.
    """
    e = edges.select("src", "dst").distinct()
    frontier = _cut(
        sources.join(e, F.col("source_table") == F.col("src"))
        .select("source_table", F.col("dst").alias("table_name"))
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    reached = frontier
    hops = 1
    while frontier.take(1) and (max_hops is None or hops < max_hops):
        hops += 1
        step = (
            frontier.join(e, F.col("table_name") == F.col("src"))
            .select("source_table", F.col("dst").alias("table_name"))
            .distinct()
            .join(reached.select("source_table", "table_name"), ["source_table", "table_name"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        frontier = _cut(step)
        reached = _cut(reached.unionByName(frontier))
    return reached.select("source_table", "table_name", F.col("hops").cast("int"))


def smallest_connected(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that it is connected with, itself included.

    ``nodes`` has column node; ``edges`` has src and dst, followed both ways. In each step, nodes take
    the least label around them, so there are as many steps as the longest way between two nodes has.
    """
    both = _cut(edges.select("src", "dst").union(edges.select("dst", "src")).where("src <> dst").distinct())
    labels = _cut(nodes.select("node").distinct().withColumn("component", F.col("node")))
    while True:
        near = both.join(labels, F.col("dst") == F.col("node")).groupBy("src").agg(F.min("component").alias("near"))
        stepped = _cut(
            labels.join(near, F.col("node") == F.col("src"), "left").select(
                "node", F.least("component", "near").alias("component"), F.col("component").alias("old")
            )
        )
        labels = stepped.select("node", "component")
        if stepped.where("component <> old").isEmpty():
            return labels
