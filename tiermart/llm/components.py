"""Connected components of very large graphs, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.llm.storage import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them.

    With ``larger``, only those above the node move; else those below it and the node itself.
    """
    if larger:
        around = edges.union(edges.select("v", "u"))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    # Partial minima per task, and a join that can split a node with very many neighbours. Spark would judge
    # the minima by their compressed files and send far more through its driver than it expects.
    smallest = around.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("least"))
    hung = around.join(smallest.hint("merge"), F.col("u") == F.col("_u")).withColumn("root", F.least("u", "least"))
    moved = hung.where(F.col("v") > F.col("u")).select("v", "root") if larger else hung.select("v", "root").union(smallest.select("_u", "least"))
    return moved.toDF("u", "v").where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v); a component is named by its smallest node.

    Nodes are integers. Edges may repeat and go either way; loops are ignored.
    """
    now = stored(edges.toDF("u", "v").where(F.col("u") != F.col("v")).distinct(), "edges")
    state = None
    while True:
        now = stored(_stars(_stars(now, larger=True), larger=False), "edges")
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == state:
            break
        state = mark
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(now.select("v", "v").distinct())
