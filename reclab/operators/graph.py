"""Connected components of graphs given as tables of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclab.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of a graph by connected component: (node, label), the smallest node.

    ``edges`` has the columns a and b. Each round ties every node's larger neighbours to its
    smallest one, then does the same with its smaller neighbours, until each component is a star;
    a graph of n nodes takes about log n rounds. Nodes without edges to others are left out.
    """
    def stars(e: DataFrame) -> DataFrame:
        both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            e.select(F.col("b").alias("u"), F.col("a").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.where("v > u").join(least, "u").select(
            F.col("v").alias("a"), F.least("u", "m").alias("b"))
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(root, "a").where("b <> m").select(F.col("b").alias("a"),
                                                             F.col("m").alias("b"))
        return small.unionByName(root.withColumnRenamed("m", "b")).distinct()

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = checkpointed(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    was, seen = None, state(now)
    while was != seen:
        now, was = checkpointed(stars(now)), seen
        seen = state(now)
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(roots)


def grouped_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every node with its component: ``(node, label, size)``. A node without edges to others is
    alone. ``nodes`` has one row ``(node)`` per node."""
    labels = nodes.join(components(edges), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))
    return labels.join(labels.groupBy("label").agg(F.count("*").alias("size")), "label").select(
        "node", "label", "size")
