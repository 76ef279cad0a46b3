"""Connected components by contraction.

Each round hooks every node onto its smallest neighbour, follows the hooks to
their ends by pointer jumping, and replaces the nodes of every link by those
ends. Links inside one component vanish, so the graph shrinks until none is
left. A chain of n nodes needs about log2(n) steps, not n, and there is no limit
on the number of rounds. Grouped minima combine on the map side, so a node with
very many links is cheap, and each step is checkpointed to the cluster's checkpoint
folder to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.tables import checkpoint_root


def _follow(parents: DataFrame) -> DataFrame:
    """``(node, parent)`` with every parent replaced by the end of its chain."""
    while True:
        further = parents.select(F.col("node").alias("parent"), F.col("parent").alias("further"))
        jumped = parents.join(further, "parent", "left").select(
            "node", F.coalesce("further", "parent").alias("parent"), F.col("further").isNotNull().alias("moved")).checkpoint()
        parents = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def linked_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``); ``component`` is its smallest member.

    NULL ends, links of a node with itself and repeated links change nothing.
    """
    checkpoint_root(links.sparkSession)

    def apart(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()

    links = apart(links)
    found = None
    while not links.isEmpty():
        parents = _follow(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")))
        if found is None:
            found = parents
        else:
            found = found.join(parents.select(F.col("node").alias("parent"), F.col("parent").alias("end")), "parent", "left").select(
                "node", F.coalesce("end", "parent").alias("parent")).union(parents).checkpoint()
        for end in ("a", "b"):
            links = links.join(parents.withColumnRenamed("node", end), end, "left").withColumn(
                end, F.coalesce("parent", end)).drop("parent")
        links = apart(links)
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = found.select(F.col("parent").alias("node")).distinct()
    return found.withColumnRenamed("parent", "component").union(roots.withColumn("component", F.col("node")))


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, component)`` for every node, where nodes are linked through shared keys.

    ``edges`` has columns ``node`` and ``key``; ``nodes`` has ``node`` (nodes
    without edges form components of their own). ``component`` is the smallest
    node in it. Each key links its nodes to the smallest of them.
    """
    smallest = edges.groupBy("key").agg(F.min("node").alias("a"))
    found = linked_components(edges.join(smallest, "key").select("a", F.col("node").alias("b")))
    return nodes.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
