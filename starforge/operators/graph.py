"""Connected components of a large graph by alternating star contraction.

Every edge points from a node to a smaller one. A round first moves the end of
each edge on to that end's own smallest neighbour, then links all neighbours of
a node to the smallest of them, until each component is a star around its
smallest node. Chains shrink by a constant factor in a round, so the number of
rounds grows with the logarithm of the longest path. Each round's edges are
checkpointed to shared storage, so a lost executor costs the current round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark) -> str:
    """Make sure the context checkpoints to shared storage: the session's
    ``spark.checkpoint.dir`` when set, else a folder under the warehouse
    directory (which a cluster keeps on shared storage too)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = spark.conf.get("spark.checkpoint.dir", None)
    if not target:
        target = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """Undirected ``edges(src, dst)`` to ``(node, root)``: the smallest node of
    each node's component. Nodes may be of any orderable type; edges with a
    null end and links of a node to itself are ignored. A component's smallest
    node itself isn't listed."""
    ensure_checkpoint_dir(edges.sparkSession)
    big, small = F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    edges = edges.where("src != dst").select(big, small).distinct().checkpoint()
    state = _fingerprint(edges)
    least = F.min("b").over(Window.partitionBy("a"))
    while True:
        onward = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("next"))
        moved = edges.join(onward, "b", "left").select("a", F.coalesce("next", "b").alias("b")).withColumn("least", least)
        edges = moved.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")).distinct().checkpoint()
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node, label)`` and undirected ``edges(src, dst)`` to
    ``(node, label)`` where label is the smallest initial label in the node's
    component. Labels may be any orderable type (structs compare field by
    field)."""
    roots = component_roots(edges)
    placed = nodes.select("node", "label").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("label").alias("label"))
    return placed.select("node", "root").join(least, "root").select("node", "label")
