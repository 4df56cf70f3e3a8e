"""Roots of a tree given as child and parent, found by pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def tree_roots(nodes: DataFrame, node: str, parent: str, root: str) -> DataFrame:
    """The topmost node above each node: ``node``, ``root``.

    A node without parent is its own root. The root is NULL where the way up meets a parent that is no node or runs
    in a circle. Each round doubles how far a node looks up, so rounds grow with the logarithm of the depth.
    """
    checkpoint_root(nodes.sparkSession)
    known = nodes.select(F.col(node).alias("_known"))
    state = nodes.join(known, F.col(parent) == F.col("_known"), "left").select(
        F.col(node).alias("node"), F.col("_known").alias("above"), F.when(F.col(parent).isNull(), F.col(node)).alias("root"))
    state, open_before = state.checkpoint(), None
    while (still_open := state.where("above IS NOT NULL").count()) not in (0, open_before):
        upper = state.select(F.col("node").alias("_node"), F.col("above").alias("_above"), F.col("root").alias("_root"))
        state = state.join(upper, F.col("above") == F.col("_node"), "left").select(
            "node", F.col("_above").alias("above"), F.coalesce("root", "_root").alias("root")).checkpoint()
        open_before = still_open
    return state.select(F.col("node").alias(node), F.col("root").alias(root))
