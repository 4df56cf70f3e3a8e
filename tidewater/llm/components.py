"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import discard, written


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node that has an edge to the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` (long); loops, repeated and null edges are allowed
    and ignored. Returns ``node``, ``component``; nodes that are their own component's
    smallest member have no row. A step links neighbours to the smallest one, so the table
    never grows beyond the edges, and it ends when every component is a star, after a number
    of steps that grows with the logarithm of the longest path.
    """
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    current = written(edges.where(F.col("a") != F.col("b")).select(high, low).distinct(), "edges")
    state = _fingerprint(current)
    while True:
        following = written(_small_star(_large_star(current)), "edges")
        changed = _fingerprint(following)
        discard(current)
        current = following
        if changed == state:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = changed


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).union(edges.select("v", "u"))
    smallest = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    return both.where("y > x").join(smallest, "x").select(F.col("y").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()
