"""Nearest neighbours by largest inner product with hash-prefix forests.

The index is dealt into blocks, each with its own forest: per tree a sorted array of long hash
strings, one bit per random direction. A query descends to the longest prefixes it shares and
then ascends in all trees at once, taking in more candidates, until a neighbour as near as its
last one so far would have shared a prefix in some tree with the target probability.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import written
from tidewater.llm.vectors import matrix, usable_vectors
from tidewater.sources.tables import load

TREES = 32
BITS = 32
BLOCK_ROWS = 8_192
QUERY_ROWS = 2_048
RECALL = 0.97


class PrefixForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        # One more component makes all norms equal, so that the angle orders by inner product.
        squares = (vectors ** 2).sum(axis=1)
        self.norm = float(np.sqrt(squares.max()))
        level = np.sqrt(np.maximum(squares.max() - squares, 0))
        self._directions = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, TREES * BITS))
        codes = self._codes(np.c_[vectors, level])
        self._order = codes.argsort(axis=0, kind="stable")
        self._sorted = np.take_along_axis(codes, self._order, axis=0)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self._directions > 0).reshape(len(vectors), TREES, BITS)
        return np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype(np.int64)

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each query's prefix of each length (first axis) begins and ends in each tree (last axis)."""
        codes = self._codes(np.c_[queries, np.zeros(len(queries))])
        low, high = np.empty((2, BITS + 1, len(queries), TREES), dtype=np.int32)
        for length in range(BITS + 1):
            start = codes >> (BITS - length) << (BITS - length)
            for tree in range(TREES):
                low[length, :, tree] = np.searchsorted(self._sorted[:, tree], start[:, tree])
                high[length, :, tree] = np.searchsorted(self._sorted[:, tree], start[:, tree] + (1 << (BITS - length)))
        return low, high

    def candidates(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        found = np.zeros(len(self.vectors), dtype=bool)
        for tree, (start, end) in enumerate(zip(low.tolist(), high.tolist())):
            found[self._order[start:end, tree]] = True
        return np.flatnonzero(found)


def prefix_length(cosine: float) -> int:
    """Longest prefix that a neighbour at this cosine shares in some tree with probability ``RECALL``."""
    agree = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
    per_tree = 1 - (1 - RECALL) ** (1 / TREES)
    return BITS if agree >= 1 else int(np.clip(np.log(per_tree) / np.log(max(agree, 1e-9)), 0, BITS))


def _search(k: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        asks, ids = group["query"].to_numpy(), group["vec_id"].to_numpy()
        vectors = matrix(group["vec"])
        stored, queries, query_ids = ids[~asks], vectors[asks], ids[asks]
        out: tuple[list, list, list] = [], [], []
        if len(stored) and len(queries):
            forest = PrefixForest(vectors[~asks])
            low, high = forest.ranges(queries)
            enough = (high - low).sum(axis=2) >= 4 * k
            for q, query in enumerate(queries):
                length = int(np.flatnonzero(enough[:, q]).max(initial=0))
                scale = forest.norm * np.linalg.norm(query)
                while True:
                    near = forest.candidates(low[length, q], high[length, q])
                    near = near[stored[near] != query_ids[q]]
                    rough = forest.vectors[near] @ query
                    last = np.partition(rough, -k)[-k] if len(near) > k else -scale if len(near) < k else rough.min()
                    wanted = prefix_length(last / scale)
                    if wanted >= length:
                        break
                    length = wanted
                near = near[rough >= last - 1e-9 * scale]
                exact = (forest.vectors[near] * query).sum(axis=1)
                best = np.lexsort((stored[near], -exact))[:k]
                for column, values in zip(out, (np.full(len(best), query_ids[q]), stored[near][best], exact[best])):
                    column.append(values)
        columns = [np.concatenate(c) if c else np.empty(0, t) for c, t in zip(out, (np.int64, np.int64, float))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return run


def nearest_neighbours(embeddings: DataFrame, every: int, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each query: rows whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product in double
    precision), nearest first, ties to the smaller ``vec_id``; all candidates if there are fewer
    than ``k``. Null, zero and non-finite vectors, and rows without id, take no part; vectors are
    compared with vectors of their own length. Repeated rows count once.

    All vectors are indexed, in blocks of about ``BLOCK_ROWS``; each block of queries visits each
    block of the index.
    """
    vectors = written(usable_vectors(embeddings).select("vec_id", "vec").dropDuplicates(["vec_id"]), "vectors")
    blocks, asks = -(-vectors.count() // BLOCK_ROWS) or 1, F.col("vec_id") % every == 0
    query_blocks = -(-vectors.where(asks).count() // QUERY_ROWS) or 1
    mine = F.xxhash64("vec_id")
    stored = vectors.select("vec_id", "vec", F.lit(False).alias("query"), F.pmod(mine, F.lit(blocks)).cast("int").alias("block"),
                            F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    queries = vectors.where(asks).select("vec_id", "vec", F.lit(True), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))),
                                         F.pmod(mine, F.lit(query_blocks)).cast("int"))
    found = stored.union(queries).groupBy(F.size("vec").alias("width"), "block", "query_block").applyInArrow(
        _search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(load(spark, data_dir, "embeddings"), every=20)
