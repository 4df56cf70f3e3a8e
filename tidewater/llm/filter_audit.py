"""How text filters interact: what each one removes in every order of application.

Every document gets one bit per filter that it fails. Documents with the same bits behave alike
in every order, so counts per bit mask are all that the report of all orders needs.

One filter asks whether another row has the same text. A counting Bloom filter settles most
texts first: tasks count the cells that their texts fall into, the counts are added up, and a
text with a cell of its own is certainly unique. Only the others are shuffled, as digests of
their whole texts, to find the smallest id of each text.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.store import written
from tidewater.sources.tables import load

CELLS_PER_TEXT = 16
MOST_CELL_BITS = 29
BITMAP_BITS = 32_768

UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEATED = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that depend on a text alone: short, repetitive, shouting, markup signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, UPPER_CASE, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the five filters, and step, with document counts.

    A document fails filter E if a row with a smaller ``doc_id`` has the same text. Rows that
    repeat an id don't fail because of each other, and rows without an id neither fail E nor
    make others fail it. Null texts are empty, null sources the part ``''``. An id counts as good
    or toxic if any of its labels says so. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    filters = text_filters(text)
    mask = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())), F.lit(0))
    rows = written(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
        mask.alias("mask"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")), "filter-masks")

    marked = rows.withColumn("text_key", F.when(F.col("doc_id").isNotNull() & _maybe_repeated(rows), F.col("digest")))
    firsts = (marked.where("text_key is not null").groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
              .withColumn("is_first", F.lit(True)))
    judged = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    repeated = F.col("text_key").isNotNull() & F.col("is_first").isNull()
    counts = (marked.groupBy("doc_id", "part", "mask", "text_key").agg(F.count("*").alias("n"))
              .join(firsts, ["doc_id", "text_key"], "left").join(judged, "doc_id", "left")
              .groupBy("part", (F.col("mask") + F.when(repeated, 1 << len(filters)).otherwise(0)).alias("mask"))
              .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
                   F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic")))
    return _by_order(counts, "".join(filters) + REPEATED)


def _maybe_repeated(rows: DataFrame) -> Column:
    """Whether every cell of a row's text was counted more than once; false only for unique texts.

    The counters grow with the table up to ``2 ** MOST_CELL_BITS``; the bitmap of the cells counted
    more than once then has 64 MB. Larger tables share cells, so more unique texts go on to the
    exact comparison, and the result stays the same.
    """
    bits = min(max((CELLS_PER_TEXT * rows.count()).bit_length(), 15), MOST_CELL_BITS)
    places = [F.shiftrightunsigned(F.xxhash64("digest", F.lit(seed)), 64 - bits) for seed in (1, 2)]
    repeated = (rows.where("doc_id is not null").select(F.explode(F.array_distinct(F.array(*places))).alias("cell"))
                .groupBy("cell").agg(F.count("*").alias("texts")).where("texts > 1"))
    blocks = repeated.groupBy(F.expr(f"cell div {BITMAP_BITS}").alias("block")).agg(
        F.bitmap_construct_agg(F.col("cell") % BITMAP_BITS).alias("bitmap"))
    bitmap = np.zeros((1 << bits) // 8, dtype=np.uint8)
    for block, content in blocks.toLocalIterator():
        start = block * BITMAP_BITS // 8
        bitmap[start:start + len(content)] = np.frombuffer(content, dtype=np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def hit(first: pd.Series, second: pd.Series) -> pd.Series:
        def bit(cell: np.ndarray) -> np.ndarray:
            return shared.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1
        return pd.Series((bit(first.to_numpy()) & bit(second.to_numpy())).astype(bool))

    return hit(*places)


def _by_order(counts: DataFrame, letters: str) -> DataFrame:
    """Spread document counts per bit mask over all orders of the filters."""
    rules = F.broadcast(counts.sparkSession.createDataFrame(pd.DataFrame(_roles(letters))))
    measures = {
        "kept": F.col("n") * F.col("stays"),
        "removed": F.col("n") * F.col("goes"),
        "redundant": F.col("n") * F.col("gone"),
        "unique_fails": F.col("n") * F.col("only"),
        "good_lost": F.col("good") * F.col("goes"),
        "toxic_lost": F.col("toxic") * F.col("goes"),
        "shapley": F.col("n") * F.col("orders"),
    }
    return counts.join(rules, "mask").groupBy("part", "filter_order", F.col("step").cast("int").alias("step")).agg(
        *(F.sum(value).alias(name) for name, value in measures.items()))


def _roles(letters: str) -> list[dict]:
    """What happens to documents of each mask at each step of each order.

    ``orders`` is the number of orders in which the step's filter removes them: of the filters
    that a document fails, each comes first equally often.
    """
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    sequences = ["".join(p) for p in permutations(letters)]
    rows = []
    for order in sequences:
        earlier = 0
        for step, letter in enumerate(order, start=1):
            for mask in range(1 << len(letters)):
                fails, before = bool(mask & bit[letter]), bool(mask & earlier)
                rows.append({
                    "mask": mask, "filter_order": order, "step": step,
                    "stays": int(not fails and not before), "goes": int(fails and not before),
                    "gone": int(fails and before), "only": int(mask == bit[letter]),
                    "orders": len(sequences) // mask.bit_count() if fails else 0})
            earlier |= bit[letter]
    return rows


def filter_interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction of the five text filters over all documents, per source."""
    return filter_interactions(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
