"""Mixing sources to target weights with whole-document repetition.

Each source gets a share of the mix by weight. Its repetition rate is target size over
source size: a document is taken ``floor(rate)`` times, and once more by a hash-seeded draw
whose probability is the rate's fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import written
from tidewater.sources.tables import load

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (3, 1, 2)
STRATUM_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Number of maximal runs without ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, cycle: tuple[int, ...] = CYCLE, share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Words that each source contributes.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, null last, weigh
    ``cycle`` in turn and share ``share`` times all words. No target exceeds ``most_repeats``
    times its source; what is above goes to the other sources by weight until none is above.
    Filling in order of size per weight gives that split in one pass: a source is full exactly
    when the level at which it fills lies below the level that the rest then shares.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    ranked = (sizes.withColumn("weight", weights[F.pmod(F.row_number().over(order) - 1, F.lit(len(cycle)))])
              .withColumn("limit", F.col("source_size") * most_repeats))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return (ranked.withColumn("level", level).withColumn("open_level", open_level)
            .select(*sizes.columns, F.coalesce(
                F.least("limit", F.col("weight") * F.col("open_level")), F.col("limit")).alias("target")))


def mix_sources(documents: DataFrame, cycle: tuple[int, ...] = CYCLE, share: float = 1.5,
                most_repeats: float = 2.0, seed: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``source`` and ``text``. Returns one row per input row: ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` (of its source), ``copies`` and
    ``taken`` (``size * copies``), then the columns named in ``keep``. Rows without words are never repeated and take nothing; a
    null source is a source of its own. Reruns give the same copies.

    The extra copies of a source are drawn within strata of about ``STRATUM_ROWS`` documents,
    ordered by size: one hash-seeded offset per stratum decides all its draws, so each document
    still has exactly its probability, while the words taken stay within about one document of
    the stratum's share. Strata also split a source that holds most of the corpus.
    """
    sized = written(documents.select(
        F.col("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"), *keep), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = written(source_targets(totals, cycle, share, most_repeats).withColumnRenamed("source", "of_source"), "targets")
    rated = (sized.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
             .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
             .withColumn("draw", F.xxhash64("doc_id", "source", "size", F.lit(seed)))
             .withColumn("stratum", F.pmod("draw", F.ceil(F.col("source_rows") / STRATUM_ROWS))))
    by_size = Window.partitionBy("source", "stratum").orderBy("size", "draw", "doc_id", *keep)
    fraction = F.col("rate") - F.floor("rate")
    offset = F.pmod(F.xxhash64("source", "stratum", F.lit(seed)), F.lit(1_000_003)) / 1_000_003
    position = F.row_number().over(by_size)
    extra = F.floor(position * fraction + offset) - F.floor((position - 1) * fraction + offset)
    copies = (F.floor("rate") + extra).cast("int")
    return (rated.withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken"), *keep))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each row of the document table."""
    return mix_sources(load(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
