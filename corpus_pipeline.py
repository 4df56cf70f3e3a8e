"""Turns the document table into packed training sequences, stage by stage.

Each stage reads all that the one before kept. A stage takes ``(spark, docs, sf_dir)``, where
``sf_dir`` holds the labels, and returns the documents it keeps; the last one returns the pieces
of the packed sequences. Every row has a number of its own that decisions are joined on, so rows
without a ``doc_id`` are judged like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import quality, toxicity
from tidewater.llm.mixing import mix_sources
from tidewater.llm.near_text import near_duplicate_documents
from tidewater.llm.packing import pack
from tidewater.llm.store import written
from tidewater.llm.token_ids import tokenizer_file
from tidewater.sources.tables import load


# Columns that the stages add for themselves.
ROW, COPIES = "pipeline_row", "pipeline_copies"


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    docs = _numbered(docs)
    scored = quality.score(_by_row(docs), quality.fit(docs, load(spark, sf_dir, "labels")))
    return _without(docs, scored.where("predicted = 0"))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier marks."""
    docs = _numbered(docs)
    scored = toxicity.score(_by_row(docs), toxicity.fit(docs, load(spark, sf_dir, "labels")))
    return _without(docs, scored.where("predicted = 1"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates on five-word shingles."""
    docs = _numbered(docs)
    # Rows that repeat a document's id are copies of it; rows without an id stand for themselves.
    first = docs.groupBy("doc_id").agg(F.min(ROW).alias("first"))
    copies = docs.select("doc_id", ROW).join(first, "doc_id").where(F.col(ROW) > F.col("first"))
    single = _without(docs, written(copies.select(F.col(ROW).alias("doc_id")), "copies"))
    return _without(single, near_duplicate_documents(_by_row(single)).where("not kept"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source has its target share."""
    docs = _numbered(docs)
    copies = mix_sources(docs, keep=(ROW,)).where("copies > 0").select(ROW, F.col("copies").alias(COPIES))
    repeated = docs.join(copies, ROW).withColumn(COPIES, F.explode(F.sequence(F.lit(1), COPIES)))
    return repeated.select(*(c for c in docs.columns if c != ROW))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


def _numbered(docs: DataFrame) -> DataFrame:
    """Number the rows, unless an earlier stage did. They are written, so that each keeps its number however often it is read."""
    return docs if ROW in docs.columns else written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _by_row(docs: DataFrame) -> DataFrame:
    """Texts with their row number in place of the document's id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose number is not among the ``doc_id`` of ``rejected``."""
    return docs.join(rejected.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``; each reads what the one before wrote."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
