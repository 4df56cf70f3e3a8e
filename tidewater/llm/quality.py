"""Quality scores from how well good and bad example texts help to compress a text.

One zstandard dictionary is built from good and one from bad labelled texts. A text that
resembles the good ones gets smaller with their dictionary. The difference of both compressed
sizes over the text's size is the feature that a logistic curve turns into a score. Texts are
compressed in pieces, each afresh with the dictionary: within one long run a text soon supplies
its own matches, and the dictionaries would no longer tell good from bad.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.labelled import fit_logistic, id_remainder, labelled_sample, logistic
from tidewater.sources.tables import load

PER_CLASS = 4_000
DICTIONARY_BYTES = 112_640
LEVEL = 3
PIECE_BYTES = 4_096

Batches = Iterator[pa.RecordBatch]


def dictionary(texts: list[bytes]) -> bytes:
    """Train a dictionary; samples too few to train on become the dictionary's content as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]


def sizer(content: bytes) -> Callable[[bytes], int]:
    """Compressed size of a text with a dictionary, summed over pieces of ``PIECE_BYTES`` that are compressed on their own."""
    if content:
        words = zstandard.ZstdCompressionDict(content)
        words.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)
    else:
        compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    return lambda text: sum(len(compressor.compress(text[i:i + PIECE_BYTES])) for i in range(0, len(text), PIECE_BYTES))


def features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """How much smaller the good dictionary makes each text than the bad one, as a share of its size."""
    with_good, with_bad = sizer(good), sizer(bad)
    return np.array([(with_bad(t) - with_good(t)) / len(t) if t else 0.0 for t in texts])


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality",
        per_class: int = PER_CLASS) -> tuple[bytes, bytes, float, float]:
    """Good and bad dictionary, slope and intercept, from at most ``per_class`` labelled texts of each class.

    A quarter of the sample is kept from the dictionaries and used for the calibration, where
    both classes weigh the same.
    """
    texts = {k: [t.encode() for t in v if t] for k, v in labelled_sample(documents, labels, label, per_class).items()}
    bad, good = (dictionary([t for i, t in enumerate(texts[k]) if i % 4]) for k in (0, 1))
    kept = [texts[k][::4] for k in (0, 1)]
    truth = np.repeat([0.0, 1.0], [len(kept[0]), len(kept[1])])
    return good, bad, *fit_logistic(features(kept[0] + kept[1], good, bad), truth)


def score(documents: DataFrame, model: tuple[bytes, bytes, float, float], threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` of every row.

    Reads whole texts. Null and empty texts get the score of a text without evidence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Batches) -> Batches:
        good, bad, slope, intercept = shared.value
        with_good, with_bad = sizer(good), sizer(bad)
        for batch in batches:
            texts = (value.as_py() or b"" for value in batch.column("text"))
            feature = np.array([(with_bad(t) - with_good(t)) / len(t) if t else 0.0 for t in texts], dtype=float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(logistic(feature, slope, intercept))], names=["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labels; the rest is held out."""
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = id_remainder(5) == 0
    scored = score(documents, fit(documents, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
