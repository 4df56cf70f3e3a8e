"""Toxicity scores from class-conditional Kneser-Ney bigram models.

One model is counted on toxic texts, one on ordinary texts, both on a bounded labelled sample.
Each backs off from bigrams to words, counted by their different left neighbours, and from there
to shared continuation counts over the whole corpus. Expressions that the classes don't clearly
use differently have common counts in both. A text's feature
is the mean log-likelihood ratio of its words, which a logistic curve turns into a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.key_blocks import BLOCKS_SCHEMA, group_sizes, key_blocks
from tidewater.llm.labelled import fit_logistic, id_remainder, labelled_sample, logistic
from tidewater.llm.words import PUNCTUATION, WHITE_SPACE, WordHasher, mix, text_slices
from tidewater.sources.tables import load

PER_CLASS = 2_000
LEAST_CONTEXTS = 5
DISCOUNT = 0.75
CLEAR_DIFFERENCE = 4.0
_PAIR = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]


@dataclass
class ClassCounts:
    """Counts of one class's texts, aligned with the shared vocabulary and bigram list."""

    words: np.ndarray
    contexts: np.ndarray
    bigrams: np.ndarray


@dataclass
class Model:
    vocabulary: np.ndarray
    bigrams: np.ndarray
    log_ratio: np.ndarray
    bigram_parts: np.ndarray
    word_parts: np.ndarray
    backoff: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def features(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean log-likelihood ratio of each text's known words over all its words; 0 without words."""
        if not len(self.vocabulary) or not len(words):
            return np.zeros(len(bounds) - 1)
        place, known = find(self.vocabulary, words)
        ratio = np.where(known, self.log_ratio[place], 0.0)
        pair, seen = find(self.bigrams, pair_keys(words))
        seen[np.isin(np.arange(1, len(words)), bounds)] = False
        at = np.flatnonzero(seen)
        both = self.bigram_parts[:, pair[at]] + self.backoff[:, place[at]] * self.word_parts[:, place[at + 1]]
        ratio[at + 1] = np.log(both[1]) - np.log(both[0])
        sums = np.concatenate([[0.0], np.cumsum(ratio)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in a sorted array and whether they are there."""
    place = np.minimum(np.searchsorted(sorted_keys, keys), max(len(sorted_keys) - 1, 0))
    return place, (sorted_keys[place] == keys if len(sorted_keys) else np.zeros(len(keys), dtype=bool))


def pair_keys(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * _PAIR + words[1:])


def hashed(hasher: WordHasher, texts: list[str]) -> list[np.ndarray]:
    out = []
    for _, _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
        words, bounds = hasher.hash(data, offsets)
        out += np.split(words, bounds[1:-1])
    return out


def hasher() -> WordHasher:
    return WordHasher(WHITE_SPACE + PUNCTUATION)


def vocabulary_of(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that follow at least ``LEAST_CONTEXTS`` different words, and the bigrams between them that repeat as often.

    Rarer words say little about a class: they stand for one topic or for copies of one text.
    Returns the sorted words, the sorted bigram keys and the place of each bigram's first word.
    """
    left, right = sides(texts)
    keys, first, counts = np.unique(mix(left * _PAIR + right), return_index=True, return_counts=True)
    followed, contexts = np.unique(right[first], return_counts=True)
    words = followed[contexts >= LEAST_CONTEXTS]
    place, known = find(words, left[first])
    keep = known & find(words, right[first])[1] & (counts >= LEAST_CONTEXTS)
    return words, keys[keep], place[keep]


def sides(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """First and second words of all bigrams; the first word of a text follows an empty one."""
    start, nothing = np.zeros(1, np.uint64), np.empty(0, np.uint64)
    left = np.concatenate([nothing, *(x for t in texts if len(t) for x in (start, t[:-1]))])
    return left, np.concatenate([nothing, *texts])


def count_class(texts: list[np.ndarray], vocabulary: np.ndarray, bigrams: np.ndarray) -> ClassCounts:
    left, right = sides(texts)
    kinds, first, counts = np.unique(mix(left * _PAIR + right), return_index=True, return_counts=True)

    def tally(keys: np.ndarray, table: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        place, known = find(table, keys)
        return np.bincount(place[known], None if weights is None else weights[known], len(table)).astype(float)

    return ClassCounts(words=tally(right[first], vocabulary), contexts=tally(left, vocabulary),
                       bigrams=tally(kinds, bigrams, counts))


def shared_unless_clear(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Replace both classes' counts by their shares of the common count where the classes don't clearly differ.

    ``counts`` and ``totals`` have a row per class. A difference is clear beyond
    ``CLEAR_DIFFERENCE`` standard deviations. Thousands of chance differences in rare
    expressions would otherwise outweigh the few words that tell the classes apart.
    """
    together = totals.sum(axis=0)
    rate = counts.sum(axis=0) / np.maximum(together, 1)
    deviation = np.sqrt(totals[0] * totals[1] / np.maximum(together, 1) * rate) + 1e-12
    clear = np.abs(counts[1] - totals[1] * rate) > CLEAR_DIFFERENCE * deviation
    return np.where(clear, counts, totals * rate)


def build(texts: dict[int, list[np.ndarray]], vocabulary: np.ndarray, bigrams: np.ndarray, left_of: np.ndarray,
          shared: np.ndarray, kinds: int, words_of_corpus: int) -> Model:
    """Combine class counts with the continuation counts ``shared`` of the vocabulary.

    ``kinds`` and ``words_of_corpus`` are the different bigrams and words of the whole corpus. ``left_of`` has the vocabulary place of each bigram's first word.
    """
    base = (shared + 1) / (kinds + words_of_corpus + 1)
    classes = [count_class(texts[label], vocabulary, bigrams) for label in (0, 1)]
    totals = np.array([[max(c.words.sum(), 1.0)] for c in classes])
    contexts = np.maximum(np.array([c.contexts for c in classes]), 1)[:, left_of]
    words = shared_unless_clear(np.array([c.words for c in classes]), totals)
    pairs = shared_unless_clear(np.array([c.bigrams for c in classes]), contexts)

    def discounted(counts: np.ndarray, of: np.ndarray) -> np.ndarray:
        return counts * (1 - DISCOUNT / np.maximum(counts.sum(axis=0), 1)) / of

    word_parts = discounted(words, totals)
    word_parts += (1 - word_parts.sum(axis=1).min()) * base
    bigram_parts = discounted(pairs, contexts)
    backoff = 1 - np.array([np.bincount(left_of, part, len(vocabulary)) for part in bigram_parts])
    return Model(vocabulary, bigrams, np.log(word_parts[1]) - np.log(word_parts[0]), bigram_parts, word_parts,
                 np.maximum(backoff, DISCOUNT / 100))


def continuation_counts(documents: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int, int]:
    """How many different words each vocabulary word follows in all documents, and the corpus's different bigrams and words.

    The counts are exact and cover every word of the corpus; only those of the vocabulary are collected. Each
    different bigram or word is a key, whose group is its vocabulary word, all other words, or the words themselves.
    """
    table, others = documents.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary)

    def kinds_of(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words_of = hasher()
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                words, bounds = words_of.hash(data, offsets)
                inside = ~np.isin(np.arange(1, len(words)), bounds)
                right = words[1:][inside]
                pairs, first = np.unique(pair_keys(words)[inside], return_index=True)
                place, known = find(table.value, right[first])
                yield pairs, np.where(known, place, others).astype(np.int32)
                followers = np.unique(right)
                yield mix(followers ^ _PAIR), np.full(len(followers), others + 1, np.int32)

    texts = documents.select(F.col("text").cast("string").alias("text"))
    sizes = group_sizes(texts.mapInArrow(lambda batches: key_blocks(kinds_of(batches)), BLOCKS_SCHEMA), others + 2)
    return sizes[:others].astype(float), int(sizes[:others + 1].sum()), int(sizes[others + 1])


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> Model:
    """Fit the two language models and the calibration on at most ``per_class`` labelled texts of each class.

    A quarter of the sample is kept from the counts and used for the calibration.
    """
    sample = labelled_sample(documents, labels, label, per_class)
    words = {k: hashed(hasher(), texts) for k, texts in sample.items()}
    counted = {k: [w for i, w in enumerate(v) if i % 4] for k, v in words.items()}
    kept = {k: v[::4] for k, v in words.items()}
    vocabulary, bigrams, left_of = vocabulary_of(counted[0] + counted[1])
    model = build(counted, vocabulary, bigrams, left_of, *continuation_counts(documents, vocabulary))
    texts = kept[0] + kept[1]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]).astype(np.int64)
    feature = model.features(np.concatenate([*texts, np.empty(0, np.uint64)]), bounds)
    truth = np.repeat([0.0, 1.0], [len(kept[0]), len(kept[1])])
    model.slope, model.intercept = fit_logistic(feature, truth)
    return model


def score(documents: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` to ``doc_id`` of every row.

    Reads whole texts. Null, empty and wordless texts get the score of a text without evidence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Batches) -> Batches:
        words_of, fitted = hasher(), shared.value
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                scores = logistic(fitted.features(*words_of.hash(data, offsets)), fitted.slope, fitted.intercept)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:last], pa.array(scores)], names=["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels; the rest is held out."""
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = id_remainder(3) == 1
    scored = score(documents, fit(documents, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
