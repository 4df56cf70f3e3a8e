"""Language of a text from a small recurrent network that reads its bytes in both directions.

The network is a pair of gated recurrent layers. It gives each byte position a probability for every
language from what comes before and after it; the mean over all positions is the document's.
Texts are read whole, in pieces of equal length that start afresh and run side by side.
It is trained here, with numpy, by backpropagation through time on short pieces of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.labelled import id_remainder
from tidewater.llm.words import text_slices
from tidewater.operators.joins import hot_keys
from tidewater.sources.tables import load

PIECE_BYTES = 128
LANES = 512
UNITS = 12
TEXTS_PER_LANGUAGE = 600
PIECES_PER_TEXT = 4
STEPS = 400
BATCH = 256
UNKNOWN = "und"

# Case, digits and ASCII punctuation say little about a language: one sign stands for all digits, one for all punctuation.
FOLDED = np.array([ord(c.lower()) if c.isalpha() else ord("0") if c.isdigit() else ord(".") if "!" <= c <= "~" else i
                   for i, c in enumerate(map(chr, range(128)))] + list(range(128, 256)), dtype=np.uint8)


@dataclass
class Network:
    """``signs`` holds what each byte adds to the gates, ``state`` what the last state adds, for both directions."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> Network:
        shapes = {"ahead_signs": (3 * UNITS, 256), "ahead_state": (3 * UNITS, UNITS), "back_signs": (3 * UNITS, 256),
                  "back_state": (3 * UNITS, UNITS), "label": (len(languages), 2 * UNITS), "bias": (len(languages), 1)}
        weights = {k: rng.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()}
        for way in ("ahead_signs", "back_signs"):
            weights[way][:2 * UNITS] += 0.5
        return cls(languages, weights)


def _advance(signs: np.ndarray, state: np.ndarray, byte: np.ndarray, hidden: np.ndarray) -> tuple[np.ndarray, ...]:
    """Next state of each lane after a byte, and what led to it. Lanes are columns; gates are straight lines cut at 0 and 1."""
    from_byte, from_state = signs.take(byte, axis=1), state @ hidden
    gates = from_byte[:2 * UNITS] + from_state[:2 * UNITS]
    np.minimum(np.maximum(gates, 0, out=gates), 1, out=gates)
    fresh = gates[UNITS:] * from_state[2 * UNITS:]
    fresh += from_byte[2 * UNITS:]
    np.tanh(fresh, out=fresh)
    following = hidden - fresh
    following *= gates[:UNITS]
    following += fresh
    return following, gates, fresh, from_state[2 * UNITS:]


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis but one."""
    scores = np.exp(scores - scores.max(axis=-2, keepdims=True))
    scores /= scores.sum(axis=-2, keepdims=True)
    return scores


def gradients(weights: dict[str, np.ndarray], pieces: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross entropy over all positions of ``pieces`` (position, lane), and its gradient by each weight."""
    length, lanes = pieces.shape
    states, passes = [], {}
    for way, positions in (("ahead", range(length)), ("back", range(length - 1, -1, -1))):
        hidden, passed = np.zeros((UNITS, lanes), weights["label"].dtype), []
        out = np.empty((length, UNITS, lanes), hidden.dtype)
        for t in positions:
            following, *gates = _advance(weights[f"{way}_signs"], weights[f"{way}_state"], pieces[t], hidden)
            passed.append((t, hidden, *gates))
            hidden = out[t] = following
        states.append(out)
        passes[way] = passed
    both = np.concatenate(states, axis=1)
    error = _softmax(weights["label"] @ both + weights["bias"])
    right = error[:, truth, np.arange(lanes)]
    error[:, truth, np.arange(lanes)] -= 1
    error /= length * lanes
    slopes = {"label": np.einsum("tln,tun->lu", error, both, optimize=True), "bias": error.sum(axis=(0, 2))[:, None]}
    to_states = weights["label"].T @ error
    for way, part in (("ahead", slice(UNITS)), ("back", slice(UNITS, None))):
        state = weights[f"{way}_state"]
        by_signs, by_state = np.zeros((256, 3 * UNITS), state.dtype), np.zeros_like(state)
        carried = np.zeros((UNITS, lanes), state.dtype)
        for t, hidden, gates, fresh, recalled in reversed(passes[way]):
            carried = carried + to_states[t, part]
            keep, reset = gates[:UNITS], gates[UNITS:]
            by_fresh = carried * (1 - keep) * (1 - fresh * fresh)
            by_gates = np.concatenate([carried * (hidden - fresh), by_fresh * recalled]) * ((gates > 0) & (gates < 1))
            np.add.at(by_signs, pieces[t], np.concatenate([by_gates, by_fresh]).T)
            inner = np.concatenate([by_gates, by_fresh * reset])
            by_state += inner @ hidden.T
            carried = carried * keep + state.T @ inner
        slopes |= {f"{way}_signs": by_signs.T, f"{way}_state": by_state}
    return float(-np.log(np.maximum(right, 1e-12)).mean()), slopes


def train(pieces: dict[str, list[bytes]], steps: int = STEPS, seed: int = 1) -> Network:
    """Fit a network to pieces of text by language; each language is drawn equally often."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(sorted(pieces), rng)
    texts = [np.frombuffer(b" ".join(pieces[name]) + b" " * PIECE_BYTES, dtype=np.uint8) for name in network.languages]
    mean = {k: np.zeros_like(w) for k, w in network.weights.items()}
    square = {k: np.zeros_like(w) for k, w in network.weights.items()}
    for step in range(1, steps + 1):
        length = int(rng.integers(8, PIECE_BYTES // 2))
        truth = rng.integers(len(texts), size=BATCH)
        starts = [int(rng.integers(len(texts[k]) - PIECE_BYTES + 1)) for k in truth]
        batch = FOLDED[np.stack([texts[k][s:s + length] for k, s in zip(truth, starts)], axis=1)]
        _, slopes = gradients(network.weights, batch, truth)
        size = np.sqrt(sum(float((g * g).sum()) for g in slopes.values()))
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, slope in slopes.items():
            slope = slope / max(1.0, size)
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope * slope - square[k])
            network.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return network


def chances(network: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean language probabilities over all bytes of each text; texts lie end to end in ``data``. Empty ones get zeros."""
    sizes = np.diff(offsets)
    parts = -(-sizes // PIECE_BYTES)
    owner = np.repeat(np.arange(len(sizes)), parts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, ends = (offsets[owner] + sizes[owner] * n // parts[owner] for n in (number, number + 1))
    order = np.argsort(starts - ends, kind="stable")
    totals = np.zeros((len(sizes), len(network.languages)))
    for i in range(0, len(order), LANES):
        lanes = order[i:i + LANES]
        np.add.at(totals, owner[lanes], _read(network.weights, data, starts[lanes], (ends - starts)[lanes]))
    return totals / np.maximum(sizes, 1)[:, None]


def _read(weights: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Summed probabilities of each piece; pieces come longest first, so the ones still running are the first ones."""
    running = np.searchsorted(-sizes, -np.arange(int(sizes[0])), side="left")
    label, ahead = weights["label"], []
    hidden = np.zeros((UNITS, len(starts)), np.float32)
    for t, n in enumerate(running):
        hidden = _advance(weights["ahead_signs"], weights["ahead_state"], FOLDED[data[starts[:n] + t]], hidden[:, :n])[0]
        ahead.append(label[:, :UNITS] @ hidden + weights["bias"])
    total = np.zeros((len(label), len(starts)))
    hidden = np.zeros((UNITS, 0), np.float32)
    for t, n in reversed(list(enumerate(running))):
        if n > hidden.shape[1]:
            hidden = np.concatenate([hidden, np.zeros((UNITS, n - hidden.shape[1]), np.float32)], axis=1)
        hidden = _advance(weights["back_signs"], weights["back_state"], FOLDED[data[starts[:n] + t]], hidden)[0]
        total[:, :n] += _softmax(label[:, UNITS:] @ hidden + ahead[t])
    return total.T


def labelled_pieces(documents: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> dict[str, list[bytes]]:
    """Pieces of at most ``texts`` documents of each language, spread over their length.

    Executors cut the pieces, so the sample has at most ``PIECES_PER_TEXT * PIECE_BYTES`` characters a document.
    """
    step = F.greatest(F.length("text") / PIECES_PER_TEXT, F.lit(PIECE_BYTES)).cast("int")
    pieces = F.array(*(F.substring("text", 1 + step * k, F.lit(PIECE_BYTES)) for k in range(PIECES_PER_TEXT)))
    lettered = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "doc_id", pieces.alias("pieces"))
    # Drawing about twice as many as needed first keeps a common language from filling one task.
    drawn = F.xxhash64("doc_id", "pieces")
    common = F.broadcast(hot_keys(lettered, "lang", 0.001))
    draw = Window.partitionBy("lang").orderBy("draw", "doc_id")
    rows = (lettered.withColumn("draw", drawn).join(common, "lang", "left")
            .where(F.pmod("draw", F.lit(1 << 30)) / (1 << 30) * F.coalesce("count", F.lit(0)) < 2 * texts + 100)
            .withColumn("place", F.row_number().over(draw)).where(F.col("place") <= texts))
    found: dict[str, list[bytes]] = {}
    for row in rows.orderBy("lang", "place").collect():
        found.setdefault(row.lang, []).extend(p.encode() for p in row.pieces if p)
    return found


def identify(documents: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's mean probability) of every row, from its whole text.

    Texts that are null or have no letter are ``und`` with score 0, as are all texts without a network.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            if shared.value is None:
                lettered = np.zeros_like(lettered)
            for first, last, data, offsets in text_slices(batch.column("text")):
                known = lettered[first:last]
                found = chances(shared.value, data, offsets) if known.any() else np.zeros((last - first, 1))
                names += [shared.value.languages[k] if ok else UNKNOWN for k, ok in zip(found.argmax(axis=1), known)]
                scores.append(np.where(known, found.max(axis=1), 0).clip(0, 1))
            scores = np.concatenate(scores) if scores else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones; the rest is held out."""
    documents, held_out = load(spark, data_dir, "documents"), id_remainder(5) == 0
    pieces = labelled_pieces(documents.where(~held_out))
    found = identify(documents, train(pieces) if pieces else None)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
