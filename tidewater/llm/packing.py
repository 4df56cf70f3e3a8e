"""Packing token ids of several sources into full training sequences at a steady mixture.

Sources are queues of documents, served by deficit round-robin: each round a queue earns its share
of a window's tokens and sends as many whole blocks of ``BLOCK`` ids as it can pay for; the rest is
carried to the next round. Documents are cut where a round ends, so a long one spreads over several
windows. The round of a block follows from its place in the queue, which running sums give for all
documents at once, on any number of machines. What is served is laid end to end and cut into
sequences, so that only the last one is not full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import written
from tidewater.llm.token_ids import encoder, tokenizer_file
from tidewater.sources.tables import load

SEQUENCE = 4_096
WINDOW_SEQUENCES = 64
BLOCK = 512
END_ID = 2
BLOCK_ROUNDS = 4_096
SLICE_BYTES = 4_000_000

Batches = Iterator[pa.RecordBatch]


def _in_slices(rows: Iterator[tuple[int, tuple]], schema: pa.Schema) -> Batches:
    """Batches of about ``SLICE_BYTES`` from rows that come with their size in bytes."""
    held, size = [], 0
    for row_bytes, row in rows:
        held.append(row)
        size += row_bytes
        if size >= SLICE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``row_id``, ``doc_id``, ``source``, ``n`` and the ids (unsigned 16-bit) of whole texts, each with the end id."""
    def run(batches: Batches) -> Batches:
        encode, end = encoder(tokenizer).encode, np.array([END_ID], dtype="<u2").tobytes()

        def rows() -> Iterator[tuple[int, tuple]]:
            for batch in batches:
                for doc_id, source, text in zip(batch["doc_id"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                    ids = encode(text.as_py() or "") + end
                    yield len(ids), (doc_id, source, len(ids) // 2, ids)

        yield from _in_slices(rows(), pa.schema(
            {"doc_id": pa.int64(), "source": pa.string(), "n": pa.int64(), "ids": pa.binary()}))

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                               F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                               F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, source string, n long, ids binary").withColumn(
        "row_id", F.monotonically_increasing_id())


def positions(encoded: DataFrame, weights: dict[str, float] | None = None,
              window_tokens: int = SEQUENCE * WINDOW_SEQUENCES) -> DataFrame:
    """Pieces of the documents and their places in the packed stream: ``row_id``, ``start``, ``length``, ``position``.

    ``weights`` are target shares by source; by default each source's share of all tokens, which
    keeps the mixture the same from the first window to the last. Sources without a weight get 1.
    When a queue is empty the others go on in their proportions.
    """
    before = Window.unboundedPreceding, -1
    # Running tokens of each queue: within a written part, on top of the parts before it.
    rows = encoded.select("row_id", "source", "n", F.shiftright("row_id", 33).alias("part"))
    parts = rows.groupBy("source", "part").agg(F.sum("n").alias("tokens"))
    queues = parts.groupBy("source").agg(F.sum("tokens").alias("weight"))
    if weights is not None:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        queues = queues.select("source", F.coalesce(F.try_element_at(given, "source"), F.lit(1.0)).alias("weight"))
    everything = Window.partitionBy(F.lit(1))
    # In thousandths of an id, so that rounds and their blocks are whole numbers.
    queues = queues.select("source", F.greatest(
        F.col("weight") / F.sum("weight").over(everything) * window_tokens * 1_000, F.lit(1)).cast("long").alias("share"))
    starts = parts.join(queues, "source").withColumn("ahead", F.coalesce(F.sum("tokens").over(
        Window.partitionBy("source").orderBy("part").rowsBetween(*before)), F.lit(0))).drop("tokens")
    queued = rows.join(starts, ["source", "part"]).withColumn("to_end", F.col("ahead") + F.sum("n").over(
        Window.partitionBy("source", "part").orderBy("row_id")))
    # A queue whose share is less than a block sends one at most in a round; others send several.
    queued = queued.selectExpr(
        "row_id", "source", "share", "to_end", "to_end - n AS queued_at",
        f"(to_end - n) div {BLOCK} AS first_block", f"(to_end - 1) div {BLOCK} AS last_block")
    price = BLOCK * 1_000
    paid = f"((({{}}) + 1) * {price} + share - 1) div share"
    turns = queued.selectExpr("*", f"explode(if(share < {price}, transform(sequence(first_block, last_block), b -> {paid.format('b')}), "
                                   f"sequence({paid.format('first_block')}, {paid.format('last_block')}))) AS round")
    served = written(turns.selectExpr(
        "row_id", "source", "round", "queued_at AS begins",
        f"greatest(queued_at, (round - 1) * share div {price} * {BLOCK}) AS queued_at",
        f"least(to_end, round * share div {price} * {BLOCK}) AS to_end").selectExpr("*", "to_end - queued_at AS n").where("n > 0"), "served")
    # Running tokens of all rounds, summed in blocks of rounds, then of the queues within a round.
    cells = served.groupBy("round", "source").agg(F.sum("n").alias("tokens"), F.min("queued_at").alias("first"))
    rounds = cells.groupBy("round", F.floor(F.col("round") / BLOCK_ROUNDS).alias("block")).agg(F.sum("tokens").alias("tokens"))
    blocks = rounds.groupBy("block").agg(F.sum("tokens").alias("tokens")).select("block", F.coalesce(
        F.sum("tokens").over(Window.orderBy("block").rowsBetween(*before)), F.lit(0)).alias("block_start"))
    round_start = F.col("block_start") + F.coalesce(F.sum("tokens").over(
        Window.partitionBy("block").orderBy("round").rowsBetween(*before)), F.lit(0))
    rounds = rounds.join(blocks, "block").select("round", round_start.alias("round_start"))
    cell_start = F.col("round_start") + F.coalesce(F.sum("tokens").over(
        Window.partitionBy("round").orderBy("source").rowsBetween(*before)), F.lit(0))
    cells = cells.join(rounds, "round").select("round", "source", (cell_start - F.col("first")).alias("shift"))
    return served.join(cells, ["round", "source"]).select(
        "row_id", (F.col("queued_at") - F.col("begins")).alias("start"), F.col("n").alias("length"),
        (F.col("shift") + F.col("queued_at")).alias("position"))


def pack(documents: DataFrame, tokenizer: str, weights: dict[str, float] | None = None) -> DataFrame:
    """Pack all documents into sequences of ``SEQUENCE`` ids.

    Reads ``doc_id``, ``source`` and ``text``. Returns one row per piece of a document:
    ``doc_id``, ``source``, ``start`` (its document's ids before it), ``length``, ``ids_crc32``
    (of its ids as unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` and the
    ``ids`` themselves (unsigned 16-bit, little-endian). Null and empty texts are one end id; a
    null source is packed with the empty one. Repeated rows are packed as often as they occur.
    """
    schema = pa.schema([(name, {"source": pa.string(), "ids": pa.binary()}.get(name, pa.int64())) for name in (
        "doc_id", "source", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")])

    def run(batches: Batches) -> Batches:
        def rows() -> Iterator[tuple[int, tuple]]:
            for batch in batches:
                for row in zip(*batch.columns):
                    doc_id, source, n, start, position, piece = (value.as_py() for value in row)
                    at = 0
                    while 2 * at < len(piece):
                        sequence, offset = divmod(position + at, SEQUENCE)
                        ids = piece[2 * at:2 * (at + SEQUENCE - offset)]
                        crc = zlib.crc32(np.frombuffer(ids, "<u2").astype("<u4").tobytes())
                        yield len(ids) + 100, (doc_id, source, start + at, len(ids) // 2, crc, n, sequence, offset, ids)
                        at += len(ids) // 2

        yield from _in_slices(rows(), schema)

    encoded = written(encode_documents(documents, tokenizer), "encoded")
    placed = encoded.join(positions(encoded, weights), "row_id").selectExpr(
        "doc_id", "source", "n", "start", "position", "substring(ids, int(2 * start + 1), int(2 * length)) AS ids")
    return placed.mapInArrow(run, "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, "
                                  "sequence_id long, offset long, ids binary")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pieces of the packed document table, without their ids."""
    return pack(load(spark, data_dir, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json")).drop("ids")
