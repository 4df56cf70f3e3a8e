"""Near-duplicate embeddings found with an inverted multi-index.

Each half of the unit vectors has its own codebook, and the two codebooks span a grid of cells.
A vector is stored in the cell of its nearest codes and looked for in the cells around it, from
the nearest on, until no similar vector can lie further out. Vectors of each length have an index
of their own. Cells are compared block by block, so a crowded cell is spread over many tasks and no pairs are listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.store import written
from tidewater.llm.vectors import matrix, usable_vectors
from tidewater.sources.tables import load

SAMPLE = 20_000
CELL_ROWS = 1_000
MOST_CODES = 64
BLOCK_ROWS = 1_500
ROUNDING = 1e-6

Batches = Iterator[pa.RecordBatch]
Books = dict[int, tuple[np.ndarray, np.ndarray]]


def codebook(vectors: np.ndarray, codes: int, steps: int = 8) -> np.ndarray:
    """Lloyd's k-means from evenly spaced rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, codes).astype(int)].copy()
    for _ in range(steps):
        nearest = ((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = vectors[nearest == k].mean(axis=0)
    return centres


def borders(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distance of each row to the border of each code's region; 0 for its own."""
    squares = (half ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1) - 2 * half @ centres.T
    nearest = squares.argmin(axis=1)
    between = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2))
    gap = (squares - squares.min(axis=1)[:, None]) / np.maximum(2 * between[nearest], ROUNDING)
    gap[np.arange(len(half)), nearest] = 0
    return gap


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine`` in double precision.

    Reads ``vec_id``, ``embedding`` and ``label``. Returns one row per input row: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable
    by links, itself included) and ``kept`` (it is that vector). Vectors that are null, zero or
    hold null or non-finite components, and rows without label or id, link with nothing.

    Vectors of different lengths are never linked. Codebooks are fitted on at most ``SAMPLE``
    vectors; all vectors are indexed. Cells are visited in order of the distance to their borders,
    up to the distance of two unit vectors at the threshold, so every link is found.
    """
    vectors = written(usable_vectors(embeddings).where("label is not null"), "vectors")
    counts = {r.width: r["count"] for r in vectors.groupBy(F.size("vec").alias("width")).count().collect()}
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
    if not counts:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                          F.lit(True).alias("kept"))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec").toArrow()["vec"]
    books = codebooks(sample.to_pylist(), counts)
    reach = np.sqrt(max(2 - 2 * cosine, 0)) + ROUNDING

    placed = written(vectors.mapInArrow(
        _visits(books, reach), "vec_id long, label long, width int, cell int, home boolean, vec array<double>"), "cells")
    blocks = placed.groupBy("label", "width", "cell").agg(
        F.ceil(F.count_if("home") / BLOCK_ROWS).alias("homes"), F.ceil(F.count_if(~F.col("home")) / BLOCK_ROWS).alias("guests"))
    own, other = F.when(F.col("home"), F.col("homes")), F.when(F.col("home"), F.col("guests"))
    mine = F.pmod(F.xxhash64("vec_id"), F.coalesce(own, F.col("guests"))).cast("int")
    each = F.explode(F.sequence(F.lit(0), (F.coalesce(other, F.col("homes")) - 1).cast("int")))
    dealt = (placed.join(blocks, ["label", "width", "cell"]).where("homes > 0 and guests > 0")
             .select("vec_id", "label", "width", "cell", "home", "vec", mine.alias("mine"), each.alias("other"))
             .withColumn("home_block", F.when(F.col("home"), F.col("mine")).otherwise(F.col("other")))
             .withColumn("guest_block", F.when(F.col("home"), F.col("other")).otherwise(F.col("mine"))))
    found = written(dealt.groupBy("label", "width", "cell", "home_block", "guest_block").applyInArrow(
        _compare(cosine), "vec_id long, links long, root long"), "found")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (ids.join(links, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def codebooks(sample: list[list[float]], counts: dict[int, int]) -> Books:
    """Codebooks of both halves for each vector length of the sample; ``counts`` has the number of vectors by length."""
    books = {}
    for width in {len(v) for v in sample}:
        rows = np.array([v for v in sample if len(v) == width])
        rows = rows / np.linalg.norm(rows, axis=1)[:, None]
        codes = int(np.clip(round((counts[width] / CELL_ROWS) ** 0.5), 1, min(MOST_CODES, len(rows))))
        books[width] = codebook(rows[:, :width // 2], codes), codebook(rows[:, width // 2:], codes)
    return books


def _visits(books: Books, reach: float) -> Callable[[Batches], Batches]:
    """A home row for each vector's own cell and a guest row for each cell where it is looked for.

    A length that the sample lacks is rare and has a single cell.
    """
    def run(batches: Batches) -> Batches:
        for batch in batches:
            widths = pc.list_value_length(batch.column("vec"))
            for width in pc.unique(widths).to_pylist():
                alike = batch.filter(pc.equal(widths, width))
                halves = books.get(width) or (np.zeros((1, width // 2)), np.zeros((1, width - width // 2)))
                for start in range(0, len(alike), 1_000):
                    yield _placed(alike.slice(start, 1_000), halves, reach)
    return run


def _placed(part: pa.RecordBatch, halves: tuple[np.ndarray, np.ndarray], reach: float) -> pa.RecordBatch:
    vectors = matrix(pa.chunked_array([part.column("vec")]))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    first, second = np.split(unit, [unit.shape[1] // 2], axis=1)
    far = borders(first, halves[0])[:, :, None] ** 2 + borders(second, halves[1])[:, None] ** 2
    far = far.reshape(len(unit), -1)
    row, cell = np.nonzero(far <= reach ** 2)
    nearest_first = np.lexsort((far[row, cell], row))
    row, cell = np.r_[np.arange(len(unit)), row[nearest_first]], np.r_[far.argmin(axis=1), cell[nearest_first]]
    values = pa.array(unit[row].ravel())
    return pa.RecordBatch.from_arrays([
        part.column("vec_id").take(pa.array(row)), part.column("label").take(pa.array(row)),
        pa.array(np.full(len(row), unit.shape[1], np.int32)), pa.array(cell.astype(np.int32)),
        pa.array(np.arange(len(row)) < len(unit)),
        pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1, dtype=np.int32) * unit.shape[1]), values),
    ], names=["vec_id", "label", "width", "cell", "home", "vec"])


def _compare(cosine: float) -> Callable[[pa.Table], pa.Table]:
    """Count each guest's links with the homes of a block and name a common root for what is connected there."""
    def run(group: pa.Table) -> pa.Table:
        home, ids = group["home"].to_numpy(), group["vec_id"].to_numpy()
        vectors = matrix(group["vec"])
        homes, guests = ids[home], ids[~home]
        linked = (vectors[~home] @ vectors[home].T >= cosine) & (guests[:, None] != homes[None])
        links = linked.sum(axis=1)
        used, met = links > 0, linked.any(axis=0)
        linked, far = linked[np.ix_(used, met)], np.iinfo(np.int64).max
        guest_root, home_root = guests[used], homes[met]
        while linked.size:
            home_next = np.minimum(home_root, np.where(linked, guest_root[:, None], far).min(axis=0))
            guest_next = np.minimum(guest_root, np.where(linked, home_next[None], far).min(axis=1))
            if (home_next == home_root).all() and (guest_next == guest_root).all():
                break
            home_root, guest_root = home_next, guest_next
        return pa.table({"vec_id": np.r_[guests[used], homes[met]], "links": np.r_[links[used], np.zeros(met.sum(), np.int64)],
                         "root": np.r_[guest_root, home_root]})
    return run


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole embedding table."""
    return near_duplicate_vectors(load(spark, data_dir, "embeddings"))
