"""Near-duplicate documents by sketches, banding and exact verification.

1. Each text becomes its set of word shingles and a fast similarity sketch of that set.
2. Texts with equal sets form one class; only the class's smallest ``doc_id`` goes on, so
   groups of copies cost one row however large they are.
3. Classes that share a band of their sketches are candidates. Each bucket's members are compared
   with its smallest one, and linked members fall into one component. Buckets that still hold
   several components are merged where they hold much the same texts, so a text stands there once
   and not once a band. There the texts outside the largest component are compared with all others;
   if they are too many, a few hubs come first. It ends when every candidate pair is either compared
   or already in one component, so no bucket is capped.
4. Links are confirmed on the full shingle sets where the texts meet; only links are written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.sketch import band_keys, bit_planes, sketches
from tidewater.llm.store import discard, written
from tidewater.llm.words import WordHasher, mix, shingle_sets, text_slices
from tidewater.sources.tables import load

BANDS = 40
BAND_ROWS = 7
HUB_GROWTH = 32
MOST_OUTSIDERS = 4096
PART_ROWS = 512
PLANES = 4
PLANE_BITS = 512

Batches = Iterator[pa.RecordBatch]


def near_duplicate_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                             bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Link documents whose shingle sets have at least ``percent`` percent of their union in common.

    Reads ``doc_id`` and ``text`` only. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable by links, itself included)
    and ``kept`` (it is that document).

    With the default bands a pair of exactly 80 % similarity is missed once in 12,000, a pair of
    90 % practically never. Null, empty and blank texts have no shingles and are linked with
    nothing. Rows that share a ``doc_id`` count as one document. A row without ``doc_id`` is
    linked with nothing, has a null ``component_id`` and is kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = written(texts.mapInArrow(
        _features(shingle_words, bands, band_rows),
        "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>"), "sketches")
    alike = ["n_shingles", "digest_a", "digest_b"]
    linkable = features.where("doc_id is not null and n_shingles > 0")
    classes = written(linkable.groupBy(*alike).agg(F.min("doc_id").alias("first_id")), "classes")
    # Repeated rows count once.
    firsts = written(linkable.join(classes.select(F.col("first_id").alias("doc_id"), *alike), ["doc_id", *alike], "left_semi")
                     .dropDuplicates(["doc_id", *alike]).select("doc_id", "bands"), "first-texts")
    links = _links(texts, firsts, shingle_words, percent)
    discard(firsts)

    same_set = features.drop("bands").join(classes, alike, "left")
    first_of = same_set.where("first_id != doc_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    several = linkable.groupBy("doc_id").agg(F.min("digest_a").alias("x"), F.max("digest_a").alias("y")).where("x != y")
    shared_ids = first_of.join(several, F.col("a") == F.col("doc_id"), "left_semi")
    components = connected_components(links.union(shared_ids))
    discard(links)
    reached = same_set.withColumn("node", F.coalesce("first_id", "doc_id")).join(components, "node", "left")
    component = F.coalesce("component", "node")
    return reached.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _features(shingle_words: int, bands: int, band_rows: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        hasher = WordHasher()
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                shingles, bounds = shingle_sets(*hasher.hash(data, offsets), shingle_words)
                keys = band_keys(sketches(shingles, bounds, bands * band_rows), bands)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[first:last], pa.array(np.diff(bounds)),
                    _sums(mix(shingles), bounds), _sums(mix(shingles + np.uint64(1)), bounds),
                    _lists(keys.ravel(), np.arange(0, keys.size + 1, bands)),
                ], names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands"])
    return run


def _sets(shingle_words: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        hasher = WordHasher()
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                shingles, bounds = shingle_sets(*hasher.hash(data, offsets), shingle_words)
                planes = bit_planes(sketches(shingles, bounds, PLANE_BITS), PLANES)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[first:last], _lists(shingles, bounds),
                    _lists(planes.ravel(), np.arange(0, planes.size + 1, planes.shape[1])),
                ], names=["doc_id", "shingles", "planes"])
    return run


def _sums(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _links(texts: DataFrame, firsts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirmed links (``a``, ``b``) that connect all similar members of the bands' buckets."""
    banded = firsts.select("doc_id", F.explode("bands").alias("key"))
    buckets = (banded.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("high"))
               .where("pivot != high").select("key", "pivot"))
    members = written(banded.join(buckets, "key"), "buckets")
    sets = written(texts.join(members, "doc_id", "left_semi").mapInArrow(
        _sets(shingle_words), "doc_id long, shingles array<long>, planes array<long>"), "shingles")
    to_pivot = members.where("doc_id != pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    links = written(_similar(to_pivot.distinct(), sets, percent), "links")
    members = _replaced(members, _still_apart(members.where("doc_id != pivot").select("key", "doc_id"), links))
    hubs = HUB_GROWTH
    while not members.isEmpty():
        marked = _replaced(members, _with_hubs(_merged_buckets(members), hubs))
        links = links.union(written(_links_to_hubs(marked, sets, percent), "links"))
        rest = marked.where("not hub and not last").select("key", "doc_id")
        if rest.isEmpty():
            members = marked
            break
        members = _replaced(marked, _still_apart(rest, links))
        hubs *= HUB_GROWTH
    discard(sets, members)
    return links


def _replaced(table: DataFrame, following: DataFrame) -> DataFrame:
    """Write what is made from a written table and delete that."""
    following = written(following, "buckets")
    discard(table)
    return following


def _still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Label members with their component and keep the buckets that hold more than one."""
    components = connected_components(links)
    labelled = (members.join(components, F.col("doc_id") == F.col("node"), "left")
                .select(*members.columns, F.coalesce("component", "doc_id").alias("label")))
    mixed = (labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
             .where("low != high").select("key"))
    return labelled.join(mixed, "key", "left_semi")


def _merged_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets with the same largest component, and mark the members outside it.

    Buckets of one group of similar texts hold much the same texts, and merged they hold each once.
    Buckets that overlap little stay apart, where merging would make over four times the comparisons.
    """
    shares = members.groupBy("key", "label").agg(F.count("*").alias("n"))
    buckets = shares.groupBy("key").agg(F.sum("n").alias("size"), F.max(F.struct("n", "label"))["label"].alias("main"))
    placed = members.join(buckets, "key").withColumn("outside", F.col("label") != F.col("main"))
    once = placed.groupBy("main", "doc_id").agg(
        F.bool_or("outside").alias("outside"), F.sum(F.when(F.col("outside"), F.col("size")).otherwise(0)).alias("pairs"))
    worth = once.groupBy("main").agg((F.count_if("outside") * F.count("*") <= 4 * F.sum("pairs")).alias("merge"))
    return placed.join(worth, "main").select(
        F.when(F.col("merge"), F.col("main")).otherwise(F.col("key")).alias("key"), "doc_id", "label", "outside").distinct()


def _with_hubs(members: DataFrame, hubs: int) -> DataFrame:
    """Choose the members that all others of their bucket are compared with.

    These are all outside the largest component, which settles the bucket (``last``), or about ``hubs``
    members where those are too many. Large buckets are dealt in ``parts`` that each meet all hubs and
    have at least a quarter as many members as hubs, so the copies of the hubs grow with the members only.
    """
    sizes = members.groupBy("key").agg(
        F.count("*").alias("size"), F.count_if("outside").alias("outsiders"), F.min("doc_id").alias("low"))
    last = F.col("outsiders") <= MOST_OUTSIDERS
    turn = (F.pmod(F.xxhash64("doc_id", F.lit(hubs)), F.col("size")) < hubs) | (F.col("doc_id") == F.col("low"))
    part_rows = F.greatest(F.when(last, F.col("outsiders")).otherwise(hubs) / 4, F.lit(PART_ROWS))
    return members.join(sizes, "key").select(
        "key", "doc_id", "label", last.alias("last"), F.when(last, F.col("outside")).otherwise(turn).alias("hub"),
        F.ceil(F.col("size") / part_rows).alias("parts"))


def _links_to_hubs(marked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between a hub and a member of its bucket that are not in one component yet.

    Full sets are compared only if the share of equal bins of the sketches reaches the expected share
    of a pair at the threshold less four standard deviations, which one such pair in 30,000 misses.
    The parts are of bounded size, so both sides are dealt by part here. Left to the join, large parts would
    be split again on both sides, into as many tasks as there are pairs of splits.
    """
    texts = marked.join(sets, "doc_id")
    members = texts.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    hubs = texts.where("hub").select(
        F.col("key").alias("hub_key"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("hub_part"),
        F.col("doc_id").alias("hub_id"), F.col("label").alias("hub_label"), F.col("planes").alias("hub_planes"),
        F.col("shingles").alias("hub_shingles"))
    differ = sum(
        F.bit_count(reduce(Column.bitwiseOR, [F.col("planes")[k].bitwiseXOR(F.col("hub_planes")[k]) for k in word]))
        for word in np.arange(PLANES * PLANE_BITS // 64).reshape(-1, PLANES).tolist())
    equal = percent / 100 + (1 - percent / 100) / 2 ** PLANES
    most = PLANE_BITS * (1 - equal) + 4 * (PLANE_BITS * equal * (1 - equal)) ** 0.5
    apart = (F.col("label") != F.col("hub_label")) & (~F.col("hub") | (F.col("doc_id") < F.col("hub_id")))
    met = (F.col("key") == F.col("hub_key")) & (F.col("part") == F.col("hub_part"))
    members, hubs = members.repartition("key", "part"), hubs.repartition("hub_key", "hub_part")
    return (members.join(hubs, met & apart & (differ <= most) & _alike("shingles", "hub_shingles", percent))
            .select(F.least("doc_id", "hub_id").alias("a"), F.greatest("doc_id", "hub_id").alias("b")).distinct())


def _alike(one: str, other: str, percent: int) -> Column:
    """Whether two sets share at least ``percent`` percent of their union, which is their sizes less what they share."""
    return F.size(F.array_intersect(one, other)) * (100 + percent) >= (F.size(one) + F.size(other)) * percent


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar."""
    of = {side: sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab"}
    return pairs.join(of["a"], "a").join(of["b"], "b").where(_alike("of_a", "of_b", percent)).select("a", "b")


def bigram_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table on two-word shingles."""
    return near_duplicate_documents(load(spark, data_dir, "documents"), shingle_words=2)
