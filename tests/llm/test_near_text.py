"""Near-duplicate documents against a brute-force comparison of all pairs."""

import os
import random
import re

from tidewater.llm.components import connected_components
from tidewater.llm import near_text
from tidewater.llm.near_text import bigram_near_duplicates, near_duplicate_documents


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def groups_by_brute_force(rows, size, percent=80):
    sets = {i: shingles(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            x, y = sets[a], sets[b]
            if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                common = len(x & y)
                if 100 * common >= percent * (len(x) + len(y) - common):
                    low, high = sorted((root(a), root(b)))
                    parent[high] = low
    return {(i, len(sets[i]), root(i), root(i) == i) for i in ids}


def test_matches_brute_force_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = {tuple(r)[:4] for r in bigram_near_duplicates(spark, folder).collect()}
    assert got == groups_by_brute_force(rows, 2)


def test_odd_rows(spark):
    # Texts made up for this test.
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", None), (4, "One", "x"), (5, "one", "x"), (6, long, "x"),
            (7, long + " end", "x"), (8, long, "x"), (8, long, "x"), (9, "one two", None), (None, long, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = sorted((tuple(r) for r in near_duplicate_documents(df, 5).collect()), key=str)
    assert got == sorted([
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False), (6, 396, 6, True),
        (7, 397, 6, False), (8, 396, 6, False), (8, 396, 6, False), (9, 1, 9, True), (None, 396, None, True)], key=str)


def test_large_group_of_mutual_near_copies_is_one_component(spark):
    # Each made-up text replaces one word of a common base, so copies differ from each other.
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1:])) for i in range(150)]
    rows += [(1000 + i, " ".join(f"v{i}_{k}" for k in range(50))) for i in range(20)]
    out = near_duplicate_documents(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    assert {r.component_id for r in out.where("doc_id < 1000").collect()} == {0}
    assert out.where("doc_id >= 1000 and kept").count() == 20


def test_group_of_copies_around_the_threshold(spark, monkeypatch):
    # Made-up texts that differ from a common base in more and more words, so many pairs lie just below 80 %.
    draw, base = random.Random(3), [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(f"new{i}_{k}" if draw.random() < i / 3000 else w for k, w in enumerate(base))) for i in range(240)]
    df, expected = spark.createDataFrame(rows, "doc_id long, text string"), groups_by_brute_force(rows, 2)
    sketched = []
    links_to_hubs = near_text._links_to_hubs
    monkeypatch.setattr(near_text, "_links_to_hubs", lambda marked, *rest: sketched.append(marked.count()) or links_to_hubs(marked, *rest))
    assert {tuple(r) for r in near_duplicate_documents(df, 2).collect()} == expected
    assert 0 < sum(sketched) <= 2 * len(rows)
    monkeypatch.setattr(near_text, "MOST_OUTSIDERS", 0)
    monkeypatch.setattr(near_text, "PART_ROWS", 7)
    monkeypatch.setattr(near_text, "HUB_GROWTH", 5)
    assert {tuple(r) for r in near_duplicate_documents(df, 2).collect()} == expected


def test_buckets_with_much_the_same_texts_are_merged(spark):
    alike = [(key, i, 0 if i < 20 else i) for key in range(100, 110) for i in range(24)]
    apart = [(200 + key, 1000 + 10 * key + i, 1000 if i else 5000 + key) for key in range(20) for i in range(4)]
    got = near_text._merged_buckets(spark.createDataFrame(alike + apart, "key long, doc_id long, label long")).collect()
    assert sorted((r.key, r.doc_id, r.outside) for r in got if r.doc_id < 1000) == [(0, i, i >= 20) for i in range(24)]
    assert {(r.key, r.doc_id) for r in got if r.doc_id >= 1000} == {(key, i) for key, i, _ in apart}


def test_parts_of_a_large_bucket_are_not_split_again(spark):
    # Made-up sets: a common base and a few elements of each member's own. All are in one bucket and in one part of it.
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in conf}
    ids = spark.range(0, 400, 1, 8).withColumnRenamed("id", "doc_id")
    marked = ids.selectExpr("1L key", "doc_id", "doc_id label", "true last", "doc_id < 40 hub", "1L parts")
    sets = ids.selectExpr("doc_id", "concat(sequence(1L, 90L), transform(sequence(1L, 5L), x -> xxhash64(doc_id, x))) shingles",
                          f"array_repeat(0L, {near_text.PLANES * near_text.PLANE_BITS // 64}) planes")
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        links = near_text._links_to_hubs(marked, sets, 80)
        got = {tuple(r) for r in links.collect()}
        plan = links._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert got == {(a, b) for a in range(40) for b in range(a + 1, 400)}
    joins = [line for line in plan.split("Initial Plan")[0].splitlines() if "Join" in line and "part" in line]
    assert joins and not any("skew=true" in line for line in joins)


def test_empty_table(spark):
    assert near_duplicate_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (101, 100)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}
