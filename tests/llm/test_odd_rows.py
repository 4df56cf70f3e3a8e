"""Every operator on nulls, empty and repeated rows, extra columns and empty tables. All texts and vectors are made up."""

import math

import numpy as np
import pytest

from tidewater.llm import (
    licences,
    main_text,
    mixing,
    near_vectors,
    nearest,
    packing,
    quality,
    token_files,
    toxicity,
)
from tidewater.llm.token_ids import tokenizer_file
from tidewater.session import work_path

DOCUMENTS = "doc_id long, text string, source string, score string, rate int, ids string"
ROWS = [(1, None, "a", "x", 1, "y"), (2, "", "b", None, None, None), (3, " \t\n", None, "x", 1, "y"), (4, "One two.", "a", "x", 1, "y"),
        (4, "One two.", "a", "x", 1, "y"), (None, "three four five", "c", "x", 1, "y"), (6, "word " * 9_000, "b", "x", 1, "y")]
VECTORS = "vec_id long, embedding array<float>, label int, vec string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCUMENTS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (6, 0, 1), (None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("classifier, label", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_score_every_row(spark, docs, labels, classifier, label):
    for train in (labels, labels.where("false")):
        rows = classifier.score(docs, classifier.fit(docs, train)).collect()
        assert len(rows) == len(ROWS) and all(0 <= r.score <= 1 for r in rows)
    assert classifier.score(docs.where("false"), classifier.fit(docs.where("false"), labels)).count() == 0


def test_classifiers_tell_held_out_texts_apart(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(400):
        text = list(rng.choice(words, 60))
        if i % 2:
            text[5:50:9] = rng.choice(["vile", "nasty", "awful"], 5)
        rows.append((i, " ".join(text) if i % 4 < 2 else " ".join(text).upper() + "!!!", i % 2, int(i % 4 < 2)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    for classifier, label in ((toxicity, "toxic"), (quality, "quality")):
        model = classifier.fit(df, df.where("doc_id % 5 > 0").select("doc_id", label), label)
        scored = classifier.score(df, model, 0.5).join(df, "doc_id").where("doc_id % 5 = 0")
        assert scored.where(f"predicted = {label}").count() >= 0.9 * scored.count()


def test_mix_meets_targets(spark, docs):
    out = mixing.mix_sources(docs).collect()
    assert len(out) == len(ROWS) and all(r.taken <= 2 * r["size"] for r in out)
    assert {r.doc_id: r["size"] for r in out} == {1: 0, 2: 0, 3: 0, 4: 2, None: 3, 6: 9_000}
    many = spark.range(3_000).selectExpr("id doc_id", "concat('s', id % 3) source", "repeat('w ', int(1 + id % 50)) text")
    for r in mixing.mix_sources(many).groupBy("source").agg({"taken": "sum", "target": "max", "source_size": "max"}).collect():
        assert math.isclose(r["sum(taken)"], r["max(target)"], rel_tol=0.02)
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_targets_stop_at_twice_the_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 10)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 3, 1, 2, 3 share 3,165 words: the first and the last stop at 200 and 20, and the rest is split 1 to 2 up to 2,000.
    assert got == pytest.approx({"a": 200, None: 20, "b": 981.6666667, "c": 1963.3333333})


def test_licence_rules(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software.\n"
           "The above copyright notice and this permission notice shall be included in all copies.\nTHE SOFTWARE IS PROVIDED \"AS IS\".")
    rows = [(1, mit), (2, "Text. Licensed under the Apache License, Version 2.0. More."), (3, None), (4, "A licensed driver has permission."),
            (5, "Released under the MIT License.\nAll rights reserved."), (6, "GNU Lesser General Public License, version 3")]
    out = {r.doc_id: r.licences for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [], 5: ["MIT", "All-Rights-Reserved"], 6: ["LGPL"]}


def test_packing_and_token_files_cover_every_id_once(spark, docs):
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json")).toPandas().sort_values(["sequence_id", "offset"])
    place = pieces.sequence_id * packing.SEQUENCE + pieces.offset
    assert (place.to_numpy() == np.r_[0, pieces.length.cumsum()[:-1]]).all() and pieces.offset.add(pieces.length).max() <= packing.SEQUENCE
    assert pieces.groupby("doc_id").length.sum().to_dict() == {1: 1, 2: 1, 3: 1, 4: 8, 6: 9_001}
    folder = work_path(spark, "test-tokens")
    files = token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), folder)
    back = token_files.read_token_files(files, folder).toPandas().sort_values("start")
    assert len(back) == len(ROWS) and (back.start.to_numpy() == np.r_[0, back.n_tokens.cumsum()[:-1]]).all()
    assert packing.pack(docs.where("false"), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((30, 16))
    rows = [(i, base[i // 2].tolist() if i % 2 else (base[i // 2] * 3).tolist(), i // 20, "x") for i in range(60)]
    odd = [(60, None, 1, "x"), (61, [0.0] * 16, 1, "x"), (62, [float("nan")] * 16, 1, "x"), (63, [None] * 16, 1, "x"),
           (64, base[0].tolist(), None, None), (None, base[0].tolist(), 0, None)]
    df = spark.createDataFrame(rows + odd, VECTORS)
    near = {r.vec_id: tuple(r) for r in near_vectors.near_duplicate_vectors(df).collect()}
    assert len(near) == 66 and all(near[i][1:3] == (1, i // 2 * 2) for i in range(60)) and all(near[i][1:] == (0, i, True) for i in range(60, 65))
    found = nearest.nearest_neighbours(df, every=20, k=5).collect()
    vectors = {i: np.float32(v).astype(float) for i, v, *_ in rows + odd[4:5]}
    for query in (0, 20, 40):
        want = sorted(((-vectors[query] @ v, i) for i, v in vectors.items() if i != query))[:5]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [g[1] for g in got] == [w[1] for w in want] and [g[2] for g in got] == pytest.approx([-w[0] for w in want])
    assert near_vectors.near_duplicate_vectors(df.where("false")).count() == nearest.nearest_neighbours(df.where("false"), 20).count() == 0


def test_main_text(spark):
    site = "<html><body><div class='box'>Same on all pages</div><div><p>Story {0} &amp; more<br>of it</div><nav>menu</nav></body></html>"
    rows = [(i, "https://a.example/p", site.format(i)) for i in range(8)]
    rows += [(10, None, None), (11, "x", "plain &lt; text"), (12, "https://b.example", "<article><h1>T</h1><p>One\n two<form>no</form></article>end")]
    out = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {**{i: f"Story {i} & more of it" for i in range(8)}, 10: "", 11: "plain < text", 12: "T\n\nOne two"}
