"""Language recognition: gradients, odd rows and held-out accuracy."""

import os

import numpy as np

from tidewater.llm import language
from tidewater.llm.language import Network, chances, gradients, identify, labelled_pieces, train


def test_gradients_equal_differences():
    rng = np.random.default_rng(2)
    weights = {k: w.astype(float) for k, w in Network.untrained(["a", "b", "c"], rng).weights.items()}
    pieces, truth = rng.integers(97, 103, size=(7, 5)), rng.integers(3, size=5)
    _, slopes = gradients(weights, pieces, truth)
    for name, weight in weights.items():
        at = np.unravel_index(np.argmax(np.abs(slopes[name])), weight.shape)
        moved = []
        for change in (1e-5, -2e-5):
            weight[at] += change
            moved.append(gradients(weights, pieces, truth)[0])
        weight[at] += 1e-5
        assert np.isclose((moved[0] - moved[1]) / 2e-5, slopes[name][at], rtol=1e-4)


def test_texts_do_not_depend_on_their_neighbours():
    rng = np.random.default_rng(4)
    network = Network.untrained(["a", "b"], rng)
    texts = [bytes(rng.integers(32, 127, size=n).astype(np.uint8)) for n in (0, 1, 127, 128, 129, 5_000, 3)]
    offsets = np.cumsum([0, *map(len, texts)])
    together = chances(network, np.frombuffer(b"".join(texts), np.uint8), offsets)
    for text, row in zip(texts, together):
        alone = chances(network, np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]
        assert np.allclose(row, alone, atol=1e-5) and np.isclose(row.sum(), 1 if text else 0, atol=1e-5)


def test_odd_rows(spark):
    """The texts are made up."""
    rows = [(i, ("anana bana nab ", "torot otto rot ")[i % 2] * (1 + i % 7), "xy"[i % 2], 1) for i in range(40)]
    odd = [(None, "nab bana", "x", 1), (50, None, "x", 1), (51, "", "y", 1), (52, "12 !? 34", "y", 1), (53, "otto " * 50_000, None, 1), (53, "ANANA BANA", None, 1)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    network = train(labelled_pieces(documents), steps=60)
    found = {(r.doc_id, r.lang_pred) for r in identify(documents, network).collect()}
    assert found == {(i, "xy"[i % 2]) for i in range(40)} | {(None, "x"), (50, "und"), (51, "und"), (52, "und"), (53, "y"), (53, "x")}
    assert {tuple(r) for r in identify(documents, None).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert not labelled_pieces(documents.where("false")) and identify(documents.where("false"), network).count() == 0


def test_held_out_documents(spark, data_root):
    found = language.document_languages(spark, os.path.join(data_root, "sf0.01"))
    truth = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
