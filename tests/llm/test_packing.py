"""Packed sequences against the ids of whole texts, and their mixture window by window."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm.packing import END_ID, SEQUENCE, encode_documents, pack, positions
from tidewater.llm.store import written
from tidewater.llm.token_ids import tokenizer_file

WORDS = tokenizer_file("word_bpe_49k.json")


def made_up_documents(spark):
    """One source holds a third of all words in few long texts, one a single short text."""
    rows = [(i, f"note {i} " + "some short words " * (i % 90), "notes") for i in range(400)]
    rows += [(1000 + i, f"book {i} " + "a chapter goes on and on " * 6_000, "books") for i in range(2)]
    rows += [(2000, "one line", "rare"), (2001, None, None), (2002, "", "notes"), (2000, "one line", "rare")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)


def test_pieces_hold_the_ids_of_whole_texts(spark):
    docs = made_up_documents(spark)
    library = Tokenizer.from_file(WORDS)
    expected = sorted((r.doc_id, [*library.encode(r.text or "", add_special_tokens=False).ids, END_ID]) for r in docs.collect())
    pieces = sorted(pack(docs, WORDS).collect(), key=lambda r: (r.sequence_id, r.offset))
    stream = np.concatenate([np.frombuffer(p.ids, "<u2") for p in pieces])
    places = [p.sequence_id * SEQUENCE + p.offset for p in pieces]
    assert places == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist() and len(stream) == sum(len(i) for _, i in expected)
    found = defaultdict(lambda: defaultdict(list))
    for p in pieces:
        assert p.length == len(p.ids) // 2 and p.offset + p.length <= SEQUENCE
        found[p.doc_id][p.start].append(np.frombuffer(p.ids, "<u2").tolist())
    for doc_id, ids in expected:
        copies = [i for d, i in expected if d == doc_id]
        parts = [sum((found[doc_id][start][k] for start in sorted(found[doc_id])), []) for k in range(len(copies))]
        assert ids in parts


def test_windows_keep_the_mixture(spark):
    encoded = written(encode_documents(made_up_documents(spark), WORDS), "encoded")
    window, weights = 16_384, {"notes": 3.0, "books": 1.0}
    rows = positions(encoded, weights, window).join(encoded.select("row_id", "source"), "row_id").orderBy("position").collect()
    owner = np.repeat([r.source for r in rows], [r.length for r in rows])
    # The mixture never drifts: up to any place, books are a quarter of the ids, give or take one window's share.
    books = np.cumsum(owner == "books")
    until = int(np.flatnonzero(owner == "notes")[-1])
    assert until > 3 * window
    assert np.abs(books - np.arange(1, len(owner) + 1) / 4)[:until].max() < window / 4 + 512
