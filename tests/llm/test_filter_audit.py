"""The filter audit against a plain count over every order. All texts are made up."""

import re
from itertools import permutations

from tidewater.llm.filter_audit import filter_interactions

DOCUMENTS = "doc_id long, text string, source string, mask int, n string, part string, good int"
COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain(rows, labels):
    good = {d for d, q, _ in labels if q == 1 and d is not None}
    toxic = {d for d, _, t in labels if t == 1 and d is not None}
    smallest = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    judged = []
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id is not None and doc_id > smallest[text]}
        judged.append((source or "", {k for k, v in fails.items() if v}, doc_id in good, doc_id in toxic))
    out = []
    for part in {j[0] for j in judged}:
        docs = [j for j in judged if j[0] == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        report = []
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, start=1):
                removed = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                failing = sum(letter in d[1] for d in docs)
                removed_in_all[letter] += len(removed)
                report.append((part, "".join(order), step, len(left), len(removed), failing - len(removed),
                               sum(d[1] == {letter} for d in docs), sum(d[2] for d in removed), sum(d[3] for d in removed)))
        out += [(*r, removed_in_all[r[1][r[2] - 1]]) for r in report]
    return sorted(out)


def result(df):
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.collect())


def test_equals_a_plain_count(spark):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [None, "", " \t\n", "short text", long, long + " $", long.title(), "same " * 300, "SAME | " * 300, "é" * 40 + "X", long + " x"]
    rows = [(i, texts[i * i % len(texts)], [None, "", "a", "b"][i % 4], 3, "x", "y", 1) for i in range(90)]
    rows += [(None, long, "a", 1, "", "", 0), (None, "short text", "b", 1, "", "", 0)]
    rows += rows[3:9] + [(7, "another text of a repeated id", "a", 1, "", "", 0)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 90, 3)] + [(3, 0, 1), (None, 1, 1), (6, None, None)]
    documents = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    got = filter_interactions(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert result(got) == plain(rows, labels)


def test_no_documents(spark):
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    assert filter_interactions(spark.createDataFrame([], DOCUMENTS), labels).count() == 0
