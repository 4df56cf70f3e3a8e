"""Business summaries against independent SQL, on regular and on odd rows, and their operators on made-up rows."""

import os
import random
import re

import pytest

from tests.compare import assert_same, duck
from tidewater.operators import rules
from tidewater.operators.hierarchy import tree_roots
from tidewater.operators.joins import join_nearest_value, peer_counts
from tidewater.plans import summaries as S
from tidewater.plans import summary_sql as Q

CASES = {
    "loan_profit_monthly": (S.loan_profit_monthly_query, Q.LOAN_PROFIT_MONTHLY_SQL),
    "income_peers": (S.income_peers, Q.INCOME_PEERS_SQL),
    "account_statements": (S.account_statements_query, Q.ACCOUNT_STATEMENTS_SQL),
    "provider_scorecard": (S.provider_scorecard_query, Q.PROVIDER_SCORECARD_SQL),
    "patient_summary": (S.patient_summary_query, Q.PATIENT_SUMMARY_SQL),
    "billing_by_diagnosis": (S.billing_by_diagnosis_query, Q.BILLING_BY_DIAGNOSIS_SQL),
    "claim_turnaround": (S.claim_turnaround_query, Q.CLAIM_TURNAROUND_SQL),
    "claims_scd1_merge": (S.claims_scd1_merge_query, Q.CLAIMS_SCD1_MERGE_SQL),
    "claims_patient_as_served": (S.claims_patient_as_served_query, Q.CLAIMS_PATIENT_AS_SERVED_SQL),
    "web_traffic_daily": (S.web_traffic_daily_query, Q.WEB_TRAFFIC_DAILY_SQL),
    "order_completion": (S.order_completion_query, Q.ORDER_COMPLETION_SQL),
    "secrets_in_documents": (S.secrets_in_documents, Q.SECRETS_IN_DOCUMENTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_equals_its_sql(spark, data_root, name, folder):
    query, sql = CASES[name]
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no odd rows here")
    assert_same(query(spark, path), duck(path), sql)


PATTERNS = ["err(or)?", "a[xy]{2}", "[0-9]{4}", "foo|ba+r", "(?i)Key", "^no", "x*", "é1", "(ab){2}c", r"\bw\w+", "z{3,}", "q(?=u)", "[^a]b$", "a.c", None]


def test_rules_equal_testing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_PASS", 4)
    monkeypatch.setattr(rules, "PART_BYTES", 8)
    rng = random.Random(3)
    texts = [None, "", *("".join(rng.choice("abcxyzéquorefnkKwy 0123\n") for _ in range(rng.randrange(60))) for _ in range(300))]
    texts += ["an error", "foo", "KEY", "ababc", "nothing at all, baaar"]
    rows = [(i, t, i * 2) for i, t in enumerate(texts)]
    table = [(f"rule {i}", p, i) for i, p in enumerate(PATTERNS)]
    found = rules.join_regex_rules(spark.createDataFrame(rows, "id long, text string, extra int"),
                                   spark.createDataFrame(table, "name string, pattern string, level int"), keep=["extra"])
    expected = sorted((i * 2, n, p, k, m[0]) for i, t in enumerate(texts) if t is not None for n, p, k in table if p and (m := re.search(p, t)))
    assert sorted(map(tuple, found.collect())) == expected


def test_only_rules_with_a_shared_sequence_are_tried():
    index = rules.RuleIndex(["password=[a-z]+", "token: ", "[xolb][a-b][0-9]"])
    assert index.candidates(b"nothing here") == set() and index.candidates(b"my token: 1") == {1} and index.candidates(b"oa7") == {2}


def test_peers_equal_a_self_join(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), rng.choice([None, *range(30)]), "x") for i in range(400)]
    df = spark.createDataFrame(rows, "id int, job string, pay int, same string")
    got = {r.id: (r.same, r.higher) for r in peer_counts(df, "id", df["job"], "pay").collect()}
    known = [r for r in rows if r[1] is not None and r[2] is not None]
    assert got == {i: (sum(j == job and p == pay and k != i for k, j, p, _ in known), sum(j == job and p > pay for k, j, p, _ in known))
                   if job is not None and pay is not None else (0, 0) for i, job, pay, _ in rows}


@pytest.mark.parametrize("key", [None, "k"])
def test_nearest_value_equals_comparing_all(spark, key):
    rng = random.Random(5)
    left = [(rng.choice("ab"), rng.choice([None, *range(0, 900, 7)])) for _ in range(300)]
    right = [(rng.choice("aac"), rng.choice([None, *range(0, 900, 11)])) for _ in range(40)]
    found = join_nearest_value(spark.createDataFrame(left, "k string, v int"), spark.createDataFrame(right, "k string, v int"), "v", key)
    expected = []
    for k, v in left:
        values = [w for j, w in right if w is not None and (key is None or j == k)]
        expected.append((k, v, min(values, key=lambda w: (abs(w - v), w)) if v is not None and values else None))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_roots_of_a_damaged_tree(spark):
    chain = [(f"n{i}", f"n{i - 1}" if i else None) for i in range(40)]
    odd = [("lost", "nowhere"), ("below", "lost"), ("c1", "c2"), ("c2", "c1"), ("on", "c1"), ("self", "self")]
    found = tree_roots(spark.createDataFrame(chain + odd, "code string, up string"), "code", "up", "top").collect()
    assert {r.code: r.top for r in found} == {**{n: "n0" for n, _ in chain}, **{n: None for n, _ in odd}}
