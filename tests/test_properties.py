"""Property tests: Spark operators against brute-force Python on random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators import changes, joins

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

rows = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", "k4"]), st.sampled_from(["a", "b", None]),
                          st.integers(min_value=0, max_value=3)), min_size=0, max_size=25)


def _feed(spark, data):
    base = dt.date(2024, 1, 1)
    return spark.createDataFrame([(k, v, base + dt.timedelta(days=d)) for k, v, d in data],
                                 "k string, v string, ModifiedDate date")


def _apply_in_order(data):
    """Brute force: apply batches (distinct dates) in ascending order, one by one."""
    base = dt.date(2024, 1, 1)
    state, rejected = {}, set()
    for day in sorted({d for _, _, d in data}):
        batch = {(k, v) for k, v, d in data if d == day}
        keys = {k for k, _ in batch}
        for k in keys:
            vals = {v for kk, v in batch if kk == k}
            if len(vals) > 1:
                rejected.add(k)
                continue
            v = vals.pop()
            ins = state[k][2] if k in state else base + dt.timedelta(days=day)
            state[k] = (v, base + dt.timedelta(days=day), ins)
    return {k: (v, m, ins, m) for k, (v, m, ins) in state.items() if k not in rejected}, rejected


@SETTINGS
@given(rows)
def test_upsert_equals_batch_by_batch(spark, data):
    out, rejected = changes.audited_upsert(None, _feed(spark, data), ["k"], "ModifiedDate")
    got = {r.k: (r.v, r.ModifiedDate, r.inserted_at, r.updated_at) for r in out.collect()}
    want, want_rejected = _apply_in_order(data)
    assert got == want
    assert {r.k for r in rejected.collect()} == want_rejected
    again, _ = changes.audited_upsert(out, _feed(spark, data), ["k"], "ModifiedDate")
    assert sorted(again.collect()) == sorted(out.collect())


@SETTINGS
@given(rows)
def test_current_rows_brute_force(spark, data):
    got = {r.k: r.v for r in changes.current_rows(_feed(spark, data), ["k"], "ModifiedDate").collect()}
    want = {}
    for k in {k for k, _, _ in data}:
        last = max(d for kk, _, d in data if kk == k)
        vals = {v for kk, v, d in data if kk == k and d == last}
        if len(vals) == 1:
            want[k] = vals.pop()
    assert got == want


@SETTINGS
@given(st.lists(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), max_size=60),
       st.lists(st.sampled_from(["hot", "a", "c"]), max_size=4))
def test_salted_join_equals_plain(spark, big_keys, small_keys):
    big = spark.createDataFrame([(k, i) for i, k in enumerate(big_keys)], "k string, i int")
    small = spark.createDataFrame([(k, j) for j, k in enumerate(small_keys)], "k string, j int")
    plain = sorted(big.join(small, "k").collect())
    salted = sorted(joins.join_salted(big, small, "k", buckets=4, share=0.1).select("k", "i", "j").collect())
    assert plain == salted
