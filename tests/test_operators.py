"""Operators on small invented frames: known answers, edge cases and properties."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.operators import changes, dimensions, joins, privacy, quality, windows
from tidewater.operators.rules import join_regex_rules


def d(s):
    return dt.date.fromisoformat(s)


def test_null_keys_never_match_in_joins(spark):
    left = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    right = spark.createDataFrame([(1,), (1,), (1,), (None,)], "k int")
    assert left.join(right, "k", "inner").count() == 6
    assert left.join(right, "k", "left").count() == 7
    assert left.join(right, "k", "right").count() == 7
    assert left.crossJoin(right).count() == 12


def test_ranking_known_answer(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,)], "v int").withColumn("g", F.lit(0))
    out = windows.ranking(df, ["g"], [F.col("v")]).orderBy("row_number").collect()
    assert [r["rank"] for r in out] == [1, 1, 1, 4]
    assert [r["row_number"] for r in out] == [1, 2, 3, 4]
    assert [r["dense_rank"] for r in out] == [1, 1, 1, 2]


def test_forward_fill_known_answer(spark):
    vals = [1, None, 2, 3, None, None, 4, 5, None]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(vals)], "g int, i int, v int")
    out = windows.forward_fill(df, ["g"], [F.col("i")], "v").orderBy("i").collect()
    assert [r["v_filled"] for r in out] == [1, 1, 2, 3, 3, 3, 4, 5, 5]


def test_forward_fill_across_buckets_equals_plain(spark):
    rows = [(k, i, (None if (i * 7 + k) % 3 else f"L{i}")) for k in range(3) for i in range(60)]
    df = spark.createDataFrame(rows, "k int, i int, v string").withColumn("b", F.floor(F.col("i") / 7))
    plain = windows.forward_fill(df, ["k"], [F.col("i")], "v", "f").select("k", "i", "f")
    bucketed = windows.forward_fill_across_buckets(df, ["k"], "b", [F.col("i")], F.struct("i"), "v", "f")
    assert sorted(plain.collect()) == sorted(bucketed.select("k", "i", "f").collect())


def test_lags_across_buckets_equal_plain(spark):
    rows = [(k, i, (i // 3) % 4) for k in range(2) for i in range(50)]
    df = spark.createDataFrame(rows, "k int, i int, v int").withColumn("b", F.floor(F.col("i") / 5))
    lagged = windows.lags_across_buckets(df, ["k"], "b", [F.col("i")], "v", 2).select("k", "i", "_lag1", "_lag2")
    from pyspark.sql import Window

    w = Window.partitionBy("k").orderBy("i")
    plain = df.select("k", "i", F.lag("v", 1).over(w).alias("_lag1"), F.lag("v", 2).over(w).alias("_lag2"))
    assert sorted(lagged.collect()) == sorted(plain.collect())


def test_repeated_values_three_in_a_row(spark):
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate([5, 5, 5, 1, 5, 5, 2, 2, 2, 2])], "g int, i int, v int")
    out = windows.repeated_values(df, ["g"], [F.col("i")], "v", 3).select("i").collect()
    assert sorted(r["i"] for r in out) == [2, 8, 9]


def test_merge_intervals_touching_and_overlapping(spark):
    df = spark.createDataFrame([
        ("p", d("2024-01-01"), d("2024-01-05"), "c1"),
        ("p", d("2024-01-06"), d("2024-01-08"), "c2"),   # touches the first
        ("p", d("2024-01-03"), d("2024-01-04"), "c3"),   # inside the first
        ("p", d("2024-01-10"), d("2024-01-12"), "c4"),   # a gap of one day
    ], "pid string, s date, e date, id string")
    out = windows.merge_intervals(df, ["pid"], "s", "e", "id").orderBy("episode_start").collect()
    assert [(r.episode_start, r.episode_end, r.claim_count, r.claim_ids) for r in out] == [
        (d("2024-01-01"), d("2024-01-08"), 3, ["c1", "c2", "c3"]),
        (d("2024-01-10"), d("2024-01-12"), 1, ["c4"]),
    ]


def test_streaks_deduplicate_days(spark):
    days = ["2024-01-01", "2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05", "2024-01-07"]
    df = spark.createDataFrame([("a", d(x)) for x in days], "k string, day date")
    out = windows.streaks(df, ["k"], "day", 5).collect()
    assert [(r.streak_start, r.streak_end, r.days) for r in out] == [(d("2024-01-01"), d("2024-01-05"), 5)]


def test_dense_number_is_one_to_n_in_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    out = dimensions.dense_number(df.repartition(7), ["k"], "n").collect()
    assert sorted((r.k, r.n) for r in out) == [(k, k + 1) for k in range(1000)]


def test_ntile_equal_count_rule(spark):
    df = spark.range(0, 23).withColumnRenamed("id", "v")
    out = windows.ntile_global(df, [F.col("v").asc()], 10, "decile").orderBy("v").collect()
    sizes = {}
    for r in out:
        sizes[r.decile] = sizes.get(r.decile, 0) + 1
    assert [sizes[i] for i in range(1, 11)] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]


def test_surrogate_keys_stable_on_reload(spark):
    src = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3)], "id string, x int")
    first = dimensions.dim_load(src, ["id"], "sk", None, "Unknown")
    again = dimensions.dim_load(src.union(spark.createDataFrame([("0new", 9)], src.schema)), ["id"], "sk",
                                first, "Unknown")
    k1 = {r.id: r.sk for r in first.collect()}
    k2 = {r.id: r.sk for r in again.collect()}
    assert k1["Unknown"] == 0 and sorted(v for v in k1.values() if v) == [1, 2, 3]
    assert all(k2[i] == k1[i] for i in k1)
    assert k2["0new"] == 4


def test_audited_upsert_rerun_and_conflicts(spark):
    feed = spark.createDataFrame([
        ("k1", "a", d("2024-01-01")), ("k1", "b", d("2024-02-01")), ("k1", "b", d("2024-02-01")),
        ("k2", "x", d("2024-01-05")), ("k2", "y", d("2024-01-05")),  # two rows in one batch
        ("k3", None, d("2024-03-01")),
    ], "k string, v string, ModifiedDate date")
    state, rejected = changes.audited_upsert(None, feed, ["k"], "ModifiedDate")
    rows = {r.k: r for r in state.collect()}
    assert set(rows) == {"k1", "k3"}
    assert rows["k1"].v == "b" and rows["k1"].inserted_at == d("2024-01-01") and rows["k1"].updated_at == d(
        "2024-02-01")
    assert [r.k for r in rejected.collect()] == ["k2"]
    again, _ = changes.audited_upsert(state, feed, ["k"], "ModifiedDate")
    assert sorted(again.collect()) == sorted(state.collect())


def test_source_null_overwrites_in_merge(spark):
    t = spark.createDataFrame([(1, "a")], "k int, v string")
    s = spark.createDataFrame([(1, None), (2, "b")], "k int, v string")
    out = sorted(changes.merge_upsert(t, s, ["k"]).collect())
    assert [(r.k, r.v) for r in out] == [(1, None), (2, "b")]


def test_scd2_known_answer_and_invariants(spark):
    hist = spark.createDataFrame([
        (1, "Ann", "HR", d("2024-01-01")), (2, "Bob", "IT", d("2024-01-01")), (3, "Cy", "OPS", d("2024-01-01")),
        (1, "Ann", "FIN", d("2024-06-01")),  # changed
        (2, "Bob", "IT", d("2024-06-01")),   # unchanged
        (4, "Di", "IT", d("2024-06-01")),    # new key
    ], "id int, name string, dept string, eff date")
    out = changes.scd2_apply(None, hist, ["id"], ["name", "dept"], "eff")
    rows = out.collect()
    assert len(rows) == 5 and sum(r.is_current for r in rows) == 4
    again = changes.scd2_apply(out, hist, ["id"], ["name", "dept"], "eff")
    assert sorted(again.collect()) == sorted(rows)
    closed = [r for r in rows if r.id == 1 and not r.is_current][0]
    assert closed.end_date == d("2024-06-01")


def test_detect_changes_null_safe(spark):
    dim = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    src = spark.createDataFrame([(1, None), (2, None), (3, "z")], "k int, v string")
    out = {r.k: r.change_type for r in changes.detect_changes(dim, src, ["k"], ["v"]).collect()}
    assert out == {2: "UPDATE", 3: "INSERT"}


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame([("hot", i) for i in range(300)] + [("a", 1), ("b", 2), (None, 3)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", "H"), ("a", "A"), ("zz", "Z")], "k string, name string")
    plain = big.join(small, "k").collect()
    salted = joins.join_salted(big, small, "k", buckets=8).select("k", "v", "name").collect()
    assert sorted(plain) == sorted(salted)


def test_quality_suite_missing_column_fails(spark):
    df = spark.createDataFrame([(1, None), (1, 5.0), (None, -1.0)], "id int, amount double")
    out = {(r.check, r.column): r.failing for r in quality.dq_suite(df, {
        "null": ["id", "nope"], "duplicate": ["id"], "range": {"amount": (0, 10)}}).collect()}
    assert out == {("null", "id"): 1, ("null", "nope"): 3, ("duplicate", "id"): 1, ("range", "amount"): 1}


def test_masks(spark):
    df = spark.createDataFrame([("(555) 123-4567", "123-45-6789"), (None, "12"), ("12", None)],
                               "phone string, ssn string")
    out = df.select(privacy.mask_digits_keep_last(F.col("phone"), 4).alias("p"),
                    privacy.ssn_last_four(F.col("ssn")).alias("s")).collect()
    assert [(r.p, r.s) for r in out] == [("(XXX) XXX-4567", "XXX-XX-6789"), (None, None), ("12", None)]


def test_encrypt_round_trip(spark):
    key = "0123456789abcdef"  # made-up key for the test
    df = spark.createDataFrame([("123-45-6789",), (None,)], "ssn string")
    enc = privacy.encrypt_columns(df, ["ssn"], key)
    back = privacy.decrypt_columns(enc.drop("ssn"), ["ssn"], key)
    assert [r.ssn for r in back.collect()] == ["123-45-6789", None]
    assert all(r.ssn_enc != "123-45-6789" for r in enc.collect())


def test_entitlements_no_grant_no_rows(spark):
    rows = spark.createDataFrame([("c1", "Paid"), ("c2", "Denied"), ("c3", None)], "id string, status string")
    grants = spark.createDataFrame([("u@example.org", "Paid")], "user_email string, claim_status string")
    assert [r.id for r in privacy.filter_by_entitlement(rows, "status", grants, "u@example.org").collect()] == ["c1"]
    assert privacy.filter_by_entitlement(rows, "status", grants, "nobody@example.org").count() == 0


def test_click_through_rate_known_answer(spark):
    from tidewater.operators.aggregates import conditional_ratio

    acts = [(1, "Clicked"), (1, "Clicked"), (1, "Viewed"), (2, "Clicked"), (2, "Viewed"), (2, "Viewed"),
            (3, "Clicked"), (3, "Viewed"), (5, "Ignored")]
    df = spark.createDataFrame(acts, "ad_id int, action string")
    out = {r.ad_id: r.ctr for r in conditional_ratio(df, "ad_id", "action", "Clicked", "Viewed").collect()}
    assert out == {1: 0.67, 2: 0.33, 3: 0.5, 5: None}


def test_ordered_pairs_minutes(spark):
    def t(h, m):
        return dt.datetime(2024, 1, 1, h, m)

    df = spark.createDataFrame([("r", t(4, 20)), ("r", t(5, 30)), ("r", t(7, 30))], "route string, ts timestamp")
    out = sorted(r.minutes for r in joins.join_ordered_pairs(df, "route", "ts").collect())
    assert out == [70, 120, 190]


def test_history_prune_keeps_as_of_results(spark):
    h = spark.createDataFrame([
        ("c1", "A", d("2024-01-01")), ("c1", "B", d("2024-06-01")), ("c1", "C", d("2025-02-01")),
        ("c2", "X", d("2023-01-01")),
    ], "ClaimID string, s string, ModifiedDate date")
    pruned = changes.history_prune(h, "ClaimID", "ModifiedDate", d("2025-01-01"))
    for day in ["2024-12-31", "2025-01-15", "2025-03-01"]:
        a = changes.snapshot_as_of(h, ["ClaimID"], "ModifiedDate", d(day)).collect()
        b = changes.snapshot_as_of(pruned, ["ClaimID"], "ModifiedDate", d(day)).collect()
        assert sorted(a) == sorted(b)


def test_decimal_money_rounds_half_up(spark):
    from tidewater.functions.text import money

    df = spark.createDataFrame([(2.675,), (1.005,), (None,)], "x double")
    assert [r.m for r in df.select(money("x").alias("m")).collect()] == [Decimal("2.68"), Decimal("1.01"), None]


def test_theta_regex_cross_and_calendar(spark):
    pay = spark.createDataFrame([(1, "IT", 100), (2, "IT", 100), (3, "IT", 90), (4, "HR", 100)],
                                "id int, dept string, pay int")
    peers = joins.join_theta(pay, ["dept", "pay"], lambda a, b: a("id") < b("id")).collect()
    assert [(r[0], r[3]) for r in peers] == [(1, 2)]
    texts = spark.createDataFrame([("error 42 in module",), ("all good",)], "text string")
    rules = spark.createDataFrame([("error [0-9]+",), ("warn",)], "pattern string")
    hits = join_regex_rules(texts, rules).collect()
    assert [(r.text, r.matched) for r in hits] == [("error 42 in module", "error 42")]
    teams = spark.createDataFrame([("a",), ("b",), ("c",)], "team string")
    fixtures = joins.join_cross(teams, teams.withColumnRenamed("team", "other")).filter("team < other")
    assert fixtures.count() == 3
    cal = dimensions.dim_date(spark, "2024-02-27", "2024-03-02").collect()
    assert len(cal) == 5 and cal[0].date_key == 20240227 and cal[2].is_weekend is False


def test_result_history(spark):
    runs = spark.createDataFrame([(i, i % 3 != 0) for i in range(15)], "run_time int, passed boolean")
    latest, failed = quality.dq_result_history(runs)
    assert [r.run_time for r in latest.collect()] == list(range(14, 4, -1))
    assert failed.first().failed_runs == 5
