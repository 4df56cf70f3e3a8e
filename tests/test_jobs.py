"""Job-level laws on the landing tables: round trips, reruns and accounting identities."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import banking, claim_files, history, patients, reports, tables, warehouse
from tidewater.plans.landing import Landing
from tidewater.session import work_path
from tidewater.sources import claim_lines


def test_flagship_known_answer(spark, sf_small):
    from tidewater.plans.layered import orders_by_segment

    got = {r.c_mktsegment: r.total_orders for r in orders_by_segment(spark, sf_small).collect()}
    assert got == {"AUTOMOBILE": 226, "BUILDING": 342, "FURNITURE": 403, "HOUSEHOLD": 224, "MACHINERY": 305}


def test_good_plus_quarantined_equals_data_lines(spark, sf_small):
    lines = Landing(spark, sf_small).claim_files
    data = claim_lines.data_lines(claim_lines.with_headers(lines))
    good, bad = claim_files.ingest_claim_lines(lines)
    assert good.count() + bad.count() == data.count()
    assert bad.count() > 0
    keys = good.select("source_file", "line_no").union(bad.select("source_file", "line_no"))
    assert keys.distinct().count() == data.count()


def test_claim_line_rules_on_invented_lines(spark):
    header = "ClaimID,ClaimAmount,ServiceDate,PayorID"
    # made-up claim lines for the test
    rows = [("f", 1, header), ("f", 2, 'C1,"$1,234.50",04/19/2022,"Acme, Inc."'),
            ("f", 3, "C2,12.00 USD,2022-02-30,X"), ("f", 4, "C3,abc,2022-01-01,X"),
            ("f", 5, " ,1.00,2022-01-01,X"), ("f", 6, "C4,NULL,,Y"), ("f", 7, "C5,1.0,20220105,Y,extra"),
            ("f", 8, "TRAILER,6"), ("f", 9, "  "), ("f", 10, header)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = claim_lines.parse_claim_lines(claim_lines.data_lines(claim_lines.with_headers(df)),
                                           ["ClaimID", "ClaimAmount", "ServiceDate", "PayorID"])
    good = {r.line_no: r for r in parsed.filter("_good").collect()}
    assert sorted(good) == [2, 6]
    assert good[2].ClaimAmount == 1234.5 and str(good[2].ServiceDate) == "2022-04-19"
    assert good[2].PayorID == "Acme, Inc."
    assert good[6].ClaimAmount is None and good[6].ServiceDate is None
    assert parsed.count() == 6


def test_schema_drift_widens(spark, sf_small):
    out = claim_files.claims_schema_drift(spark, Landing(spark, sf_small).claim_files,
                                          work_path(spark, "test_drift"))
    assert out.columns[:18] == claim_lines.CLAIM_FILE_COLUMNS and "ReferralID" in out.columns
    plain, _ = claim_files.ingest_claim_lines(Landing(spark, sf_small).claim_files)
    assert out.count() == plain.count()


def test_new_files_load_is_repeatable(spark, sf_small):
    lines = Landing(spark, sf_small).claim_files
    root = work_path(spark, "test_new_files")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first, rest = names[: len(names) // 2], names[len(names) // 2:]
    claim_files.load_new_files(spark, lines.filter(F.col("file_name").isin(rest)), f"{root}/t", f"{root}/l")
    claim_files.load_new_files(spark, lines.filter(F.col("file_name").isin(first)), f"{root}/t", f"{root}/l")
    claim_files.load_new_files(spark, lines, f"{root}/t", f"{root}/l")
    split_runs = spark.read.parquet(f"{root}/t")
    once = claim_files.claims_new_files_load(spark, lines, work_path(spark, "test_new_files_once"))
    assert sorted(split_runs.collect()) == sorted(once.collect())


def test_compaction_keeps_rows(spark, sf_small):
    claims = Landing(spark, sf_small).claims.withColumn("claim_month", F.trunc("ClaimDate", "month"))
    dst = work_path(spark, "test_compact") + "/c"
    out = tables.compact_files(spark, claims, dst, "claim_month", 50)
    assert sorted(out.select(*claims.columns).collect(), key=str) == sorted(claims.collect(), key=str)
    months = claims.select("claim_month").distinct().count()
    files = [f for _, _, fs in os.walk(dst.replace("file:", "")) for f in fs if f.endswith(".parquet")]
    assert len(files) <= max(50, months)


def test_csv_export_round_trip(spark, sf_small):
    state, _ = warehouse.bronze_upsert(Landing(spark, sf_small).billing_txns, "TransactionID")
    src = state.select(*tables.EXPORT_COLUMNS)
    # made-up rows with empty text, NULL text and a separator inside a value
    odd = spark.createDataFrame([("T-odd-1", "", None, 1.5, None, "a;b", None),
                                 ("T-odd-2", None, None, None, None, '"q"', None)], src.schema)
    src = src.unionByName(odd)
    path = work_path(spark, "test_export") + "/csv"
    tables.export_csv(src, path)
    back = tables.read_export(spark, path)
    assert sorted(back.collect(), key=str) == sorted(src.collect(), key=str)


def test_code_tree_cycle_fails(spark):
    nodes = spark.createDataFrame([("R", None), ("A", "R"), ("B", "A"), ("A2", "B")], "icd_code string, parent_code string")
    leaves = tables.tree_leaves(spark, nodes).collect()
    assert [(r.icd_code, r.depth, r.path) for r in leaves] == [("A2", 3, "R/A/B/A2")]
    cyc = spark.createDataFrame([("R", None), ("A", "R"), ("B", "A"), ("A", "B")], "icd_code string, parent_code string")
    with pytest.raises(tables.CycleError):
        tables.tree_leaves(spark, cyc)


def test_dim_laws(spark, sf_small):
    L = Landing(spark, sf_small)
    dim = warehouse.build_dim_patients(L.patients)
    keys = [r.Patient_Dim_Key for r in dim.collect()]
    assert sorted(keys) == list(range(len(keys)))
    assert dim.filter("Patient_Dim_Key = 0").first().PatientID == "Unknown"


def test_fact_refresh_changes_nothing(spark, sf_small):
    L = Landing(spark, sf_small)
    full = warehouse.build_fact_claims(L)
    refreshed = warehouse.refreshed_fact_load(spark, full, "ClaimID", work_path(spark, "test_fact"))
    assert sorted(refreshed.collect()) == sorted(full.collect())
    assert refreshed.select("ClaimID").distinct().count() == refreshed.count()


def test_layer_counts_identity(spark, sf_small):
    out = {r.layer: r.row_count for r in reports.layer_row_counts_query(spark, sf_small).collect()}
    distinct_ids = Landing(spark, sf_small).claims.select("ClaimID").distinct().count()
    assert out["bronze"] + out["rejected"] == distinct_ids
    assert out["gold"] == out["silver"]


def test_restore_applied_to_current_gives_old_state(spark, sf_small):
    claims = Landing(spark, sf_small).claims
    old = history.claims_as_of(claims).collect()
    cur = history.claims_as_of(claims, "9999-12-31")
    restore = history.claims_restore(claims)
    kept = cur.join(restore.select("ClaimID"), "ClaimID", "left_anti")
    back = kept.unionByName(restore.filter("action <> 'DELETE'").drop("action"))
    ignored = set()  # keys conflicting in one state only are ignored by the restore rows
    old_ids = {r.ClaimID for r in old}
    got = {r.ClaimID: r for r in back.collect() if r.ClaimID in old_ids or r.ClaimID in ignored}
    assert {r.ClaimID: r for r in old} == {k: v for k, v in got.items() if k in old_ids}


def test_validation_rule_order(spark, sf_small):
    out = reports.claims_validation_query(spark, sf_small)
    for r in out.filter(F.size("failed_rules") > 1).limit(50).collect():
        idx = [reports.CLAIM_RULES.index(x) for x in r.failed_rules]
        assert idx == sorted(idx)
    assert out.filter(F.col("is_valid") != (F.size("failed_rules") == 0)).count() == 0


def test_top_decile_bounds(spark, sf_small):
    cur = warehouse.current_claims_money(Landing(spark, sf_small).claims)
    amounts = sorted(float(r.ClaimAmount) for r in cur.filter("ClaimAmount IS NOT NULL").collect())
    n = len(amounts)
    import math

    lo, hi = amounts[math.ceil(0.89 * n) - 1], amounts[math.ceil(0.91 * n) - 1]
    got = [float(r.ClaimAmount) for r in reports.claims_top_decile(cur).collect()]
    assert all(a >= lo for a in got)
    assert sum(1 for a in amounts if a >= hi) <= len(got)


def test_sample_is_reproducible_and_sized(spark, sf_medium):
    cur = warehouse.current_claims_money(Landing(spark, sf_medium).claims)
    a = reports.claims_sample(cur).collect()
    b = reports.claims_sample(cur.repartition(5)).collect()
    assert sorted(a) == sorted(b)
    n = cur.count()
    assert abs(len(a) - 0.05 * n) <= 4 * (0.0475 * n) ** 0.5


def test_txn_load_gate_modes(spark, sf_small):
    path = os.path.join(sf_small, "bank_txns.parquet")
    warn = banking.txn_load_job(spark, path, work_path(spark, "test_txn_load"), "warn")
    assert warn.count() == banking.txn_clean(banking.read_bank_txns(spark, path)).count()
    gate = banking.txn_quality(banking.txn_clean(banking.read_bank_txns(spark, path)))
    if gate.filter(~F.col("passed")).count():
        with pytest.raises(banking.QualityGateFailed):
            banking.txn_load_job(spark, path, work_path(spark, "test_txn_load_fail"), "fail")


def test_patient_scd2_invariants(spark, sf_small):
    h = patients.patients_scd2(Landing(spark, sf_small).patients)
    assert h.groupBy("PatientID").agg(F.sum(F.col("is_current").cast("int")).alias("c")).filter("c <> 1").count() == 0
    assert h.filter(F.col("end_date") <= F.col("start_date")).count() == 0


def test_global_deciles_are_equal_count_on_many_partitions(spark, sf_medium):
    from collections import Counter

    from tidewater.plans import relational

    for _ in range(2):
        counts = Counter(r.decile for r in relational.win_ntile(spark, sf_medium).collect())
        assert sorted(counts.values()) == [1500] * 10


def test_dimension_keys_unique_on_many_partitions(spark, sf_medium):
    dim = warehouse.build_dim_patients(Landing(spark, sf_medium).patients)
    keys = [r.Patient_Dim_Key for r in dim.collect()]
    assert sorted(keys) == list(range(len(keys)))


def test_compaction_uses_all_files_it_may_write(spark):
    rows = spark.range(3000).selectExpr("id % 3 AS k", "id")
    dst = work_path(spark, "test_compact_shares") + "/c"
    assert tables.compact_files(spark, rows, dst, "k", 11).count() == 3000
    files = [f for _, _, fs in os.walk(dst.replace("file:", "")) for f in fs if f.endswith(".parquet")]
    assert len(files) == len({f[:10] for f in files}) == 11
