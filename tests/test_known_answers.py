"""Known answers on small tables made up for the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from tidewater.functions import dates
from tidewater.operators import joins, quality
from tidewater.plans import banking, relational, reports, warehouse


def rows_of(df):
    return Counter(map(str, df.collect()))


def test_equal_amounts_are_never_large(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(f"t{a}-{i}", f"A{a}", str(start + dt.timedelta(days=i * 7)), "payment", Decimal(f"{1000 + a}.1{a % 10}"))
            for a in range(30) for i in range(31)]
    names = ["transaction_id", "account_id", "transaction_date", "transaction_type", "amount"]
    columns = [f.name for f in banking.BANK_TXN_SCHEMA.fields]
    full = [tuple(dict(zip(names, row)).get(c) for c in columns) for row in rows]
    clean = banking.txn_clean(spark.createDataFrame(full, banking.BANK_TXN_SCHEMA))
    flags = banking.txn_anomalies(banking.txn_metrics(banking.txn_enrich(clean)))
    assert flags.count() == len(rows) and flags.filter("is_large_transaction").count() == 0


def test_salts_grow_with_the_key(spark):
    big = spark.range(1000).selectExpr("if(id < 900, 1, id) k", "id i")
    small = spark.createDataFrame([(1, "one"), (950, "other")], "k long, name string")
    joined = joins.join_salted(big, small, "k", buckets=2, share=0.1, salt_rows=50)
    assert sorted(r.i for r in joined.collect()) == [*range(900), 950]


def test_identifier_summary_counts_missing_and_repeats_apart(spark):
    ids = spark.createDataFrame([("ABCDE1234F",), (" abcde1234f",), ("bad",), (None,), (" ",)], "id string")
    assert quality.identifier_summary(ids, "id").first().asDict() == {
        "total": 5, "missing": 2, "duplicates": 1, "valid": 1, "invalid": 1}


def test_quality_runs_name_the_failed_rules(spark):
    day = [dt.date(2024, 1, d) for d in (1, 2)]
    claims = spark.createDataFrame(
        [("c1", 5.0, 5.0, "Paid", day[0]), ("c1", -1.0, None, "Lost", day[1]), ("c1", 2.0, None, None, day[1])],
        "ClaimID string, ClaimAmount double, PaidAmount double, ClaimStatus string, ModifiedDate date")
    runs = {r.run_date: r for r in reports.claims_rule_runs(claims).collect()}
    assert runs[day[0]].overall_passed and runs[day[0]].failed_rules == []
    assert runs[day[1]].failed_rules == ["duplicate_ClaimID", "min_ClaimAmount", "invalid_ClaimStatus"]
    assert runs[day[1]].row_count == 2


def test_jobs_over_the_landing_tables(spark, sf_small):
    claims = spark.read.parquet(f"{sf_small}/claims.parquet")
    history = reports.claims_rule_history(spark, sf_small).collect()
    assert sum(r.row_count for r in history) == claims.count()
    assert sorted(r.run_rank for r in history) == list(range(1, len(history) + 1))
    days = warehouse.claim_calendar(spark, sf_small)
    assert days.count() == days.select("DateID").distinct().count() >= 4018
    bucketed = relational.sink_bucketed(spark, sf_small)
    assert rows_of(bucketed.select(*claims.columns)) == rows_of(claims)
    assert bucketed.where("claim_year != year(ClaimDate)").isEmpty()
    billing = spark.read.parquet(f"{sf_small}/billing_txns.parquet")
    assert rows_of(relational.sink_table(spark, sf_small)) == rows_of(billing.withColumn("ProcedureCode", billing.ProcedureCode.cast("string")))
    customers = spark.read.parquet(f"{sf_small}/customer.parquet").select("c_custkey")
    members = relational.top_k_members(spark, sf_small)
    assert 0 < members.count() == members.join(customers, members.o_custkey == customers.c_custkey).count()
    parsed, bad = relational.scan_parse_modes(spark, sf_small), relational.scan_quarantine(spark, sf_small)
    assert parsed.count() > 10 * bad.count() > 0
    assert parsed.filter("ClaimID = 'ClaimID'").count() == 0


def test_dates_in_many_spellings(spark):
    texts = ["2024-01-05", "01-05-2024", "25-01-2024", "01/05/2024", "25/01/2024", "2024/01/05", "05/Jan/2024", "January 05, 2024",
             "05 January 2024", "05 Jan 2024", "2024-02-30", "soon", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r.d for r in df.select("i", dates.parse_date_multi(df.t).alias("d")).orderBy("i").collect()]
    assert found == [dt.date(2024, 1, 25) if t and t[:2] == "25" else dt.date(2024, 1, 5) for t in texts[:10]] + [None] * 3
