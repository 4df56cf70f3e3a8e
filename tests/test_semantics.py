"""Semantic decisions on small invented frames."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.functions import dates, nested
from tidewater.plans import banking

TXN_COLS = [f.name for f in banking.BANK_TXN_SCHEMA.fields]


def _txns(spark, rows):
    full = []
    for r in rows:
        d = dict(zip(["transaction_id", "account_id", "transaction_date", "transaction_type", "amount"], r))
        full.append(tuple(d.get(c) for c in TXN_COLS))
    return spark.createDataFrame(full, banking.BANK_TXN_SCHEMA)


def test_negative_deposits_dropped_in_any_standard_spelling(spark):
    rows = [("t1", "A", "2024-01-01 10:00:00", "DEPOSIT", Decimal("-5.00")),
            ("t2", "A", "2024-01-01 10:00:00", "deposit", None),             # NULL amount is kept
            ("t3", "A", "2024-01-01 10:00:00", "DePoSit", Decimal("-5.00")),  # not a standard spelling: kept
            ("t4", "A", "bad date", "Withdrawal", Decimal("-1.00"))]
    out = {r.transaction_id: r for r in banking.txn_clean(_txns(spark, rows)).collect()}
    assert set(out) == {"t2", "t3", "t4"}
    assert out["t4"].transaction_type == "withdrawal" and out["t4"].transaction_date is None
    assert out["t3"].transaction_type == "DePoSit"


def test_rapid_repeat_is_false_on_first_rows_and_counts_elapsed_time(spark):
    rows = [("a1", "A", "2024-01-01 10:00:00", "payment", Decimal("10.00")),
            ("a2", "A", "2024-01-01 10:14:00", "payment", Decimal("10.00")),   # 840 s later
            ("a3", "A", "2024-01-01 10:28:30", "payment", Decimal("10.00")),   # 870 s later
            ("b1", "B", "2024-01-05 00:00:00", "deposit", Decimal("50.00"))]
    flags = banking.txn_anomalies(banking.txn_metrics(banking.txn_enrich(banking.txn_clean(_txns(spark, rows)))))
    got = {r.transaction_id: r.is_rapid_repeat for r in flags.collect()}
    assert got == {"a1": False, "a2": True, "a3": False, "b1": False}


def test_running_balance_shares_equal_timestamps_and_transfer_is_debit(spark):
    rows = [("x1", "A", "2024-01-01 10:00:00", "deposit", Decimal("100.00")),
            ("x2", "A", "2024-01-01 10:00:00", "transfer", Decimal("30.00")),
            ("x3", "A", "2024-01-02 10:00:00", "transfer_in", Decimal("5.00"))]
    m = {r.transaction_id: r.running_balance
         for r in banking.txn_metrics(banking.txn_enrich(banking.txn_clean(_txns(spark, rows)))).collect()}
    assert m == {"x1": Decimal("70.000"), "x2": Decimal("70.000"), "x3": Decimal("75.000")}


def test_thirty_day_window_includes_both_ends(spark):
    rows = [("w1", "A", "2024-01-01 00:00:00", "payment", Decimal("1.00")),
            ("w2", "A", "2024-01-31 00:00:00", "payment", Decimal("2.00")),     # exactly 30 days later
            ("w3", "A", "2024-01-31 00:00:01", "payment", Decimal("4.00"))]
    m = {r.transaction_id: (r.transaction_count_30d, r.total_spend_30d)
         for r in banking.txn_metrics(banking.txn_enrich(banking.txn_clean(_txns(spark, rows)))).collect()}
    assert m["w2"] == (2, Decimal("3.000")) and m["w3"] == (2, Decimal("6.000"))


def test_two_digit_years_and_indexing_past_the_end(spark):
    df = spark.createDataFrame([("01/02/80",), ("2024-03-04",)], "s string")
    out = [r.d for r in df.select(dates.parse_date_multi(F.col("s"), century=1900).alias("d")).collect()]
    assert out == [dt.date(1980, 1, 2), dt.date(2024, 3, 4)]
    arr = spark.createDataFrame([(["a"],)], "a array<string>")
    row = nested.array_to_columns(arr, "a", 3).first()
    assert (row.a_0, row.a_1, row.a_2) == ("a", None, None)
