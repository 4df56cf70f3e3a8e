"""Accounts cut into time buckets give the same rows as accounts in one piece."""

import pytest
from pyspark.sql import functions as F

from tidewater.plans import banking
from tidewater.plans.landing import Landing


@pytest.fixture(scope="module")
def clean(spark, sf_small):
    txns = banking.txn_clean(Landing(spark, sf_small).bank_txns)
    # Made up for this test: one account takes over most transactions, half of them on one day.
    busy = F.when(F.crc32(F.col("transaction_id").cast("binary")) % 3 > 0, "busy").otherwise(F.col("account_id"))
    day = F.timestamp_seconds(F.lit(1_700_000_000) + F.pmod(F.unix_seconds("transaction_date"), F.lit(86_400)))
    crowded = F.when(F.crc32(F.col("transaction_id").cast("binary")) % 2 == 0, day).otherwise(F.col("transaction_date"))
    return txns.withColumns({"account_id": busy, "transaction_date": F.when(F.col("transaction_date").isNotNull(), crowded)}).cache()


JOBS = {
    "metrics": lambda rows, most: banking.txn_anomalies(banking.txn_metrics(banking.txn_enrich(rows), most)).drop("_bucket"),
    "locations": lambda rows, most: banking.txn_fill_location(rows, most),
    "repeats": lambda rows, most: banking.txn_repeated_amounts(rows, 2, most),
}


@pytest.mark.parametrize("job", JOBS)
def test_buckets_do_not_change_the_rows(clean, job):
    whole = sorted(map(str, JOBS[job](clean, 10**9).collect()))
    assert whole and sorted(map(str, JOBS[job](clean, 40).collect())) == whole


def test_no_bucket_holds_much_more_than_allowed(clean):
    cut = banking.with_time_buckets(clean, 40)
    assert cut.where("account_id = 'busy'").select("_bucket").distinct().count() > 20
    assert cut.where("_width IS NULL").groupBy("account_id").count().where("count > 40").isEmpty()


def test_thirty_day_figures_are_running_totals(clean):
    """A frame that slides is added up anew for every row, which takes an account's rows times those in 30 days."""
    plan = banking.txn_metrics(banking.txn_enrich(clean))._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding$(), currentrow$()" in plan and "RangeFrame, -" not in plan


def test_tasks_grow_with_the_rows(spark):
    """As many tasks as the session's setting would each hold more rows, the larger the table."""
    rows = spark.range(2_000).withColumnRenamed("id", "account_id")
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    few, many = (banking.in_bounded_tasks(rows, ["account_id"], 2_000, most) for most in (2_000, 2_000 // (3 * usual)))
    assert few is rows and many.rdd.getNumPartitions() >= 3 * usual


def test_metrics_deal_rows_to_bounded_tasks(clean, capsys):
    usual = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = max(1, clean.count() // (2 * usual))
    banking.txn_metrics(banking.txn_enrich(clean), most).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
