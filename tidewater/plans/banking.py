"""Banking transaction job: clean, enrich, per-account metrics, anomaly flags,
quality gate and a load partitioned by year and month, plus account reports.

All per-account logic runs in windows partitioned by account; aggregates use
partial (map-side) aggregation so a very busy account does not block a reducer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.dimensions import dense_number
from tidewater.operators.windows import forward_fill_across_buckets, lags_across_buckets
from tidewater.operators.quality import dq_suite
from tidewater.plans.landing import Landing
from tidewater.session import work_path

BANK_TXN_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("transaction_status", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("is_international", T.BooleanType()),
])

TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
STANDARD_TYPES = ("deposit", "withdrawal", "transfer", "payment")
CREDIT_TYPES = ("deposit", "transfer_in")
SPEND_TYPES = ("withdrawal", "payment")
# Conversion rates to USD; any other currency (or none) is taken as USD.
USD_RATES = {"EUR": Decimal("1.1"), "GBP": Decimal("1.3")}
# Merchant categories (exact, case-sensitive) and the spend category they map to.
SPEND_CATEGORIES = {
    "Groceries": ("grocery", "supermarket"),
    "Dining": ("restaurant", "fast food"),
    "Transportation": ("gas", "fuel"),
    "Utilities": ("utility", "electricity", "water"),
}
# Countries close enough that a foreign transaction there is not unusual.
USUAL_FOREIGN_LOCATIONS = ("Canada", "Mexico", "United Kingdom", "France", "Germany")
LARGE_SD_FACTOR = 3
LARGE_MIN_AMOUNT = 1000
HIGH_FREQUENCY_30D = 100
RAPID_REPEAT_SECONDS = 864  # 0.01 day
MICROS_PER_DAY = 86_400_000_000
USD = T.DecimalType(21, 3)

QUALITY_CONFIG = {
    "null": ["transaction_id", "account_id", "transaction_date", "amount"],
    "duplicate": ["transaction_id"],
    "range": {"amount": (0, 1_000_000)},
}


def read_bank_txns(spark: SparkSession, path: str) -> DataFrame:
    """Read landed bank transactions with the declared schema."""
    return spark.read.schema(BANK_TXN_SCHEMA).parquet(path)


# ------------------------------------------------------------------ steps

def txn_clean(txns: DataFrame) -> DataFrame:
    """Parse the timestamp (UTC, strict pattern), fill missing text with 'Unknown',
    standardize the four main types written lower, UPPER or Capitalized, then drop
    negative deposits. NULL amounts are kept for the quality gate to report."""
    spellings = [s for t in STANDARD_TYPES for s in (t, t.upper(), t.capitalize())]
    ttype = F.col("transaction_type")
    std_type = F.when(ttype.isin(*spellings), F.lower(ttype)).otherwise(ttype)
    out = txns.withColumns({
        "transaction_date": F.try_to_timestamp(F.col("transaction_date"), F.lit(TIMESTAMP_PATTERN)),
        "transaction_type": std_type,
        "merchant_name": F.coalesce("merchant_name", F.lit("Unknown")),
        "merchant_category": F.coalesce("merchant_category", F.lit("Unknown")),
        "description": F.coalesce("description", F.lit("Unknown")),
    })
    negative_deposit = (F.col("transaction_type") == "deposit") & (F.col("amount") < 0)
    return out.filter(~F.coalesce(negative_deposit, F.lit(False)))


def _amount_usd(amount: Column, currency: Column) -> Column:
    expr = None
    for cur, rate in USD_RATES.items():
        val = (amount * F.lit(rate)).cast(USD)
        expr = F.when(currency == cur, val) if expr is None else expr.when(currency == cur, val)
    return expr.otherwise(amount.cast(USD))


def _spend_category(mc: Column) -> Column:
    expr = None
    for label, values in SPEND_CATEGORIES.items():
        cond = mc.isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("Other"))


def txn_enrich(clean: DataFrame) -> DataFrame:
    """Calendar parts (UTC, Sunday = 1), weekend flag, USD amount and spend category."""
    ts = F.col("transaction_date")
    dow = F.dayofweek(ts)
    return clean.withColumns({
        "transaction_year": F.year(ts),
        "transaction_month": F.month(ts),
        "transaction_day": F.dayofmonth(ts),
        "transaction_hour": F.hour(ts),
        "transaction_dayofweek": dow,
        "is_weekend": F.coalesce(dow.isin(1, 7), F.lit(False)),
        "amount_usd": _amount_usd(F.col("amount"), F.col("currency")),
        "transaction_category": _spend_category(F.col("merchant_category")),
    })


def account_order() -> list[Column]:
    """Per-account order of transactions: date (NULL first), then transaction id."""
    return [F.col("transaction_date").asc_nulls_first(), F.col("transaction_id").asc_nulls_first()]


WINDOW_MICROS = 30 * MICROS_PER_DAY
MOST_TASK_ROWS = 500_000
# Bucket widths for busy accounts; the 30-day window is a whole number of each.
BUCKET_WIDTHS = [WINDOW_MICROS, MICROS_PER_DAY, MICROS_PER_DAY // 24, MICROS_PER_DAY // 1_440, 1_000_000]
NULL_BUCKET = -(1 << 62)  # bucket of a busy account's rows without a date; sorts before every dated bucket


def with_time_buckets(txns: DataFrame, most_rows: int = MOST_TASK_ROWS) -> DataFrame:
    """Cut the rows of busy accounts into time buckets: ``_bucket`` and ``_width`` in microseconds.

    An account of up to ``most_rows`` rows is one bucket without width. A busier one gets the widest buckets that
    hold at most that many rows on average, so no task's share of it grows with the table. Every account in the
    list of busy ones has more than ``most_rows`` rows, which bounds the list.
    """
    micros = F.unix_micros("transaction_date")
    spread = txns.groupBy("account_id").agg(F.count("*").alias("_n"), (F.max(micros) - F.min(micros) + 1).alias("_span"))
    rate = F.col("_n") / F.col("_span")
    width = F.coalesce(*(F.when(rate * w <= most_rows, F.lit(w)) for w in BUCKET_WIDTHS), F.lit(BUCKET_WIDTHS[-1]))
    busy = spread.where(F.col("_n") > most_rows).select(F.col("account_id").alias("_busy"), width.alias("_width"))
    cut = txns.join(F.broadcast(busy), F.col("account_id") == F.col("_busy"), "left")
    return cut.withColumn("_bucket", _time_bucket(micros)).drop("_busy")


def in_bounded_tasks(rows: DataFrame, keys: list[str], count: int, most_rows: int = MOST_TASK_ROWS) -> DataFrame:
    """Deal ``count`` rows by ``keys`` to more tasks than usual where these would hold over ``most_rows`` on average."""
    tasks = -(-count // most_rows)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if tasks > usual else rows


def _time_bucket(micros: Column) -> Column:
    """Bucket of a moment in an account with buckets of ``_width``."""
    return F.when(F.col("_width").isNull(), F.lit(0)).when(micros.isNull(), F.lit(NULL_BUCKET)).otherwise(
        F.floor(micros / F.col("_width"))).cast("long")


def _mean_and_deviation(n: Column, total: Column, squares: Column) -> tuple[Column, Column]:
    """Mean and sample standard deviation from decimal sums.

    The sums are exact, so equal amounts have a deviation of exactly 0 and their own value as mean.
    """
    total = total.cast(T.DecimalType(31, 3))
    mean = F.when(n > 0, total / n)
    spread = F.greatest(F.lit(0.0), (squares - total * mean).cast("double"))
    return mean.cast("double"), F.when(n > 1, F.sqrt(spread / (n - 1)))


def signed_amount() -> Column:
    """USD amount of an enriched transaction, negative when money leaves the account."""
    usd = F.col("amount_usd")
    return F.when(F.col("transaction_type").isin(*CREDIT_TYPES), usd).otherwise(-usd).cast(USD)


def txn_metrics(enriched: DataFrame, most_rows: int = MOST_TASK_ROWS) -> DataFrame:
    """Signed amount, running balance (equal timestamps share a value), previous date,
    days since it, and the 30-day count and withdrawal/payment spend, both ends included
    to the microsecond.

    Each dated row comes a second time as the moment at which it leaves the 30 days and is taken off again. All
    figures are then running totals, whose cost grows with the rows and not with the rows inside 30 days.
    Windows run per account, and per time bucket for accounts of more than ``most_rows`` rows; what such a bucket
    needs from earlier ones comes from one small summary row per bucket. The rows are counted first, so that the
    number of tasks grows with them. The output keeps ``_bucket`` so
    later steps can reuse the partitioning, and ``_mean`` / ``_sd`` of the account's USD amounts for the anomaly flags.
    """
    ts, usd = F.col("transaction_date"), F.col("amount_usd")
    spend = F.when(F.col("transaction_type").isin(*SPEND_TYPES), usd).otherwise(F.lit(0).cast(USD))
    base = with_time_buckets(enriched, most_rows).withColumns({"amount_signed": signed_amount(), "_spend": spend})
    leaves = F.explode(F.when(ts.isNull(), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))
    micros = F.unix_micros(ts) + F.when(F.col("_leaves"), F.lit(WINDOW_MICROS + 1)).otherwise(F.lit(0))
    step = F.when(ts.isNull(), 0).when(F.col("_leaves"), -1).otherwise(1)
    own = [c for c in base.columns if c not in ("account_id", "_bucket", "_width", "_spend")]
    events = base.withColumn("_leaves", leaves).withColumns({"_micros": micros, "_step": step}).select(
        "account_id", _time_bucket(F.col("_micros")).alias("_bucket"), "_micros", "_leaves",
        F.col("_step").alias("_rows"), F.when(F.col("_spend").isNull(), 0).otherwise(F.col("_step")).alias("_spends"),
        F.when(F.col("_step") == 0, F.lit(0).cast(USD)).when(F.col("_leaves"), -F.col("_spend")).otherwise(
            F.col("_spend")).cast(USD).alias("_spent"),
        *(F.when(~F.col("_leaves"), F.col(c)).alias(c) for c in own))

    totals = {"_balance": "amount_signed", "_rows_30d": "_rows", "_spends_30d": "_spends", "_spent_30d": "_spent"}
    entered = F.count_if(~F.col("_leaves"))
    summary = events.groupBy("account_id", "_bucket").agg(
        *(F.sum(c).alias(name) for name, c in totals.items()), F.max(ts).alias("_latest"), entered.alias("_entered"),
        F.count(usd).alias("_n"), F.sum(usd).alias("_s1"), F.sum(usd * usd).alias("_s2"))
    earlier = Window.partitionBy("account_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    account = Window.partitionBy("account_id")
    mean, deviation = _mean_and_deviation(*(F.sum(c).over(account) for c in ("_n", "_s1", "_s2")))
    summary = summary.select(
        "account_id", "_bucket", *(F.sum(name).over(earlier).alias(f"{name}_before") for name in totals),
        F.max("_latest").over(earlier).alias("_latest_before"), F.sum("_entered").over(earlier).alias("_entered_before"), mean.alias("_mean"), deviation.alias("_sd"))

    part = Window.partitionBy("account_id", "_bucket")
    # (micros, id) orders rows like (date, id); its sort also serves the micros-only frames.
    ordered = part.orderBy(F.col("_micros").asc_nulls_first(), F.col("transaction_id").asc_nulls_first())
    so_far = part.orderBy(F.col("_micros").asc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0)
    previous = ordered.rowsBetween(Window.unboundedPreceding, -1)
    dealt = in_bounded_tasks(events, ["account_id", "_bucket"], 2 * enriched.count(), most_rows)
    rows = dealt.join(summary, ["account_id", "_bucket"], "inner").withColumns({
        "_latest": F.max(ts).over(previous), "_entered": entered.over(previous),
        **{name: F.sum(c).over(so_far) for name, c in totals.items()}}).where("not _leaves")
    total = {name: F.when(F.col(name).isNotNull() | F.col(f"{name}_before").isNotNull(), F.coalesce(name, F.lit(0)) + F.coalesce(
        f"{name}_before", F.lit(0))) for name in totals}
    out = rows.withColumns({
        "running_balance": total["_balance"].cast(T.DecimalType(31, 3)),
        "prev_transaction_date": F.coalesce("_latest", "_latest_before"),
        "_has_prev": F.coalesce("_entered", F.lit(0)) + F.coalesce("_entered_before", F.lit(0)) > 0,
        "transaction_count_30d": F.when(ts.isNotNull(), total["_rows_30d"]),
        "total_spend_30d": F.when(ts.isNotNull() & (total["_spends_30d"] > 0), total["_spent_30d"]).cast(T.DecimalType(31, 3)),
    })
    days = F.when(~F.col("_has_prev"), F.lit(0)).otherwise(
        F.datediff(F.to_date(ts), F.to_date(F.col("prev_transaction_date"))))
    return out.withColumn("days_since_last_transaction", days.cast("int")).drop(
        "_micros", "_leaves", "_rows", "_spends", "_spent", "_latest", "_latest_before", "_entered", "_entered_before", *totals, *(f"{name}_before" for name in totals))


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def txn_anomalies(metrics: DataFrame) -> DataFrame:
    """Large, unusually located, high-frequency and rapid-repeat flags; potential fraud is
    large or unusual location or rapid repeat. NULL flags are false.

    Per-account mean and deviation arrive with the rows from ``txn_metrics`` (computed
    from its small per-bucket summary), so no second pass over the transactions is needed.
    """
    if "_mean" in metrics.columns and "_sd" in metrics.columns:
        j = metrics
    else:
        usd = F.col("amount_usd")
        mean, deviation = _mean_and_deviation(F.count(usd), F.sum(usd), F.sum(usd * usd))
        stats = metrics.groupBy("account_id").agg(mean.alias("_mean"), deviation.alias("_sd"))
        j = metrics.join(stats, "account_id", "left")
    amt = F.col("amount_usd")
    large = (amt > F.col("_mean") + F.lit(LARGE_SD_FACTOR) * F.col("_sd")) & (amt > LARGE_MIN_AMOUNT)
    unusual = F.col("is_international") & ~F.col("location").isin(*USUAL_FOREIGN_LOCATIONS)
    frequent = F.col("transaction_count_30d") > HIGH_FREQUENCY_30D
    gap = F.unix_micros("transaction_date") - F.unix_micros("prev_transaction_date")
    rapid = F.col("_has_prev") & (gap < RAPID_REPEAT_SECONDS * 1_000_000)
    f = _false_if_null
    out = j.withColumns({
        "is_large_transaction": f(large),
        "is_unusual_location": f(unusual),
        "is_high_frequency": f(frequent),
        "is_rapid_repeat": f(rapid),
    })
    fraud = F.col("is_large_transaction") | F.col("is_unusual_location") | F.col("is_rapid_repeat")
    return out.withColumn("potential_fraud", fraud).drop("_mean", "_sd")


def txn_quality(clean: DataFrame) -> DataFrame:
    return dq_suite(clean, QUALITY_CONFIG)


# ------------------------------------------------------------------ the load job

LOAD_COLUMNS = ["transaction_id", "account_id", "transaction_date", "transaction_type", "amount_usd",
                "transaction_category", "running_balance", "potential_fraud", "transaction_year",
                "transaction_month"]


class QualityGateFailed(RuntimeError):
    pass


def txn_load_job(spark: SparkSession, raw_path: str, target: str, mode: str = "warn") -> DataFrame:
    """Extract with the declared schema, clean, enrich, metrics and flags, run the quality
    gate, write its results beside the load, then write partitioned by year and month.

    In ``fail`` mode a failing gate writes nothing and raises; in ``warn`` mode rows are
    written regardless. Returns the written rows read back.
    """
    clean = txn_clean(read_bank_txns(spark, raw_path))
    gate = txn_quality(clean)
    gate.write.mode("overwrite").parquet(f"{target}/_quality")
    gate = spark.read.parquet(f"{target}/_quality")
    failed = gate.filter(~F.col("passed")).limit(1).count() > 0
    if failed and mode == "fail":
        raise QualityGateFailed("transaction quality gate failed; nothing loaded")
    rows = txn_anomalies(txn_metrics(txn_enrich(clean))).select(*LOAD_COLUMNS)
    (rows.sortWithinPartitions("transaction_year", "transaction_month")
     .write.mode("overwrite").partitionBy("transaction_year", "transaction_month").parquet(f"{target}/transactions"))
    schema = T.StructType([f for f in rows.schema.fields])
    return spark.read.schema(schema).parquet(f"{target}/transactions").select(*LOAD_COLUMNS)


# ------------------------------------------------------------------ account reports

def account_retention(clean: DataFrame) -> DataFrame:
    """Per month R (second through last active month): accounts active the month before,
    how many of them are active again in R, and the percentage (2 places)."""
    activity = clean.filter(F.col("transaction_date").isNotNull()).select(
        "account_id", F.trunc(F.to_date("transaction_date"), "month").alias("month")).distinct()
    w = Window.partitionBy("account_id").orderBy("month")
    flagged = activity.withColumn("_returned", F.lag("month").over(w) == F.add_months("month", -1))
    retained = flagged.groupBy("month").agg(F.count_if("_returned").alias("retained"))
    active = activity.groupBy("month").agg(F.count(F.lit(1)).alias("active"))
    bounds = activity.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.select(F.explode(F.sequence(F.add_months("lo", 1), "hi", F.expr("interval 1 month"))).alias("month"))
    prev_active = active.select(F.add_months("month", 1).alias("month"), F.col("active").alias("active_prev"))
    out = months.join(prev_active, "month", "left").join(retained, "month", "left")
    ap = F.coalesce("active_prev", F.lit(0)).cast("bigint")
    rt = F.coalesce("retained", F.lit(0)).cast("bigint")
    return out.select(
        "month", ap.alias("active_prev"), rt.alias("retained"),
        F.when(ap > 0, F.round(F.lit(100.0) * rt / ap, 2)).alias("retention_pct"),
    )


def account_streaks(clean: DataFrame, min_days: int = 5) -> DataFrame:
    """Maximal runs of consecutive active days per account, at least ``min_days`` long."""
    days = clean.filter(F.col("transaction_date").isNotNull()).select(
        "account_id", F.to_date("transaction_date").alias("day")).distinct()
    w = Window.partitionBy("account_id").orderBy("day")
    grouped = days.withColumn("_grp", F.date_sub("day", F.row_number().over(w)))
    runs = grouped.groupBy("account_id", "_grp").agg(
        F.min("day").alias("streak_start"), F.max("day").alias("streak_end"))
    runs = runs.withColumn("days", (F.datediff("streak_end", "streak_start") + 1).cast("int"))
    return runs.filter(F.col("days") >= min_days).select("account_id", "streak_start", "streak_end", "days")


def txn_daily_ohlc(clean: DataFrame) -> DataFrame:
    """Open, high, low, close and count of amounts per account and UTC day.

    One hash aggregation with map-side partial results, so a very busy account is
    combined before the shuffle.
    """
    rows = clean.filter(F.col("transaction_date").isNotNull() & F.col("amount").isNotNull())
    order_key = F.struct("transaction_date", "transaction_id")
    return rows.groupBy("account_id", F.to_date("transaction_date").alias("day")).agg(
        F.min_by("amount", order_key).alias("open"),
        F.max("amount").alias("high"),
        F.min("amount").alias("low"),
        F.max_by("amount", order_key).alias("close"),
        F.count(F.lit(1)).alias("txn_count"),
    )


def txn_fill_location(clean: DataFrame, most_rows: int = MOST_TASK_ROWS) -> DataFrame:
    """Carry each account's last known location forward into rows missing one.

    Computed per (account, time bucket) with the value carried between buckets from a
    small summary, so a very busy account does not land in one task.
    """
    ts = F.col("transaction_date")
    rows = with_time_buckets(clean, most_rows)
    filled = forward_fill_across_buckets(
        rows, ["account_id"], "_bucket", account_order(), F.struct(ts, F.col("transaction_id")), "location",
        "location_filled")
    return filled.select("transaction_id", "account_id", "transaction_date", "location", "location_filled")


def txn_repeated_amounts(clean: DataFrame, run: int = 3, most_rows: int = MOST_TASK_ROWS) -> DataFrame:
    """Rows whose non-NULL amount equals the amounts of the account's previous ``run - 1`` rows.

    The previous rows come from lags computed per (account, time bucket) with the first
    rows of each bucket fixed up from a small boundary table.
    """
    rows = with_time_buckets(clean, most_rows)
    lagged = lags_across_buckets(rows, ["account_id"], "_bucket", account_order(), "amount", run - 1)
    cond = F.col("amount").isNotNull()
    for i in range(1, run):
        cond = cond & (F.col(f"_lag{i}") == F.col("amount"))
    return lagged.filter(F.coalesce(cond, F.lit(False))).select(
        "transaction_id", "account_id", "transaction_date", "amount")


def account_spend_deciles(enriched: DataFrame, buckets: int = 10) -> DataFrame:
    """Accounts ranked by total withdrawal/payment spend (desc, then id) in equal-count deciles.

    Positions come from a distributed dense numbering (no single-partition window).
    """
    spend = F.when(F.col("transaction_type").isin(*SPEND_TYPES), F.col("amount_usd"))
    totals = enriched.groupBy("account_id").agg(F.coalesce(F.sum(spend), F.lit(0).cast(USD)).alias("total_spend"))
    totals = totals.withColumn("total_spend", F.col("total_spend").cast(T.DecimalType(31, 3)))
    numbered = dense_number(totals, [F.col("total_spend").desc(), F.col("account_id").asc()], "_pos")
    n = totals.count()
    q, r = divmod(n, buckets)
    pos = F.col("_pos")
    big = F.lit(r * (q + 1))
    decile = F.when(pos <= big, F.floor((pos - 1) / F.lit(q + 1)) + 1).otherwise(
        F.lit(r) + F.floor((pos - big - 1) / F.lit(max(q, 1))) + 1)
    return numbered.select("account_id", "total_spend", decile.cast("int").alias("decile"))


def merchant_word_counts(txns: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased word (maximal run of Unicode letters and digits)."""
    words = txns.select(F.explode(F.split("description", r"[^\p{L}\p{Nd}]+")).alias("w"))
    return words.filter(F.col("w") != "").groupBy(F.lower("w").alias("word")).agg(
        F.count(F.lit(1)).alias("occurrences"))


# ------------------------------------------------------------------ loans

def loan_kpis(loans: DataFrame) -> DataFrame:
    """Headline figures of the loan book; exact repeated rows count once."""
    book = loans.dropDuplicates()
    latest = book.agg(F.trunc(F.max("issue_date"), "month").alias("m")).first()["m"]
    in_latest = F.trunc("issue_date", "month") == F.lit(latest)
    return book.agg(
        F.count_distinct("id").alias("total_applications"),
        F.lit(latest).cast("date").alias("latest_month"),
        F.count_distinct(F.when(in_latest, F.col("id"))).alias("mtd_applications"),
        F.sum("total_payment").alias("total_amount_received"),
        (F.avg("int_rate") * 100).alias("avg_interest_rate_pct"),
        F.count_distinct(F.when(F.col("loan_status") == "Fully Paid", F.col("id"))).alias("fully_paid_loans"),
    )


# ------------------------------------------------------------------ queries

def _clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return txn_clean(read_bank_txns(spark, Landing(spark, sf_dir).data_dir + "/bank_txns.parquet"))


def txn_clean_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _clean(spark, sf_dir)


def txn_enrich_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return txn_enrich(_clean(spark, sf_dir)).select(
        "transaction_id", "account_id", "transaction_date", "transaction_year", "transaction_month",
        "transaction_day", "transaction_hour", "transaction_dayofweek", "is_weekend", "amount_usd",
        "transaction_category")


def txn_metrics_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return txn_metrics(txn_enrich(_clean(spark, sf_dir))).select(
        "transaction_id", "account_id", "transaction_date", "amount_signed", "running_balance",
        "prev_transaction_date", "days_since_last_transaction", "transaction_count_30d", "total_spend_30d")


def txn_anomalies_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return txn_anomalies(txn_metrics(txn_enrich(_clean(spark, sf_dir)))).select(
        "transaction_id", "account_id", "transaction_date", "amount_usd", "is_large_transaction",
        "is_unusual_location", "is_high_frequency", "is_rapid_repeat", "potential_fraud")


def txn_quality_suite_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return txn_quality(_clean(spark, sf_dir))


def txn_load_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return txn_load_job(spark, f"{sf_dir.rstrip('/')}/bank_txns.parquet", work_path(spark, "txn_load"), "warn")


def account_retention_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return account_retention(_clean(spark, sf_dir))


def account_streaks_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return account_streaks(_clean(spark, sf_dir))


def txn_daily_ohlc_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return txn_daily_ohlc(_clean(spark, sf_dir))


def txn_fill_location_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return txn_fill_location(_clean(spark, sf_dir))


def txn_repeated_amounts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return txn_repeated_amounts(_clean(spark, sf_dir))


def account_spend_deciles_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return account_spend_deciles(txn_enrich(_clean(spark, sf_dir)))


def merchant_word_counts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return merchant_word_counts(Landing(spark, sf_dir).bank_txns)


def loan_kpis_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return loan_kpis(Landing(spark, sf_dir).loans)


txn_pipeline = txn_load_job
