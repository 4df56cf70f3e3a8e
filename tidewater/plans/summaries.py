"""Business summaries: finance, staff, patients, web traffic, order progress and account statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import CLAIM_STATUSES, canonical, money
from tidewater.operators.changes import batch_conflicts, merge_upsert
from tidewater.operators.dimensions import fact_key_lookup
from tidewater.operators.hierarchy import tree_roots
from tidewater.operators.joins import peer_counts
from tidewater.operators.rules import join_regex_rules
from tidewater.plans.banking import read_bank_txns, signed_amount, txn_clean, txn_enrich
from tidewater.plans.landing import Landing
from tidewater.plans.patients import patients_scd2
from tidewater.plans.warehouse import (
    build_dim_patients,
    build_dim_providers,
    current_billing,
    current_claims,
    current_claims_money,
    current_encounters,
    latest_diagnoses,
)
from tidewater.session import work_path

TOTAL = T.DecimalType(20, 2)
BALANCE = T.DecimalType(31, 3)
HIGH_PROFIT = 50_000
BUSY_DAY_VISITORS = 5_000
MERGE_TARGET_UNTIL, MERGE_EXTRACT_FROM = "2025-06-30", "2025-06-01"

# Expressions that must not occur in shared documents.
SECRET_RULES = [("Slack", "[xolb][a-b][0-9]"), ("JDBC Pwd", "[a-zA-Z][24]")]


def _percent(part: Column, whole: Column) -> Column:
    """``part`` as a percentage of ``whole``, rounded half up to two decimals; NULL if ``whole`` is 0."""
    return F.round(part * 100 / F.nullif(whole, F.lit(0)), 2)


# ------------------------------------------------------------------ finance

def loan_profit_monthly(loans: DataFrame) -> DataFrame:
    """Revenue, expenses, profit and margin of closed loans by month of issue, in exact cents."""
    closed = loans.dropDuplicates().where(F.col("loan_status").isin("Fully Paid", "Charged Off"))
    sums = closed.groupBy(F.trunc("issue_date", "month").alias("month")).agg(
        F.sum(F.coalesce(money("total_payment", 18), F.lit(0).cast("decimal(18,2)"))).cast(TOTAL).alias("revenue"),
        F.sum(money("loan_amount", 18)).cast(TOTAL).alias("expenses"))
    profit = (F.col("revenue") - F.col("expenses")).cast("decimal(21,2)")
    return sums.select("month", "revenue", "expenses", profit.alias("profit"),
                       _percent(profit, F.col("revenue")).cast(TOTAL).alias("profit_margin"), (profit >= HIGH_PROFIT).alias("high_profit"))


def account_statements(enriched: DataFrame) -> DataFrame:
    """Monthly statement per account. Rows without a date count towards the first opening balance.

    Only one row per account and month enters the running balance, however busy the account is.
    """
    amount = F.col("amount_signed")
    months = enriched.withColumn("amount_signed", signed_amount()).groupBy(
        "account_id", F.trunc("transaction_date", "month").alias("month")).agg(
        *(F.coalesce(F.sum(F.when(which, F.abs(amount))), F.lit(0)).cast(BALANCE).alias(name)
          for name, which in (("credits", amount > 0), ("debits", amount < 0))), F.count("*").alias("txn_count"))
    earlier = Window.partitionBy("account_id").orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("credits") - F.col("debits")).over(earlier), F.lit(0)).cast(BALANCE)
    statements = months.withColumn("opening_balance", opening).where("month IS NOT NULL")
    closing = (F.col("opening_balance") + F.col("credits") - F.col("debits")).cast(BALANCE)
    return statements.select("account_id", "month", "opening_balance", "credits", "debits", closing.alias("closing_balance"), "txn_count")


# ------------------------------------------------------------------ warehouse

def per_member(dim: DataFrame, facts: Sequence[DataFrame], natural_key: str, key_col: str, counts: Sequence[str]) -> DataFrame:
    """One row per dimension member with figures of several facts, each aggregated to its members first.

    ``counts`` are the columns that are 0 and not NULL for members without rows.
    """
    out = dim.select(natural_key, key_col)
    for fact in facts:
        out = out.join(fact, key_col, "left")
    return out.drop(key_col).fillna(0, subset=list(counts))


def provider_scorecard(providers: DataFrame, encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Workload of each provider and the share of decided claims that were accepted.

    ``providers`` is the dimension; the others are current rows. Rows of unknown providers belong to the unknown member.
    """
    key, lookup = "Provider_Dim_Key", [(providers, "ProviderID", "ProviderID", "Provider_Dim_Key")]
    status = canonical("ClaimStatus", CLAIM_STATUSES)
    worked = fact_key_lookup(encounters, lookup).groupBy(key).agg(F.count("*").alias("encounter_count"))
    claimed = fact_key_lookup(claims, lookup).groupBy(key).agg(
        F.count("*").alias("claim_count"), F.count_if(status.isin("Approved", "Paid", "Rejected", "Denied")).alias("decided_count"),
        F.count_if(status.isin("Approved", "Paid")).alias("_accepted"))
    rows = per_member(providers, [worked, claimed], "ProviderID", key, ["encounter_count", "claim_count", "decided_count", "_accepted"])
    accepted = _percent(F.col("_accepted").cast("decimal(18,0)"), F.col("decided_count")).cast("decimal(5,2)")
    return rows.withColumn("accepted_pct", accepted).drop("_accepted")


def patient_summary(patients: DataFrame, encounters: DataFrame, claims: DataFrame, billing: DataFrame) -> DataFrame:
    """Encounters, claims and billing totals of each member of the patient dimension, from current rows."""
    key, lookup = "Patient_Dim_Key", [(patients, "PatientID", "PatientID", "Patient_Dim_Key")]
    facts = [
        fact_key_lookup(encounters, lookup).groupBy(key).agg(
            F.count("*").alias("encounter_count"), F.max("EncounterDate").alias("last_encounter_date")),
        fact_key_lookup(claims, lookup).groupBy(key).agg(
            F.count("*").alias("claim_count"), F.sum("ClaimAmount").cast(TOTAL).alias("claimed_amount"),
            F.sum("PaidAmount").cast(TOTAL).alias("paid_amount")),
        fact_key_lookup(billing, lookup).groupBy(key).agg(
            F.count("*").alias("transaction_count"), F.sum(money("Amount")).cast(TOTAL).alias("billed_amount")),
    ]
    return per_member(patients, facts, "PatientID", key, ["encounter_count", "claim_count", "transaction_count"])


def billing_by_diagnosis(billing: DataFrame, codes: DataFrame) -> DataFrame:
    """Billed and paid amounts by chapter of the diagnosis tree; NULL for unknown codes and those without a way up."""
    tree = tree_roots(codes.select("icd_code", "parent_code"), "icd_code", "parent_code", "chapter_code")
    names = codes.select(F.col("icd_code").alias("chapter_code"), F.col("code_description").alias("chapter_name"))
    by_code = billing.groupBy(F.upper(F.trim("ICDCode")).alias("icd_code")).agg(
        F.count("*").alias("n"), F.sum(money("Amount")).alias("billed"), F.sum(money("PaidAmount")).alias("paid"))
    chapters = by_code.join(tree, "icd_code", "left").groupBy("chapter_code").agg(
        F.sum("n").alias("transaction_count"), F.sum("billed").cast(TOTAL).alias("billed_amount"), F.sum("paid").cast(TOTAL).alias("paid_amount"))
    return chapters.join(names, "chapter_code", "left").select(
        "chapter_code", "chapter_name", "transaction_count", "billed_amount", "paid_amount")


def _consistent(claims: DataFrame) -> DataFrame:
    """Landed versions once each, without claims that have two different rows on one date."""
    return batch_conflicts(claims, ["ClaimID"], "ModifiedDate").where(~F.col("_conflict")).select(*claims.columns)


def claim_turnaround(claims: DataFrame) -> DataFrame:
    """Days from each status that claims reach to each later one. A claim has at most one date per status."""
    status = canonical("ClaimStatus", CLAIM_STATUSES)
    reached = _consistent(claims).where(status.isin(*CLAIM_STATUSES)).groupBy("ClaimID", status.alias("status")).agg(
        F.min("ModifiedDate").alias("day"))
    steps = reached.groupBy("ClaimID").agg(F.array_sort(F.collect_list(F.struct("day", "status"))).alias("steps"))
    pairs = (steps.select("steps", F.posexplode("steps").alias("at", "start"))
             .select("start", F.explode(F.expr("slice(steps, at + 2, size(steps))")).alias("end")))
    days = F.date_diff("end.day", "start.day")
    return pairs.groupBy(F.col("start.status").alias("from_status"), F.col("end.status").alias("to_status")).agg(
        F.count("*").alias("claim_count"), F.avg(days).alias("mean_days"), F.min(days).alias("min_days"), F.max(days).alias("max_days"))


def claims_scd1_merge(claims: DataFrame, until: str = MERGE_TARGET_UNTIL, since: str = MERGE_EXTRACT_FROM) -> DataFrame:
    """Merge a later extract into the claims as of ``until``; a claim is only overwritten by a newer version."""
    rows, version = _consistent(claims), F.col("ModifiedDate")
    whole = F.struct(*claims.columns)
    target = rows.where(version <= F.lit(until).cast("date")).groupBy("ClaimID").agg(F.max_by(whole, version).alias("r"))
    extract = rows.where(version >= F.lit(since).cast("date")).groupBy("ClaimID").agg(F.min_by(whole, version).alias("r"))
    newer = F.col("s.ModifiedDate") > F.col("t.ModifiedDate")
    return merge_upsert(target.select("r.*"), extract.select("r.*"), ["ClaimID"], condition=newer)


def claims_patient_as_served(claims: DataFrame, history: DataFrame) -> DataFrame:
    """Each current claim beside the patient's version that was valid on the day of service."""
    versions = history.select(F.col("PatientID").alias("_patient"), "start_date", "end_date", "LastName", "PhoneNumber", "Address")
    valid = (F.col("PatientID") == F.col("_patient")) & (F.col("ServiceDate") >= F.col("start_date")) & (
        F.col("ServiceDate") < F.col("end_date"))
    return claims.select("ClaimID", "PatientID", "ServiceDate").join(versions, valid, "left").drop("_patient", "end_date")


# ------------------------------------------------------------------ web and projects

def web_traffic_daily(events: DataFrame) -> DataFrame:
    """Visitors and page views per day. Views are added up per visitor first, so a busy day is spread over many tasks."""
    views = events.where((F.col("event_type") == "view") & F.col("ts").isNotNull() & F.col("user_id").isNotNull()).dropDuplicates()
    visitors = views.groupBy(F.to_date("ts").alias("day"), "user_id").agg(F.count("*").alias("views"))
    days = visitors.groupBy("day").agg(F.count("*").alias("visitors"), F.sum("views").alias("page_views"))
    return days.withColumns({"views_per_visitor": F.col("page_views") / F.col("visitors"),
                             "busy_day": F.col("visitors") >= BUSY_DAY_VISITORS})


def order_completion(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How many lines of each order are completed; orders without lines have no rate."""
    tasks = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count("*").alias("task_count"), F.count_if(F.col("l_linestatus") == "F").alias("completed_tasks"))
    out = orders.select("o_orderkey", F.col("o_orderstatus").alias("status")).join(tasks, "o_orderkey", "left").fillna(
        0, subset=["task_count", "completed_tasks"])
    return out.withColumn("completion_rate", F.col("completed_tasks") / F.nullif("task_count", F.lit(0)))


# ------------------------------------------------------------------ queries

def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table of the job to the shared folder and read it back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def loan_profit_monthly_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return loan_profit_monthly(Landing(spark, sf_dir).loans)


def account_statements_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return account_statements(txn_enrich(txn_clean(read_bank_txns(spark, Landing(spark, sf_dir).data_dir + "/bank_txns.parquet"))))


def provider_scorecard_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = Landing(spark, sf_dir)
    return provider_scorecard(_stored(build_dim_providers(L.providers), "dim_providers"), current_encounters(L.encounters), current_claims(L.claims))


def patient_summary_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = Landing(spark, sf_dir)
    return patient_summary(_stored(build_dim_patients(L.patients), "dim_patients"), current_encounters(L.encounters),
                           current_claims_money(L.claims), current_billing(L.billing_txns))


def billing_by_diagnosis_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = Landing(spark, sf_dir)
    return billing_by_diagnosis(current_billing(L.billing_txns), _stored(latest_diagnoses(L.icd_codes), "dim_diagnoses"))


def claim_turnaround_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claim_turnaround(Landing(spark, sf_dir).claims)


def claims_scd1_merge_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    claims = Landing(spark, sf_dir).claims
    return _stored(claims_scd1_merge(claims), "bronze_claims").select(*claims.columns)


def claims_patient_as_served_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = Landing(spark, sf_dir)
    return claims_patient_as_served(current_claims(L.claims), patients_scd2(L.patients))


def web_traffic_daily_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return web_traffic_daily(Landing(spark, sf_dir).events)


def order_completion_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = Landing(spark, sf_dir)
    return order_completion(L.orders, L.lineitem)


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in which an expression of the rule table occurs, with the string that was found."""
    rules = spark.createDataFrame(SECRET_RULES, "expression_type string, expression_value string")
    found = join_regex_rules(Landing(spark, sf_dir).documents, rules, "text", "expression_value", ["doc_id"], "matched_string")
    return found.drop("expression_value")


def income_peers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each loan, borrowers of the same job who earn the same and those who earn more."""
    loans = Landing(spark, sf_dir).loans.dropDuplicates()
    return peer_counts(loans, "id", F.lower(F.trim("emp_title")), "annual_income").toDF("id", "same_pay", "higher_pay")
