"""Gold reports and analyses over the claims warehouse.

Reports that only need the set of current claims read them without the dimension
lookups; those that group by a dimension attribute join the facts to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import CLAIM_STATUSES, PAYOR_TYPES, canonical, money
from tidewater.operators.dimensions import bounded_broadcast
from tidewater.operators.joins import join_salted
from tidewater.operators.quality import (
    RuleFailure,
    dq_completeness,
    dq_profile,
    dq_result_history,
    dq_rules,
    dq_threshold_alert,
    gate,
)
from tidewater.plans.landing import Landing
from tidewater.plans.warehouse import (
    CLAIM_COLUMNS,
    FACT_AS_OF,
    bronze_upsert,
    build_fact_claims,
    current_billing,
    current_claims,
    current_claims_money,
    current_encounters,
    dims,
    written_dims,
)
from tidewater.plans.layered import claims_by_payor_type_flow
from tidewater.session import work_path

MONEY_SUM = T.DecimalType(20, 2)


def _sum_money(c: str):
    return F.sum(c).cast(MONEY_SUM)


# ------------------------------------------------------------------ gold reports

def claims_vs_paid_monthly(fact_claims: DataFrame, fact_billing: DataFrame) -> DataFrame:
    """Claimed, paid and outstanding by the year and month the linked transaction was paid."""
    txn = fact_billing.select(F.col("TransactionID").alias("_tid"), "PaidDate")
    j = fact_claims.join(txn, fact_claims["TransactionID"] == txn["_tid"], "left")
    out = j.groupBy(F.year("PaidDate").alias("paid_year"), F.month("PaidDate").alias("paid_month")).agg(
        _sum_money("ClaimAmount").alias("claimamt"), _sum_money("PaidAmount").alias("paidamt"))
    return out.withColumn("amount_to_be_collected",
                          (F.col("claimamt") - F.col("paidamt")).cast(T.DecimalType(21, 2)))


def age_on(dob, as_of):
    """Completed years from ``dob`` to ``as_of`` (a birthday on ``as_of`` counts)."""
    a = F.lit(as_of).cast("date")
    before_birthday = (F.month(a) < F.month(dob)) | ((F.month(a) == F.month(dob)) & (F.dayofmonth(a) < F.dayofmonth(dob)))
    return (F.year(a) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def claims_by_age(fact_claims: DataFrame, dim_patients: DataFrame, as_of: str = FACT_AS_OF,
                  lo: int = 18, hi: int = 40) -> DataFrame:
    """Floor of the mean claim amount per patient age from ``lo`` to ``hi`` on ``as_of``."""
    p = dim_patients.filter((F.col("Patient_Dim_Key") != 0) & F.col("DOB").isNotNull()).select(
        "Patient_Dim_Key", age_on(F.col("DOB"), as_of).alias("age"))
    j = fact_claims.join(p, "Patient_Dim_Key").filter(F.col("age").between(lo, hi))
    return j.groupBy("age").agg(F.floor(F.avg("ClaimAmount")).cast("bigint").alias("claimamt"))


def provider_payor_mix(fact_claims: DataFrame, dim_providers: DataFrame) -> DataFrame:
    """Medicare and Medicaid claim counts per provider (the unknown member included)."""
    payor = F.upper(F.trim("PayorID"))
    typed = fact_claims.withColumn(
        "payor_type", F.when(payor == "MEDICARE", "Medicare").when(payor == "MEDICAID", "Medicaid")
    ).filter(F.col("payor_type").isNotNull())
    prov = bounded_broadcast(dim_providers.select("Provider_Dim_Key", "ProviderID"))
    return typed.join(prov, "Provider_Dim_Key").groupBy("ProviderID", "payor_type").agg(
        F.count(F.lit(1)).alias("claim_count"))


def provider_top_procedures(encounters: DataFrame, billing: DataFrame, providers: DataFrame,
                            key: str = "ProviderID") -> DataFrame:
    """Each provider's encounter procedures beside its highest billed amount (ties kept).

    Only encounters and transactions whose provider is a known dimension member take
    part (a non-zero provider key). The top amount per provider comes from a grouped max
    (combined map-side, so a hot provider is no single task); the rows holding it are
    found by joining on (provider, amount). The top rows are about one per provider;
    adaptive execution broadcasts them once their measured size is known.
    """
    prov = bounded_broadcast(providers.select(key, "ProviderID", "FirstName", "Specialization")
                             if key != "ProviderID" else providers.select("ProviderID", "FirstName", "Specialization"))
    billed = billing.filter(F.col("Amount").isNotNull()).select(key, "Amount").join(prov.select(key), key, "left_semi")
    best = billed.groupBy(key).agg(F.max("Amount").alias("Amount"))
    top = billed.join(best, [key, "Amount"], "left_semi")
    enc = encounters.select(key, "ProcedureCode")
    return enc.join(top, key).join(prov, key).select(
        "ProviderID", "FirstName", "Specialization", "ProcedureCode", "Amount")


def claims_by_status(bronze: DataFrame, fact_claims: DataFrame) -> DataFrame:
    """Claims present in both the bronze state and the silver fact, by canonical status."""
    both = fact_claims.join(bronze.select("ClaimID"), "ClaimID", "left_semi")
    return both.groupBy(canonical("ClaimStatus", CLAIM_STATUSES).alias("status")).agg(
        F.count(F.lit(1)).alias("claim_count"), _sum_money("ClaimAmount").alias("total_claim_amount"))


def claims_by_payor(current: DataFrame) -> DataFrame:
    """Dashboard dataset: claim count, mean claim and total paid per payor (trimmed, upper)."""
    return current.groupBy(F.upper(F.trim("PayorID")).alias("payor")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.avg(F.col("ClaimAmount").cast("double")).alias("avg_claim_amount"),
        _sum_money("PaidAmount").alias("total_paid"))


def top_providers_paid(fact_claims: DataFrame, dim_providers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` providers with the highest total paid amount (top-k, no global sort)."""
    prov = bounded_broadcast(dim_providers.select("Provider_Dim_Key", "ProviderID"))
    totals = (fact_claims.filter(F.col("Provider_Dim_Key") != 0).join(prov, "Provider_Dim_Key")
              .groupBy("ProviderID").agg(_sum_money("PaidAmount").alias("total_paid"))
              .filter(F.col("total_paid").isNotNull()))
    top = totals.orderBy(F.col("total_paid").desc(), F.col("ProviderID").asc()).limit(k)
    w = Window.orderBy(F.col("total_paid").desc(), F.col("ProviderID").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "ProviderID", "total_paid")


def claims_pivot_payor(current: DataFrame) -> DataFrame:
    """Claim totals per service year, one column per payor type."""
    typed = current.filter(F.col("ServiceDate").isNotNull()).withColumn(
        "_pt", F.upper(F.trim("PayorType"))).filter(F.col("_pt").isin(*[p.upper() for p in PAYOR_TYPES]))
    wide = typed.groupBy(F.year("ServiceDate").alias("service_year")).pivot(
        "_pt", [p.upper() for p in PAYOR_TYPES]).agg(_sum_money("ClaimAmount"))
    return wide.select("service_year", *[F.col(p.upper()).alias(p.replace("-", "_")) for p in PAYOR_TYPES])


COST_SHARES = ("Deductible", "Coinsurance", "Copay")


def claim_cost_shares(current: DataFrame) -> DataFrame:
    """One row per claim and cost-share type; NULL amounts stay as rows."""
    return current.select("ClaimID", F.inline(F.array(*[
        F.struct(F.lit(s).alias("share_type"), F.col(s).alias("amount")) for s in COST_SHARES])))


def encounter_histogram(fact_encounters: DataFrame) -> DataFrame:
    """Per year, how many patients had exactly n encounters."""
    per = fact_encounters.filter(F.col("EncounterDate").isNotNull()).groupBy(
        F.year("EncounterDate").alias("year"), "PatientID").agg(F.count(F.lit(1)).alias("encounters"))
    return per.groupBy("year", "encounters").agg(F.count(F.lit(1)).alias("patients"))


def patient_procedure_list(current_enc: DataFrame) -> DataFrame:
    """Each patient's distinct procedure codes, ascending, joined by ','."""
    per = current_enc.filter(F.col("ProcedureCode").isNotNull()).groupBy("PatientID").agg(
        F.array_sort(F.collect_set("ProcedureCode")).alias("_codes"))
    return per.select("PatientID", F.array_join(F.transform("_codes", lambda c: c.cast("string")), ",").alias(
        "procedures"), F.size("_codes").cast("bigint").alias("procedure_count"))


def patients_of_top_procedures(current_enc: DataFrame, year: int = 2024, k: int = 5) -> DataFrame:
    """Patients with an encounter in ``year`` using one of that year's ``k`` most frequent codes."""
    enc = current_enc.filter((F.year("EncounterDate") == year) & F.col("ProcedureCode").isNotNull())
    top = (enc.groupBy("ProcedureCode").agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.col("_n").desc(), F.col("ProcedureCode").asc()).limit(k).select("ProcedureCode"))
    return enc.join(F.broadcast(top), "ProcedureCode").groupBy("PatientID").agg(
        F.count(F.lit(1)).alias("top_encounters"))


def claims_without_billing(current: DataFrame, fact_billing: DataFrame) -> DataFrame:
    """Current claims whose TransactionID is NULL or matches no current transaction."""
    return current.join(fact_billing.select("TransactionID"), "TransactionID", "left_anti").select(
        "ClaimID", "TransactionID")


def billing_orphans(fact_billing: DataFrame, claims: DataFrame) -> DataFrame:
    """Distinct claim ids referenced by current transactions that no landed claim carries."""
    refs = fact_billing.filter(F.col("ClaimID").isNotNull())
    orphans = refs.join(claims.select("ClaimID").distinct(), "ClaimID", "left_anti")
    return orphans.groupBy("ClaimID").agg(F.count(F.lit(1)).alias("txn_count"))


def billing_payment_lag(fact_billing: DataFrame) -> DataFrame:
    """Days from service to payment (UTC dates); payments before service are invalid."""
    rows = fact_billing.filter(F.col("ServiceDate").isNotNull() & F.col("PaidDate").isNotNull())
    days = F.datediff(F.to_date("PaidDate"), F.to_date("ServiceDate"))
    return rows.select("TransactionID", days.alias("days_to_pay"), (days >= 0).alias("is_valid"))


def patient_encounter_gaps(current_enc: DataFrame) -> DataFrame:
    """Days since the patient's previous encounter and until the next one."""
    rows = current_enc.filter(F.col("EncounterDate").isNotNull())
    w = Window.partitionBy("PatientID").orderBy("EncounterDate", "EncounterID")
    return rows.select(
        "EncounterID", "PatientID", "EncounterDate",
        F.datediff("EncounterDate", F.lag("EncounterDate").over(w)).alias("days_since_prev"),
        F.datediff(F.lead("EncounterDate").over(w), "EncounterDate").alias("days_until_next"),
    )


def patient_first_encounters(current_enc: DataFrame) -> DataFrame:
    """Every encounter on its patient's earliest encounter date (ties kept)."""
    rows = current_enc.filter(F.col("EncounterDate").isNotNull())
    w = Window.partitionBy("PatientID")
    return rows.withColumn("_first", F.min("EncounterDate").over(w)).filter(
        F.col("EncounterDate") == F.col("_first")).select("EncounterID", "PatientID", "EncounterDate",
                                                          "EncounterType")


def claims_top_decile(current: DataFrame, q: float = 0.9, accuracy: int = 10_000) -> DataFrame:
    """Claims at or above the (approximate) 90th percentile of claim amounts.

    The threshold is a scalar subquery over a mergeable quantile sketch, so no
    global sort is needed; ``accuracy`` bounds the rank error to n / accuracy.
    """
    threshold = current.select(F.percentile_approx("ClaimAmount", q, accuracy).alias("t"))
    return current.filter(F.col("ClaimAmount") >= threshold.scalar()).select("ClaimID", "ClaimAmount")


def claims_sample(current: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample: each claim kept when a seeded hash of its id falls
    under ``fraction``; independent of partitioning and of other claims."""
    u = F.pmod(F.xxhash64(F.lit(seed), "ClaimID"), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return current.filter(u < fraction).select("ClaimID", "ClaimAmount", "ClaimStatus")


def claims_pending_alert(current: DataFrame, threshold: int = 10_000) -> DataFrame:
    pending = F.upper(F.trim("ClaimStatus")) == "PENDING"
    return dq_threshold_alert(current, pending, threshold, "pending_count")


def claims_with_providers(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Every landed claim row joined to its provider on a skewed key.

    Hot providers are found from per-key counts; their claim rows are spread over
    salt buckets and the matching provider rows replicated per bucket, so the result
    equals the plain equi-join whatever the skew.
    """
    prov = providers.dropDuplicates().select("ProviderID", "Specialization", "DeptID")
    left = claims.select("ClaimID", "ProviderID", "ClaimAmount")
    return join_salted(left, prov, "ProviderID").select("ClaimID", "ProviderID", "Specialization", "DeptID",
                                                        "ClaimAmount")


# ------------------------------------------------------------------ validation

CLAIM_RULES = ("required", "amount_positive", "known_code", "known_provider", "no_future_date", "date_order")


def claims_validation(current: DataFrame, encounters_current: DataFrame, codes: DataFrame, providers: DataFrame,
                      as_of: str = FACT_AS_OF) -> DataFrame:
    """Per current claim, the names of the business rules it breaks, in rule order."""
    enc = encounters_current.select(F.col("EncounterID").alias("_eid"), F.col("ProcedureCode").alias("_code"),
                                    F.lit(True).alias("_has_enc"))
    known_codes = bounded_broadcast(codes.select(F.col("CPT_Codes").try_cast("int").alias("_kc"))
                                    .filter(F.col("_kc").isNotNull()).distinct().withColumn("_code_ok", F.lit(True)))
    known_prov = bounded_broadcast(providers.select(F.col("ProviderID").alias("_pid")).distinct()
                                   .withColumn("_prov_ok", F.lit(True)))
    j = (current.join(enc, current["EncounterID"] == enc["_eid"], "left")
         .join(known_codes, F.col("_code") == F.col("_kc"), "left")
         .join(known_prov, F.trim(F.col("ProviderID")) == F.col("_pid"), "left"))
    a = F.lit(as_of).cast("date")
    checks = {
        "required": F.col("PatientID").isNull() | F.col("ProviderID").isNull() | F.col("ServiceDate").isNull()
        | F.col("ClaimAmount").isNull(),
        "amount_positive": F.col("ClaimAmount") <= 0,
        "known_code": F.col("EncounterID").isNotNull() & (F.col("_has_enc").isNull() | F.col("_code_ok").isNull()),
        "known_provider": F.col("ProviderID").isNotNull() & F.col("_prov_ok").isNull(),
        "no_future_date": F.col("ServiceDate") > a,
        "date_order": F.col("ClaimDate") < F.col("ServiceDate"),
    }
    names = F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in CLAIM_RULES])
    failed = F.filter(names, lambda x: x.isNotNull())
    return j.select("ClaimID", failed.alias("failed_rules")).withColumn(
        "is_valid", F.size("failed_rules") == 0)


VALID_CLAIM_STATUSES = ("Paid", "Pending", "Denied", "Rejected", "Approved")


def bronze_claims_state(claims: DataFrame) -> DataFrame:
    """Per ClaimID every distinct row at its latest ModifiedDate (conflicts kept)."""
    d = claims.dropDuplicates()
    w = Window.partitionBy("ClaimID")
    return d.withColumn("_mx", F.max("ModifiedDate").over(w)).filter(
        F.col("ModifiedDate").eqNullSafe(F.col("_mx"))).drop("_mx")


def claims_rules(state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The six claim rules as one aggregate pass: rule, value, passed; per group with ``keys``."""
    return dq_rules(state, [
        ("row_count", F.count(F.lit(1)), F.col("value") > 0),
        ("missing_ClaimID", F.count_if(F.col("ClaimID").isNull()), F.col("value") == 0),
        ("duplicate_ClaimID", F.count("ClaimID") - F.count_distinct("ClaimID"), F.col("value") == 0),
        ("min_ClaimAmount", F.min("ClaimAmount"), F.coalesce(F.col("value") >= 0, F.lit(True))),
        ("min_PaidAmount", F.min("PaidAmount"), F.coalesce(F.col("value") >= 0, F.lit(True))),
        ("invalid_ClaimStatus", F.count_if(F.col("ClaimStatus").isNotNull()
                                           & ~F.col("ClaimStatus").isin(*VALID_CLAIM_STATUSES)),
         F.col("value") == 0),
    ], keys)


RULE_NAMES = ("row_count", "missing_ClaimID", "duplicate_ClaimID", "min_ClaimAmount", "min_PaidAmount",
              "invalid_ClaimStatus")


def claims_rule_runs(claims: DataFrame) -> DataFrame:
    """One quality run per load (distinct ModifiedDate) over its landed rows, with the rules that failed."""
    results = claims_rules(claims.withColumn("run_date", F.col("ModifiedDate")), ["run_date"])
    failed = F.collect_set(F.when(~F.col("passed"), F.col("rule")))
    runs = results.groupBy("run_date").agg(
        F.max(F.when(F.col("rule") == "row_count", F.col("value"))).cast("bigint").alias("row_count"),
        F.array_intersect(F.array(*[F.lit(name) for name in RULE_NAMES]), failed).alias("failed_rules"))
    return runs.withColumn("overall_passed", F.size("failed_rules") == 0)


def claims_rule_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored quality runs of all claim loads, latest first by ``run_rank``.

    Runs are appended to the result table; the ten latest runs and the number of failed runs
    are written beside it.
    """
    root = work_path(spark, "claims_rule_history")
    claims_rule_runs(_landing(spark, sf_dir).claims).write.mode("append").parquet(f"{root}/runs")
    runs = spark.read.parquet(f"{root}/runs")
    latest, failed = dq_result_history(runs, "run_date", "overall_passed")
    latest.write.parquet(f"{root}/latest_runs")
    failed.write.parquet(f"{root}/failed_runs")
    # One row per load, so the ranking window is small.
    return runs.withColumn("run_rank", F.row_number().over(Window.orderBy(F.col("run_date").desc_nulls_last())))


def claims_rules_gate_job(spark: SparkSession, claims: DataFrame, root: str) -> DataFrame:
    """Check the bronze claims state, record the results, and load only if all rules pass.

    Returns the rule results; raises :class:`RuleFailure` (after recording the
    results) when any rule fails, before anything is loaded.
    """
    state = bronze_claims_state(claims)
    results = claims_rules(state)
    results.write.mode("overwrite").parquet(f"{root}/rule_results")
    results = spark.read.parquet(f"{root}/rule_results")
    gate(results)
    state.write.mode("overwrite").parquet(f"{root}/silver_claims")
    return results


# ------------------------------------------------------------------ queries

def _landing(spark, sf_dir) -> Landing:
    return Landing(spark, sf_dir)


def claims_vs_paid_monthly_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = _landing(spark, sf_dir)
    return claims_vs_paid_monthly(current_claims_money(L.claims), current_billing(L.billing_txns))


def claims_by_age_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L, d = written_dims(spark, sf_dir, "claims_by_age")
    return claims_by_age(build_fact_claims(L, d), d["patients"])


def provider_payor_mix_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L, d = written_dims(spark, sf_dir, "provider_payor_mix")
    return provider_payor_mix(build_fact_claims(L, d), d["providers"])


def provider_top_procedures_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keyed by ProviderID directly: a non-zero provider key is exactly a ProviderID found
    in the provider dimension, so the other fact lookups are not needed here."""
    L = _landing(spark, sf_dir)
    billing = current_billing(L.billing_txns).withColumn("Amount", money("Amount"))
    return provider_top_procedures(current_encounters(L.encounters), billing, L.providers.dropDuplicates())


def claims_by_status_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = _landing(spark, sf_dir)
    bronze, _ = bronze_upsert(L.claims, "ClaimID")
    return claims_by_status(bronze, current_claims_money(L.claims))


def claims_by_payor_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claims_by_payor(current_claims_money(_landing(spark, sf_dir).claims))


def top_providers_paid_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L, d = written_dims(spark, sf_dir, "top_providers_paid")
    return top_providers_paid(build_fact_claims(L, d), d["providers"])


def claims_pivot_payor_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claims_pivot_payor(current_claims_money(_landing(spark, sf_dir).claims))


def claim_cost_shares_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claim_cost_shares(current_claims_money(_landing(spark, sf_dir).claims))


def encounter_histogram_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return encounter_histogram(current_encounters(_landing(spark, sf_dir).encounters))


def patient_procedure_list_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return patient_procedure_list(current_encounters(_landing(spark, sf_dir).encounters))


def patients_of_top_procedures_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return patients_of_top_procedures(current_encounters(_landing(spark, sf_dir).encounters))


def claims_without_billing_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = _landing(spark, sf_dir)
    return claims_without_billing(current_claims(L.claims), current_billing(L.billing_txns))


def billing_orphans_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = _landing(spark, sf_dir)
    return billing_orphans(current_billing(L.billing_txns), L.claims)


def billing_payment_lag_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return billing_payment_lag(current_billing(_landing(spark, sf_dir).billing_txns))


def patient_encounter_gaps_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return patient_encounter_gaps(current_encounters(_landing(spark, sf_dir).encounters))


def patient_first_encounters_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return patient_first_encounters(current_encounters(_landing(spark, sf_dir).encounters))


def claims_top_decile_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claims_top_decile(current_claims_money(_landing(spark, sf_dir).claims))


def claims_sample_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claims_sample(current_claims_money(_landing(spark, sf_dir).claims))


def claims_pending_alert_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claims_pending_alert(current_claims(_landing(spark, sf_dir).claims))


def claims_with_providers_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = _landing(spark, sf_dir)
    return claims_with_providers(L.claims, L.providers)


def claims_validation_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = _landing(spark, sf_dir)
    return claims_validation(current_claims(L.claims), current_encounters(L.encounters), L.procedure_codes,
                             L.providers)


def claims_rules_gate_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The recorded rule results; the job itself fails when a rule fails."""
    root = work_path(spark, "claims_rules_gate")
    try:
        return claims_rules_gate_job(spark, _landing(spark, sf_dir).claims, root)
    except RuleFailure:
        return spark.read.parquet(f"{root}/rule_results")


def claims_profile_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dq_profile(_landing(spark, sf_dir).claims, CLAIM_COLUMNS)


CLAIM_TEXT_COLUMNS = ["ClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID", "PayorID",
                      "ClaimStatus", "PayorType"]


def claims_completeness_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dq_completeness(_landing(spark, sf_dir).claims, CLAIM_TEXT_COLUMNS)


def layer_row_counts(spark: SparkSession, claims: DataFrame, root: str) -> DataFrame:
    """Row counts of the claims layers: landed, bronze, rejected, silver and gold."""
    bronze, rejected = bronze_upsert(claims, "ClaimID")
    bronze.write.mode("overwrite").parquet(f"{root}/bronze")
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    silver = current_claims(claims)
    gold = claims_by_payor_type_flow(spark, claims, f"{root}/flow")
    counts = [
        claims.agg(F.count(F.lit(1)).alias("n")).select(F.lit("landed").alias("layer"), "n"),
        spark.read.parquet(f"{root}/bronze").agg(F.count(F.lit(1)).alias("n")).select(F.lit("bronze"), "n"),
        spark.read.parquet(f"{root}/rejected").agg(F.count(F.lit(1)).alias("n")).select(F.lit("rejected"), "n"),
        silver.agg(F.count(F.lit(1)).alias("n")).select(F.lit("silver"), "n"),
        gold.agg(F.coalesce(F.sum("claim_count"), F.lit(0)).alias("n")).select(F.lit("gold"), "n"),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.union(c)
    return out.select("layer", F.col("n").cast("bigint").alias("row_count"))


def layer_row_counts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return layer_row_counts(spark, _landing(spark, sf_dir).claims, work_path(spark, "layer_row_counts"))





def patient_care_episodes(current: DataFrame) -> DataFrame:
    """Merge each patient's overlapping or touching claim service periods into episodes."""
    from tidewater.operators.windows import merge_intervals

    rows = current.filter(F.col("PatientID").isNotNull() & F.col("ServiceDate").isNotNull()
                          & F.col("ClaimDate").isNotNull() & (F.col("ClaimDate") >= F.col("ServiceDate")))
    return merge_intervals(rows, ["PatientID"], "ServiceDate", "ClaimDate", "ClaimID")


def patient_care_episodes_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return patient_care_episodes(current_claims(_landing(spark, sf_dir).claims))


dq_claims = claims_validation
