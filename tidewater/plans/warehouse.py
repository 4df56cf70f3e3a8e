"""Health-insurance warehouse: bronze state, dimensions and facts.

Bronze holds the current state of each landed entity; silver holds dimensions with
stable surrogate keys (unknown member 0) and facts that reference them. Every build
function returns a DataFrame; the ``*_load`` functions write the table and return
the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import first_upper_rest_lower, money
from tidewater.operators.changes import audited_upsert, current_rows, latest_per_key, merge_upsert
from tidewater.operators.dimensions import (
    bounded_broadcast,
    dim_date,
    dim_load,
    fact_key_lookup,
    fact_window_refresh,
    with_unknown_member,
)
from tidewater.plans.landing import Landing
from tidewater.session import work_path

FACT_AS_OF = "2025-12-31"
FACT_REFRESH_SINCE = "2024-12-31"  # twelve months before FACT_AS_OF

CLAIM_COLUMNS = ["ClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID", "ServiceDate",
                 "ClaimDate", "PayorID", "ClaimAmount", "PaidAmount", "ClaimStatus", "PayorType", "Deductible",
                 "Coinsurance", "Copay", "InsertDate", "ModifiedDate"]
CLAIM_MONEY = ["ClaimAmount", "PaidAmount", "Deductible", "Coinsurance", "Copay"]


# ---------------------------------------------------------------- current state

def current_claims(claims: DataFrame) -> DataFrame:
    """Per ClaimID the latest-ModifiedDate row; exact repeats once; conflicts left out."""
    return current_rows(claims, ["ClaimID"], "ModifiedDate")


def current_claims_money(claims: DataFrame) -> DataFrame:
    """Current claims with money as decimal(10,2), rounded half up."""
    return current_claims(claims).withColumns({c: money(c) for c in CLAIM_MONEY})


def current_encounters(encounters: DataFrame) -> DataFrame:
    return current_rows(encounters, ["EncounterID"], "ModifiedDate")


def current_billing(billing: DataFrame) -> DataFrame:
    return current_rows(billing, ["TransactionID"], "ModifiedDate")


def current_patients(patients: DataFrame) -> DataFrame:
    return current_rows(patients, ["PatientID"], "ModifiedDate")


def bronze_upsert(feed: DataFrame, key: str, existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Audited upsert of a landed feed (batches = distinct ModifiedDate) into bronze."""
    return audited_upsert(existing, feed, [key], "ModifiedDate")


def bronze_upsert_load(spark: SparkSession, feed: DataFrame, key: str, root: str,
                       existing_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the bronze table and its rejected keys; return both as read back."""
    existing = spark.read.parquet(existing_path) if existing_path else None
    state, rejected = bronze_upsert(feed, key, existing)
    state.write.mode("overwrite").parquet(f"{root}/state")
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/state"), spark.read.parquet(f"{root}/rejected")


# ---------------------------------------------------------------- dimensions

CALENDAR_START, CALENDAR_END = "2020-01-01", "2030-12-31"


def claim_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar dimension: every day from 2020 to 2030, and on to the first and last claim date beyond."""
    first = F.least(F.min("ServiceDate"), F.min("ClaimDate"), F.lit(CALENDAR_START).cast("date"))
    last = F.greatest(F.max("ServiceDate"), F.max("ClaimDate"), F.lit(CALENDAR_END).cast("date"))
    span = Landing(spark, sf_dir).claims.agg(first.alias("first"), last.alias("last")).first()
    days = dim_date(spark, span["first"], span["last"]).select(
        F.col("date").alias("DateID"), F.col("year").alias("Year"), F.col("month").alias("Month"),
        F.col("day").alias("Day"), F.col("day_of_week").alias("DayofWeek"), F.col("week_of_year").alias("WeekofYear"),
        F.col("quarter").alias("Quarter"), F.col("month_name").alias("MonthName"), F.col("day_name").alias("DayName"),
        F.col("is_weekend").cast("int").alias("IsWeekend"))
    target = work_path(spark, "claim_calendar")
    days.write.parquet(target)
    return spark.read.parquet(target)


PATIENT_DIM_COLUMNS = ["PatientID", "FirstName", "LastName", "SSN", "PhoneNumber", "Gender", "DOB", "Address",
                       "ModifiedDate"]


def build_dim_patients(patients: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    src = current_patients(patients).select(*PATIENT_DIM_COLUMNS)
    return dim_load(src, ["PatientID"], "Patient_Dim_Key", existing, "Unknown")


def build_dim_providers(providers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per ProviderID as landed; fails if one ProviderID has two different rows."""
    src = providers.dropDuplicates()
    clash = src.groupBy("ProviderID").count().filter("count > 1").limit(1).count()
    if clash:
        raise ValueError("providers: a ProviderID has two different rows")
    return dim_load(src, ["ProviderID"], "Provider_Dim_Key", existing, "Unknown")


def build_dim_departments(departments: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    src = departments.select("DeptID", F.trim("Name").alias("Name")).dropDuplicates(["DeptID"])
    return dim_load(src, ["DeptID"], "Dept_Dim_Key", existing, "Unknown")


def build_dim_procedures(codes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    src = codes.select(
        F.trim("Procedure_Code_Category").alias("Procedure_Code_Category"),
        F.trim("CPT_Codes").alias("CPT_Codes"),
        F.trim("Procedure_Code_Descriptions").alias("Procedure_Code_Descriptions"),
        first_upper_rest_lower(F.trim("Code_Status")).alias("Code_Status"),
    ).dropDuplicates()
    src = src.withColumn("is_active", F.col("Code_Status") == "Active")
    nk = ["CPT_Codes", "Code_Status", "Procedure_Code_Descriptions", "Procedure_Code_Category"]
    return dim_load(src, nk, "Procedure_Dim_Key", existing, None).transform(
        lambda d: with_unknown_member(d, "Procedure_Dim_Key", "CPT_Codes", "Unknown"))


def latest_diagnoses(icd: DataFrame) -> DataFrame:
    """Latest row per code (codes trimmed and upper-cased); inserted_date is the earliest."""
    norm = icd.withColumns({
        "icd_code": F.upper(F.trim("icd_code")),
        "parent_code": F.upper(F.trim("parent_code")),
    })
    from pyspark.sql import Window
    first_inserted = F.min("inserted_date").over(Window.partitionBy("icd_code"))
    norm = norm.withColumn("_first_inserted", first_inserted)
    kept = latest_per_key(norm, ["icd_code"], [
        F.col("updated_date").desc(), F.col("is_current_flag").desc(), F.col("code_description").desc_nulls_last(),
        F.col("icd_code_type").desc_nulls_last(), F.col("parent_code").desc_nulls_last(),
    ])
    return kept.select(
        "icd_code", "icd_code_type", "code_description", "parent_code",
        F.col("_first_inserted").alias("inserted_date"), "updated_date",
        F.lit(True).alias("is_current_flag"),
    )


def build_dim_diagnoses(icd: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert the latest row per code into the diagnosis dimension keyed by code."""
    src = latest_diagnoses(icd)
    if existing is None:
        return src
    merged = merge_upsert(existing, src, ["icd_code"])
    return merged.join(
        existing.select("icd_code", F.col("inserted_date").alias("_old_ins")), "icd_code", "left"
    ).withColumn("inserted_date", F.least("inserted_date", F.coalesce("_old_ins", "inserted_date"))).drop("_old_ins")


def dims(landing: Landing, root: str | None = None) -> dict[str, DataFrame]:
    """The patient, provider and department dimensions.

    With ``root`` they are written there first and read back, as the silver load does;
    the facts then read the written tables instead of re-deriving them per lookup.
    """
    built = {
        "patients": build_dim_patients(landing.patients),
        "providers": build_dim_providers(landing.providers),
        "departments": build_dim_departments(landing.departments),
    }
    if root is None:
        return built
    spark = landing.spark
    out = {}
    for name, df in built.items():
        df.write.mode("overwrite").parquet(f"{root}/dim_{name}")
        out[name] = spark.read.parquet(f"{root}/dim_{name}")
    return out


def written_dims(spark: SparkSession, sf_dir: str, name: str) -> tuple[Landing, dict[str, DataFrame]]:
    """Landing tables and freshly written dimensions for one job run."""
    landing = Landing(spark, sf_dir)
    return landing, dims(landing, work_path(spark, name) + "/silver")


def _lookups(d: dict[str, DataFrame], provider_col: str = "ProviderID", dept_col: str = "DeptID"):
    return [
        (d["patients"], "PatientID", "PatientID", "Patient_Dim_Key"),
        (bounded_broadcast(d["providers"]), "ProviderID", provider_col, "Provider_Dim_Key"),
        (bounded_broadcast(d["departments"]), "DeptID", dept_col, "Dept_Dim_Key"),
    ]


# ---------------------------------------------------------------- facts

FACT_CLAIM_COLUMNS = ["ClaimID", "TransactionID", "Patient_Dim_Key", "EncounterID", "Provider_Dim_Key",
                      "Dept_Dim_Key", "ServiceDate", "ClaimDate", "PayorID", "ClaimAmount", "PaidAmount",
                      "ClaimStatus", "PayorType", "Deductible", "Coinsurance", "Copay", "InsertDate",
                      "ModifiedDate"]
FACT_ENCOUNTER_COLUMNS = ["EncounterID", "Patient_Dim_Key", "EncounterDate", "EncounterType", "Provider_Dim_Key",
                          "Dept_Dim_Key", "ProcedureCode", "InsertedDate", "ModifiedDate"]
FACT_BILLING_COLUMNS = ["TransactionID", "EncounterID", "Patient_Dim_Key", "Provider_Dim_Key", "Dept_Dim_Key",
                        "VisitDate", "ServiceDate", "PaidDate", "VisitType", "Amount", "AmountType", "PaidAmount",
                        "ClaimID", "PayorID", "ProcedureCode", "ICDCode", "LineOfBusiness", "ModifiedDate"]


def build_fact_claims(landing: Landing, d: dict[str, DataFrame] | None = None) -> DataFrame:
    d = d or dims(landing)
    cur = current_claims_money(landing.claims)
    return fact_key_lookup(cur, _lookups(d)).select(*FACT_CLAIM_COLUMNS)


def build_fact_encounters(landing: Landing, d: dict[str, DataFrame] | None = None) -> DataFrame:
    d = d or dims(landing)
    cur = current_encounters(landing.encounters)
    return fact_key_lookup(cur, _lookups(d, dept_col="DepartmentID")).select(*FACT_ENCOUNTER_COLUMNS)


def build_fact_billing(landing: Landing, d: dict[str, DataFrame] | None = None) -> DataFrame:
    d = d or dims(landing)
    cur = current_billing(landing.billing_txns).withColumns({"Amount": money("Amount"),
                                                              "PaidAmount": money("PaidAmount")})
    return fact_key_lookup(cur, _lookups(d)).select(*FACT_BILLING_COLUMNS)


def refreshed_fact_load(spark: SparkSession, full: DataFrame, key: str, root: str) -> DataFrame:
    """Write a full fact load, then apply the 12-month delete-and-reload refresh.

    Both refresh steps use one key set: the keys whose current row was modified on or
    after ``FACT_REFRESH_SINCE``. The refreshed fact is written to a new version.
    """
    full.write.mode("overwrite").parquet(f"{root}/v0")
    loaded = spark.read.parquet(f"{root}/v0")
    refreshed = fact_window_refresh(loaded, full, key, "ModifiedDate", FACT_REFRESH_SINCE)
    refreshed.write.mode("overwrite").parquet(f"{root}/v1")
    return spark.read.parquet(f"{root}/v1")


# ---------------------------------------------------------------- queries

def dim_patients_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the patient dimension, reload it once (keys must stay), return it."""
    root = work_path(spark, "dim_patients")
    landing = Landing(spark, sf_dir)
    build_dim_patients(landing.patients).write.mode("overwrite").parquet(f"{root}/v0")
    again = build_dim_patients(landing.patients, spark.read.parquet(f"{root}/v0"))
    again.write.mode("overwrite").parquet(f"{root}/v1")
    return spark.read.parquet(f"{root}/v1")


def dim_providers_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = work_path(spark, "dim_providers")
    build_dim_providers(Landing(spark, sf_dir).providers).write.mode("overwrite").parquet(root)
    return spark.read.parquet(root)


def dim_departments_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = work_path(spark, "dim_departments")
    build_dim_departments(Landing(spark, sf_dir).departments).write.mode("overwrite").parquet(root)
    return spark.read.parquet(root)


def dim_procedures_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = work_path(spark, "dim_procedures")
    build_dim_procedures(Landing(spark, sf_dir).procedure_codes).write.mode("overwrite").parquet(root)
    return spark.read.parquet(root)


def dim_diagnoses_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into an empty dimension, then apply it again (no change)."""
    root = work_path(spark, "dim_diagnoses")
    icd = Landing(spark, sf_dir).icd_codes
    build_dim_diagnoses(icd).write.mode("overwrite").parquet(f"{root}/v0")
    build_dim_diagnoses(icd, spark.read.parquet(f"{root}/v0")).write.mode("overwrite").parquet(f"{root}/v1")
    return spark.read.parquet(f"{root}/v1")


def fact_claims_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    landing, d = written_dims(spark, sf_dir, "fact_claims")
    root = work_path(spark, "fact_claims")
    return refreshed_fact_load(spark, build_fact_claims(landing, d), "ClaimID", root)


def fact_encounters_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    landing, d = written_dims(spark, sf_dir, "fact_encounters")
    root = work_path(spark, "fact_encounters")
    return refreshed_fact_load(spark, build_fact_encounters(landing, d), "EncounterID", root)


def fact_billing_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    landing, d = written_dims(spark, sf_dir, "fact_billing")
    root = work_path(spark, "fact_billing")
    build_fact_billing(landing, d).write.mode("overwrite").parquet(root)
    return spark.read.parquet(root)


def claims_bronze_upsert_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the claim batches to an empty bronze table, then rerun (no change)."""
    root = work_path(spark, "claims_bronze")
    claims = Landing(spark, sf_dir).claims
    bronze_upsert_load(spark, claims, "ClaimID", f"{root}/run1")
    state, _ = bronze_upsert_load(spark, claims, "ClaimID", f"{root}/run2", f"{root}/run1/state")
    return state


def patients_bronze_upsert_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = work_path(spark, "patients_bronze")
    state, _ = bronze_upsert_load(spark, Landing(spark, sf_dir).patients, "PatientID", root)
    return state


def encounters_bronze_upsert_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = work_path(spark, "encounters_bronze")
    state, _ = bronze_upsert_load(spark, Landing(spark, sf_dir).encounters, "EncounterID", root)
    return state


def billing_bronze_upsert_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = work_path(spark, "billing_bronze")
    state, _ = bronze_upsert_load(spark, Landing(spark, sf_dir).billing_txns, "TransactionID", root)
    return state
