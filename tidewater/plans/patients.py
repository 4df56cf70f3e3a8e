"""Patient jobs: contact and SSN checks, protected copies, change detection and type 2 history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.changes import batch_conflicts, detect_changes, latest_per_key, scd2_apply
from tidewater.operators.privacy import mask_digits_keep_last, mask_hash, ssn_last_four
from tidewater.operators.quality import phone_check
from tidewater.plans.landing import Landing
from tidewater.plans.warehouse import bronze_upsert_load
from tidewater.session import work_path

TRACKED = ["FirstName", "LastName", "MiddleName", "SSN", "PhoneNumber", "Gender", "DOB", "Address"]
CHANGE_CUTOFF = "2025-01-01"
MISSING_SSN = ("", "N/A", "BLANK")


def patient_contact_check(patients: DataFrame) -> DataFrame:
    """Standardize phone numbers to ddd-ddd-dddd and blank out malformed ones."""
    return patients.select("PatientID", "PhoneNumber").withColumns(
        phone_check(F.col("PhoneNumber"), "phone_clean", "phone_valid"))


def ssn_status(ssn: Column) -> tuple[Column, Column]:
    """(status, nine digits) of an SSN: missing, valid (nnn-nn-nnnn or nine digits with
    area not 000, group not 00, serial not 0000) or invalid."""
    s = F.upper(F.trim(ssn))
    shaped = s.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$") | s.rlike(r"^[0-9]{9}$")
    digits = F.regexp_replace(s, "-", "")
    parts_ok = (F.substring(digits, 1, 3) != "000") & (F.substring(digits, 4, 2) != "00") & (
        F.substring(digits, 6, 4) != "0000")
    status = (F.when(s.isNull() | s.isin(*MISSING_SSN), F.lit("missing"))
              .when(shaped & parts_ok, F.lit("valid")).otherwise(F.lit("invalid")))
    return status, F.when(status == "valid", digits)


def patient_ssn_check(patients: DataFrame) -> DataFrame:
    """One row: total, valid, invalid, missing, and valid SSNs shared by 2+ patients."""
    status, digits = ssn_status(F.col("SSN"))
    tagged = patients.select("PatientID", status.alias("_status"), digits.alias("_digits"))
    totals = tagged.agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.count_if(F.col("_status") == "valid").alias("valid"),
        F.count_if(F.col("_status") == "invalid").alias("invalid"),
        F.count_if(F.col("_status") == "missing").alias("missing"))
    shared = (tagged.filter(F.col("_digits").isNotNull()).groupBy("_digits")
              .agg(F.count_distinct("PatientID").alias("_n")).filter("_n >= 2")
              .select(F.count(F.lit(1))))
    return totals.select(*[F.col(c).cast("bigint") for c in ("total_patients", "valid", "invalid", "missing")],
                         shared.scalar().cast("bigint").alias("shared_values"))


def patients_masked(patients: DataFrame) -> DataFrame:
    """Protected copy: SHA-256 names, SSN as XXX-XX-last4, phone digits but the last four as X."""
    return patients.select(
        "PatientID",
        mask_hash(F.col("FirstName")).alias("FirstName_hash"),
        mask_hash(F.col("LastName")).alias("LastName_hash"),
        ssn_last_four(F.col("SSN")).alias("SSN_masked"),
        mask_digits_keep_last(F.col("PhoneNumber"), 4).alias("Phone_masked"),
        "DOB",
    )


def clean_feed(patients: DataFrame) -> DataFrame:
    """Exact repeats once; PatientIDs with two different rows on one date left out."""
    flagged = batch_conflicts(patients, ["PatientID"], "ModifiedDate")
    return flagged.filter(~F.col("_conflict")).drop("_conflict", "_first", "_last")


def patient_changes(patients: DataFrame, cutoff: str = CHANGE_CUTOFF) -> DataFrame:
    """Label the batch (rows from ``cutoff`` on, latest per patient) INSERT or UPDATE
    against the dimension (latest row before ``cutoff``); unchanged rows are dropped."""
    feed = clean_feed(patients)
    c = F.lit(cutoff).cast("date")
    latest = [F.col("ModifiedDate").desc()]
    dim = latest_per_key(feed.filter(F.col("ModifiedDate") < c), ["PatientID"], latest)
    batch = latest_per_key(feed.filter(F.col("ModifiedDate") >= c), ["PatientID"], latest)
    labelled = detect_changes(dim, batch, ["PatientID"], TRACKED)
    return labelled.select("PatientID", "change_type", "LastName", "Address", "PhoneNumber", "ModifiedDate")


def patients_scd2(patients: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Type 2 history of patients from the change feed (rerunnable)."""
    feed = clean_feed(patients)
    return scd2_apply(history, feed, ["PatientID"], TRACKED, "ModifiedDate")


# ------------------------------------------------------------------ queries

def _bronze_patients(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    state, _ = bronze_upsert_load(spark, Landing(spark, sf_dir).patients, "PatientID", work_path(spark, name))
    return state


def patient_contact_check_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return patient_contact_check(_bronze_patients(spark, sf_dir, "patient_contact_check"))


def patient_ssn_check_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return patient_ssn_check(_bronze_patients(spark, sf_dir, "patient_ssn_check"))


def patients_masked_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return patients_masked(_bronze_patients(spark, sf_dir, "patients_masked"))


def patient_changes_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return patient_changes(Landing(spark, sf_dir).patients)


def patients_scd2_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the history, apply the same feed again (no change), return the history."""
    root = work_path(spark, "patients_scd2")
    patients = Landing(spark, sf_dir).patients
    patients_scd2(patients).write.mode("overwrite").parquet(f"{root}/v0")
    patients_scd2(patients, spark.read.parquet(f"{root}/v0")).write.mode("overwrite").parquet(f"{root}/v1")
    return spark.read.parquet(f"{root}/v1")
