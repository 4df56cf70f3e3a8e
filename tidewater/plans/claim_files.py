"""Claim file ingest from the clearing house: typed bronze rows with lineage,
quarantine, redelivery detection, repeatable bulk loads and schema widening."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans.history import path_exists
from tidewater.plans.landing import Landing
from tidewater.session import work_path
from tidewater.sources.claim_lines import (
    CLAIM_FILE_COLUMNS,
    DATE_COLUMNS,
    MONEY_COLUMNS,
    data_lines,
    header_columns,
    parse_claim_lines,
    split_good_bad,
    with_headers,
)


def ingest_claim_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse landed claim lines into (good typed rows, quarantined lines)."""
    return split_good_bad(parse_claim_lines(data_lines(with_headers(lines))))


def claims_file_ingest_job(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Write the bronze claims table and the quarantine; return the bronze rows."""
    good, bad = ingest_claim_lines(lines)
    good.write.mode("overwrite").parquet(f"{root}/bronze_claims")
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/bronze_claims")


def claim_lines_redelivered(lines: DataFrame) -> DataFrame:
    """Data line texts found in two or more distinct files, with the first file holding each."""
    d = data_lines(with_headers(lines))
    per = d.groupBy("line").agg(
        F.min(F.struct("file_modified", "file_name")).getField("file_name").alias("first_file"),
        F.count_distinct("file_name").alias("file_count"),
        F.count(F.lit(1)).alias("occurrences"),
    )
    return per.filter(F.col("file_count") >= 2)


def load_new_files(spark: SparkSession, lines: DataFrame, target: str, ledger: str) -> DataFrame:
    """Append the good rows of files not loaded before; record their names in the ledger.

    Files are identified by name. A file counts as loaded when the ledger or the target has
    it, so a rerun after a failure between the two writes loads nothing twice. Returns the
    rows appended by this run.
    """
    files = lines.select("file_name").distinct()
    if path_exists(spark, ledger):
        files = files.join(spark.read.parquet(ledger).select("file_name"), "file_name", "left_anti")
    unloaded = files
    if path_exists(spark, target):
        there = spark.read.parquet(target).select(F.col("source_file").alias("file_name"))
        unloaded = files.join(there, "file_name", "left_anti")
    good, _ = ingest_claim_lines(lines.join(unloaded, "file_name", "left_semi"))
    good = good.select("ClaimID", "ClaimAmount", "ModifiedDate", "source_file", "line_no")
    files = files.checkpoint(eager=True)
    good.write.mode("append").parquet(target)
    files.write.mode("append").parquet(ledger)
    return good


def claims_new_files_load(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load every file once, then rerun (loads nothing); return the target."""
    target, ledger = f"{root}/bronze_claims", f"{root}/loaded_files"
    load_new_files(spark, lines, target, ledger)
    load_new_files(spark, lines, target, ledger)
    return spark.read.parquet(target)


def widened_schema(columns: list[str]) -> T.StructType:
    return T.StructType([
        T.StructField(c, T.DateType() if c in DATE_COLUMNS else T.DoubleType() if c in MONEY_COLUMNS
                      else T.StringType()) for c in columns])


def claims_schema_drift(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Widen the claim layout from the file headers, record it, and ingest with it."""
    columns = header_columns(lines)
    schema = widened_schema(columns)
    spark.createDataFrame([(json.dumps(schema.jsonValue()),)], "schema string").write.mode("overwrite").json(
        f"{root}/_schema")
    parsed = parse_claim_lines(data_lines(with_headers(lines)), columns)
    good, bad = split_good_bad(parsed, columns)
    good.write.mode("overwrite").parquet(f"{root}/bronze_claims")
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/bronze_claims")


def recorded_schema(spark: SparkSession, root: str) -> T.StructType:
    raw = spark.read.json(f"{root}/_schema").first()["schema"]
    return T.StructType.fromJson(json.loads(raw))


# ------------------------------------------------------------------ queries

def claims_file_ingest_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claims_file_ingest_job(spark, Landing(spark, sf_dir).claim_files, work_path(spark, "claims_file_ingest"))


def claim_lines_redelivered_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claim_lines_redelivered(Landing(spark, sf_dir).claim_files)


def claims_new_files_load_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claims_new_files_load(spark, Landing(spark, sf_dir).claim_files, work_path(spark, "claims_new_files"))


def claims_schema_drift_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = claims_schema_drift(spark, Landing(spark, sf_dir).claim_files, work_path(spark, "claims_schema_drift"))
    return out.select("ClaimID", "ServiceDate", "ClaimAmount", "PaidAmount", "ClaimStatus", "ReferralID",
                      "source_file", "line_no")


ALL_CLAIM_FILE_COLUMNS = CLAIM_FILE_COLUMNS
