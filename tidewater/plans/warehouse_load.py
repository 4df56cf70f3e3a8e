"""The whole insurance warehouse load: bronze tables, dimensions, claim rules, facts and gold reports."""

from __future__ import annotations

from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.quality import gate
from tidewater.plans import reports
from tidewater.plans import warehouse as W
from tidewater.plans.landing import Landing
from tidewater.plans.registry import build_dim_registry
from tidewater.session import work_path

BRONZE = {"claims": ("claims", "ClaimID"), "encounters": ("encounters", "EncounterID"), "patients": ("patients", "PatientID"),
          "transactions": ("billing_txns", "TransactionID")}


def load_warehouse(landing: Landing, root: str, on_failed_rule: str = "fail") -> dict[tuple[str, str], DataFrame]:
    """Build every layer from the one before it under ``root``; returns the written tables by layer and name.

    The claim rules are checked and recorded before any fact is written. A failed rule then stops the job, or with
    ``on_failed_rule="warn"`` is only on record. Tables are replaced as a whole, so a rerun gives the same ones.
    """
    if on_failed_rule not in ("fail", "warn"):
        raise ValueError(on_failed_rule)
    spark, written = landing.spark, {}

    def store(layer: str, name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{layer}/{name}"
        df.write.mode("overwrite").parquet(path)
        written[layer, name] = spark.read.parquet(path)
        return written[layer, name]

    for name, (feed, key) in BRONZE.items():
        written["bronze", name], _ = W.bronze_upsert_load(spark, landing.table(feed), key, f"{root}/bronze/{name}")
    bronze = SimpleNamespace(claims=written["bronze", "claims"], encounters=written["bronze", "encounters"],
                             billing_txns=written["bronze", "transactions"])
    dims = {
        "patients": store("silver", "dim_patients", W.build_dim_patients(written["bronze", "patients"])),
        "providers": store("silver", "dim_providers", W.build_dim_providers(landing.providers)),
        "departments": store("silver", "dim_departments", W.build_dim_departments(landing.departments)),
    }
    store("silver", "dim_procedures", W.build_dim_procedures(landing.procedure_codes))
    store("silver", "dim_diagnoses", W.build_dim_diagnoses(landing.icd_codes))
    store("silver", "dim_registry", build_dim_registry(landing.registry_payloads, landing.providers))

    results = reports.claims_rules(bronze.claims)
    results.write.mode("overwrite").parquet(f"{root}/rule_results")
    if on_failed_rule == "fail":
        gate(spark.read.parquet(f"{root}/rule_results"))

    claims = store("silver", "fact_claims", W.build_fact_claims(bronze, dims))
    encounters = store("silver", "fact_encounters", W.build_fact_encounters(bronze, dims))
    billing = store("silver", "fact_billing", W.build_fact_billing(bronze, dims))

    store("gold", "claims_vs_paid_monthly", reports.claims_vs_paid_monthly(claims, billing))
    store("gold", "claims_by_age", reports.claims_by_age(claims, dims["patients"]))
    store("gold", "provider_payor_mix", reports.provider_payor_mix(claims, dims["providers"]))
    known = dims["providers"].where("Provider_Dim_Key != 0")
    store("gold", "provider_top_procedures", reports.provider_top_procedures(encounters, billing, known, "Provider_Dim_Key"))
    return written


def warehouse_load_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the load and report the rows of every table."""
    tables = load_warehouse(Landing(spark, sf_dir), work_path(spark, "warehouse"), "warn")
    counts = [df.agg(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
              for (layer, name), df in tables.items()]
    return reduce(DataFrame.union, counts)
