"""Typed access to the landing tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.tables import load


class Landing:
    """Lazily loaded landing tables of a data folder (``<dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        # Every job reads and writes calendar fields in UTC.
        if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return load(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return ("claims", "patients", "encounters", "billing_txns", "providers", "departments",
                "procedure_codes", "icd_codes", "registry_payloads", "claim_files", "bank_txns", "loans")
