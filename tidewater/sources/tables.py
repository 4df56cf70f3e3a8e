"""Loading the landing tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table (a Parquet file or folder named ``<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def load_many(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, n) for n in names]
