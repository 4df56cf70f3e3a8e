"""Claims change history: point-in-time state, restore, batch summary, pruning and
high-water-mark appends. The landed claims are the change log: one row per claim
version, batched by ModifiedDate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidewater.operators.changes import history_prune, history_summary, snapshot_as_of, snapshot_restore
from tidewater.plans.landing import Landing

AS_OF = "2024-06-30"
PRUNE_CUTOFF = "2025-01-01"
STATE_COLUMNS = ["ClaimID", "ClaimStatus", "ClaimAmount", "PaidAmount", "ModifiedDate"]


def claims_as_of(claims: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The claims table as it stood on ``as_of``."""
    return snapshot_as_of(claims, ["ClaimID"], "ModifiedDate", dt.date.fromisoformat(as_of)).select(*STATE_COLUMNS)


def claims_restore(claims: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Change rows that bring the current claims back to their state on ``as_of``."""
    return snapshot_restore(claims, ["ClaimID"], "ModifiedDate", dt.date.fromisoformat(as_of),
                            ["ClaimStatus", "ClaimAmount", "PaidAmount", "ModifiedDate"])


def claims_history_summary(claims: DataFrame) -> DataFrame:
    return history_summary(claims, "ClaimID", "ModifiedDate")


def claims_history_prune(claims: DataFrame, cutoff: str = PRUNE_CUTOFF) -> DataFrame:
    return history_prune(claims, "ClaimID", "ModifiedDate", dt.date.fromisoformat(cutoff)).select(
        "ClaimID", "ClaimStatus", "PaidAmount", "ModifiedDate")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the path's own file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def high_water_load(spark: SparkSession, landed: DataFrame, target: str, date_col: str = "ModifiedDate"
                    ) -> DataFrame:
    """Append to ``target`` only the landed rows strictly newer than its latest ``date_col``.

    Only a missing target means a first full load; any other read error propagates.
    Rows at or before the mark are never appended (late rows are skipped by design).
    The append is partitioned by ``date_col``. Returns the appended rows.
    """
    if not path_exists(spark, target):
        appended = landed
    else:
        try:
            mark = spark.read.parquet(target).agg(F.max(date_col).alias("m")).first()["m"]
        except AnalysisException:
            raise
        appended = landed if mark is None else landed.filter(F.col(date_col) > F.lit(mark))
    appended.write.mode("append").partitionBy(date_col).parquet(target)
    return appended


def claims_as_of_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claims_as_of(Landing(spark, sf_dir).claims)


def claims_restore_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claims_restore(Landing(spark, sf_dir).claims)


def claims_history_summary_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claims_history_summary(Landing(spark, sf_dir).claims)


def claims_history_prune_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claims_history_prune(Landing(spark, sf_dir).claims)


load_high_water_mark = high_water_load
