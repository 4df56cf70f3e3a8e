"""Table utilities over the warehouse: the diagnosis code tree, a SQL table function,
small-file compaction and a gzip CSV export round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans.landing import Landing
from tidewater.plans.warehouse import current_claims_money, latest_diagnoses
from tidewater.session import work_path
from tidewater.sources.io import EXACT_CSV, write_by_key


class CycleError(RuntimeError):
    pass


def tree_leaves(spark: SparkSession, nodes: DataFrame, code: str = "icd_code", parent: str = "parent_code",
                root: str | None = None) -> DataFrame:
    """Walk a parent/child table from its roots (NULL parent) level by level.

    Each level is one join of the frontier to the children; the path travels with the
    frontier as an array, so a cycle is detected exactly when a child is already on its
    own path. Lineage is cut after every level with a reliable checkpoint. Returns one
    row per leaf reachable from a root: code, root, depth and path joined by '/'.
    """
    edges = nodes.select(F.col(code).alias("_child"), F.col(parent).alias("_parent")).filter(
        F.col("_parent").isNotNull())
    parents = edges.select(F.col("_parent").alias("_p")).distinct()
    frontier = nodes.filter(F.col(parent).isNull()).select(
        F.col(code).alias("node"), F.col(code).alias("root_code"), F.lit(0).alias("depth"),
        F.array(F.col(code)).alias("path"))
    reached = []
    level = 0
    while True:
        frontier = frontier.checkpoint(eager=True)
        if frontier.isEmpty():
            break
        reached.append(frontier)
        nxt = frontier.join(edges, frontier["node"] == edges["_parent"]).select(
            F.col("_child").alias("node"), "root_code", (F.col("depth") + 1).alias("depth"),
            F.array_append("path", F.col("_child")).alias("path"),
            F.array_contains("path", F.col("_child")).alias("_cycle"))
        if nxt.filter("_cycle").limit(1).count():
            raise CycleError("the code tree has a cycle")
        frontier = nxt.drop("_cycle")
        level += 1
    allnodes = reached[0]
    for r in reached[1:]:
        allnodes = allnodes.unionByName(r)
    _fail_on_detached_cycle(edges, allnodes.select("node").distinct())
    leaves = allnodes.join(parents, allnodes["node"] == parents["_p"], "left_anti")
    return leaves.select(F.col("node").alias(code), "root_code", F.col("depth").cast("int"),
                         F.array_join("path", "/").alias("path"))


def _fail_on_detached_cycle(edges: DataFrame, reached: DataFrame) -> None:
    """Nodes that no root reaches hang below a missing parent or on a cycle; taking away those
    whose parent isn't among the rest, again and again, leaves only cycles and what hangs on them."""
    rest = edges.join(reached, F.col("_child") == F.col("node"), "left_anti").checkpoint(eager=True)
    size = rest.count()
    while size:
        held = rest.select(F.col("_child").alias("_holder")).distinct()
        rest = rest.join(held, F.col("_parent") == F.col("_holder"), "left_semi").checkpoint(eager=True)
        before, size = size, rest.count()
        if size == before:
            raise CycleError("the code tree has a cycle that no root reaches")


def icd_leaves(spark: SparkSession, icd: DataFrame) -> DataFrame:
    nodes = latest_diagnoses(icd).select("icd_code", "parent_code")
    return tree_leaves(spark, nodes)


CLAIMS_FOR_PAYOR_VIEW = "claims_current"
CLAIMS_FOR_PAYOR_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION claims_for_payor(payor STRING)
RETURNS TABLE (ClaimID STRING, PayorID STRING, ClaimAmount DECIMAL(10,2), ClaimStatus STRING)
RETURN SELECT ClaimID, PayorID, ClaimAmount, ClaimStatus
       FROM claims_current
       WHERE upper(trim(PayorID)) = upper(trim(claims_for_payor.payor))
"""


def register_claims_for_payor(spark: SparkSession, current: DataFrame) -> None:
    """Register the current claims as a view and the SQL table function over it."""
    current.createOrReplaceTempView(CLAIMS_FOR_PAYOR_VIEW)
    spark.sql(CLAIMS_FOR_PAYOR_FUNCTION)


def claims_for_payor_query(spark: SparkSession, sf_dir: str, payor: str = "medicaid") -> DataFrame:
    register_claims_for_payor(spark, current_claims_money(Landing(spark, sf_dir).claims))
    return spark.sql("SELECT * FROM claims_for_payor(:payor)", args={"payor": payor})


def file_allocation(counts: DataFrame, key: str, max_files: int) -> DataFrame:
    """Files per key value: at least one each, the rest of ``max_files`` shared by size, largest remainders first."""
    stats = counts.agg(F.count(F.lit(1)).alias("keys"), F.sum("count").alias("rows")).first()
    spare = max(max_files - stats["keys"], 0)
    share = F.lit(spare) * F.col("count") / F.lit(max(stats["rows"] or 1, 1))
    left = F.lit(spare) - F.sum(F.floor(share)).over(Window.partitionBy())
    turn = F.row_number().over(Window.orderBy((share - F.floor(share)).desc(), key))
    return counts.withColumn("_files", (F.lit(1) + F.floor(share) + (turn <= left).cast("int")).cast("int"))


def compact_files(spark: SparkSession, df: DataFrame, dst: str, partition_col: str, max_files: int = 50
                  ) -> DataFrame:
    """Rewrite ``df`` into few large files under ``dst`` (never over the source), one
    directory per ``partition_col`` value. Each value gets one file, plus a share of the
    remaining file budget in proportion to its rows, so big partitions are still written
    in parallel. The total stays within ``max_files`` unless there are more values."""
    files = file_allocation(df.groupBy(partition_col).count(), partition_col, max_files)
    write_by_key(df, files.select(partition_col, "_files"), dst, [partition_col], "errorifexists")
    return spark.read.parquet(dst)


def claims_compact_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    claims = Landing(spark, sf_dir).claims.withColumn("claim_month", F.trunc("ClaimDate", "month"))
    out = compact_files(spark, claims, work_path(spark, "claims_compact") + "/claims", "claim_month")
    return out.select("ClaimID", "ClaimStatus", "ClaimAmount", "ModifiedDate", "claim_month")


EXPORT_COLUMNS = ["TransactionID", "PatientID", "PaidDate", "Amount", "PaidAmount", "ICDCode", "ModifiedDate"]
EXPORT_SCHEMA = T.StructType([
    T.StructField("TransactionID", T.StringType()), T.StructField("PatientID", T.StringType()),
    T.StructField("PaidDate", T.TimestampType()), T.StructField("Amount", T.DoubleType()),
    T.StructField("PaidAmount", T.DoubleType()), T.StructField("ICDCode", T.StringType()),
    T.StructField("ModifiedDate", T.TimestampType()),
])
CSV_OPTIONS = {**EXACT_CSV, "header": "true", "sep": ";", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# On read, only an unquoted empty field is NULL; a quoted empty field ("") is empty text.
# The NUL character never occurs in the data, so no written value is mistaken for NULL.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "mode": "FAILFAST"}


def export_csv(df: DataFrame, path: str) -> None:
    """gzip CSV with a header; NULL is an empty field and empty text a quoted empty string."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("compression", "gzip").csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Read an export back with its declared schema; malformed rows fail the read."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def billing_export_csv_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    from tidewater.plans.warehouse import bronze_upsert

    state, _ = bronze_upsert(Landing(spark, sf_dir).billing_txns, "TransactionID")
    path = work_path(spark, "billing_export") + "/csv"
    export_csv(state.select(*EXPORT_COLUMNS), path)
    return read_export(spark, path)


def icd_leaves_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return icd_leaves(spark, Landing(spark, sf_dir).icd_codes)
