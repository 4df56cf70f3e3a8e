"""Provider-registry ingest: raw lookup responses to typed registry rows and taxonomies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.dimensions import dim_load
from tidewater.plans.landing import Landing
from tidewater.session import work_path

TAXONOMY = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("desc", T.StringType()),
    T.StructField("primary", T.BooleanType()), T.StructField("state", T.StringType()),
])
BASIC = T.StructType([T.StructField(n, T.StringType()) for n in (
    "first_name", "last_name", "credential", "position", "organisation_name", "last_updated")])
RESULT = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("enumeration_type", T.StringType()),
    T.StructField("basic", BASIC),
    T.StructField("taxonomies", T.ArrayType(TAXONOMY)),
    T.StructField("addresses", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
])
REGISTRY_BODY = T.StructType([
    T.StructField("result_count", T.LongType()),
    T.StructField("results", T.ArrayType(RESULT)),
])


def registry_candidates(payloads: DataFrame) -> DataFrame:
    """One candidate per results element of every usable response (HTTP 200, JSON body
    with a non-empty results array), parsed against the declared body schema."""
    ok = payloads.filter(F.col("http_status") == 200).withColumn(
        "_b", F.from_json("body", REGISTRY_BODY, {"mode": "PERMISSIVE"}))
    ok = ok.filter(F.size(F.coalesce(F.col("_b.results"), F.array())) > 0)
    return ok.select("request_id", "fetched_at", F.explode("_b.results").alias("r"))


def latest_registry(payloads: DataFrame) -> DataFrame:
    """Per NPI the candidate from the latest response (ties by greater request id)."""
    cand = registry_candidates(payloads).withColumn("npi_id", F.col("r.number")).filter(
        F.col("npi_id").isNotNull())
    best = cand.groupBy("npi_id").agg(F.max_by(F.struct("request_id", "fetched_at", "r"),
                                               F.struct("fetched_at", "request_id")).alias("k"))
    return best.select("npi_id", "k.request_id", "k.fetched_at", "k.r")


def registry_ingest(payloads: DataFrame) -> DataFrame:
    latest = latest_registry(payloads)
    primary = F.get(F.filter("r.taxonomies", lambda t: F.coalesce(t["primary"], F.lit(False))), 0)
    return latest.select(
        "npi_id",
        F.col("r.basic.first_name").alias("first_name"),
        F.col("r.basic.last_name").alias("last_name"),
        F.col("r.basic.credential").alias("credential"),
        F.col("r.basic.position").alias("position"),
        F.col("r.basic.organisation_name").alias("organisation_name"),
        F.try_to_date(F.col("r.basic.last_updated"), "yyyy-MM-dd").alias("last_updated"),
        primary["desc"].alias("primary_taxonomy"),
        "fetched_at", "request_id",
    )


def registry_taxonomies(payloads: DataFrame) -> DataFrame:
    latest = latest_registry(payloads)
    return latest.select("npi_id", F.posexplode("r.taxonomies").alias("position", "t")).select(
        "npi_id", F.col("position").cast("int"), F.col("t.code").alias("code"), F.col("t.desc").alias("desc"),
        F.col("t.primary").alias("is_primary"))


REGISTRY_DIM_COLUMNS = ["npi_id", "first_name", "last_name", "position", "organisation_name", "last_updated"]


def build_dim_registry(payloads: DataFrame, providers: DataFrame) -> DataFrame:
    """Registry rows of known providers' NPIs with surrogate keys; unknown member 0."""
    known = providers.filter(F.col("NPI").isNotNull()).select(F.col("NPI").alias("npi_id")).distinct()
    rows = registry_ingest(payloads).join(known, "npi_id", "left_semi").select(*REGISTRY_DIM_COLUMNS)
    keyed = dim_load(rows, ["npi_id"], "Registry_Dim_Key")
    schema_row = [F.lit(0).cast("bigint").alias("Registry_Dim_Key")] + [
        F.lit(None).cast(keyed.schema[c].dataType).alias(c) for c in REGISTRY_DIM_COLUMNS]
    unknown = keyed.sparkSession.range(1).select(*schema_row)
    return keyed.unionByName(unknown)


def registry_ingest_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return registry_ingest(Landing(spark, sf_dir).registry_payloads)


def registry_taxonomies_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    return registry_taxonomies(Landing(spark, sf_dir).registry_payloads)


def dim_registry_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    L = Landing(spark, sf_dir)
    root = work_path(spark, "dim_registry")
    build_dim_registry(L.registry_payloads, L.providers).write.mode("overwrite").parquet(root)
    return spark.read.parquet(root)
