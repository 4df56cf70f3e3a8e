"""Layered (bronze / silver / gold) flows.

Each layer is a function from DataFrames to a DataFrame; the flow writes each layer
as a table and reads it back for the next, so every layer is restartable on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import PAYOR_TYPES, canonical
from tidewater.plans.landing import Landing
from tidewater.plans.warehouse import current_claims
from tidewater.session import work_path


def _write_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _load_time(load_time: dt.datetime | None):
    return F.lit(load_time).cast("timestamp") if load_time else F.current_timestamp()


# ------------------------------------------------------------- orders by segment

def orders_silver(orders: DataFrame, customer: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Orders left-joined to their customer, stamped with the load time."""
    joined = orders.join(customer, orders["o_custkey"] == customer["c_custkey"], "left")
    return joined.withColumn("load_time", _load_time(load_time))


def orders_gold(silver: DataFrame) -> DataFrame:
    """Orders per market segment; orders without a customer form the NULL group."""
    return silver.groupBy("c_mktsegment").agg(F.count("o_orderkey").alias("total_orders"))


def orders_by_segment_flow(spark: SparkSession, orders: DataFrame, customer: DataFrame, root: str,
                           load_time: dt.datetime | None = None) -> DataFrame:
    bronze_orders = _write_read(spark, orders, f"{root}/bronze/orders")
    bronze_customer = _write_read(spark, customer, f"{root}/bronze/customer")
    silver = _write_read(spark, orders_silver(bronze_orders, bronze_customer, load_time), f"{root}/silver/orders")
    return _write_read(spark, orders_gold(silver), f"{root}/gold/orders_by_segment")


def orders_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    landing = Landing(spark, sf_dir)
    cols_o = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate"]
    cols_c = ["c_custkey", "c_name", "c_mktsegment"]
    return orders_by_segment_flow(spark, landing.orders.select(*cols_o), landing.customer.select(*cols_c),
                                  work_path(spark, "orders_by_segment"))


ORDERS_BY_SEGMENT_SQL = """
SELECT c.c_mktsegment, count(o.o_orderkey) AS total_orders
FROM orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
GROUP BY c.c_mktsegment
"""


# ------------------------------------------------------------- claims by payor type

def claims_bronze(claims: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Every landed row, stamped with the load time."""
    return claims.withColumn("load_time", _load_time(load_time))


def claims_silver(bronze: DataFrame) -> DataFrame:
    """Current claims with PayorType trimmed and mapped to its canonical spelling."""
    cur = current_claims(bronze.drop("load_time"))
    return cur.withColumn("PayorType", canonical("PayorType", PAYOR_TYPES))


def claims_gold_by_payor_type(silver: DataFrame) -> DataFrame:
    return silver.groupBy(F.col("PayorType").alias("payor_type")).agg(F.count(F.lit(1)).alias("claim_count"))


def claims_by_payor_type_flow(spark: SparkSession, claims: DataFrame, root: str,
                              load_time: dt.datetime | None = None) -> DataFrame:
    bronze = _write_read(spark, claims_bronze(claims, load_time), f"{root}/bronze/claims")
    silver = _write_read(spark, claims_silver(bronze), f"{root}/silver/claims")
    return _write_read(spark, claims_gold_by_payor_type(silver), f"{root}/gold/claims_by_payor_type")


def claims_by_payor_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    return claims_by_payor_type_flow(spark, Landing(spark, sf_dir).claims, work_path(spark, "claims_by_payor_type"))
