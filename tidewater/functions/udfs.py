"""The UDF surface: vectorized Python functions, functions callable from SQL, and
SQL-bodied scalar and table functions. Built-in functions are preferred; these are
for logic Spark does not have."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

KM_PER_MILE = 1.60934


@pandas_udf(T.DoubleType())
def miles_to_km(miles: pd.Series) -> pd.Series:
    """Vectorized (Arrow batch) conversion; the built-in expression ``miles * 1.60934`` is
    preferable inside a plan, this shows the UDF path for logic without a built-in."""
    return miles * KM_PER_MILE


@pandas_udf(T.StringType())
def tidy_name(names: pd.Series) -> pd.Series:
    """Collapse spaces and title-case person names, in Arrow batches."""
    return names.str.strip().str.replace(r"\s+", " ", regex=True).str.title()


def register_python_udfs(spark: SparkSession) -> None:
    """Make the vectorized functions callable from SQL."""
    spark.udf.register("miles_to_km", miles_to_km)
    spark.udf.register("tidy_name", tidy_name)


SQL_TAX_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION tax(amount DOUBLE) RETURNS DOUBLE
RETURN amount * 0.05
"""


def register_sql_functions(spark: SparkSession) -> None:
    """SQL-bodied scalar function ``tax(amount)``: evaluated inside the plan, no Python."""
    spark.sql(SQL_TAX_FUNCTION)


def km(col: str):
    """The built-in form of the conversion, kept JVM-side."""
    return F.col(col) * F.lit(KM_PER_MILE)


def register_sql_table_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register a SQL table function, e.g. ``claims_for_payor(payor STRING)``, callable as
    ``SELECT * FROM name(...)``; the body is a query planned with its caller."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS TABLE ({returns}) RETURN {body}")


udf_sql_table = register_sql_table_function
