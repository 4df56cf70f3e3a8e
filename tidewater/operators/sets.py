"""Set operations, sorts, limits and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by position; duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def union_by_name(*dfs: DataFrame, allow_missing: bool = True) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=allow_missing)
    return out


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)


def except_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.exceptAll(b)


def intersect(a: DataFrame, b: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    return a.intersectAll(b) if keep_duplicates else a.intersect(b)


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Total order on several keys (a range-partitioned sort; no single partition)."""
    return df.orderBy(*order)


def sort_within_partitions(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
                           n: int | None = None) -> DataFrame:
    """``CLUSTER BY`` layout: rows of one key together, sorted inside each partition."""
    parted = df.repartition(n, *keys) if n else df.repartition(*keys)
    return parted.sortWithinPartitions(*(order or keys))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of an order: a per-task top-k merged once (no full sort)."""
    return df.orderBy(*order).limit(k)


def limit_offset(df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0) -> DataFrame:
    """One page of an ordered result."""
    return df.orderBy(*order).offset(offset).limit(limit)


def nth_highest(df: DataFrame, col: str, n: int) -> DataFrame:
    """The n-th highest distinct value (empty when there are fewer)."""
    if n <= 0:
        raise ValueError("n must be positive")
    top = df.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(F.col(col).desc()).limit(n)
    w = Window.orderBy(F.col(col).desc())
    return top.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == n).select(
        F.col(col).alias(f"nth_highest_{col}"))


def top_k_members(facts: DataFrame, member: str, item: str, measure: str, k: int = 5) -> DataFrame:
    """Members who took any of the ``k`` items with the largest total ``measure``."""
    top = facts.groupBy(item).agg(F.sum(measure).alias("_t")).orderBy(F.col("_t").desc(), F.col(item)).limit(k)
    return facts.join(F.broadcast(top.select(item)), item, "left_semi").select(member).distinct()


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows per key (rank-limited window)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")
