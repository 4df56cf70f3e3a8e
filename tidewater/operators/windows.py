"""Window operators: ranking, running and moving aggregates, time ranges, gaps and
islands, interval merging, forward fill and row dealing.

Every window is partitioned by an entity key; operators that need a global order
use the distributed numbering in :mod:`tidewater.operators.dimensions`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.dimensions import dense_number
from tidewater.session import checkpoint_root


def merge_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str, label: str | None = None,
                    gap_days: int = 1) -> DataFrame:
    """Merge each key's overlapping or touching date intervals (a start at most
    ``gap_days`` after the running end joins the interval). Returns one row per merged
    interval with its first start, last end, row count and sorted labels."""
    keys = list(keys)
    order = [F.col(start), F.col(end)] + ([F.col(label)] if label else [])
    w = Window.partitionBy(*keys).orderBy(*order)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.withColumn("_new", F.when(prev_end.isNull() | (F.col(start) > F.date_add(prev_end, gap_days)), 1)
                            .otherwise(0))
    grouped = flagged.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    aggs = [F.min(start).alias("episode_start"), F.max(end).alias("episode_end"),
            F.count(F.lit(1)).alias("claim_count")]
    if label:
        aggs.append(F.array_sort(F.collect_list(label)).alias("claim_ids"))
    return grouped.groupBy(*keys, "_grp").agg(*aggs).drop("_grp")


def ranking(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Row number, rank and dense rank within each key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({"row_number": F.row_number().over(w), "rank": F.rank().over(w),
                           "dense_rank": F.dense_rank().over(w)})


def ntile_global(df: DataFrame, order: Sequence[Column], n: int, name: str = "ntile") -> DataFrame:
    """Equal-count buckets over the whole table without a single-partition window:
    positions come from a distributed numbering, then the usual ntile rule applies."""
    numbered = dense_number(df, order, "_pos")
    total = df.count()
    q, r = divmod(total, n)
    pos = F.col("_pos")
    big = F.lit(r * (q + 1))
    bucket = F.when(pos <= big, F.floor((pos - 1) / F.lit(q + 1)) + 1).otherwise(
        F.lit(r) + F.floor((pos - big - 1) / F.lit(max(q, 1))) + 1)
    return numbered.withColumn(name, bucket.cast("int")).drop("_pos")


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Every row tied for the smallest ``order_col`` of its key."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_m", F.min(order_col).over(w)).filter(F.col(order_col) == F.col("_m")).drop("_m")


def nth_per_group(df: DataFrame, keys: Sequence[str], value: str, n: int = 1) -> DataFrame:
    """Rows holding the n-th highest distinct value of their group."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return df.withColumn("_dr", F.dense_rank().over(w)).filter(F.col("_dr") == n).drop("_dr")


def lag_lead(df: DataFrame, keys: Sequence[str], order: Sequence[Column], col: str, offset: int = 1) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({f"prev_{col}": F.lag(col, offset).over(w), f"next_{col}": F.lead(col, offset).over(w)})


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], col: str, peers: bool = False
                  ) -> DataFrame:
    """Cumulative sum; with ``peers`` rows tied in the order share a value (RANGE frame)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    frame = w.rangeBetween(Window.unboundedPreceding, 0) if peers else w.rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(f"running_{col}", F.sum(col).over(frame))


def prior_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], col: str) -> DataFrame:
    """Cumulative sum without the current row; NULL on the first row."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(f"prior_{col}", F.sum(col).over(w))


def moving_avg(df: DataFrame, keys: Sequence[str], order: Sequence[Column], col: str, rows: int = 3) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(rows - 1), 0)
    return df.withColumn(f"avg_{col}", F.avg(col).over(w))


def time_range(df: DataFrame, keys: Sequence[str], ts: str, col: str, days: int = 30) -> DataFrame:
    """Count and sum over the trailing ``days`` days, both ends included, to the microsecond."""
    w = Window.partitionBy(*keys).orderBy(F.unix_micros(F.col(ts).cast("timestamp"))).rangeBetween(
        -days * 86_400_000_000, 0)
    return df.withColumns({f"count_{days}d": F.count(F.lit(1)).over(w), f"sum_{days}d": F.sum(col).over(w)})


def group_total(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    return df.withColumn(f"group_total_{col}", F.sum(col).over(Window.partitionBy(*keys)))


def streaks(df: DataFrame, keys: Sequence[str], day: str, min_days: int) -> DataFrame:
    """Maximal runs of consecutive days per key, at least ``min_days`` long (days deduplicated)."""
    days = df.select(*keys, F.to_date(day).alias("_d")).distinct()
    w = Window.partitionBy(*keys).orderBy("_d")
    runs = days.withColumn("_g", F.date_sub("_d", F.row_number().over(w))).groupBy(*keys, "_g").agg(
        F.min("_d").alias("streak_start"), F.max("_d").alias("streak_end"))
    runs = runs.withColumn("days", (F.datediff("streak_end", "streak_start") + 1).cast("int"))
    return runs.filter(F.col("days") >= min_days).drop("_g")


def repeated_values(df: DataFrame, keys: Sequence[str], order: Sequence[Column], col: str, times: int = 3
                    ) -> DataFrame:
    """Rows whose non-NULL value equals the previous ``times - 1`` rows' values."""
    w = Window.partitionBy(*keys).orderBy(*order)
    cond = F.col(col).isNotNull()
    for i in range(1, times):
        cond = cond & (F.lag(col, i).over(w) == F.col(col))
    return df.withColumn("_hit", cond).filter(F.coalesce("_hit", F.lit(False))).drop("_hit")


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[Column], col: str, name: str | None = None
                 ) -> DataFrame:
    """Carry the last non-NULL value forward within each key."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name or f"{col}_filled", F.last(col, ignorenulls=True).over(w))


def every_nth(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 2) -> DataFrame:
    """Deal rows into ``n`` groups in order (row number mod n); ``group == 0`` keeps every n-th row."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("group", F.pmod(F.row_number().over(w) - 1, F.lit(n)))


def range_buckets(df: DataFrame, order: Sequence[str | Column], name: str = "_bucket") -> DataFrame:
    """Deal rows in ``order`` into ranges of about equal size and number these in ``name``.

    Windows over a key can then run per key and bucket, with small summaries carried across the
    borders, and no task's share of a key grows with the table. Range borders are sampled anew each time a plan
    runs, so the rows are written once, to the shared checkpoint folder. Rows equal in ``order`` stay together.
    """
    checkpoint_root(df.sparkSession)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(partitions, *order).withColumn(name, F.spark_partition_id()).checkpoint(eager=True)


def running_total_across_buckets(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column], col: str,
                                 name: str) -> DataFrame:
    """Sum of ``col`` over all rows of ``keys`` up to and including each row's peers in ``order``, per (keys, bucket).

    ``bucket`` must grow with ``order``. Totals of earlier buckets come from one small row per key and bucket.
    """
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys, bucket).agg(F.sum(col).alias("_total"))
    carried = totals.select(*keys, bucket, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rangeBetween(Window.unboundedPreceding, 0)
    return df.withColumn("_within", F.sum(col).over(within)).join(carried, [*keys, bucket]).withColumn(
        name, F.coalesce("_within", F.lit(0)) + F.col("_carried")).drop("_within", "_carried")


def lags_across_buckets(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column], col: str,
                        n: int = 2, prefix: str = "_lag") -> DataFrame:
    """``lag(col, 1..n)`` over ``keys`` in ``order``, computed per (keys, bucket).

    ``bucket`` must be monotone in ``order`` (e.g. a time bucket), so one hot key is
    spread over many tasks. Rows among the first ``n`` of their bucket take their lags
    from a small boundary table holding the first and last ``n`` rows of every bucket,
    ordered across buckets; all other rows use the in-bucket lag.
    """
    keys = list(keys)
    part = Window.partitionBy(*keys, bucket)
    w = part.orderBy(*order)
    numbered = df.withColumn("_rn", F.row_number().over(w)).withColumn("_cnt", F.count(F.lit(1)).over(part))
    for i in range(1, n + 1):
        numbered = numbered.withColumn(f"_in{i}", F.lag(col, i).over(w))
    edge = numbered.filter((F.col("_rn") <= n) | (F.col("_rn") > F.col("_cnt") - n)).select(
        *keys, bucket, "_rn", col)
    we = Window.partitionBy(*keys).orderBy(bucket, "_rn")
    edge = edge.select(*keys, bucket, "_rn", *[F.lag(col, i).over(we).alias(f"_edge{i}") for i in range(1, n + 1)])
    edge = edge.filter(F.col("_rn") <= n)
    j = numbered.join(edge, [*keys, bucket, "_rn"], "left")
    out = j.withColumns({f"{prefix}{i}": F.when(F.col("_rn") > i, F.col(f"_in{i}")).otherwise(F.col(f"_edge{i}"))
                         for i in range(1, n + 1)})
    return out.drop("_rn", "_cnt", *[f"_in{i}" for i in range(1, n + 1)], *[f"_edge{i}" for i in range(1, n + 1)])


def forward_fill_across_buckets(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[Column],
                                order_struct: Column, col: str, name: str) -> DataFrame:
    """Last non-NULL ``col`` so far over ``keys`` in ``order``, computed per (keys, bucket).

    Each bucket's last non-NULL value (by ``order_struct``, a struct of the order
    columns) goes into a small per-bucket summary; a bucket starts from the value
    carried out of the buckets before it.
    """
    keys = list(keys)
    summary = df.groupBy(*keys, bucket).agg(
        F.max(F.when(F.col(col).isNotNull(), F.struct(order_struct.alias("o"), F.col(col).alias("v")))).alias("_b"))
    ws = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, bucket, F.last(F.col("_b.v"), ignorenulls=True).over(ws).alias("_carried"))
    w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    filled = df.withColumn("_within", F.last(col, ignorenulls=True).over(w))
    return filled.join(summary, [*keys, bucket], "left").withColumn(
        name, F.coalesce("_within", "_carried")).drop("_within", "_carried")
