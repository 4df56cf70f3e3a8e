"""Aggregate operators. All are DataFrame aggregates, so Spark combines partial
results map-side before the shuffle; nothing collects a group into one row except
where the result is the collection itself (``collect_values``, ``listagg``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def agg_global(df: DataFrame, col: str) -> DataFrame:
    """Whole-table count, sum, mean, min and max of ``col``."""
    return df.agg(F.count(F.lit(1)).alias("count"), F.sum(col).alias("sum"), F.avg(col).alias("mean"),
                  F.min(col).alias("min"), F.max(col).alias("max"))


def agg_metrics(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Row count, sum and mean per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), F.sum(value).alias("sum"),
                                 F.avg(value).alias("mean"))


def agg_spread(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mean, min, max, count and sample standard deviation (NULL for one row) per group."""
    return df.groupBy(*keys).agg(F.avg(value).alias("mean"), F.min(value).alias("min"), F.max(value).alias("max"),
                                 F.count(value).alias("count"), F.stddev_samp(value).alias("stddev"))


def conditional_ratio(df: DataFrame, key: str, action: str, hit: str, miss: str, name: str = "ctr",
                      places: int = 2) -> DataFrame:
    """hits / (hits + misses) per key, rounded; NULL when the divisor is 0."""
    hits = F.count_if(F.col(action) == hit)
    misses = F.count_if(F.col(action) == miss)
    return df.groupBy(key).agg(F.round(F.try_divide(hits, hits + misses), places).alias(name))


def agg_having(df: DataFrame, keys: Sequence[str], min_count: int) -> DataFrame:
    """Groups with at least ``min_count`` rows (duplicate keys when ``min_count`` is 2)."""
    return df.groupBy(*keys).count().filter(F.col("count") >= min_count)


def count_distinct(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(f"distinct_{col}"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency table, most common first (ties by value)."""
    return df.groupBy(col).count().orderBy(F.col("count").desc(), F.col(col).asc_nulls_last())


def histogram(df: DataFrame, entity: str, name: str = "events") -> DataFrame:
    """How many entities have each event count."""
    per = df.groupBy(entity).agg(F.count(F.lit(1)).alias(name))
    return per.groupBy(name).agg(F.count(F.lit(1)).alias("entities"))


def collect_values(df: DataFrame, keys: Sequence[str], col: str, distinct: bool = False) -> DataFrame:
    """Values of each group as a sorted array beside the row count."""
    coll = F.collect_set(col) if distinct else F.collect_list(col)
    return df.groupBy(*keys).agg(F.array_sort(coll).alias(f"{col}_values"), F.count(F.lit(1)).alias("count"))


def listagg(df: DataFrame, keys: Sequence[str], col: str, order: str | None = None, sep: str = ",") -> DataFrame:
    """Values of each group as one delimited string in a total order (by ``order``, then value)."""
    o = order or col
    pairs = F.array_sort(F.collect_list(F.struct(F.col(o).alias("o"), F.col(col).cast("string").alias("v"))))
    return df.groupBy(*keys).agg(F.array_join(F.transform(pairs, lambda p: p["v"]), sep).alias(f"{col}_list"))


def top_quantile(df: DataFrame, col: str, q: float = 0.9, accuracy: int = 10_000) -> DataFrame:
    """Rows at or above the approximate ``q`` quantile (a scalar subquery over a sketch)."""
    t = df.select(F.percentile_approx(col, q, accuracy).alias("t"))
    return df.filter(F.col(col) >= t.scalar())


def max_unique(df: DataFrame, col: str) -> DataFrame:
    """The largest value that occurs exactly once (NULL if none)."""
    once = df.groupBy(col).count().filter("count = 1")
    return once.agg(F.max(col).alias(f"max_unique_{col}"))


def word_count(df: DataFrame, col: str, pattern: str = r"[^\p{L}\p{Nd}]+") -> DataFrame:
    """Occurrences of each lower-cased word of a text column."""
    words = df.select(F.explode(F.split(F.col(col), pattern)).alias("w")).filter(F.col("w") != "")
    return words.groupBy(F.lower("w").alias("word")).agg(F.count(F.lit(1)).alias("occurrences"))


def standings(matches: DataFrame, home: str, away: str, home_score: str, away_score: str) -> DataFrame:
    """Played, won, lost and drawn per team from two-sided match rows."""
    sides = matches.select(F.inline(F.array(
        F.struct(F.col(home).alias("team"), F.col(home_score).alias("f"), F.col(away_score).alias("a")),
        F.struct(F.col(away).alias("team"), F.col(away_score).alias("f"), F.col(home_score).alias("a")))))
    return sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(F.col("f") > F.col("a")).alias("won"),
        F.count_if(F.col("f") < F.col("a")).alias("lost"), F.count_if(F.col("f") == F.col("a")).alias("drawn"))


def ohlc(df: DataFrame, keys: Sequence[str], ts: str, value: str, tie: str | None = None) -> DataFrame:
    """Open, high, low, close and count per key and UTC day."""
    order = F.struct(ts, tie) if tie else F.col(ts)
    return df.filter(F.col(ts).isNotNull() & F.col(value).isNotNull()).groupBy(
        *keys, F.to_date(ts).alias("day")).agg(
        F.min_by(value, order).alias("open"), F.max(value).alias("high"), F.min(value).alias("low"),
        F.max_by(value, order).alias("close"), F.count(F.lit(1)).alias("count"))


def named_measures(df: DataFrame, dimensions: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Named measures by any chosen dimensions."""
    return df.groupBy(*dimensions).agg(*[expr.alias(name) for name, expr in measures.items()])


def pivot(df: DataFrame, keys: Sequence[str], pivot_col: str, values: Sequence, agg: Column) -> DataFrame:
    """Row values become columns; the value list is given, so no extra pass finds it."""
    return df.groupBy(*keys).pivot(pivot_col, list(values)).agg(agg)


def unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "name", value: str = "value",
            keep_nulls: bool = True) -> DataFrame:
    """Columns become (name, value) rows; NULL values kept unless ``keep_nulls`` is false."""
    out = df.select(*ids, F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in cols])))
    return out if keep_nulls else out.filter(F.col(value).isNotNull())


def unpivot_distinct(df: DataFrame, ids: Sequence[str], cols: Sequence[str], value: str = "value") -> DataFrame:
    """Several columns become distinct non-NULL (ids, value) rows."""
    return unpivot(df, ids, cols, "_name", value, keep_nulls=False).drop("_name").distinct()


def monthly_retention(df: DataFrame, user: str, date: str) -> DataFrame:
    """Percent of one month's active users active again in the next, labelled by the return month."""
    activity = df.filter(F.col(date).isNotNull()).select(user, F.trunc(F.to_date(date), "month").alias("month")).distinct()
    w = Window.partitionBy(user).orderBy("month")
    flagged = activity.withColumn("_back", F.lag("month").over(w) == F.add_months("month", -1))
    retained = flagged.groupBy("month").agg(F.count_if("_back").alias("retained"))
    prev = activity.groupBy(F.add_months("month", 1).alias("month")).agg(F.count(F.lit(1)).alias("active_prev"))
    last = activity.agg(F.max("month").alias("last"))
    out = prev.join(retained, "month", "left").join(last, F.col("month") <= F.col("last"))
    return out.select("month", "active_prev", F.coalesce("retained", F.lit(0)).alias("retained"),
                      F.round(F.lit(100.0) * F.coalesce("retained", F.lit(0)) / F.col("active_prev"), 2)
                      .alias("retention_pct"))


agg_standings = standings
