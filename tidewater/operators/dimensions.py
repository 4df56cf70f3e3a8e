"""Dimensional modelling: dense surrogate keys, unknown members, key lookups, fact refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN_KEY = 0
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; beyond the bound the frame is
    returned unchanged and the planner uses a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def dense_number(df: DataFrame, order: Sequence[str | Column], name: str = "_n", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without a single-partition window.

    Rows are range-partitioned on the order and sorted inside each partition; the
    position inside a partition comes from ``monotonically_increasing_id`` and the
    partition's offset from a small per-partition count table (one row per partition,
    broadcast). The tagged rows are checkpointed so counts and positions agree.
    ``order`` must be a total order for the numbering to be repeatable.
    """
    from tidewater.session import checkpoint_root

    order = [F.col(c) if isinstance(c, str) else c for c in order]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    # Range bounds are sampled anew each time the plan runs, so the tagged rows are
    # written once (a reliable checkpoint in the shared folder) and both the counts and
    # the numbering read that same copy; a lost executor re-reads it instead of re-cutting.
    checkpoint_root(df.sparkSession)
    tagged = ranged.withColumn("_mid", mid).withColumn(
        "_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS)).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_off")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + F.lit(start)).cast("bigint"))
        .drop("_mid", "_pid", "_off")
    )


def assign_surrogate_keys(source: DataFrame, natural_key: Sequence[str], key_col: str,
                          existing: DataFrame | None = None) -> DataFrame:
    """Give each natural key a stable surrogate key.

    Keys already in ``existing`` keep their surrogate; new natural keys are numbered in
    natural-key order after the current maximum. Returns ``source`` with ``key_col``.
    """
    natural_key = list(natural_key)
    if existing is None:
        return dense_number(source, natural_key, key_col, start=1)
    known = existing.filter(F.col(key_col) != UNKNOWN_KEY).select(*natural_key, key_col)
    max_key = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("m")).first()["m"]
    matched = null_safe_join(source, known, natural_key, "inner")
    fresh = null_safe_join(source, known.select(*natural_key), natural_key, "left_anti")
    fresh = dense_number(fresh, natural_key, key_col, start=int(max_key) + 1)
    return matched.unionByName(fresh)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on keys where NULL equals NULL; the keys of ``left`` stay."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, same, how).drop(*(f"_right_{k}" for k in keys))


def with_unknown_member(dim: DataFrame, key_col: str, natural_key: str, label: str = "Unknown") -> DataFrame:
    """Add the unknown member: surrogate key 0, natural key ``label``, other columns NULL."""
    schema = dim.schema
    row = []
    for f in schema.fields:
        if f.name == key_col:
            row.append(F.lit(UNKNOWN_KEY).cast(f.dataType).alias(f.name))
        elif f.name == natural_key:
            row.append(F.lit(label).cast(f.dataType).alias(f.name))
        else:
            row.append(F.lit(None).cast(f.dataType).alias(f.name))
    spark = dim.sparkSession
    unknown = spark.range(1).select(*row)
    return dim.filter(F.col(key_col) != UNKNOWN_KEY).unionByName(unknown)


def dim_load(source: DataFrame, natural_key: Sequence[str], key_col: str, existing: DataFrame | None = None,
             unknown_natural_key: str | None = None) -> DataFrame:
    """Load a dimension: stable surrogate keys, attributes from ``source`` (type 1), and
    the unknown member with key 0. Existing members missing from ``source`` are kept."""
    natural_key = list(natural_key)
    keyed = assign_surrogate_keys(source, natural_key, key_col, existing)
    cols = [key_col, *source.columns]
    keyed = keyed.select(*cols)
    if existing is not None:
        kept = null_safe_join(existing.filter(F.col(key_col) != UNKNOWN_KEY), source.select(*natural_key),
                              natural_key, "left_anti").select(*cols)
        keyed = keyed.unionByName(kept)
    if unknown_natural_key is None:
        return keyed
    return with_unknown_member(keyed, key_col, natural_key[0], unknown_natural_key)


def fact_key_lookup(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Swap natural keys for surrogate keys.

    ``lookups`` holds ``(dim, dim_natural_key, fact_natural_key, key_col)``. Each is a
    left join on exact equality; a NULL or unmatched natural key gives key 0.
    """
    out = fact
    for dim, dim_nk, fact_nk, key_col in lookups:
        d = dim.filter(F.col(key_col) != UNKNOWN_KEY).select(
            F.col(dim_nk).alias(f"_lk_{key_col}"), F.col(key_col))
        out = (
            out.join(d, out[fact_nk] == d[f"_lk_{key_col}"], "left")
            .withColumn(key_col, F.coalesce(F.col(key_col), F.lit(UNKNOWN_KEY).cast("bigint")))
            .drop(f"_lk_{key_col}")
        )
    return out


def fact_window_refresh(fact: DataFrame, current: DataFrame, key: str, modified: str, since) -> DataFrame:
    """Delete and reload the refresh window with one key set for both steps.

    The window is the keys whose current row was modified on or after ``since``:
    those fact rows are deleted (anti join) and reloaded from ``current``; other fact
    rows stay. Rerunning with unchanged input changes nothing.
    """
    window_rows = current.filter(F.col(modified) >= F.lit(since))
    window_keys = window_rows.select(key)
    kept = fact.join(window_keys, on=key, how="left_anti")
    return kept.unionByName(window_rows.select(*fact.columns))


def dim_date(spark, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` with ten calendar columns."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 day"))).alias("date"))
    return days.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.dayofmonth("date").alias("day"),
        F.dayofweek("date").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.weekofyear("date").alias("week_of_year"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )
