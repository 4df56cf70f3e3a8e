"""Join operators: equi-joins of every kind, size-checked broadcast, skew salting,
self and theta joins, peer counts, ordered pairs and nearest values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.dimensions import bounded_broadcast
from tidewater.operators.windows import forward_fill_across_buckets, range_buckets, running_total_across_buckets

JOIN_KINDS = ("inner", "left", "right", "full", "left_semi", "left_anti", "cross")


def join(left: DataFrame, right: DataFrame, on, how: str = "inner", default: dict | None = None) -> DataFrame:
    """Equi-join on names or an expression; ``default`` fills unmatched columns
    (e.g. a label for left rows without a partner)."""
    if how not in JOIN_KINDS:
        raise ValueError(f"unknown join kind {how}")
    out = left.crossJoin(right) if how == "cross" else left.join(right, on, how)
    if default:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in default.items()})
    return out


def join_broadcast(left: DataFrame, right: DataFrame, on, how: str = "inner", broadcast_right: bool = True,
                   max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast hash join behind a switch and a size check; beyond ``max_rows`` the
    planner's shuffle join is used instead."""
    r = bounded_broadcast(right, max_rows) if broadcast_right else right
    return left.join(r, on, how)


def join_large(left: DataFrame, right: DataFrame, on, how: str = "inner", strategy: str = "merge") -> DataFrame:
    """Large-to-large join with a strategy hint: ``merge`` (sort-merge) or ``shuffle_hash``."""
    return left.join(right.hint(strategy), on, how)


def hot_keys(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding more than ``share`` of the rows, with their row ``count``. At most ``1 / share`` keys can
    qualify, so the result is small by construction and safe to broadcast. The total
    comes from the per-key counts (a scalar subquery), so the data is read once."""
    counts = df.groupBy(key).count()
    total = counts.select(F.sum("count")).scalar()
    return counts.filter(F.col(key).isNotNull() & (F.col("count") > F.lit(share) * total))


def join_salted(big: DataFrame, small: DataFrame, key: str, buckets: int = 16, how: str = "inner",
                share: float = 0.01, salt_rows: int = 1_000_000) -> DataFrame:
    """Equi-join that spreads each hot key of ``big`` over salt values: at least ``buckets``,
    and more for larger keys, so that a salt value holds about ``salt_rows`` rows at most.

    Only keys holding more than ``share`` of ``big``'s rows are salted: their rows get
    a salt from a hash of the whole row, and the matching ``small`` rows are replicated
    once per salt. Other keys keep salt 0. The result equals the plain equi-join.
    """
    salts = F.greatest(F.lit(buckets), F.ceil(F.col("count") / F.lit(salt_rows))).cast("int")
    hot = F.broadcast(hot_keys(big, key, share).select(key, salts.alias("_salts")))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    b = big.join(hot, key, "left").withColumn(
        "_salt", F.coalesce(F.pmod(row_hash, F.col("_salts")).cast("int"), F.lit(0))).drop("_salts")
    s = small.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))).drop("_salts")
    return b.join(s, [key, "_salt"], how).drop("_salt")


def join_self(df: DataFrame, id_col: str, parent_col: str, cond=None, prefix: str = "parent_") -> DataFrame:
    """Each row beside its parent row; ``cond(child, parent)`` filters the pairs."""
    c, p = df.alias("c"), df.alias("p")
    j = c.join(p, F.col(f"c.{parent_col}") == F.col(f"p.{id_col}"), "inner")
    if cond is not None:
        j = j.filter(cond(F.col, lambda n: F.col(f"p.{n}")))
    return j.select(*[F.col(f"c.{x}") for x in df.columns], *[F.col(f"p.{x}").alias(prefix + x) for x in df.columns])


def join_theta(df: DataFrame, keys: Sequence[str], cond) -> DataFrame:
    """Pairs of rows with equal ``keys`` and a residual predicate ``cond(a, b)``."""
    a, b = df.alias("a"), df.alias("b")
    eq = None
    for k in keys:
        e = F.col(f"a.{k}") == F.col(f"b.{k}")
        eq = e if eq is None else eq & e
    return a.join(b, eq & cond(lambda n: F.col(f"a.{n}"), lambda n: F.col(f"b.{n}")), "inner")


def peer_counts(df: DataFrame, id_col: str, group: Column, value: str) -> DataFrame:
    """For each row, how many others of its group have the same value and how many a higher one.

    The answer of a self join on ``a.group = b.group AND a.value <= b.value`` without its pairs: rows are
    counted per group and value first, and the counts of higher values are running sums over ranges of
    values, so a large group is spread over many tasks. Rows without group or value have 0 and count for nobody.
    """
    rows = df.select(F.col(id_col), group.alias("_group"), F.col(value).alias("_value"))
    levels = rows.dropna(subset=["_group", "_value"]).groupBy("_group", "_value").agg(F.count("*").alias("_n"))
    ranges = range_buckets(levels, [F.col("_group"), F.col("_value").desc()])
    higher = running_total_across_buckets(ranges, ["_group"], "_bucket", [F.col("_value").desc()], "_n", "_to_here")
    higher = higher.select("_group", "_value", (F.col("_n") - 1).alias("same"), (F.col("_to_here") - F.col("_n")).alias("higher"))
    return rows.join(higher, ["_group", "_value"], "left").select(
        id_col, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("same", "higher")))


def join_ordered_pairs(df: DataFrame, key: str, time: str, value_cols: Sequence[str] = ()) -> DataFrame:
    """Every earlier/later pair of rows of one key with the elapsed minutes between them."""
    a, b = df.alias("a"), df.alias("b")
    j = a.join(b, (F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col(f"a.{time}") < F.col(f"b.{time}")), "inner")
    minutes = (F.unix_timestamp(F.col(f"b.{time}")) - F.unix_timestamp(F.col(f"a.{time}"))) / 60
    return j.select(F.col(f"a.{key}").alias(key), F.col(f"a.{time}").alias("from_time"),
                    F.col(f"b.{time}").alias("to_time"), minutes.alias("minutes"),
                    *[F.col(f"a.{c}").alias(f"from_{c}") for c in value_cols],
                    *[F.col(f"b.{c}").alias(f"to_{c}") for c in value_cols])


def join_nearest_value(left: DataFrame, right: DataFrame, value: str, key: str | None = None) -> DataFrame:
    """For each left row, the right value closest to it as ``nearest`` (ties to the smaller one), within ``key`` if given.

    The distinct values of both sides are put in order over range partitions. The nearest right
    neighbours below and above come from ``last`` / ``first`` within a partition and are carried across
    its borders, so no pairs are formed and no task holds a whole key. Null values have no neighbour.
    """
    keys = [key] if key else []
    sides = [df.select(*keys, F.col(value).alias("_v"), F.lit(side).alias("_is_right")) for df, side in ((left, False), (right, True))]
    values = sides[0].unionByName(sides[1]).where("_v IS NOT NULL").groupBy(*keys, "_v").agg(F.max("_is_right").alias("_is_right"))
    ranges = range_buckets(values.withColumn("_right", F.when(F.col("_is_right"), F.col("_v"))), [*keys, "_v"])
    below = forward_fill_across_buckets(ranges, keys, "_bucket", [F.col("_v")], F.col("_v"), "_right", "_below")
    backwards = below.withColumn("_bucket", -F.col("_bucket"))
    both = forward_fill_across_buckets(backwards, keys, "_bucket", [F.col("_v").desc()], -F.col("_v"), "_right", "_above")
    lower, upper = F.col("_below"), F.col("_above")
    nearest = F.when(upper.isNull() | (F.col("_v") - lower <= upper - F.col("_v")), lower).otherwise(upper)
    found = both.select(*(F.col(k).alias("_key") for k in keys), F.col("_v"), nearest.alias("nearest"))
    same = [left[value] == found["_v"], *(left[k].eqNullSafe(found["_key"]) for k in keys)]
    return left.join(found, same, "left").select(*left.columns, "nearest")


def subquery_in(left: DataFrame, right: DataFrame, left_col: str, right_col: str, negate: bool = False
                ) -> DataFrame:
    """``IN`` / ``NOT IN`` against another table as a semi / anti join (never collected).

    ``NOT IN`` keeps SQL semantics: if the subquery yields a NULL no row qualifies,
    and a NULL left value never qualifies.
    """
    r = right.select(F.col(right_col).alias("_in_v"))
    if not negate:
        return left.join(r, F.col(left_col) == F.col("_in_v"), "left_semi")
    has_null = r.filter(F.col("_in_v").isNull()).limit(1).count() > 0
    if has_null:
        return left.limit(0)
    return left.filter(F.col(left_col).isNotNull()).join(r, F.col(left_col) == F.col("_in_v"), "left_anti")


def exists(left: DataFrame, right: DataFrame, cond: Column, negate: bool = False) -> DataFrame:
    """Correlated ``EXISTS`` / ``NOT EXISTS`` as a semi / anti join."""
    return left.join(right, cond, "left_anti" if negate else "left_semi")


def join_cross(left: DataFrame, right: DataFrame, max_right_rows: int = 10_000) -> DataFrame:
    """Every pair of rows, for a right side of checked small size (e.g. fixtures between
    a bounded list of teams); larger inputs are refused rather than multiplied."""
    n = right.limit(max_right_rows + 1).count()
    if n > max_right_rows:
        raise ValueError(f"cross join refused: right side exceeds {max_right_rows} rows")
    return left.crossJoin(F.broadcast(right))
