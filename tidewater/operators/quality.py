"""Data-quality checks.

Row-level checks are fused into one aggregate over the input (one pass), then
turned into one row per check with ``stack``-style ``inline``. A check on a
column the input lacks fails with the row count as its failing figure.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _rows(pairs: list[tuple[str, str, Column]]) -> Column:
    return F.inline(F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(col).alias("column"), expr.cast("bigint").alias("failing"))
        for check, col, expr in pairs
    ]))


def dq_suite(df: DataFrame, config: Mapping, fail: bool = False) -> DataFrame:
    """Run configured checks in one pass: ``null`` (list of columns), ``duplicate``
    (list of columns: rows minus distinct non-NULL values among non-NULL rows) and
    ``range`` (column -> inclusive bounds; NULL is not a failure).

    Returns ``(check, column, failing, passed)``; with ``fail=True`` raises when any
    check fails.
    """
    present = set(df.columns)
    total = F.count(F.lit(1))
    pairs: list[tuple[str, str, Column]] = []
    for c in config.get("null", []):
        pairs.append(("null", c, F.count_if(F.col(c).isNull()) if c in present else total))
    for c in config.get("duplicate", []):
        pairs.append(("duplicate", c, F.count(c) - F.count_distinct(c) if c in present else total))
    for c, (lo, hi) in dict(config.get("range", {})).items():
        pairs.append(("range", c, F.count_if(~F.col(c).between(lo, hi)) if c in present else total))
    result = df.agg(*[e.alias(f"_c{i}") for i, (_, _, e) in enumerate(pairs)])
    result = result.select(_rows([(ch, c, F.col(f"_c{i}")) for i, (ch, c, _) in enumerate(pairs)]))
    result = result.withColumn("passed", F.col("failing") == 0)
    if fail and result.filter(~F.col("passed")).limit(1).count():
        raise ValueError("data quality checks failed")
    return result


def dq_nulls(df: DataFrame, required: Sequence[str]) -> DataFrame:
    return dq_suite(df, {"null": list(required)})


def dq_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows minus distinct keys (key tuples compared as a struct)."""
    if len(keys) == 1:
        return dq_suite(df, {"duplicate": list(keys)})
    k = F.struct(*keys)
    return df.agg((F.count(F.lit(1)) - F.count_distinct(k)).alias("failing")).select(
        F.lit("duplicate").alias("check"), F.lit(",".join(keys)).alias("column"),
        F.col("failing").cast("bigint"), (F.col("failing") == 0).alias("passed"))


def dq_ranges(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    return dq_suite(df, {"range": dict(bounds)})


def dq_orphans(df: DataFrame, ref: DataFrame, fk: str, pk: str) -> DataFrame:
    """Distinct non-NULL foreign keys with no parent row (anti join; nothing collected)."""
    orphans = df.select(F.col(fk).alias("_k")).filter(F.col("_k").isNotNull()).distinct().join(
        ref.select(F.col(pk).alias("_k")), "_k", "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("failing")).select(
        F.lit("orphan").alias("check"), F.lit(fk).alias("column"), F.col("failing").cast("bigint"),
        (F.col("failing") == 0).alias("passed"))


def dq_completeness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column: NULL, blank (empty after trimming), filled and total counts, and
    the percent missing ((NULL + blank) / total, 2 places). One pass."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
                 F.count_if(F.trim(F.col(c)) == "").alias(f"_b{i}")]
    wide = df.agg(*aggs)
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                 F.col(f"_b{i}").alias("blank_count"), F.col("_total").alias("total"))
        for i, c in enumerate(cols)])))
    return long.select(
        "column_name", F.col("null_count").cast("bigint"), F.col("blank_count").cast("bigint"),
        (F.col("total") - F.col("null_count") - F.col("blank_count")).cast("bigint").alias("filled_count"),
        F.col("total").cast("bigint"),
        F.when(F.col("total") > 0, F.round(F.lit(100.0) * (F.col("null_count") + F.col("blank_count"))
                                           / F.col("total"), 2)).alias("pct_missing"),
    )


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.format_string("%.2f", c.cast("double"))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def _distinct_key(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)  # -0.0 and 0.0 are one value
    return c.cast("string")


def dq_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: NULL count, distinct non-NULL count, minimum and maximum as text.

    Values compare in their own type (strings by code point, dates as dates, numbers
    numerically); doubles print with two decimals. NULL counts and extremes come from
    one aggregate; distinct counts from one grouped count over (column, value) pairs,
    which is much cheaper than many exact distinct aggregates in one pass.
    """
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    stats = wide.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(c).alias("column_name"),
                 F.col(f"_n{i}").cast("bigint").alias("null_count"),
                 _as_text(F.col(f"_lo{i}"), types[c]).alias("min_value"),
                 _as_text(F.col(f"_hi{i}"), types[c]).alias("max_value"))
        for i, c in enumerate(cols)])))
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), _distinct_key(F.col(c), types[c]).alias("_v")) for i, c in enumerate(cols)])))
    distinct = (pairs.filter(F.col("_v").isNotNull()).select("_i", "_v").distinct()
                .groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_count")))
    return stats.join(F.broadcast(distinct), "_i", "left").select(
        "column_name", "null_count", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value", "max_value")


def dq_rules(df: DataFrame, rules: Sequence[tuple[str, Column, Column]], keys: Sequence[str] = ()) -> DataFrame:
    """Evaluate named aggregate rules in one pass: each rule is ``(name, value, passes)``
    where ``value`` is an aggregate and ``passes`` a predicate over column ``value``.
    With ``keys``, every group of rows is checked on its own."""
    wide = df.groupBy(*keys).agg(*[v.cast("double").alias(f"_v{i}") for i, (_, v, _) in enumerate(rules)])
    long = wide.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"_v{i}").alias("value"), F.lit(i).alias("_i"))
        for i, (name, _, _) in enumerate(rules)])))
    passed = None
    for i, (_, _, p) in enumerate(rules):
        passed = F.when(F.col("_i") == i, p) if passed is None else passed.when(F.col("_i") == i, p)
    return long.select(*keys, "rule", "value", F.coalesce(passed, F.lit(False)).alias("passed"))


class RuleFailure(RuntimeError):
    pass


def gate(results: DataFrame, passed_col: str = "passed") -> DataFrame:
    """Stop the job when any rule failed; otherwise return the results unchanged."""
    failed = results.filter(~F.col(passed_col)).limit(1).count()
    if failed:
        raise RuleFailure("quality gate failed")
    return results


def dq_schema(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Missing, unexpected and reordered columns, and an empty-table flag."""
    actual = [c.lower() for c in df.columns]
    exp = [c.lower() for c in expected]
    missing = [c for c in exp if c not in actual]
    unexpected = [c for c in actual if c not in exp]
    common_actual = [c for c in actual if c in exp]
    common_expected = [c for c in exp if c in actual]
    reordered = common_actual != common_expected
    empty = df.isEmpty()
    spark = df.sparkSession
    return spark.createDataFrame(
        [("missing", ",".join(missing), not missing), ("unexpected", ",".join(unexpected), not unexpected),
         ("order", "reordered" if reordered else "", not reordered), ("empty", str(empty).lower(), not empty)],
        "check string, detail string, passed boolean")


def dq_date_order(df: DataFrame, start: str, end: str, days_col: str = "days", valid_col: str = "is_valid"
                  ) -> DataFrame:
    """Days from ``start`` to ``end`` (UTC dates); negative is invalid."""
    days = F.datediff(F.to_date(end), F.to_date(start))
    return df.withColumn(days_col, days).withColumn(valid_col, F.col(days_col) >= 0)


def dq_threshold_alert(df: DataFrame, cond: Column, threshold: int, count_col: str = "count") -> DataFrame:
    """One row: how many rows meet ``cond``, the threshold, and whether it is exceeded."""
    return df.agg(F.count_if(cond).alias(count_col)).select(
        F.col(count_col).cast("bigint"), F.lit(threshold).cast("bigint").alias("threshold"),
        (F.col(count_col) > threshold).alias("alert"))


def dq_reconcile_counts(named: Mapping[str, DataFrame], name_col: str = "layer", count_col: str = "row_count"
                        ) -> DataFrame:
    """Row counts of several tables as one small table (a union of one-row aggregates)."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col)).select(F.lit(n).alias(name_col), count_col)
             for n, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_log_errors(lines: DataFrame, token: str = "ERROR", col: str = "value") -> DataFrame:
    """Lines of a text table that contain ``token``."""
    return lines.filter(F.col(col).contains(token))


def dq_skew(df: DataFrame, key: str, threshold: float = 3.0) -> DataFrame:
    """Largest over smallest group size by key; skewed above ``threshold``."""
    sizes = df.groupBy(key).count()
    return sizes.agg(F.max("count").alias("largest"), F.min("count").alias("smallest")).select(
        "largest", "smallest", (F.col("largest") / F.col("smallest")).alias("ratio"),
        (F.col("largest") / F.col("smallest") > threshold).alias("skewed"))


def dq_result_history(results: DataFrame, time_col: str = "run_time", passed_col: str = "passed",
                      n: int = 10) -> tuple[DataFrame, DataFrame]:
    """The latest ``n`` check runs, and the number of failed runs."""
    latest = results.orderBy(F.col(time_col).desc()).limit(n)
    failed = results.agg(F.count_if(~F.col(passed_col)).alias("failed_runs"))
    return latest, failed


TAX_ID_PATTERN = r"^[A-Z]{5}[0-9]{4}[A-Z]$"


def _identifier(col: str) -> Column:
    return F.nullif(F.upper(F.trim(F.col(col))), F.lit(""))


def identifier_summary(df: DataFrame, col: str, pattern: str = TAX_ID_PATTERN) -> DataFrame:
    """One row: all rows, missing (NULL or blank) ones, repeats, and distinct valid and invalid identifiers."""
    ids = df.groupBy(_identifier(col).alias("identifier")).count()
    present, valid = F.col("identifier").isNotNull(), F.col("identifier").rlike(pattern)
    sums = {"total": F.sum("count"), "missing": F.sum(F.when(~present, F.col("count"))),
            "duplicates": F.sum(F.when(present, F.col("count") - 1))}
    return ids.agg(*[F.coalesce(value, F.lit(0)).alias(name) for name, value in sums.items()],
                   F.count_if(valid).alias("valid"), F.count_if(~valid).alias("invalid"))


def dq_identifiers(df: DataFrame, col: str, pattern: str = TAX_ID_PATTERN) -> DataFrame:
    """Trim and upper-case identifiers, drop repeats, flag valid ones by pattern, and
    flag a repeated character run and an ascending digit run as separate warnings."""
    ids = df.select(_identifier(col).alias("identifier")).filter(F.col("identifier").isNotNull()).distinct()
    return ids.select(
        "identifier",
        F.col("identifier").rlike(pattern).alias("is_valid"),
        F.col("identifier").rlike(r"(.)\1\1\1").alias("has_repeated_chars"),
        F.col("identifier").rlike("0123|1234|2345|3456|4567|5678|6789").alias("has_sequence"),
    )


EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"


def dq_contacts(df: DataFrame, email: str | None = None, phone: str | None = None) -> DataFrame:
    """Flag malformed e-mail addresses; standardize phone numbers and blank malformed ones."""
    out = df
    if email:
        out = out.withColumn(f"{email}_valid", F.coalesce(F.col(email).rlike(EMAIL_PATTERN), F.lit(False)))
    if phone:
        out = out.withColumns(phone_check(F.col(phone), f"{phone}_clean", f"{phone}_valid"))
    return out


def phone_check(phone: Column, clean_name: str = "phone_clean", valid_name: str = "phone_valid") -> dict:
    """North-American phone numbers: 10 ASCII digits, or 11 starting with 1 (dropped);
    the first remaining digit is not 0 or 1. Clean form ``ddd-ddd-dddd``."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    ten = F.when(F.length(digits) == 10, digits).when(
        (F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10))
    valid = ten.isNotNull() & ~F.substring(ten, 1, 1).isin("0", "1")
    valid = F.coalesce(valid, F.lit(False))
    clean = F.when(valid, F.concat_ws("-", F.substring(ten, 1, 3), F.substring(ten, 4, 3), F.substring(ten, 7, 4)))
    return {clean_name: clean, valid_name: valid}
