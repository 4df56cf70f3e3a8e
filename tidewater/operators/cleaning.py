"""Projection, filtering and cleaning operators. Each is one projection or filter, so
Catalyst pushes predicates and column pruning into the scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import clean_string, normalize_name

MISSING_TOKENS = ("", "blank", "n/a", "null", "none")


def project(df: DataFrame, exprs: Sequence[str | Column] | None = None, add: Mapping[str, Column] | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    """Select by name or expression, add constants or derived columns, drop columns."""
    out = df.select(*[F.expr(e) if isinstance(e, str) and not e.isidentifier() else e for e in exprs]) if exprs else df
    if add:
        out = out.withColumns(dict(add))
    return out.drop(*drop) if drop else out


def normalize_column_names(df: DataFrame, case: str = "lower") -> DataFrame:
    """Spaces and illegal characters to ``_``, then a case; colliding names are rejected."""
    names = [normalize_name(c, case) for c in df.columns]
    if len(set(n.lower() for n in names)) != len(names):
        raise ValueError(f"normalized column names collide: {names}")
    return df.toDF(*names)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Expected columns in the expected order and types; missing ones become typed NULLs."""
    present = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(present[f.name.lower()]).cast(f.dataType) if f.name.lower() in present
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def cast_columns(df: DataFrame, types: Mapping[str, str], safe: bool = True) -> DataFrame:
    """Cast columns; with ``safe`` a value that does not convert becomes NULL."""
    return df.withColumns({c: (F.col(c).try_cast(t) if safe else F.col(c).cast(t)) for c, t in types.items()})


def filter_predicates(df: DataFrame, cond: Column | str) -> DataFrame:
    return df.filter(cond)


def filter_in_between(df: DataFrame, col: str, values: Sequence | None = None, bounds: tuple | None = None,
                      negate: bool = False) -> DataFrame:
    """Membership in a short literal list (or its negation), or an inclusive range."""
    cond = F.col(col).isin(*values) if values is not None else F.col(col).between(*bounds)
    return df.filter(~cond if negate else cond)


def filter_null_aware(df: DataFrame, col: str, value=None, keep_nulls_on_not_equal: bool = True) -> DataFrame:
    """``IS NULL`` when ``value`` is None, else "not equal" that keeps NULL rows."""
    if value is None:
        return df.filter(F.col(col).isNull())
    cond = ~F.col(col).eqNullSafe(F.lit(value)) if keep_nulls_on_not_equal else F.col(col) != value
    return df.filter(cond)


def filter_patterns(df: DataFrame, col: str, prefix: str | None = None, suffix: str | None = None,
                    contains: str | None = None, like: str | None = None, regex: str | None = None,
                    min_length: int | None = None) -> DataFrame:
    c = F.col(col)
    cond = F.lit(True)
    if prefix is not None:
        cond = cond & c.startswith(prefix)
    if suffix is not None:
        cond = cond & c.endswith(suffix)
    if contains is not None:
        cond = cond & c.contains(contains)
    if like is not None:
        cond = cond & c.like(like)
    if regex is not None:
        cond = cond & c.rlike(regex)
    if min_length is not None:
        cond = cond & (F.length(c) >= min_length)
    return df.filter(cond)


def case_when(cases: Sequence[tuple[Column, object]], default=None) -> Column:
    """Bands or code mappings: the first true condition wins."""
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def replace_values(df: DataFrame, mapping: Mapping, subset: Sequence[str] | None = None) -> DataFrame:
    """Simultaneous substitution (a swap works: each value is replaced once)."""
    cols = subset or df.columns
    out = {}
    for c in cols:
        expr = None
        for old, new in mapping.items():
            expr = F.when(F.col(c) == old, F.lit(new)) if expr is None else expr.when(F.col(c) == old, F.lit(new))
        out[c] = expr.otherwise(F.col(c))
    return df.withColumns(out)


def fill_nulls(df: DataFrame, defaults: Mapping[str, object], blanks_too: bool = False) -> DataFrame:
    """Per-column defaults for NULL (and optionally blank) values."""
    out = {}
    for c, v in defaults.items():
        col = F.nullif(F.trim(F.col(c)), F.lit("")) if blanks_too else F.col(c)
        out[c] = F.coalesce(col, F.lit(v))
    return df.withColumns(out)


def first_non_null(*cols: str) -> Column:
    return F.coalesce(*[F.col(c) for c in cols])


def drop_nulls(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how=how, subset=list(subset) if subset else None)


def split_incomplete_rows(df: DataFrame, cols: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(complete rows, rows with any NULL in ``cols``)."""
    any_null = F.lit(False)
    for c in cols or df.columns:
        any_null = any_null | F.col(c).isNull()
    return df.filter(~any_null), df.filter(any_null)


def clean_strings(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim, lower-case, empty to NULL."""
    return df.withColumns({c: clean_string(c) for c in cols})


def standardize_missing(df: DataFrame, cols: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Spellings of "missing" ('', 'blank', 'N/A', ...) become NULL."""
    return df.withColumns({c: F.when(F.lower(F.trim(F.col(c))).isin(*tokens), F.lit(None)).otherwise(F.col(c))
                           for c in cols})


def strip_characters(df: DataFrame, cols: Sequence[str], pattern: str = r"[^0-9A-Za-z ]", title: bool = True
                     ) -> DataFrame:
    """Remove characters matching ``pattern``, collapse spaces, optionally title-case."""
    out = {}
    for c in cols:
        v = F.trim(F.regexp_replace(F.regexp_replace(F.col(c), pattern, ""), r"\s+", " "))
        out[c] = F.initcap(v) if title else v
    return df.withColumns(out)


def dedup_rows(df: DataFrame, subset: Sequence[str] | None = None, order: Sequence[Column] | None = None
               ) -> DataFrame:
    """Distinct rows, or one row per key; with ``order`` the first row per key under it."""
    if not subset:
        return df.distinct()
    if order:
        from tidewater.operators.changes import latest_per_key

        return latest_per_key(df, subset, order)
    return df.dropDuplicates(list(subset))


def sample_rows(df: DataFrame, fraction: float, seed: int = 42, key: str | None = None) -> DataFrame:
    """Random sample; with ``key`` a seeded hash threshold, independent of partitioning."""
    if key is None:
        return df.sample(fraction=fraction, seed=seed)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return df.filter(u < fraction)


def sql_parameterized(spark: SparkSession, sql: str, frames: Mapping[str, DataFrame] | None = None,
                      args: Mapping[str, object] | None = None) -> DataFrame:
    """SQL over DataFrames passed by name (``{name}`` placeholders) with named parameters
    (``:param``), so values are bound, never spliced into the text."""
    return spark.sql(sql, args=dict(args or {}), **dict(frames or {}))
