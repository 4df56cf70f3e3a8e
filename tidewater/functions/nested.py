"""Arrays, maps, structs and JSON: build, index, explode and flatten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def array_build(*cols: str) -> Column:
    return F.array(*[F.col(c) for c in cols])


def array_to_columns(df: DataFrame, col: str, n: int, prefix: str | None = None) -> DataFrame:
    """One column per element, padded with NULL (``get`` never raises past the end)."""
    p = prefix or f"{col}_"
    return df.withColumns({f"{p}{i}": F.get(F.col(col), i) for i in range(n)})


def array_filter(col: str, pred) -> Column:
    return F.filter(F.col(col), pred)


def explode_array(df: DataFrame, col: str, name: str | None = None, outer: bool = False,
                  positions: bool = False) -> DataFrame:
    """One row per element; ``outer`` keeps rows with NULL or empty arrays; ``positions``
    adds the 0-based index. Nested arrays explode one level per call."""
    n = name or col
    if positions:
        gen = F.posexplode_outer(col) if outer else F.posexplode(col)
        return df.select("*", gen.alias(f"{n}_pos", n if n != col else f"{n}_item"))
    gen = F.explode_outer(col) if outer else F.explode(col)
    return df.withColumn(n, gen) if n == col else df.select("*", gen.alias(n))


def explode_delimited(df: DataFrame, col: str, sep: str = ",", name: str = "item") -> DataFrame:
    """One row per trimmed, non-empty item of a delimited string."""
    return df.select("*", F.explode(F.split(F.col(col), sep)).alias("_x")).withColumn(
        name, F.trim("_x")).filter(F.col(name) != "").drop("_x")


def explode_sequence(df: DataFrame, n_col: str | None = None, start: str | None = None, end: str | None = None,
                     name: str = "value") -> DataFrame:
    """Repeat each row ``n_col`` times, or emit one row per day from ``start`` to ``end``."""
    if n_col:
        return df.select("*", F.explode(F.sequence(F.lit(1), F.col(n_col))).alias(name))
    return df.select("*", F.explode(F.sequence(F.col(start), F.col(end), F.expr("interval 1 day"))).alias(name))


def map_to_columns(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Look map keys up as columns; a missing key gives NULL."""
    return df.withColumns({k: F.col(col).getItem(k) for k in keys})


def map_to_rows(df: DataFrame, col: str, key: str = "key", value: str = "value") -> DataFrame:
    return df.select("*", F.explode(F.col(col)).alias(key, value))


def struct_flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields as flat columns named by their path (arrays are kept)."""
    def walk(schema: T.StructType, path: list[str]):
        for f in schema.fields:
            p = path + [f.name]
            if isinstance(f.dataType, T.StructType):
                yield from walk(f.dataType, p)
            else:
                yield F.col(".".join(f"`{x}`" for x in p)).alias(sep.join(p))
    return df.select(*walk(df.schema, []))


def nested_array_extract(c: Column, *fields: str) -> Column:
    """A field of the first element of a (nested) array of structs; NULL when empty."""
    out = c
    for f in fields:
        out = F.get(out, 0)[f] if not f.startswith("[") else out
    return out


def json_keys(df: DataFrame, col: str) -> DataFrame:
    """Keys of each JSON object record."""
    return df.withColumn(f"{col}_keys", F.json_object_keys(F.col(col)))


def hash_row(cols: Sequence[str]) -> Column:
    """SHA-256 fingerprint of chosen columns; NULL is encoded distinctly from empty text."""
    parts = [F.coalesce(F.concat(F.lit("v:"), F.col(c).cast("string")), F.lit("\u0000")) for c in cols]
    return F.sha2(F.concat_ws("\u001f", *parts), 256)
