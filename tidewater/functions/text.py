"""Column helpers for strings, codes and money."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of claim statuses and payor types.
CLAIM_STATUSES = ("Pending", "Approved", "Rejected", "Paid", "Denied")
PAYOR_TYPES = ("Government", "Private", "Self-pay")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical(c: str | Column, choices: Sequence[str]) -> Column:
    """Trim, then map a value matching one of ``choices`` ignoring case to that spelling.

    Other values are returned trimmed as written; NULL stays NULL.
    """
    t = F.trim(col_(c))
    expr = None
    for choice in choices:
        cond = F.upper(t) == F.lit(choice.upper())
        expr = F.when(cond, F.lit(choice)) if expr is None else expr.when(cond, F.lit(choice))
    return expr.otherwise(t)


def money(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Double amount to ``decimal(precision, scale)``, rounded half up; NULL if it overflows."""
    return F.round(col_(c), scale).try_cast(f"decimal({precision},{scale})")


def blank_to_null(c: str | Column) -> Column:
    """Empty-after-trim text becomes NULL."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


def clean_string(c: str | Column) -> Column:
    """Trim, lower-case, and turn empty text into NULL."""
    return F.nullif(F.lower(F.trim(col_(c))), F.lit(""))


def digits_only(c: str | Column) -> Column:
    """The ASCII digits of a value, in order."""
    return F.regexp_replace(col_(c), "[^0-9]", "")


def parse_amount(c: str | Column) -> Column:
    """Text such as ``$1,234.50`` or ``12.00 USD`` to double; NULL when not a number."""
    stripped = F.regexp_replace(col_(c), r"[$,]| USD$", "")
    return stripped.try_cast("double")


def parse_scaled_amount(c: str | Column) -> Column:
    """Text such as ``$78.90``, ``10k`` or ``2.5M`` to double; NULL when not a number."""
    s = F.lower(F.regexp_replace(F.trim(col_(c)), r"[$,\s]", ""))
    num = F.regexp_extract(s, r"^(-?[0-9]*\.?[0-9]+)([km]?)$", 1)
    unit = F.regexp_extract(s, r"^(-?[0-9]*\.?[0-9]+)([km]?)$", 2)
    factor = F.when(unit == "k", F.lit(1000.0)).when(unit == "m", F.lit(1_000_000.0)).otherwise(F.lit(1.0))
    return F.when(num != "", num.try_cast("double") * factor)


def first_upper_rest_lower(c: str | Column) -> Column:
    """Upper-case first letter, the rest lower case."""
    x = col_(c)
    return F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1 << 30)))


def normalize_name(name: str, case: str = "lower") -> str:
    """Column name with spaces and illegal characters replaced by ``_``."""
    import re

    out = re.sub(r"[^0-9A-Za-z_]", "_", name.strip())
    return out.lower() if case == "lower" else out.upper() if case == "upper" else out
