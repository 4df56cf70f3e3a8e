"""Privacy transforms: masks, hashes, keyed encryption, role-based masking, row
entitlements and tag-driven protection.

These produce protected copies or views for a principal passed as an argument.
They are transforms, not access control: whoever can read the source files can
read the clear values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.dimensions import bounded_broadcast

FIXED_MASK = "***_***_****"


def mask_hash(c: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 value; NULL stays NULL."""
    return F.sha2(c, 256)


def mask_all_digits(c: Column, char: str = "X") -> Column:
    return F.regexp_replace(c, "[0-9]", char)


def mask_digits_keep_last(c: Column, keep: int = 4, char: str = "X") -> Column:
    """Replace every ASCII digit except the last ``keep`` digits; other characters stay."""
    return F.regexp_replace(c, f"[0-9](?=(?:[^0-9]*[0-9]){{{keep}}})", char)


def ssn_last_four(c: Column) -> Column:
    """'XXX-XX-' and the last four digits; NULL when fewer than four digits."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(F.length(digits) >= 4, F.concat(F.lit("XXX-XX-"), F.substring(digits, -4, 4)))


def mask_partial(df: DataFrame, cols: Sequence[str], keep_last: int | None = 4) -> DataFrame:
    """Hide all digits, or all but the last ``keep_last`` digits, of the given columns."""
    f = (lambda c: mask_all_digits(F.col(c))) if keep_last is None else (
        lambda c: mask_digits_keep_last(F.col(c), keep_last))
    return df.withColumns({c: f(c) for c in cols})


def hash_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: mask_hash(F.col(c)) for c in cols})


def encrypt_columns(df: DataFrame, cols: Sequence[str], key: str, suffix: str = "_enc") -> DataFrame:
    """AES-GCM encryption (Spark's ``aes_encrypt``), base64 text. ``key`` is 16, 24 or 32 bytes."""
    k = F.lit(key)
    return df.withColumns({f"{c}{suffix}": F.base64(F.aes_encrypt(F.col(c).cast("string"), k, F.lit("GCM")))
                           for c in cols})


def decrypt_columns(df: DataFrame, cols: Sequence[str], key: str, suffix: str = "_enc") -> DataFrame:
    """Undo :func:`encrypt_columns` for authorized jobs holding the key."""
    k = F.lit(key)
    return df.withColumns({c: F.aes_decrypt(F.unbase64(F.col(f"{c}{suffix}")), k, F.lit("GCM")).cast("string")
                           for c in cols})


def is_member(groups: DataFrame, principal: str, group: str, user_col: str = "user_email",
              group_col: str = "group") -> bool:
    """Whether ``principal`` belongs to ``group`` (a filtered existence check)."""
    return groups.filter((F.col(user_col) == principal) & (F.col(group_col) == group)).limit(1).count() > 0


def mask_by_role(df: DataFrame, cols: Sequence[str], groups: DataFrame, principal: str,
                 clear_group: str = "admin", mask: str = FIXED_MASK) -> DataFrame:
    """Clear values for members of ``clear_group``; a fixed mask for everyone else."""
    if is_member(groups, principal, clear_group):
        return df
    return df.withColumns({c: F.lit(mask) for c in cols})


def filter_by_entitlement(df: DataFrame, col: str, grants: DataFrame, principal: str,
                          user_col: str = "user_email", value_col: str = "claim_status") -> DataFrame:
    """Rows whose ``col`` equals a value granted to ``principal`` (exactly; NULL never
    matches). A principal without grants sees no rows. The grant list is size-checked
    before it is broadcast into a semi join."""
    mine = grants.filter(F.col(user_col) == principal).select(F.col(value_col).alias("_granted")).distinct()
    return df.join(bounded_broadcast(mine), F.col(col) == F.col("_granted"), "left_semi")


def tag_columns(df: DataFrame, tags: Mapping[str, str], key: str = "sensitivity") -> DataFrame:
    """Attach a sensitivity tag to columns as field metadata."""
    return df.select(*[F.col(c).alias(c, metadata={key: tags[c]}) if c in tags else F.col(c) for c in df.columns])


def tagged_columns(df: DataFrame, key: str = "sensitivity") -> dict[str, str]:
    return {f.name: f.metadata[key] for f in df.schema.fields if key in (f.metadata or {})}


def protect_tagged_columns(df: DataFrame, rules: Mapping[str, Mapping], groups: DataFrame, principal: str,
                           key: str = "sensitivity") -> DataFrame:
    """Apply the rule of each tag to every column carrying it, for ``principal``.

    A rule may give ``clear_group`` (members see clear values), ``mask`` (a function
    from Column to Column for everyone else) and ``row_filter`` (a function from
    Column to a predicate applied to rows for non-members). Row filters run first.
    A tag without a rule, or with neither mask nor filter for non-members, hides the column as NULL.
    """
    out = df
    tags = tagged_columns(df, key)
    for col, tag in tags.items():
        rule = rules.get(tag)
        if not rule:
            continue
        member = rule.get("clear_group") and is_member(groups, principal, rule["clear_group"])
        if member:
            continue
        if rule.get("row_filter") is not None:
            out = out.filter(F.coalesce(rule["row_filter"](F.col(col)), F.lit(False)))
    for col, tag in tags.items():
        rule = rules.get(tag) or {}
        if rule.get("clear_group") and is_member(groups, principal, rule["clear_group"]):
            continue
        if rule.get("mask") is not None:
            out = out.withColumn(col, rule["mask"](F.col(col)))
        elif rule.get("row_filter") is None:
            out = out.withColumn(col, F.lit(None).cast(out.schema[col].dataType))
    return out
