"""Parsing landed claim CSV lines against the declared claim schema.

Input rows are ``(file_name, line_no, line, header)``: one row per physical line,
with the file's own header line beside it. Parsing is all JVM expressions: fields
are split on commas outside double quotes, located by name in the file's header
(so files that gained a column parse with the same code), then typed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import parse_amount

CLAIM_FILE_COLUMNS = ["ClaimID", "TransactionID", "PatientID", "EncounterID", "ProviderID", "DeptID",
                      "ServiceDate", "ClaimDate", "PayorID", "ClaimAmount", "PaidAmount", "ClaimStatus",
                      "PayorType", "Deductible", "Coinsurance", "Copay", "InsertDate", "ModifiedDate"]
OPTIONAL_COLUMNS = ["ReferralID"]
DATE_COLUMNS = ("ServiceDate", "ClaimDate", "InsertDate", "ModifiedDate")
MONEY_COLUMNS = ("ClaimAmount", "PaidAmount", "Deductible", "Coinsurance", "Copay")
# Date spellings accepted in claim files, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy", "yyyyMMdd")
COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
TRAILER_PREFIX = "TRAILER,"

CLAIM_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c in DATE_COLUMNS else T.DoubleType() if c in MONEY_COLUMNS
                   else T.StringType()) for c in CLAIM_FILE_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in OPTIONAL_COLUMNS]
)


def with_headers(lines: DataFrame) -> DataFrame:
    """Attach each file's header (its line 1) to every line of the file.

    The header table has one row per file; adaptive execution broadcasts it when its
    measured size is small and joins by shuffle otherwise, without a second pass over
    the lines to size it.
    """
    headers = lines.filter(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    return lines.join(headers, "file_name", "left")


def is_data_line(line: Column, header: Column) -> Column:
    """Not a header (after trimming), not blank, not a TRAILER line."""
    t = F.trim(line)
    return ~((t == F.trim(header)) | (t == "") | line.startswith(TRAILER_PREFIX))


def data_lines(lines_with_header: DataFrame) -> DataFrame:
    return lines_with_header.filter(F.coalesce(is_data_line(F.col("line"), F.col("header")), F.lit(False)))


def _unquote(v: Column) -> Column:
    quoted = v.startswith('"') & v.endswith('"') & (F.length(v) >= 2)
    return F.when(quoted, F.replace(F.substring(v, 2, F.length(v) - 2), F.lit('""'), F.lit('"'))).otherwise(v)


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate the projection below once per row.

    Passing the row through a one-element ``inline`` turns its columns into plain
    attributes, so the optimizer cannot copy an expensive expression (a regex split,
    an array built by a lambda) into every later reference to it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_date_multi(v: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """First of ``formats`` that reads ``v`` as a real calendar date, else NULL."""
    return F.coalesce(*[F.try_to_date(v, f) for f in formats])


def parse_claim_lines(rows: DataFrame, columns: Sequence[str] = tuple(CLAIM_FILE_COLUMNS + OPTIONAL_COLUMNS)
                      ) -> DataFrame:
    """Type each data line; adds ``_good`` (passes every rule) beside the typed columns.

    A line is good when its field count equals its header's, ClaimID is not blank,
    and every non-empty date and money field parses. Empty fields and the text NULL
    are NULL. Strings are kept as written.
    """
    split = materialize(rows.withColumns({
        "_f": F.split(F.col("line"), COMMA_OUTSIDE_QUOTES, -1),
        "_h": F.split(F.trim(F.col("header")), ",", -1),
    }))
    wanted = F.array(*[F.lit(c) for c in columns])
    # One array of raw values in ``columns`` order, located by name in the file's header.
    located = F.transform(wanted, lambda c: F.get(F.col("_f"), F.array_position(F.col("_h"), c).cast("int") - 1))

    def _clean(v: Column) -> Column:
        u = _unquote(v)
        return F.when((u == "") | (u == "NULL"), F.lit(None)).otherwise(u)

    staged = materialize(split.withColumns({
        "_v": F.transform(located, _clean),
        "_n_ok": F.size("_f") == F.size("_h"),
    }).drop("_f", "_h"))
    raw = {c: F.get(F.col("_v"), i) for i, c in enumerate(columns)}
    typed: dict[str, Column] = {}
    ok = F.col("_n_ok")
    for c in columns:
        if c in DATE_COLUMNS:
            typed[c] = parse_date_multi(raw[c])
        elif c in MONEY_COLUMNS:
            typed[c] = parse_amount(raw[c])
        else:
            typed[c] = raw[c]
        if c in DATE_COLUMNS or c in MONEY_COLUMNS:
            ok = ok & (raw[c].isNull() | typed[c].isNotNull())
    claim_id_ok = F.coalesce(F.trim(raw["ClaimID"]) != "", F.lit(False))
    ok = F.coalesce(ok & claim_id_ok, F.lit(False))
    return staged.select(*rows.columns, *[typed[c].alias(c) for c in columns], ok.alias("_good"))


def split_good_bad(parsed: DataFrame, columns: Sequence[str] = tuple(CLAIM_FILE_COLUMNS + OPTIONAL_COLUMNS)
                   ) -> tuple[DataFrame, DataFrame]:
    """Good rows as typed claims with lineage; bad lines with file, number and raw text."""
    good = parsed.filter("_good").select(*columns, F.col("file_name").alias("source_file"),
                                         F.col("line_no").cast("int").alias("line_no"))
    bad = parsed.filter(~F.col("_good")).select(F.col("file_name").alias("source_file"),
                                                F.col("line_no").cast("int").alias("line_no"), "line")
    return good, bad


def header_columns(lines: DataFrame) -> list[str]:
    """Union of all header columns in first-seen order (by file time, file name, position).

    The result has one entry per distinct column name, so collecting it is bounded by
    the width of the layout, not by the data.
    """
    hdr = lines.filter(F.col("line_no") == 1).select(
        "file_name", "file_modified", F.posexplode(F.split(F.trim("line"), ",", -1)).alias("pos", "name"))
    first = hdr.groupBy("name").agg(F.min(F.struct("file_modified", "file_name", "pos")).alias("_k"))
    return [r["name"] for r in first.orderBy("_k").collect()]
