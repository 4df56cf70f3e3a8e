"""Date and time helpers. All arithmetic is in the session time zone (UTC)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date spellings tried in order; the month comes first in ambiguous ones.
DATE_FORMATS = ("yyyy-MM-dd", "MM-dd-yyyy", "dd-MM-yyyy", "MM/dd/yyyy", "dd/MM/yyyy", "yyyy/MM/dd", "dd/MMM/yyyy",
                "MMMM dd, yyyy", "dd MMMM yyyy", "dd MMM yyyy", "dd-MMM-yyyy", "MMM dd, yyyy", "yyyyMMdd", "dd.MM.yyyy")


def parse_date(c: Column, fmt: str = "yyyy-MM-dd") -> Column:
    return F.try_to_date(c, fmt)


def parse_timestamp(c: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.try_to_timestamp(c, F.lit(fmt))


def parse_date_multi(c: Column, formats: Sequence[str] = DATE_FORMATS, century: int | None = None) -> Column:
    """First format that reads the value as a real date, else NULL. With ``century``,
    two-digit years (``yy``) are placed in that century instead of 20xx."""
    parsed = F.coalesce(*[F.try_to_date(c, f) for f in formats])
    if century is None:
        return parsed
    short = F.coalesce(F.try_to_date(c, "MM/dd/yy"), F.try_to_date(c, "dd-MM-yy"))
    fixed = F.make_date(F.lit(century) + F.year(short) % 100, F.month(short), F.dayofmonth(short))
    return F.coalesce(parsed, fixed)


def date_parts(c: Column) -> dict[str, Column]:
    """Calendar fields; Sunday is day 1 of the week."""
    return {"year": F.year(c), "quarter": F.quarter(c), "month": F.month(c), "day": F.dayofmonth(c),
            "day_of_week": F.dayofweek(c), "day_of_year": F.dayofyear(c), "week_of_year": F.weekofyear(c),
            "hour": F.hour(c)}


def render(c: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Render dates; ``MMMM`` gives month names and ``EEEE`` day names."""
    return F.date_format(c, pattern)


def shift(c: Column, days: int = 0, months: int = 0) -> Column:
    out = F.add_months(c, months) if months else c
    return F.date_add(out, days) if days else out


def days_between(end: Column, start: Column) -> Column:
    return F.datediff(end, start)


def months_between(end: Column, start: Column) -> Column:
    return F.months_between(end, start)


def start_of(c: Column, unit: str = "month") -> Column:
    return F.trunc(c, unit)


def next_weekday(c: Column, day: str = "Mon") -> Column:
    return F.next_day(c, day)


def age_years(dob: Column, as_of: Column) -> Column:
    """Completed years from ``dob`` to ``as_of`` (a birthday on ``as_of`` counts)."""
    before = (F.month(as_of) < F.month(dob)) | ((F.month(as_of) == F.month(dob)) & (F.dayofmonth(as_of) < F.dayofmonth(dob)))
    return (F.year(as_of) - F.year(dob) - F.when(before, 1).otherwise(0)).cast("int")


def epoch_to_timestamp(c: Column, unit: str = "s") -> Column:
    return {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}[unit](c)
