"""Date and time parsing with fixed pattern lists. Each pattern is guarded by a regular
expression so that it must match the whole string, and `try_to_*` rejects impossible dates
such as 30 February. Zone-less values are read in the session time zone, which jobs pin to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.text import _col, strip

# Signup date patterns, tried in this order: (whole-string shape, Spark datetime pattern).
SIGNUP_DATE_PATTERNS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    (r"^\d{8}$", "yyyyMMdd"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
]

# CRM update times: the two export formats.
CRM_UPDATED_AT_PATTERNS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$", "dd/MM/yyyy HH:mm"),
]

# ISO-8601 instants with 'Z' or an offset, or 'yyyy-MM-dd HH:mm:ss' without a zone.
ISO_INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$"


def parse_date_patterns(c: str | Column, patterns=SIGNUP_DATE_PATTERNS, trim: bool = True) -> Column:
    """First pattern that matches the whole string and names a real date wins; else null."""
    value = strip(c) if trim else _col(c)
    tries = [
        F.when(value.rlike(shape), F.to_date(F.try_to_timestamp(value, F.lit(fmt))))
        for shape, fmt in patterns
    ]
    return F.coalesce(*tries)


def parse_timestamp_patterns(c: str | Column, patterns=CRM_UPDATED_AT_PATTERNS) -> Column:
    value = _col(c)
    tries = [F.when(value.rlike(shape), F.try_to_timestamp(value, F.lit(fmt))) for shape, fmt in patterns]
    return F.coalesce(*tries)


def parse_iso_instant(c: str | Column) -> Column:
    """An ISO-8601 instant ('Z' or offset), or a zone-less 'yyyy-MM-dd HH:mm:ss' read as UTC."""
    value = _col(c)
    return F.when(value.rlike(ISO_INSTANT_SHAPE), value.try_cast("timestamp"))


def date_key(c: str | Column) -> Column:
    """yyyymmdd of a date or the UTC date of a timestamp, as an integer."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_date(c: str | Column) -> Column:
    return F.to_date(_col(c))


def year_month(c: str | Column) -> Column:
    """'yyyy-MM' of a timestamp or date."""
    return F.date_format(_col(c), "yyyy-MM")
