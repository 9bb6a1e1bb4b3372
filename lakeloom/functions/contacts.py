"""Email and phone normalisation as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.text import _col, blank_to_null, strip

# One '@', a non-empty local part, a domain holding a '.', and no white space anywhere.
EMAIL_SHAPE = r"(?U)^[^@\s]+@[^@\s]*\.[^@\s]*$"


def email_std(c: str | Column) -> Column:
    """Trimmed and lower-cased; null or empty gives null."""
    return blank_to_null(F.lower(strip(c)))


def email_valid(std: str | Column) -> Column:
    """Well-formedness of an already standardised email; null is not valid."""
    e = _col(std)
    return F.coalesce(e.rlike(EMAIL_SHAPE) & ~e.contains(".."), F.lit(False))


def phone_std(c: str | Column) -> Column:
    """French numbers to E.164: ten digits starting with 0, or eleven starting with 33."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return (
        F.when((F.length(digits) == 10) & digits.startswith("0"), F.concat(F.lit("+33"), F.substring(digits, 2, 9)))
        .when((F.length(digits) == 11) & digits.startswith("33"), F.concat(F.lit("+"), digits))
    )
