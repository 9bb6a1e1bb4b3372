"""Number parsing for text amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.text import _col, strip

MONEY = "decimal(18,2)"


def parse_amount(c: str | Column, dtype: str = MONEY) -> Column:
    """Decimal text with '.' or ',' as the decimal separator; anything else gives null."""
    text = F.regexp_replace(strip(_col(c)), ",", ".")
    return F.when(text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)$"), text.try_cast(dtype))


def parse_int(c: str | Column, dtype: str = "int") -> Column:
    text = strip(_col(c))
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast(dtype))
