"""Text column functions. All are built-in Spark expressions except `fold_key`/`nfc`, which run
as Arrow-batched pandas UDFs and are meant for small sets of distinct values, and `nfd`, which
hands whole Arrow columns to a compiled function."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers receive this module's code with each task, so executors need no install of
# the package for the pandas UDFs below.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters that snake case turns into an underscore: space, slash, dot, backslash, hyphen.
SNAKE_CASE_SEPARATORS = " /.\\-"

# White space in the Unicode sense (Java's UNICODE_CHARACTER_CLASS).
_WS = r"(?U)\s"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snake_case(c: str | Column) -> Column:
    """Lower-case, then each space, '/', '.', '\\' and '-' becomes '_'. Nothing else changes."""
    return F.translate(F.lower(_col(c)), SNAKE_CASE_SEPARATORS, "_" * len(SNAKE_CASE_SEPARATORS))


def snake_case_names(names: list[str]) -> list[str]:
    """Column names in snake case, by the rule of `snake_case`. Raises ValueError if two would be equal."""
    renamed = [n.lower().translate(str.maketrans(SNAKE_CASE_SEPARATORS, "_" * len(SNAKE_CASE_SEPARATORS))) for n in names]
    clashes = {new: [o for o, n in zip(names, renamed) if n == new] for new in renamed if renamed.count(new) > 1}
    if clashes:
        raise ValueError(f"snake-case renaming would make columns collide: {clashes}")
    return renamed


def snake_case_columns(df: DataFrame) -> DataFrame:
    """`df` with its columns renamed by `snake_case_names`."""
    return df.toDF(*snake_case_names(df.columns))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode), unlike `trim`, which removes spaces only."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def squish(c: str | Column) -> Column:
    """Strip, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip(c), rf"{_WS}+", " ")


def lookup_key(c: str | Column) -> Column:
    """Key used to match raw values against reference tables: squished and upper-cased."""
    return F.upper(squish(c))


def blank_to_null(c: str | Column) -> Column:
    col = _col(c)
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def _fold_text(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M")).lower()


def _nfc_text(value: str | None) -> str | None:
    return None if value is None else unicodedata.normalize("NFC", value)


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (Spark has no built-in normaliser)."""
    return values.map(_nfc_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def fold_key(values: pd.Series) -> pd.Series:
    """Accent- and case-insensitive key: decomposed, combining marks removed, lower-cased."""
    return values.map(_fold_text, na_action="ignore")


@F.arrow_udf(T.StringType())
def nfd(values: pa.Array) -> pa.Array:
    """Unicode NFD form of each value: accented letters become a letter and its marks."""
    return pc.utf8_normalize(values, form="NFD")


def plain_upper(c: str | Column) -> Column:
    """Upper-case text without accents and punctuation: 'rue de l'Été' becomes 'RUE DE L ETE'. Letters lose
    their combining marks, runs of anything but letters and digits become one space; null if nothing is left."""
    upper = F.upper(F.regexp_replace(nfd(_col(c)), r"\p{M}+", ""))
    return blank_to_null(F.trim(F.regexp_replace(upper, r"[^\p{L}\p{Nd}]+", " ")))
