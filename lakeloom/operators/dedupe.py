"""Deduplication: exact duplicate rows, and one survivor per business key.

`latest_per_key` picks the survivor with the max_by (or min_by) aggregate, ordered by a struct
of the ranking columns. Unlike a row_number window, the aggregate is combined map-side before
the shuffle, so a key holding a large share of the rows never lands whole in one task. Ties on
the ranking columns fall to the row's own column values, so the survivor is deterministic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (null equals null, text compared exactly)."""
    return df.dropDuplicates()


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column],
    pick: str = "max",
    tie_columns: list[str] | None = None,
) -> DataFrame:
    """One row per key: the row whose `order_by` values are greatest (`pick='max'`) or least.

    Null ranking values rank lowest. Remaining ties are broken by `tie_columns` (default: all
    other columns in table order) under the same direction; pass [] when the ranking columns
    are unique per key or tied rows are interchangeable, which keeps the comparison cheap."""
    cols = df.columns
    ties = tie_columns if tie_columns is not None else [c for c in cols if c not in keys]
    ranking = [o.alias(f"__o{i}") for i, o in enumerate(order_by)]
    ranking += [F.col(_q(c)).alias(f"__t{i}") for i, c in enumerate(ties)]
    row = F.struct(*[F.col(_q(c)) for c in cols if c not in keys])
    pick_by = F.max_by if pick == "max" else F.min_by
    best = df.groupBy(*[F.col(_q(k)) for k in keys]).agg(pick_by(row, F.struct(*ranking)).alias("__row"))
    out = best.select(*[F.col(_q(k)) for k in keys], "__row.*")
    return out.select(*[F.col(_q(c)) for c in cols])
