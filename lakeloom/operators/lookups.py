"""Lookup joins against small reference tables.

`bounded_broadcast` counts the lookup once and hints a broadcast only when it holds at most
`max_rows` rows; a larger lookup is left to Spark's planner (a shuffle join, or a broadcast
chosen by adaptive execution from runtime sizes)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
