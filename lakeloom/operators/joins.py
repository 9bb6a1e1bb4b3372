"""Relational helpers: many-to-one enrichment and referential checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(df: DataFrame, lookup: DataFrame, on: str, columns: list[str], spread_by: str) -> DataFrame:
    """Left join that keeps every row of `df` and adds `columns` of `lookup` (unique on `on`).

    Rows with a null key match nothing. A hash of `spread_by`, a column of `df` with many values,
    deals them out in the join's shuffle; by the key alone they would all go to one task."""
    key = F.xxhash64(on)
    left = df.withColumn("__deal", F.when(F.col(on).isNull(), F.xxhash64(spread_by)).otherwise(key))
    right = lookup.select(on, *columns, key.alias("__deal"))
    return left.join(right, [on, "__deal"], "left").drop("__deal")


def find_orphans(child: DataFrame, parent: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of `child` whose non-null key matches no `parent` row; a null key is no orphan."""
    keys = [on] if isinstance(on, str) else list(on)
    with_key = child
    for k in keys:
        with_key = with_key.filter(F.col(k).isNotNull())
    return with_key.join(parent.select(*keys), keys, "left_anti").select(*child.columns)
