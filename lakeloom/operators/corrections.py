"""Known-value corrections driven by a mapping table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.text import lookup_key
from lakeloom.operators.lookups import bounded_broadcast


def apply_corrections(
    df: DataFrame, column: str, mapping: DataFrame, out: str | None = None, size_checked: bool = False
) -> DataFrame:
    """Replace values of `column` whose lookup key (squished, upper-cased) is a `wrong_value` of
    `mapping` by its `right_value`; other values, null included, stay unchanged.

    `mapping` must be unique on wrong_value, so the join never multiplies rows. With
    `size_checked`, the caller has already bounded (and hinted) the mapping's size."""
    fixes = mapping.select(F.col("wrong_value").alias("__fix_key"), F.col("right_value").alias("__fix_value"))
    if not size_checked:
        fixes = bounded_broadcast(fixes)
    joined = df.join(fixes, lookup_key(F.col(column)) == F.col("__fix_key"), "left")
    return joined.withColumn(out or column, F.coalesce(F.col("__fix_value"), F.col(column))).drop("__fix_key", "__fix_value")
