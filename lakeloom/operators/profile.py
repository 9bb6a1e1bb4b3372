"""Profiles of raw tables: what each column holds, before anything is cleaned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Base-2 logarithm of a sketch's size: the standard error is 0.8 %, and small counts are exact.
SKETCH_SIZE = 14


def _distinct(c: Column) -> Column:
    """Distinct non-null values, by a sketch that map tasks build in part. Values are hashed to 64 bits
    first, since sketches take few types and pass over empty texts."""
    sketch = F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), F.lit(SKETCH_SIZE))
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")


def profile_columns(df: DataFrame, name: str) -> DataFrame:
    """One row per column of `df`, all from one scan: the table's rows, the column's nulls, its blanks (texts
    that are empty or only white space) and its distinct values, which are approximate."""
    each = []
    for i, f in enumerate(df.schema.fields):
        c = F.col("`" + f.name.replace("`", "``") + "`")
        blank = F.count_if(~c.rlike(r"(?U)\S")) if isinstance(f.dataType, T.StringType) else F.lit(0).cast("long")
        each.append(F.struct(F.lit(f.name).alias("column_name"), F.count_if(c.isNull()).alias("nulls"), blank.alias("blanks"),
                             _distinct(c).alias("distinct_values")))
    found = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*each).alias("columns"))
    return found.select(F.lit(name).alias("table_name"), "row_count", F.inline("columns")).select(
        "table_name", "column_name", "row_count", "nulls", "blanks", "distinct_values"
    )
