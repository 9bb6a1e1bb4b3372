"""Table comparison without collecting: column alignment, multiset difference, an ordered sample
of the difference, and a one-row equality summary.

The difference weights expected rows +1 and actual rows -1, unions them by name and sums the
weights per distinct full row: one shuffle with map-side partial sums, and exactly the result of
`exceptAll` in both directions. Grouping treats null as equal to null and NaN as equal to NaN.
Map columns cannot be grouped or sorted, so they are compared as their sorted entry arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIDE_EXPECTED = "expected_only"
SIDE_ACTUAL = "actual_only"


def q(name: str) -> str:
    """Back-quote a column name so dots, spaces and back-ticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def align_columns(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """`actual` with its columns in `expected`'s order. Names must match exactly as sets;
    otherwise a ValueError lists both sorted name lists. Nothing is renamed, added or dropped."""
    exp, act = list(expected.columns), list(actual.columns)
    if sorted(exp) != sorted(act) or len(set(exp)) != len(exp):
        raise ValueError(f"Column names differ: expected {sorted(exp)}, actual {sorted(act)}")
    return actual.select(*[F.col(q(c)) for c in exp])


def _comparable(df: DataFrame) -> DataFrame:
    """Replace map columns by their entries sorted by key, so they can be grouped and sorted."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            cols.append(F.array_sort(F.map_entries(F.col(q(f.name)))).alias(f.name))
        else:
            cols.append(F.col(q(f.name)))
    return df.select(*cols)


def diff_tables(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row per distinct full row whose count differs: side, copies, then the columns."""
    actual = align_columns(expected, actual)
    cols = [q(c) for c in expected.columns]
    weighted = _comparable(expected).withColumn("__w", F.lit(1)).unionByName(
        _comparable(actual).withColumn("__w", F.lit(-1))
    )
    counted = weighted.groupBy(*cols).agg(F.sum("__w").cast("long").alias("__n")).filter(F.col("__n") != 0)
    return counted.select(
        F.when(F.col("__n") > 0, F.lit(SIDE_EXPECTED)).otherwise(F.lit(SIDE_ACTUAL)).alias("side"),
        F.abs("__n").alias("copies"),
        *cols,
    )


def diff_sample(expected: DataFrame, actual: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` differing rows of each side, ascending on all columns (nulls first).

    A row in excess by c copies counts c times; only min(c, n) copies can reach the first n
    positions, so each row is repeated at most n times before the per-side top-n."""
    diff = diff_tables(expected, actual)
    cols = [q(c) for c in expected.columns]
    repeated = diff.withColumn("__rep", F.explode(F.array_repeat(F.lit(1), F.least(F.col("copies"), F.lit(n)).cast("int"))))
    order = [F.col(c).asc_nulls_first() for c in cols]
    parts = []
    for side in (SIDE_EXPECTED, SIDE_ACTUAL):
        top = repeated.filter(F.col("side") == side).orderBy(*order).limit(n).select("side", *cols)
        parts.append(top)
    sample = parts[0].unionByName(parts[1])
    w = Window.partitionBy("side").orderBy(*order)
    return sample.select("side", F.row_number().over(w).cast("int").alias("position"), *cols)


def assert_tables_equal(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One summary row: column sets, types of shared columns, and excess rows per side over the
    shared columns. `equal` is true only when everything matches and no row differs."""
    exp_types = {f.name: f.dataType for f in expected.schema.fields}
    act_types = {f.name: f.dataType for f in actual.schema.fields}
    missing = sorted(set(exp_types) - set(act_types))
    extra = sorted(set(act_types) - set(exp_types))
    shared = [c for c in expected.columns if c in act_types]
    types_match = all(exp_types[c] == act_types[c] for c in shared)
    counts = diff_tables(expected.select(*[q(c) for c in shared]), actual.select(*[q(c) for c in shared])).agg(
        F.coalesce(F.sum(F.when(F.col("side") == SIDE_EXPECTED, F.col("copies"))), F.lit(0)).cast("long").alias("expected_only_rows"),
        F.coalesce(F.sum(F.when(F.col("side") == SIDE_ACTUAL, F.col("copies"))), F.lit(0)).cast("long").alias("actual_only_rows"),
    )
    columns_match = not missing and not extra
    return counts.select(
        F.lit(columns_match).alias("columns_match"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        F.array(*[F.lit(c) for c in extra]).cast("array<string>").alias("extra_columns"),
        F.lit(types_match).alias("types_match"),
        "expected_only_rows",
        "actual_only_rows",
        (
            F.lit(columns_match and types_match)
            & (F.col("expected_only_rows") == 0)
            & (F.col("actual_only_rows") == 0)
        ).alias("equal"),
    )
