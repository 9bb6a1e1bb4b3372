"""Row validation with named rules, and the valid / quarantine split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition is not true (null fails), in rule order."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))


def validate(df: DataFrame, rules: list[tuple[str, Column]], column: str = "failed") -> DataFrame:
    """`df` with an array column naming the rules each row fails (empty when it passes all)."""
    return df.withColumn(column, failed_rules(rules))


def split_valid(validated: DataFrame, column: str = "failed") -> tuple[DataFrame, DataFrame]:
    """(valid rows without the failure column, failing rows with it): each row goes to one side."""
    ok = F.size(column) == 0
    return validated.filter(ok).drop(column), validated.filter(~ok)
