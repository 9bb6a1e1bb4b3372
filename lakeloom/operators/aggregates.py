"""Business aggregates over facts: revenue by period, average basket, conversion rate,
distinct counts in a period, rollups and approximate dashboards. All are groupBy/agg plans,
so Spark combines partial aggregates map-side before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.dates import year_month


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column, dtype: str = "decimal(18,2)") -> Column:
    """Sum as a decimal so that money adds up exactly."""
    return F.sum(_col(c).cast(dtype)).cast(dtype)


def revenue_by_period(
    sales: DataFrame,
    group_by: list[str | Column],
    time: str | Column,
    amount: str | Column,
    count_name: str = "orders",
    revenue_name: str = "revenue",
    month_name: str = "month",
) -> DataFrame:
    """Revenue and row count per group and calendar month ('yyyy-MM')."""
    return sales.groupBy(*group_by, year_month(time).alias(month_name)).agg(
        F.count(F.lit(1)).alias(count_name), exact_sum(amount).alias(revenue_name)
    )


def average_basket(orders: DataFrame, segment: str, amount: str) -> DataFrame:
    """Orders, revenue and average order value per segment, one row per order on input."""
    return (
        orders.groupBy(segment)
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum(amount).alias("revenue"))
        .withColumn("avg_basket", (F.col("revenue") / F.col("orders")).cast("double"))
    )


def conversion_rate(events: DataFrame, group_by: list[str], user: str, converted: Column) -> DataFrame:
    """Distinct converting users over distinct users per group."""
    return (
        events.groupBy(*group_by)
        .agg(
            F.count_distinct(user).alias("visitors"),
            F.count_distinct(F.when(converted, F.col(user))).alias("converters"),
        )
        .withColumn("conversion_rate", F.try_divide(F.col("converters").cast("double"), F.col("visitors")))
    )


def count_in_period(df: DataFrame, entity: str, time: str | Column, start, end) -> DataFrame:
    """Distinct non-null entities whose time lies in [start, end)."""
    t = _col(time)
    return df.filter((t >= F.lit(start)) & (t < F.lit(end))).agg(F.count_distinct(entity).alias("customers"))
