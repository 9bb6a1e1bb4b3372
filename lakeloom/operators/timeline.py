"""Operators on events in time: the latest earlier event of a key, and sessions.

Both first work within slices of time, then join what the slices found: a key with a large part of
all events is spread over as many tasks as it has slices."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600


def _slice(micros: Column, seconds: int) -> Column:
    return F.floor(micros / (seconds * 1_000_000))


def as_of_join(left: DataFrame, right: DataFrame, on: str, time: str, tie: str, columns: list[str], slice_seconds: int = DAY_SECONDS) -> DataFrame:
    """Each row of `left` with `columns` of that row of `right` which has the same `on` and the latest
    `time` at or before its own, then the greatest `tie`; nulls where there is none.

    Rows are never paired: within a slice of time, `left` rows take what comes before them in order,
    and each slice starts with what the slices before it left."""
    key, micros = F.col(on), F.unix_micros(F.col(time))
    place = [key.alias("key"), _slice(micros, slice_seconds).alias("slice"), micros.alias("at")]
    found = F.struct(*columns).alias("found")
    rows = left.select(*place, F.struct("*").alias("row"))
    earlier = right.select(*place, F.col(tie).alias("tie"), found).filter("key is not null and at is not null")

    last = earlier.groupBy("key", "slice").agg(F.max(F.struct("at", "tie", "found")).alias("last"))
    slices = last.unionByName(rows.select("key", "slice", F.lit(True).alias("wanted")).distinct(), allowMissingColumns=True)
    slices = slices.groupBy("key", "slice").agg(F.max("last").alias("last"), F.max("wanted").alias("wanted"))
    before = F.max("last").over(Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    carried = slices.select("key", "slice", "wanted", before.alias("before")).filter("wanted and before is not null")

    events = earlier.unionByName(carried.select("key", "slice", "before.*").withColumn("at", F.lit(None).cast("bigint")))
    events = events.withColumn("side", F.lit(0)).unionByName(rows.withColumn("side", F.lit(1)), allowMissingColumns=True)
    order = Window.partitionBy("key", "slice").orderBy(F.asc_nulls_first("at"), "side", "tie")
    latest = F.last("found", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    # Rows without a key or a time have no earlier event; they stay out of the windows.
    placed = events.filter("key is not null and slice is not null").withColumn("latest", latest).filter("side = 1").select("row", "latest")
    loose = rows.filter("key is null or slice is null").select("row")
    return placed.unionByName(loose, allowMissingColumns=True).select("row.*", *[F.col(f"latest.{c}").alias(c) for c in columns])


def sessions(
    events: DataFrame, key: str, time: Column, gap_seconds: int, measures: dict[str, tuple[Callable[[Column], Column], Column]], slice_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """One row per session: `key`, started_at, ended_at and the measures.

    A key's events form one session until more than `gap_seconds` pass between two successive ones; an
    event with a null key is a session of its own. `measures` gives each result column its aggregate,
    one of min, max and sum, and what it takes of an event: these can be merged from parts."""
    gap = gap_seconds * 1_000_000
    rows = events.select(F.col(key), F.unix_micros(time).alias("__start"), *[of.alias(name) for name, (_, of) in measures.items()])
    rows = rows.withColumn("__end", F.col("__start"))
    merged = [F.min("__start").alias("__start"), F.max("__end").alias("__end"), *[merge(F.col(name)).alias(name) for name, (merge, _) in measures.items()]]

    def joined(parts: DataFrame, within: list[str]) -> DataFrame:
        order = Window.partitionBy(*within).orderBy("__start", "__end")
        apart = F.coalesce(F.col("__start") - F.lag("__end").over(order) > gap, F.lit(False)).cast("int")
        numbered = parts.withColumn("__apart", apart).withColumn("__part", F.sum("__apart").over(order))
        return numbered.groupBy(*within, "__part").agg(*merged).drop("__part")

    known = rows.filter(F.col(key).isNotNull()).withColumn("__slice", _slice(F.col("__start"), slice_seconds))
    whole = joined(joined(known, [key, "__slice"]).drop("__slice"), [key]).unionByName(rows.filter(F.col(key).isNull()))
    return whole.select(key, F.timestamp_micros("__start").alias("started_at"), F.timestamp_micros("__end").alias("ended_at"), *measures)
