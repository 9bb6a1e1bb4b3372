"""Spans of text found by regular expressions, as column expressions.

A span is a struct (start, rank, end, kind): code points from 0, end exclusive; rank is the kind's
place among its kinds, so that sorted spans are in order of start, then kind."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"
NONE = lambda: F.array().cast(SPAN)


def find_spans(text: Column, pattern: str | Column, kind: str, rank: int, passes: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches of `pattern` whose text `passes`; none for a null text.

    The text is split at its matches, so each match starts after the gaps and matches before it.
    Patterns must not match an empty string."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("gap"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), NONE().alias("found"))

    def add(state: Column, part: Column) -> Column:
        first = state["at"] + F.length(part["gap"])
        end = first + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(first.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        good = part["match"].isNotNull() & (passes(part["match"]) if passes else F.lit(True))
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["found"], span)).otherwise(state["found"]).cast(SPAN).alias("found"))

    found = F.aggregate(parts, start, add, lambda s: s["found"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(NONE())


def span_text(spans: Column) -> Column:
    """kind:start:end of sorted spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def replace_spans(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """`text` with each sorted span replaced by `by(kind)`; of overlapping spans the first names
    the replacement, and all they cover goes."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        parts = F.when(s["start"] >= state["at"], F.concat(state["parts"], F.array(between, by(s["kind"])))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), parts.alias("parts"))

    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
