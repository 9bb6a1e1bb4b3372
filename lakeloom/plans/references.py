"""Reference data of the shop: countries, known value fixes and campaign codes, shaped as
lookup tables keyed by `lookup_key` of raw values. These tables have a fixed, small size, and
each lookup is broadcast behind a row-count check."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import lookup_key
from lakeloom.operators.corrections import apply_corrections
from lakeloom.operators.lookups import bounded_broadcast
from lakeloom.sources.raw import read_raw


class References:
    """Lookups built from the countries, value_fixes and campaigns tables under `source_dir`."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._fixes: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @cached_property
    def country_aliases(self) -> DataFrame:
        """key -> (country_code, sales_region): an iso2 code matches itself first, then the
        'country' fixes map known spellings to a code."""
        countries = self.table("countries")
        fixes = self.table("value_fixes").filter(F.col("field") == "country")
        direct = countries.select(F.col("iso2").alias("key"), F.col("iso2").alias("country_code"), F.lit(0).alias("prio"))
        aliased = fixes.select(F.col("wrong_value").alias("key"), F.col("right_value").alias("country_code"), F.lit(1).alias("prio"))
        best = direct.unionByName(aliased).groupBy("key").agg(F.min(F.struct("prio", "country_code")).alias("b"))
        regions = countries.select(F.col("iso2").alias("country_code"), "sales_region")
        table = best.select("key", F.col("b.country_code").alias("country_code")).join(regions, "country_code", "left")
        return bounded_broadcast(table.select("key", "country_code", "sales_region"))

    def fixes(self, field: str) -> DataFrame:
        """wrong_value -> right_value for one field of value_fixes, size-checked once."""
        if field not in self._fixes:
            t = self.table("value_fixes").filter(F.col("field") == field).select("wrong_value", "right_value")
            self._fixes[field] = bounded_broadcast(t)
        return self._fixes[field]

    @cached_property
    def campaign_codes(self) -> DataFrame:
        return bounded_broadcast(self.table("campaigns").select(F.col("code").alias("__code")).distinct())

    @cached_property
    def sales_regions(self) -> DataFrame:
        return bounded_broadcast(self.table("countries").select(F.col("iso2").alias("__iso2"), F.col("sales_region").alias("__region")))


def with_country(df: DataFrame, raw: str | Column, refs: References, code: str = "country_code", region: str | None = "sales_region") -> DataFrame:
    """Add the ISO code (and sales region) of a raw country spelling; unknown gives null."""
    aliases = refs.country_aliases.select(
        F.col("key").alias("__ckey"), F.col("country_code").alias("__ccode"), F.col("sales_region").alias("__cregion")
    )
    raw_col = F.col(raw) if isinstance(raw, str) else raw
    joined = df.join(aliases, lookup_key(raw_col) == F.col("__ckey"), "left").drop("__ckey")
    joined = joined.withColumnRenamed("__ccode", code)
    if region:
        return joined.withColumnRenamed("__cregion", region)
    return joined.drop("__cregion")


def apply_field_corrections(df: DataFrame, column: str, field: str, refs: References, out: str | None = None) -> DataFrame:
    """Correct `column` with the value_fixes rows of `field`."""
    return apply_corrections(df, column, refs.fixes(field), out=out, size_checked=True)
