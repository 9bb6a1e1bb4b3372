"""Erasure requests: customers who ask for it are deleted, and their traces elsewhere lose their identity."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.layout import Lakehouse
from lakeloom.operators.joins import enrich
from lakeloom.sources.replace import finish_replacement, replace_rows
from lakeloom.sources.versions import is_versioned


@dataclass(frozen=True)
class PersonalTable:
    """A stored table with a `customer_id`. Its rows of an erased customer are deleted, or, if `identity` names
    columns, stay with these and the id set to null. `row_key` is a column with many values."""

    name: str
    path: str
    row_key: str
    identity: list[str] = field(default_factory=list)
    partitions: list[str] = field(default_factory=list)


def silver_personal_tables(lake: Lakehouse) -> list[PersonalTable]:
    return [
        PersonalTable("silver_customers", lake.path("silver", "crm", "customers"), "updated_ts"),
        PersonalTable("silver_orders", lake.path("silver", "shop", "orders"), "order_id", ["email"]),
        PersonalTable("silver_hits", lake.path("silver", "web", "hits"), "hit_id", ["visitor_id"], ["_day"]),
    ]


def erase_from_table(requests: DataFrame, table: PersonalTable) -> tuple:
    """Erase the customers of `requests` (distinct customer_id) from one table; returns its name, rows before,
    deleted and anonymised rows, and rows after. Partitions without rows of theirs keep their files."""
    spark = requests.sparkSession
    if is_versioned(spark, table.path):
        raise ValueError(f"{table.path} keeps earlier versions, which would still hold the erased values")
    finish_replacement(spark, table.path)
    stored = spark.read.parquet(table.path)
    marked = enrich(stored, requests.withColumn("__erase", F.lit(True)), "customer_id", ["__erase"], spread_by=table.row_key)
    marked = marked.withColumn("__erase", F.col("__erase").isNotNull())
    found = marked.groupBy(*table.partitions).agg(F.count(F.lit(1)).alias("n"), F.count_if("__erase").alias("erased")).collect()
    before, erased = sum(r["n"] for r in found), sum(r["erased"] for r in found)
    if erased:
        if table.partitions:
            # One row per partition of the table.
            touched = [tuple(r[p] for p in table.partitions) for r in found if r["erased"]]
            keys = spark.createDataFrame(touched, stored.select(*table.partitions).schema)
            same = [F.col(f"stored.{p}").eqNullSafe(F.col(f"touched.{p}")) for p in table.partitions]
            marked = marked.alias("stored").join(F.broadcast(keys).alias("touched"), same, "left_semi")
        if table.identity:
            blank = ["customer_id", *table.identity]
            kept = marked.withColumns({c: F.when(~F.col("__erase"), F.col(c)) for c in blank})
        else:
            kept = marked.filter(~F.col("__erase"))
        replace_rows(kept.select(*stored.columns), table.path, table.partitions)
    after = spark.read.parquet(table.path).count() if erased else before
    return (table.name, before, 0 if table.identity else erased, erased if table.identity else 0, after)


def erase_customers(requests: DataFrame, tables: list[PersonalTable]) -> DataFrame:
    """Carry out erasure requests in every table and report what was done to each.

    `requests` must be stored apart from the tables: a run that failed is made good by repeating it with
    the same ones. Repeating a whole run deletes and strips nothing."""
    wanted = requests.select("customer_id").dropna().distinct()
    done = [erase_from_table(wanted, table) for table in tables]
    return requests.sparkSession.createDataFrame(
        done, "table_name string, rows_before long, deleted long, anonymised long, rows_after long"
    )
