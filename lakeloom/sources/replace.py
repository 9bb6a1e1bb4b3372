"""Replacing stored rows of a plain Parquet table so that a crash loses none.

Spark can't overwrite a path that it is reading, and an overwrite that dies halfway leaves the table without
the rows it was to replace. So the new rows are first written whole to `{table}_replacement/rows`, and a log
beside them tells how far the replacement came. Whoever writes to the table next finishes one that was cut
off. This assumes one writer per table at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.sources.paths import clustered, path_exists, storage_path

FILE_COL = "__file"
LOG_SCHEMA = "number long, status string, partitions array<string>"


def _side(path: str) -> str:
    return f"{storage_path(path).rstrip('/')}_replacement"


def _last(spark: SparkSession, path: str):
    """The log's last row: three are written for each replacement."""
    log = f"{_side(path)}/log"
    if not path_exists(spark, log):
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(log).orderBy(F.desc("number")).first()


def _note(spark: SparkSession, path: str, number: int, status: str, partitions: list[str]) -> None:
    spark.createDataFrame([(number, status, partitions)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{_side(path)}/log")


def replace_rows(rows: DataFrame, path: str, partitions: list[str] | None = None, file: str | None = None) -> None:
    """Make `rows` the content of the table at `path`, which they may be derived from: of the partitions that
    they have rows in, or of the whole table if it has no `partitions`.

    `file` names a column that isn't stored: rows of a partition with equal values of it go to one data file.
    By default, Spark sizes the files."""
    spark, partitions = rows.sparkSession, list(partitions or [])
    last = _last(spark, path)
    if last is None and path_exists(spark, _side(path)):
        raise ValueError(f"{_side(path)} holds data that no replacement wrote; it is left as it is")
    number = last["number"] + 1 if last else 0
    _note(spark, path, number, "begun", partitions)
    staged = rows.withColumnRenamed(file, FILE_COL) if file else rows
    staged.write.mode("overwrite").parquet(f"{_side(path)}/rows")
    _note(spark, path, number + 1, "ready", partitions)
    _publish(spark, path, number + 2, partitions)


def finish_replacement(spark: SparkSession, path: str) -> bool:
    """Finish a replacement that was cut off after its new rows were written whole; returns whether there was one."""
    last = _last(spark, path)
    if last is None or last["status"] != "ready":
        return False
    _publish(spark, path, last["number"] + 1, list(last["partitions"]))
    return True


def _publish(spark: SparkSession, path: str, number: int, partitions: list[str]) -> None:
    staged = spark.read.parquet(f"{_side(path)}/rows")
    if FILE_COL in staged.columns:
        rows = staged.repartition(*partitions, FILE_COL).drop(FILE_COL)
    else:
        rows = clustered(staged, partitions)
    writer = rows.write.mode("overwrite")
    if partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)
    writer.parquet(storage_path(path))
    _note(spark, path, number, "done", partitions)
    # No second copy of the rows stays readable.
    spark.createDataFrame([], staged.schema).write.mode("overwrite").parquet(f"{_side(path)}/rows")
