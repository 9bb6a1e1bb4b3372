"""Loading bulk exports: JSON lines in a few very large files, with field names as the source writes them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.text import snake_case_columns, snake_case_names

RAW_LINE = "raw_line"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Within it, a task that writes up to `partitions` partitions keeps a file open for each, instead of
    sorting its rows by partition, which holds all of them in memory."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, partitions + 1)  # Spark starts to sort when so many files are open
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def export_fields(spark: SparkSession, path: str) -> list[str]:
    """The field names that occur in an export, sorted. Lines that aren't JSON objects have none."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return sorted(r[0] for r in lines.select(F.explode(F.json_object_keys("value"))).distinct().collect())


def load_bulk_export(spark: SparkSession, path: str, schema: T.StructType, target: str) -> tuple[DataFrame, DataFrame]:
    """Load the JSON lines at `path` into the table at `target`; returns its rows, and the raw lines that
    were put in quarantine: those that are cut off, aren't JSON, or hold a value that doesn't fit.

    `schema` names the columns in snake case, whatever the export's spelling. Two fields that would get
    the same name, and fields that the schema lacks, raise ValueError; columns that the export lacks are
    null. Spark reads a large file in splits, so no task holds a whole one. Rows and quarantined lines are
    written in one pass, as partitions of the same table."""
    fields = export_fields(spark, path)
    names = dict(zip(snake_case_names(fields), fields))
    unknown = sorted(set(names) - set(schema.names))
    if unknown:
        raise ValueError(f"The export has fields that the table lacks: {[names[n] for n in unknown]}")
    read = T.StructType([T.StructField(names.get(f.name, f.name), f.dataType) for f in schema] + [T.StructField(RAW_LINE, T.StringType())])
    rows = spark.read.schema(read).options(lineSep="\n", columnNameOfCorruptRecord=RAW_LINE).json(path)
    rows = snake_case_columns(rows).withColumn("malformed", F.col(RAW_LINE).isNotNull())
    # Without an exchange: the splits are even, and a file for each is what is wanted.
    with unsorted_writes(spark, 2):
        rows.write.mode("overwrite").partitionBy("malformed").parquet(target)
    stored = spark.read.schema(rows.schema).parquet(target)
    return stored.filter(~F.col("malformed")).select(*schema.names), stored.filter("malformed").select(RAW_LINE)
