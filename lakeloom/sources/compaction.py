"""Merging the many small files that frequent loads leave in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.sources.paths import qualified_path, storage_path
from lakeloom.sources.replace import finish_replacement, replace_rows
from lakeloom.sources.versions import is_versioned

TARGET_BYTES = 128 << 20
# Rows of a large partition are dealt to its files in blocks, which keeps neighbours together.
BLOCK_ROWS = 10_000


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """(folder, bytes) of each data file of the table at `path`, from the storage's listing. `folder` is relative
    to the table, such as 'month=2024-01'; `location` is the same folder as rows name it in their metadata."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(storage_path(path))
    folder = F.regexp_replace("path", "/[^/]*$", "")
    start = len(qualified_path(spark, storage_path(path)).rstrip("/")) + 2
    return files.select(
        F.substring(folder, start, 1 << 30).alias("folder"),
        F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("location"),
        F.col("length").alias("bytes"),
    )


def _fragmented(spark: SparkSession, path: str, target: int) -> list:
    """The partitions worth merging, with the number of files that each should have. A partition below `target`
    should be one file; a larger one is left alone until its files are half that size on average."""
    sizes = data_files(spark, path).groupBy("folder", "location").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    whole = F.floor(F.col("bytes") / target)
    found = sizes.select("folder", "location", "n", F.greatest(whole, F.lit(1)).alias("files"))
    return found.filter(F.col("n") > F.when(whole == 0, 1).otherwise(2 * whole)).collect()


def compact_table(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge the small files of the Parquet table at `path` into files of `target_bytes` to twice that, partition
    by partition, and return how many partitions were rewritten. Its rows stay the same.

    Partitions that are already in few files keep them, so a second run changes nothing. A run that is cut off
    is made good by the next one, or by the next `write_path` to the table."""
    if is_versioned(spark, path):
        raise ValueError(f"{path} is a versioned table, whose loads keep their own files")
    finish_replacement(spark, path)
    rewritten = 0
    # Merged files can be much smaller than their parts were, so the sizes are looked at again.
    while plan := _fragmented(spark, path, target_bytes):
        partitions = [part.split("=", 1)[0] for part in plan[0]["folder"].split("/") if part]
        base = storage_path(path).rstrip("/")
        folders = [f"{base}/{p['folder']}" for p in plan]
        # Loads may have brought columns of their own. Partition values are kept as they are written: '01' isn't 1.
        found = spark.read.option("basePath", base).option("mergeSchema", "true").parquet(*folders).schema
        schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in partitions else f for f in found])
        stored = spark.read.schema(schema).option("basePath", base).parquet(*folders)
        # One row per partition of the table.
        files = F.broadcast(spark.createDataFrame([(p["location"], p["files"]) for p in plan], "__location string, __files long"))
        rows = stored.select(
            "*",
            F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("__location"),
            F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK_ROWS)).alias("__block"),
        ).join(files, "__location")
        replace_rows(rows.withColumn("__file", F.pmod("__block", "__files")).select(*stored.columns, "__file"), path, partitions, "__file")
        rewritten += len(plan)
    return rewritten
