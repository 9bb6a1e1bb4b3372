"""Stream sinks that drain all available input into a table and return.

Both sinks append with `trigger(availableNow=True)`: everything available when the query
starts is processed (in as many micro-batches as the source's rate limits make), then the
query stops and the call returns. The checkpoint location depends only on the target and sits
outside the table's data directory, so a rerun resumes: old input is skipped and new input is
written exactly once through the file sink's commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.sources.paths import ensure_schema, schema_location, split_name, storage_path

DEFAULT_FORMAT = "parquet"
FILES_PER_TRIGGER = 1000
WRITERS_PER_VALUE = 16


def path_checkpoint(path: str) -> str:
    """Checkpoint of a path target: `_checkpoints/<name>` beside the table directory."""
    bare = storage_path(path).rstrip("/")
    parent, _, name = bare.rpartition("/")
    return f"{parent}/_checkpoints/{name}"


def table_checkpoint(spark: SparkSession, name: str, checkpoint_root: str | None = None) -> str:
    """Checkpoint of a named target, derived from the name alone: by default
    `{schema location}/_checkpoints/{table}`, or `{checkpoint_root}/{schema}/{table}`."""
    schema, table = split_name(name)
    if checkpoint_root:
        return f"{checkpoint_root.rstrip('/')}/{schema or 'default'}/{table}/checkpoint"
    return f"{schema_location(spark, schema or 'default')}/_checkpoints/{table}"


def stream_source(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over `folder` with the schema of its current files.

    `file_glob` picks files of a shared folder. A dataset stored as a folder of part files whose
    name matches is streamed from that folder. At most `max_files_per_trigger` files, by default
    FILES_PER_TRIGGER, make up a micro-batch, so a backlog is worked off in bounded steps."""
    if file_glob:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_glob}")
        found = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(jpath) or []
        folders = [f.getPath().toString() for f in found if f.isDirectory()]
        if folders:
            folder, file_glob = folders[0], None
    batch = spark.read.option("pathGlobFilter", file_glob).parquet(folder) if file_glob else spark.read.parquet(folder)
    reader = spark.readStream.schema(batch.schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_TRIGGER))
    return reader.parquet(folder)


def gathered(df: DataFrame, partitions: list[str], writers: int = WRITERS_PER_VALUE) -> DataFrame:
    """Rows of a partition value brought together in at most `writers` tasks. What one task read
    stays together, so a value found in a single input split still gets a single file, while a
    value that fills many splits isn't written by one task."""
    return df.repartition(*partitions, F.pmod(F.spark_partition_id(), F.lit(writers)))


def stream_to_path(
    stream: DataFrame,
    path: str,
    partitions: list[str] | None = None,
    checkpoint: str | None = None,
    format: str = DEFAULT_FORMAT,
) -> None:
    """Append all available input of `stream` to the path table and block until done.

    Each micro-batch is dealt out by the partition columns (see `gathered`), so a partition value
    gets a few files per batch rather than one per task."""
    if partitions:
        stream = gathered(stream, partitions)
    writer = (
        stream.writeStream.format(format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint or path_checkpoint(path))
        .trigger(availableNow=True)
    )
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.start(storage_path(path)).awaitTermination()


def stream_to_table(
    stream: DataFrame,
    name: str,
    checkpoint_root: str | None = None,
    partitions: list[str] | None = None,
    format: str = DEFAULT_FORMAT,
    schema_location: str | None = None,
) -> None:
    """Append all available input to the named table, creating its schema when missing; the
    checkpoint is derived from the table name (see `table_checkpoint`)."""
    spark = stream.sparkSession
    schema, _ = split_name(name)
    if schema:
        ensure_schema(spark, schema, schema_location)
    if partitions:
        stream = gathered(stream, partitions)
    writer = (
        stream.writeStream.format(format)
        .outputMode("append")
        .option("checkpointLocation", table_checkpoint(spark, name, checkpoint_root))
        .trigger(availableNow=True)
    )
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.toTable(name).awaitTermination()
