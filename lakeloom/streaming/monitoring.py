"""Request counts per page and status, kept current from the web server's log files as they arrive.

Each micro-batch stores its own counts under its number. A batch that is run again after a failure
replaces them, so no file is missed or counted twice; the current counts are the sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import use_utc
from lakeloom.sources.files import access_log_fields
from lakeloom.sources.tables import read_table, write_path
from lakeloom.streaming.sinks import FILES_PER_TRIGGER, path_checkpoint

MEASURES = {"requests": F.sum, "bytes": F.sum, "first_seen": F.min, "last_seen": F.max}


def count_requests(lines: DataFrame) -> DataFrame:
    """Requests, bytes, first and last request per path and status of log lines (`value`). Lines that
    aren't in the log format are one row, null but for their number; empty ones don't count."""
    text = F.regexp_replace(F.make_valid_utf8("value"), "\r$", "")
    _, fields = access_log_fields(F.col("line"))
    parsed = lines.select(text.alias("line")).filter("line <> ''").select(*[fields[c].alias(c) for c in ("path", "status", "bytes", "request_ts")])
    return parsed.groupBy("path", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"), F.min("request_ts").alias("first_seen"), F.max("request_ts").alias("last_seen")
    )


def watch_access_logs(spark: SparkSession, folder: str, target: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Count the requests of all log files new in `folder` and its subfolders, and bring the table at
    `target` up to date; returns it. Large files are read in splits."""
    use_utc(spark)
    parts = f"{target.rstrip('/')}_batches"
    files = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    stream = files.option("maxFilesPerTrigger", str(max_files_per_trigger)).load(folder)
    store = lambda batch, number: count_requests(batch).write.mode("overwrite").parquet(f"{parts}/batch={number}")
    query = stream.writeStream.foreachBatch(store).option("checkpointLocation", path_checkpoint(target)).trigger(availableNow=True)
    query.start().awaitTermination()
    counts = read_table(spark, parts).groupBy("path", "status").agg(*[merge(name).alias(name) for name, merge in MEASURES.items()])
    write_path(counts, target, mode="overwrite")
    return read_table(spark, target)
