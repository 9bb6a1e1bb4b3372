"""Streaming jobs over the bronze inputs: each reads a table as a file stream, drains all
available input into its target and returns the target read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.layout import Lakehouse
from lakeloom.plans.hits import HIT_COLUMNS
from lakeloom.plans.orders import MERGED_COLUMNS
from lakeloom.session import use_utc, work_root
from lakeloom.sources.feed import parse_payload
from lakeloom.sources.tables import read_table
from lakeloom.streaming import sinks, upserts

FEED_COLUMNS = ["feed_offset", "topic_partition", "message_key", "published_at", "payload"]
BRONZE_PARSED = ["order_id", "customer_id", "status", "updated_at", "total_price"]


FEED_GLOB = "order_feed*.parquet"
HITS_GLOB = "web_hits*.parquet"


def feed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, file_glob: str | None = FEED_GLOB) -> DataFrame:
    """The order feed files of `folder` as a stream (all Parquet files when `file_glob` is None)."""
    return sinks.stream_source(spark, folder, file_glob, max_files_per_trigger)


def hits_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, file_glob: str | None = HITS_GLOB) -> DataFrame:
    return sinks.stream_source(spark, folder, file_glob, max_files_per_trigger)


def bronze_orders(stream: DataFrame) -> DataFrame:
    """Raw messages beside their parsed fields; corrupt messages are kept, flagged."""
    corrupt, fields = parse_payload(F.col("payload"))
    return stream.select(*FEED_COLUMNS, *[fields[c].alias(c) for c in BRONZE_PARSED], corrupt.alias("corrupt"))


def drain_feed_to_path(spark: SparkSession, folder: str, target: str, max_files_per_trigger: int | None = None) -> None:
    """Append the order feed to `target`, partitioned by `_date` (UTC date of published_at)."""
    use_utc(spark)
    stream = feed_stream(spark, folder, max_files_per_trigger).withColumn("_date", F.to_date("published_at"))
    sinks.stream_to_path(stream, target, partitions=["_date"])


def stream_to_path(spark: SparkSession, source_dir: str) -> DataFrame:
    target = Lakehouse(work_root(spark)).path("bronze", "shop", "order_feed")
    drain_feed_to_path(spark, source_dir, target)
    return read_table(spark, target)


def stream_to_table(spark: SparkSession, source_dir: str, name: str = "bronze_dev_raw_web.hits") -> DataFrame:
    """Append the web hits stream to a named table partitioned by `_day`."""
    use_utc(spark)
    lake = Lakehouse(work_root(spark))
    schema = name.split(".")[0]
    stream = hits_stream(spark, source_dir).withColumn("_day", F.to_date("received_at"))
    sinks.stream_to_table(stream, name, partitions=["_day"], schema_location=lake.schema_location(schema))
    return spark.read.table(name)


def stream_order_feed_bronze(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    target = Lakehouse(work_root(spark)).path("bronze", "shop", "orders_raw")
    sinks.stream_to_path(bronze_orders(feed_stream(spark, source_dir, max_files_per_trigger)), target)
    return read_table(spark, target)


def drain_hits_dedup(
    spark: SparkSession, folder: str, target: str, max_files_per_trigger: int | None = None, file_glob: str | None = HITS_GLOB
) -> None:
    """Stream the hits of `folder` into `target`, keeping each hit's first received copy."""
    use_utc(spark)
    stream = hits_stream(spark, folder, max_files_per_trigger, file_glob)
    upserts.run_foreach_batch(stream, lambda df: upserts.dedupe_hits_batch(df, target), sinks.path_checkpoint(target))


def stream_hits_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    target = Lakehouse(work_root(spark)).path("silver", "web", "hits_stream")
    drain_hits_dedup(spark, source_dir, target)
    return read_table(spark, target).select(*HIT_COLUMNS)


def drain_orders_upsert(
    spark: SparkSession, folder: str, target: str, max_files_per_trigger: int | None = None, file_glob: str | None = FEED_GLOB
) -> None:
    """Stream the feed of `folder` into the orders table at `target`, upserting per batch."""
    use_utc(spark)
    stream = feed_stream(spark, folder, max_files_per_trigger, file_glob)
    upserts.run_foreach_batch(stream, lambda df: upserts.upsert_orders_batch(df, target), sinks.path_checkpoint(target))


def stream_orders_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    target = Lakehouse(work_root(spark)).path("silver", "shop", "orders_stream")
    drain_orders_upsert(spark, source_dir, target)
    return read_table(spark, target).select(*MERGED_COLUMNS)
