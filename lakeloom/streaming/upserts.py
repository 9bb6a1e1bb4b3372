"""Stateful streams written with foreachBatch: exact hit deduplication with bounded lookback,
and per-batch upserts of each order's newest state.

Both are restart-safe: a micro-batch that is replayed after a failure produces the same table,
because hit deduplication skips copies already present and the order upsert is a max-fold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.merge import BUCKET_COL, upsert_into_buckets
from lakeloom.plans.hits import dedupe_hits
from lakeloom.plans.orders import MERGED_COLUMNS, latest_order_states
from lakeloom.session import cut_lineage
from lakeloom.sources.tables import path_exists, storage_path

DAY_COL = "_day"
ROWS_PER_FILE = 5_000_000
__all__ = ["BUCKET_COL", "dedupe_hits_batch", "run_foreach_batch", "upsert_orders_batch"]


def dedupe_hits_batch(batch: DataFrame, target: str, retry_window_minutes: int = 10) -> None:
    """Add one micro-batch to `target` (partitioned by the UTC day of received_at), which keeps of each hit
    the copy with the least received_at, whatever order copies come in.

    Copies are received at most `retry_window_minutes` apart, so only target rows received that near to
    the batch are consulted, and the state stays bounded. Where a stored copy turns out to be a retry,
    its day is written anew without it; hits that arrive in order are only appended."""
    spark, path = batch.sparkSession, storage_path(target)
    received = batch.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if not received.n:
        return
    new = dedupe_hits(batch).withColumn(DAY_COL, F.to_date("received_at"))
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        window = dt.timedelta(minutes=retry_window_minutes)
        lo, hi = F.lit(received.lo - window), F.lit(received.hi + window)
        near = stored.filter(F.col(DAY_COL).between(F.to_date(lo), F.to_date(hi)) & F.col("received_at").between(lo, hi))
        near = near.select("hit_id", F.col("received_at").alias("__known_at"), F.col(DAY_COL).alias("__known_day"))
        new = cut_lineage(new.join(near, "hit_id", "left").filter("__known_at is null or received_at < __known_at"), spark)
        retries = new.filter("__known_at is not null").select("hit_id", F.col("__known_day").alias(DAY_COL))
        new = new.drop("__known_at", "__known_day")
        days = {r[0] for r in retries.select(DAY_COL).distinct().collect()}
        if days:
            kept = cut_lineage(stored.filter(F.col(DAY_COL).isin(days)).join(retries, ["hit_id", DAY_COL], "left_anti").select(*stored.columns), spark)
            _write_days(kept, path, "overwrite", received.n)
            for day in days - {r[0] for r in kept.select(DAY_COL).distinct().collect()}:  # nothing but retries
                kept.limit(0).drop(DAY_COL).write.mode("overwrite").parquet(f"{path}/{DAY_COL}={day}")
    _write_days(new, path, "append", received.n)


def _write_days(hits: DataFrame, path: str, mode: str, rows: int) -> None:
    """One file per day, or several when a batch has so many rows that a day may be large."""
    spread = F.pmod(F.xxhash64("hit_id"), F.lit(1 + rows // ROWS_PER_FILE))
    writer = hits.repartition(DAY_COL, spread).write.mode(mode).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(DAY_COL).parquet(path)


def upsert_orders_batch(batch: DataFrame, target: str, buckets: int = 64) -> None:
    """Upsert one micro-batch of feed messages into the orders table at `target`: each order's
    newest state in the batch replaces the stored row only when its (updated_at, feed_offset)
    is greater, and only the hash buckets the batch touches are rewritten (see
    `upsert_into_buckets`). Corrupt messages never touch the table."""
    latest = latest_order_states(batch, MERGED_COLUMNS).select(*MERGED_COLUMNS)
    upsert_into_buckets(latest, storage_path(target), ["order_id"], [F.col("updated_at"), F.col("feed_offset")], buckets)


def run_foreach_batch(stream: DataFrame, handler, checkpoint: str) -> None:
    """Drive `handler(batch_df)` over all available input of `stream`, then return."""
    q = (
        stream.writeStream.foreachBatch(lambda df, _batch_id: handler(df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
