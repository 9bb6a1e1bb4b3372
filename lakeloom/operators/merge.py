"""Upserts that keep the newest state per key.

Keeping the greatest-ranked row per key is a max under a total order, so merging deliveries
one at a time, in any grouping, or all at once gives the same table; a delivery merged twice
changes nothing, and an older row never overwrites a newer one."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.dedupe import latest_per_key

BUCKET_COL = "_bucket"


def upsert_latest(current: DataFrame | None, incoming: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """The current table with `incoming` merged in: per key, the row with the greatest
    `order_by` values wins, and an incoming row wins ties with the stored one."""
    tagged_in = incoming.withColumn("__incoming", F.lit(1))
    if current is None:
        union = tagged_in
    else:
        union = current.select(*incoming.columns).withColumn("__incoming", F.lit(0)).unionByName(tagged_in)
    rest = [c for c in incoming.columns if c not in keys]
    merged = latest_per_key(union, keys, order_by + [F.col("__incoming")], tie_columns=rest)
    return merged.drop("__incoming")


def _delete(spark: SparkSession, path: str) -> None:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def _holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder has buckets, or entries other than hidden ones."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(jpath)
    names = [f.getPath().getName() for f in found]
    return any(n.startswith(f"{BUCKET_COL}=") or not n.startswith(("_", ".")) for n in names)


LAYOUT_DIR = "_layout"


def _check_layout(spark: SparkSession, path: str, buckets: int) -> bool:
    """A bucketed table keeps its bucket count for life (a key must always hash to the same
    bucket); the count is recorded beside the data on first write and checked afterwards.
    Returns whether the table already exists."""
    layout = f"{path.rstrip('/')}/{LAYOUT_DIR}"
    if not _exists(spark, layout):
        if _exists(spark, path) and _holds_data(spark, path):
            raise ValueError(f"{path} holds data that no upsert wrote; it is left as it is")
        return False
    recorded = spark.read.parquet(layout).first()["buckets"]
    if recorded != buckets:
        raise ValueError(f"{path} has {recorded} buckets; upserts must use the same count, not {buckets}")
    return _holds_data(spark, path)


def _record_layout(spark: SparkSession, path: str, buckets: int) -> None:
    layout = f"{path.rstrip('/')}/{LAYOUT_DIR}"
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode("overwrite").parquet(layout)


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write_buckets(df: DataFrame, path: str) -> None:
    """Replace the buckets that `df` has. Adaptive execution splits a large bucket over tasks."""
    writer = df.hint("rebalance", BUCKET_COL).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(BUCKET_COL).parquet(path)


def upsert_into_buckets(
    incoming: DataFrame, path: str, keys: list[str], order_by: list[Column], buckets: int = 64
) -> list[int]:
    """Upsert `incoming` into the Parquet table at `path`, partitioned into `buckets` hash
    buckets of the first key: only the buckets the incoming rows touch are read, merged with
    `upsert_latest` and replaced (dynamic partition overwrite). The merge is staged in a folder
    this call creates and removes, because Spark cannot overwrite a path it is reading.

    Rewrites cost the touched buckets, not the table; choose `buckets` so that one bucket
    holds a file-sized slice of the table. Returns the touched buckets."""
    spark = incoming.sparkSession
    exists = _check_layout(spark, path, buckets)
    tagged = incoming.withColumn(BUCKET_COL, bucket_of(keys[0], buckets)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # At most `buckets` values come back to the driver.
        touched = sorted(r[0] for r in tagged.select(BUCKET_COL).distinct().collect())
        if not touched:
            return []
        if not exists:
            # The layout goes first: after a crash in between, the next delivery finds it and goes on.
            _record_layout(spark, path, buckets)
            _write_buckets(tagged, path)
            return touched
        current = spark.read.parquet(path).filter(F.col(BUCKET_COL).isin(touched))
        merged = upsert_latest(current, tagged, keys + [BUCKET_COL], order_by)
        staging = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
        _write_buckets(merged, staging)
        _write_buckets(spark.read.parquet(staging), path)
        _delete(spark, staging)
        return touched
    finally:
        tagged.unpersist()
