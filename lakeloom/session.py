"""Session helpers: a configured local session for tests and tools, UTC pinning, work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all date extraction, adaptive execution for shuffle
# sizing and skewed joins, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def build_session(master: str | None = None, app_name: str = "lakeloom", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults; `conf` overrides them. Without
    `master`, the one given by spark-submit (or the cluster) is used."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every 'UTC date of' in the jobs depends on it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster configured, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """A fresh folder for one job run's tables.

    Uses `spark.lakeloom.root` when set, else the session's checkpoint folder, else the
    warehouse folder; a new sub-folder is taken per call so concurrent runs never collide.
    """
    base = spark.conf.get("spark.lakeloom.root", None)
    if not base:
        base = checkpoint_dir(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    base = base.rstrip("/")
    return f"{base}/lakeloom-run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise `df` and return a DataFrame that reads the materialised copy.

    Uses a reliable checkpoint in the session's shared checkpoint folder when one is set, else
    a Parquet copy under the run's work root. Iterative jobs call this every round so that
    plans and recomputation after a lost executor stay short."""
    spark = spark or df.sparkSession
    if checkpoint_dir(spark):
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
        return df.checkpoint(eager=True)
    path = f"{work_root(spark)}/lineage"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
