"""Bronze inputs stored as one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table `name` under `root` (`{root}/{name}.parquet`)."""
    return spark.read.parquet(raw_path(root, name))
