"""Versioned tables on plain Parquet, using the load-number pattern.

Load n of a table is written to the directory `{table}/_version=n` (replacing whatever a failed
attempt of load n left there) and is committed by appending one row to the loads history at
`{table}/_loads`: version, mode, row_count, loaded_at and the load's schema. Readers only see
committed loads: reading version v keeps `_version` between the last overwrite at or before v
and v itself, a literal partition filter that prunes every other load's directory. Old loads are
kept, so any committed version can be read again (time travel).

This assumes one writer per table at a time; it is not a transaction log.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.sources.paths import clustered, ensure_schema, is_path, path_exists, quote_name, schema_location, split_name, storage_path

LOADS_DIR = "_loads"
VERSION_COL = "_version"

LOADS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("mode", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
        T.StructField("schema_json", T.StringType(), False),
        T.StructField("partitions", T.ArrayType(T.StringType()), False),
    ]
)


def table_location(spark: SparkSession, identifier: str, create: bool = False) -> str | None:
    """Storage location of a path or a named table (None for an unknown name unless `create`)."""
    if is_path(identifier):
        return storage_path(identifier).rstrip("/")
    if spark.catalog.tableExists(identifier):
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(identifier)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"].rstrip("/")
        return None
    if not create:
        return None
    schema, table = split_name(identifier)
    ensure_schema(spark, schema)
    return f"{schema_location(spark, schema)}/{table}"


def _loads_path(location: str) -> str:
    return f"{location}/{LOADS_DIR}"


def is_versioned(spark: SparkSession, identifier: str) -> bool:
    loc = table_location(spark, identifier)
    return loc is not None and path_exists(spark, _loads_path(loc))


def load_history(spark: SparkSession, identifier: str) -> DataFrame:
    """The committed loads of a versioned table: version, mode, row_count, loaded_at."""
    loc = table_location(spark, identifier)
    if loc is None or not path_exists(spark, _loads_path(loc)):
        raise FileNotFoundError(f"{identifier} is not a versioned table")
    return spark.read.schema(LOADS_SCHEMA).parquet(_loads_path(loc))


def _history_rows(spark: SparkSession, location: str) -> list:
    # The loads history holds one row per load, so it is small metadata.
    if not path_exists(spark, _loads_path(location)):
        return []
    rows = spark.read.schema(LOADS_SCHEMA).parquet(_loads_path(location)).collect()
    return sorted(rows, key=lambda r: r["version"])


def latest_version(spark: SparkSession, identifier: str) -> int | None:
    """Greatest committed version, or None when nothing is committed."""
    loc = table_location(spark, identifier)
    if loc is None:
        return None
    rows = _history_rows(spark, loc)
    return rows[-1]["version"] if rows else None


def write_load(
    df: DataFrame,
    identifier: str,
    mode: str = "append",
    partitions: list[str] | None = None,
    options: dict | None = None,
) -> int:
    """Write `df` as the next load of a versioned table and commit it; returns its version.

    mode 'append' adds to what readers see, 'overwrite' starts afresh from this version,
    'ignore' writes nothing when a version exists, and 'error'/'errorifexists' raises then."""
    spark = df.sparkSession
    mode = mode.lower()
    loc = table_location(spark, identifier, create=True)
    history = _history_rows(spark, loc)
    if history and mode in ("error", "errorifexists"):
        raise FileExistsError(f"{identifier} already has committed versions")
    if history and mode == "ignore":
        return history[-1]["version"]
    if mode not in ("append", "overwrite", "error", "errorifexists", "ignore"):
        raise ValueError(f"unknown save mode {mode}")
    if history and partitions is None:
        partitions = list(history[-1]["partitions"])
    partitions = list(partitions or [])
    if history and partitions != list(history[-1]["partitions"]):
        raise ValueError(f"{identifier} is partitioned by {list(history[-1]['partitions'])}, not {partitions}")
    version = (history[-1]["version"] + 1) if history else 1
    target = f"{loc}/{VERSION_COL}={version}"
    # The row count is observed while writing, so the load is read only once.
    observed = Observation(f"load_{version}")
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    writer = clustered(counted, partitions).write.format("parquet").mode("overwrite").options(**(options or {}))
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.save(target)
    written = int(observed.get.get("rows", 0))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if history:
        last = history[-1]["loaded_at"].replace(tzinfo=None)
        if now <= last:
            now = last + dt.timedelta(microseconds=1)
    record = spark.createDataFrame(
        [(version, "overwrite" if mode == "overwrite" else "append", written, now, df.schema.json(), partitions)],
        LOADS_SCHEMA,
    )
    record.coalesce(1).write.mode("append").parquet(_loads_path(loc))
    if not is_path(identifier):
        _register_name(spark, identifier, loc, df.schema, partitions)
    return version


def _register_name(spark: SparkSession, name: str, location: str, schema: T.StructType, partitions: list[str]) -> None:
    """Give a versioned table by name a catalog entry over its location. Plain reads of that
    entry see every load; `read_version` is the pinned reader."""
    quoted = quote_name(name)
    if not spark.catalog.tableExists(name):
        cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields] + [f"`{VERSION_COL}` BIGINT"]
        parts = ", ".join(f"`{c}`" for c in [VERSION_COL, *partitions])
        spark.sql(f"CREATE TABLE {quoted} ({', '.join(cols)}) USING parquet PARTITIONED BY ({parts}) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {quoted} RECOVER PARTITIONS")


def _merged_schema(rows) -> T.StructType:
    fields: dict[str, T.StructField] = {}
    for r in rows:
        for f in T.StructType.fromJson(json.loads(r["schema_json"])).fields:
            fields.setdefault(f.name, f)
    return T.StructType(list(fields.values()))


def resolve_version(history: list, version: int | None = None, timestamp=None) -> int:
    if not history:
        raise FileNotFoundError("the table has no committed version")
    if version is not None:
        known = {r["version"] for r in history}
        if version not in known:
            raise ValueError(f"version {version} is not committed (latest is {history[-1]['version']})")
        return version
    if timestamp is not None:
        ts = timestamp.replace(tzinfo=None) if isinstance(timestamp, dt.datetime) else timestamp
        if isinstance(ts, dt.datetime) and timestamp.tzinfo is not None:
            ts = timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
        eligible = [r["version"] for r in history if r["loaded_at"].replace(tzinfo=None) <= ts]
        if not eligible:
            raise ValueError(f"no version was committed at or before {timestamp}")
        return max(eligible)
    return history[-1]["version"]


def read_version(
    spark: SparkSession, identifier: str, version: int | None = None, timestamp=None, options: dict | None = None
) -> DataFrame:
    """The rows of one committed version (default: the latest now), without the version column."""
    loc = table_location(spark, identifier)
    history = _history_rows(spark, loc) if loc else []
    if not history:
        raise FileNotFoundError(f"{identifier} has no committed version")
    v = resolve_version(history, version, timestamp)
    overwrites = [r["version"] for r in history if r["mode"] == "overwrite" and r["version"] <= v]
    base = max(overwrites) if overwrites else history[0]["version"]
    in_range = [r for r in history if base <= r["version"] <= v]
    schema = _merged_schema(reversed(in_range))
    full = T.StructType(schema.fields + [T.StructField(VERSION_COL, T.LongType())])
    df = spark.read.schema(full).options(**(options or {})).parquet(loc)
    return df.filter(F.col(VERSION_COL).between(base, v)).drop(VERSION_COL)
