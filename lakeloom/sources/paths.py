"""Identifiers of tables: path or catalog name, quoting, and storage checks.

An identifier is a path when it has a URI scheme or starts with '/', bare or wrapped as
format.`path`; anything else is a session-catalog name `schema.table`."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_WRAPPED = re.compile(r"^(?P<fmt>[A-Za-z0-9_]+)\.`(?P<path>.+)`$")
_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:(//)?")


def is_path(identifier: str) -> bool:
    ident = identifier.strip()
    m = _WRAPPED.match(ident)
    if m:
        ident = m.group("path")
    return ident.startswith("/") or bool(_SCHEME.match(ident))


def storage_path(identifier: str) -> str:
    """The bare path of a path identifier, accepting the format.`path` spelling."""
    ident = identifier.strip()
    m = _WRAPPED.match(ident)
    return m.group("path") if m else ident


def quote_name(name: str) -> str:
    """Back-quote every part of a dotted table name."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def split_name(name: str) -> tuple[str | None, str]:
    """(schema, table) of a dotted name; schema is None for a bare table name."""
    parts = name.split(".")
    if len(parts) == 1:
        return None, parts[0]
    return ".".join(parts[:-1]), parts[-1]


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """CREATE SCHEMA IF NOT EXISTS, optionally rooted at a storage location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_name(schema)}{loc}")


def schema_location(spark: SparkSession, schema: str) -> str:
    rows = spark.sql(f"DESCRIBE SCHEMA EXTENDED {quote_name(schema)}").collect()
    return next(r[1] for r in rows if r[0] == "Location").rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a storage path exists, through the Hadoop file system of the session."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path))


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with its scheme and authority, as listings of its file system give it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(jvm_path).toString()


def clustered(df: DataFrame, partitions: list[str] | None) -> DataFrame:
    """`df` with a rebalance hint on the partition columns (a no-op without partitions), so
    adaptive execution sizes the files of a partitioned write."""
    if not partitions:
        return df
    return df.hint("rebalance", *partitions)
