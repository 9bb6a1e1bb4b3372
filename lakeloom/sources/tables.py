"""Batch table I/O by name or path: writers with save modes and schema evolution, readers that
return None only on a not-found condition, and predicate reads that prune partitions.

An identifier is a path when it has a URI scheme or starts with '/', bare or wrapped as
format.`path`; anything else is a session-catalog name `schema.table`. Versioned tables
(see `lakeloom.sources.versions`) are read through `read_table`, which pins a version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from lakeloom.sources import versions
from lakeloom.sources.paths import clustered, ensure_schema, is_path, path_exists, quote_name, split_name, storage_path
from lakeloom.sources.replace import finish_replacement

DEFAULT_FORMAT = "parquet"


def table_exists(spark: SparkSession, identifier: str) -> bool:
    """True when the name or path holds a table; errors other than not-found propagate."""
    if is_path(identifier):
        return path_exists(spark, storage_path(identifier))
    return bool(spark.catalog.tableExists(identifier))


def _is_not_found(exc: AnalysisException) -> bool:
    cond = (exc.getCondition() or "") if hasattr(exc, "getCondition") else ""
    return cond in {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"} or "Path does not exist" in str(exc)


def read_table(
    spark: SparkSession,
    identifier: str,
    version: int | None = None,
    timestamp=None,
    format: str = DEFAULT_FORMAT,
    schema=None,
    options: dict | None = None,
) -> DataFrame:
    """Read a table. A versioned table is pinned to `version`, to the version current at
    `timestamp`, or else to the version that is latest now; later loads never change the
    returned DataFrame. A missing table raises."""
    if versions.is_versioned(spark, identifier):
        return versions.read_version(spark, identifier, version=version, timestamp=timestamp, options=options)
    if version is not None or timestamp is not None:
        raise ValueError(f"{identifier} is not a versioned table; it has no time travel")
    if is_path(identifier):
        reader = spark.read.format(format).options(**(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(storage_path(identifier))
    return spark.read.table(identifier)


def read_snapshot(spark: SparkSession, identifier: str, format: str = DEFAULT_FORMAT) -> DataFrame:
    """The table pinned to the version that is latest at call time; raises when missing."""
    return read_table(spark, identifier, format=format)


def read_if_exists(spark: SparkSession, identifier: str, format: str = DEFAULT_FORMAT) -> DataFrame | None:
    """Like `read_snapshot`, but None (not an empty table) when the table is missing."""
    if not is_path(identifier):
        if not spark.catalog.tableExists(identifier):
            return None
        return read_table(spark, identifier, format=format)
    try:
        return read_table(spark, identifier, format=format)
    except AnalysisException as exc:
        if _is_not_found(exc):
            return None
        raise


def read_where(spark: SparkSession, identifier: str, condition: str | Column, format: str = DEFAULT_FORMAT):
    """Rows of the table where `condition` is true (null counts as false); None when missing.

    The condition stays a Catalyst filter, so partition columns prune directories and data
    columns are pushed to the Parquet scan."""
    df = read_if_exists(spark, identifier, format=format)
    if df is None:
        return None
    return df.filter(condition)


def write_path(
    df: DataFrame,
    path: str,
    mode: str = "append",
    partitions: list[str] | None = None,
    options: dict | None = None,
    format: str = DEFAULT_FORMAT,
) -> None:
    """Write to a storage path with no catalog entry.

    A partitioned write first rebalances rows by the partition columns, so adaptive execution
    sizes the output files (splitting big partitions, merging small ones) instead of every task
    writing one small file per partition value. A replacement of rows that was cut off (see
    `lakeloom.sources.replace`) is finished first, so that it can't undo this write later."""
    options = dict(options or {})
    finish_replacement(df.sparkSession, path)
    if mode.lower() == "append":
        stored = read_if_exists(df.sparkSession, path, format=format)
        if stored is not None:
            check_append(df, stored, path, evolve=str(options.get("mergeSchema", "false")).lower() == "true")
    writer = clustered(df, partitions).write.format(format).mode(mode).options(**options)
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.save(storage_path(path))


def check_append(df: DataFrame, stored: DataFrame, name: str, evolve: bool) -> None:
    """Raise ValueError if `df` changes the type of a stored column, or has a new one without
    being asked to evolve the schema."""
    types = {f.name.lower(): f.dataType.simpleString() for f in stored.schema.fields}
    changed = [f.name for f in df.schema.fields if types.get(f.name.lower(), f.dataType.simpleString()) != f.dataType.simpleString()]
    if changed:
        raise ValueError(f"Columns {sorted(changed)} have another type in {name}")
    extra = [c for c in df.columns if c.lower() not in types]
    if extra and not evolve:
        raise ValueError(f"Columns {sorted(extra)} are not in {name}; pass options={{'mergeSchema': 'true'}} to add them")


def _table_partitions(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def evolve_table_schema(spark: SparkSession, name: str, df: DataFrame) -> list[str]:
    """Add the DataFrame's extra columns to a named table; existing rows read them as null."""
    table_cols = {c.name for c in spark.catalog.listColumns(name)}
    extra = [f for f in df.schema.fields if f.name not in table_cols]
    if extra:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra)
        spark.sql(f"ALTER TABLE {quote_name(name)} ADD COLUMNS ({cols})")
    return [f.name for f in extra]


def write_managed(
    df: DataFrame,
    name: str,
    mode: str = "append",
    partitions: list[str] | None = None,
    options: dict | None = None,
    format: str = DEFAULT_FORMAT,
    path: str | None = None,
    schema_location: str | None = None,
) -> None:
    """Create the schema if needed and write a named table.

    With `path`, the table is external: the data stays at `path` when the name is dropped.
    Appending to an existing table keeps the table's own partitioning when none is given.
    A DataFrame with columns the table lacks is appended only when the options ask for
    schema evolution (mergeSchema); the table then gains those columns."""
    spark = df.sparkSession
    schema, _ = split_name(name)
    if schema:
        ensure_schema(spark, schema, schema_location)
    opts = dict(options or {})
    evolve = str(opts.pop("mergeSchema", "false")).lower() == "true"
    exists = spark.catalog.tableExists(name)
    if exists and mode.lower() == "append":
        if partitions is None:
            partitions = _table_partitions(spark, name)
        table_cols = {c.name for c in spark.catalog.listColumns(name)}
        extra = [c for c in df.columns if c not in table_cols]
        check_append(df, spark.table(name), name, evolve)
        if extra:
            evolve_table_schema(spark, name, df)
        missing = [c for c in spark.table(name).columns if c not in df.columns]
        if missing:
            types = {f.name: f.dataType for f in spark.table(name).schema.fields}
            df = df.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in missing])
    writer = clustered(df, partitions).write.format(format).mode(mode).options(**opts)
    if partitions:
        writer = writer.partitionBy(*partitions)
    if path:
        writer = writer.option("path", storage_path(path))
    writer.saveAsTable(name)


def write_external(df: DataFrame, name: str, path: str, **kwargs) -> None:
    """Write to the caller's path and register `name` for it."""
    write_managed(df, name, path=path, **kwargs)


def write_table(
    df: DataFrame,
    identifier: str,
    mode: str = "append",
    partitions: list[str] | None = None,
    options: dict | None = None,
    path: str | None = None,
    format: str = DEFAULT_FORMAT,
    versioned: bool = False,
) -> int | None:
    """Route a batch write by identifier: path, managed name, or external name with `path`.

    With `versioned=True` the write becomes a numbered load (see `versions.write_load`) and its
    version number is returned."""
    if versioned:
        return versions.write_load(df, identifier, mode=mode, partitions=partitions, options=options)
    if is_path(identifier):
        write_path(df, identifier, mode=mode, partitions=partitions, options=options, format=format)
    else:
        write_managed(df, identifier, mode=mode, partitions=partitions, options=options, format=format, path=path)
    return None
