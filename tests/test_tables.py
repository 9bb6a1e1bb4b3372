import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeloom.sources import tables, versions

SCHEMA = "id bigint, label string, _year int"


def rows(spark, ids, year=2024, label="x"):
    return spark.createDataFrame([(i, f"{label}{i}", year) for i in ids], SCHEMA)


def test_path_round_trip_partitioned_append(spark, scratch):
    path = f"{scratch}/t"
    tables.write_path(rows(spark, [1, 2]), path, partitions=["_year"])
    tables.write_path(rows(spark, [3], year=2023), path, partitions=["_year"])
    got = sorted((r.id, r._year) for r in tables.read_table(spark, path).collect())
    assert got == [(1, 2024), (2, 2024), (3, 2023)]


def test_identifier_spellings():
    assert tables.is_path("/data/x") and tables.is_path("abfss://c@a.dfs.core.windows.net/x")
    assert tables.is_path("parquet.`/data/x`") and tables.storage_path("parquet.`/data/x`") == "/data/x"
    assert not tables.is_path("silver_dev_curated_shop.orders")


def test_read_where_prunes_partitions_and_pushes_filters(spark, scratch):
    path = f"{scratch}/t"
    tables.write_path(rows(spark, range(10)).union(rows(spark, range(10, 20), year=2023)), path, partitions=["_year"])
    df = tables.read_where(spark, path, (F.col("_year") == 2023) & (F.col("id") > 15))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_year" in plan and "PushedFilters: [IsNotNull(id), GreaterThan(id,15)]" in plan
    assert sorted(r.id for r in df.collect()) == [16, 17, 18, 19]
    assert tables.read_where(spark, f"{scratch}/missing", F.col("id") > 1) is None


def test_read_if_exists_only_not_found_is_missing(spark, scratch):
    assert tables.read_if_exists(spark, f"{scratch}/nothing") is None
    assert tables.read_if_exists(spark, "no_such_schema.no_such_table") is None
    with pytest.raises(Exception):
        tables.read_if_exists(spark, "nosuchscheme://bucket/x")


def test_managed_table_keeps_its_partitioning_and_evolves_on_request(spark, scratch):
    name = "test_silver.evolving"
    tables.write_managed(rows(spark, [1]), name, mode="overwrite", partitions=["_year"], schema_location=f"{scratch}/db")
    tables.write_managed(rows(spark, [2]), name)
    wider = rows(spark, [3]).withColumn("extra", F.lit("e"))
    with pytest.raises(ValueError):
        tables.write_managed(wider, name)
    tables.write_managed(wider, name, options={"mergeSchema": "true"})
    got = sorted((r.id, r.extra) for r in spark.read.table(name).collect())
    assert got == [(1, None), (2, None), (3, "e")]
    assert [c.name for c in spark.catalog.listColumns(name) if c.isPartition] == ["_year"]


def test_external_table_data_outlives_the_name(spark, scratch):
    name = "test_silver.external_t"
    path = f"{scratch}/ext"
    tables.write_external(rows(spark, [1, 2]), name, path, mode="overwrite", schema_location=f"{scratch}/db2")
    spark.sql(f"DROP TABLE {name}")
    assert tables.read_table(spark, path).count() == 2


def test_save_modes(spark, scratch):
    path = f"{scratch}/m"
    tables.write_path(rows(spark, [1]), path)
    tables.write_path(rows(spark, [2]), path, mode="append")
    tables.write_path(rows(spark, [3]), path, mode="ignore")
    assert tables.read_table(spark, path).count() == 2
    with pytest.raises(AnalysisException):
        tables.write_path(rows(spark, [3]), path, mode="errorifexists")
    tables.write_path(rows(spark, [4]), path, mode="overwrite")
    assert [r.id for r in tables.read_table(spark, path).collect()] == [4]


def test_versioned_snapshot_is_pinned(spark, scratch):
    path = f"{scratch}/v"
    versions.write_load(rows(spark, [1, 2]), path, partitions=["_year"])
    snap = tables.read_snapshot(spark, path)
    versions.write_load(rows(spark, [3]), path)
    assert sorted(r.id for r in snap.collect()) == [1, 2]
    assert sorted(r.id for r in tables.read_table(spark, path).collect()) == [1, 2, 3]
    assert "_version" not in snap.columns
    with pytest.raises(Exception):
        tables.read_snapshot(spark, f"{scratch}/absent").count()


def test_history_time_travel_and_overwrite(spark, scratch):
    path = f"{scratch}/h"
    for k, mode in enumerate(["append", "append", "overwrite", "append"], start=1):
        versions.write_load(rows(spark, [k * 10, k * 10 + 1]), path, mode=mode)
    hist = sorted(versions.load_history(spark, path).collect(), key=lambda r: r.version)
    assert [(r.version, r.mode, r.row_count) for r in hist] == [(1, "append", 2), (2, "append", 2), (3, "overwrite", 2), (4, "append", 2)]
    assert all(a.loaded_at <= b.loaded_at for a, b in zip(hist, hist[1:]))
    by_version = {v: sorted(r.id for r in tables.read_table(spark, path, version=v).collect()) for v in range(1, 5)}
    assert by_version == {1: [10, 11], 2: [10, 11, 20, 21], 3: [30, 31], 4: [30, 31, 40, 41]}
    at2 = tables.read_table(spark, path, timestamp=hist[1].loaded_at)
    assert sorted(r.id for r in at2.collect()) == [10, 11, 20, 21]
    with pytest.raises(ValueError):
        tables.read_table(spark, path, timestamp=hist[0].loaded_at - dt.timedelta(seconds=1))
    with pytest.raises(ValueError):
        tables.read_table(spark, path, version=9)


def test_failed_load_is_invisible_and_retry_writes_once(spark, scratch):
    path = f"{scratch}/f"
    versions.write_load(rows(spark, [1, 2]), path)
    # What a writer that died before its commit leaves behind: data for load 2, no history row.
    rows(spark, [3, 4]).write.mode("overwrite").parquet(f"{path}/_version=2")
    assert sorted(r.id for r in tables.read_table(spark, path).collect()) == [1, 2]
    assert versions.latest_version(spark, path) == 1
    versions.write_load(rows(spark, [3, 4, 5]), path)
    assert sorted(r.id for r in tables.read_table(spark, path).collect()) == [1, 2, 3, 4, 5]
    assert versions.latest_version(spark, path) == 2


def test_versioned_string_partition_keeps_its_type(spark, scratch):
    path = f"{scratch}/p"
    df = spark.createDataFrame([(1, "007")], "id bigint, code string")
    versions.write_load(df, path, partitions=["code"])
    assert tables.read_table(spark, path).collect()[0]["code"] == "007"


def test_empty_load_creates_a_readable_table(spark, scratch):
    path = f"{scratch}/e"
    versions.write_load(spark.createDataFrame([], SCHEMA), path)
    assert tables.read_table(spark, path).count() == 0
    assert versions.latest_version(spark, path) == 1
