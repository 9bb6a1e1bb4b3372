"""Tables that are rewritten in place: small files merged, customers erased, and runs that are cut off."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeloom.plans.erasure import PersonalTable, erase_customers
from lakeloom.sources import replace
from lakeloom.sources.compaction import compact_table, data_files
from lakeloom.sources.tables import write_path


def files(path):
    return {str(p.relative_to(path)): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def rows(df):
    return Counter(tuple(sorted(r.asDict().items(), key=str)) for r in df.collect())


def as_text(spark, path):
    return spark.read.schema("id long, note string, part string").parquet(path)


def cut_off(monkeypatch, folder):
    """Runs die when the old rows of `folder` are gone and the new ones not yet written."""

    def publish(*_):
        shutil.rmtree(folder)
        raise OSError("cut off")

    monkeypatch.setattr(replace, "_publish", publish)


def test_small_files_are_merged_without_changing_rows(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "loads")
    load = lambda data, columns: write_path(
        spark.createDataFrame(data, columns), path, partitions=["part"], options={"mergeSchema": "true"}
    )
    # '01' and '1' are different partitions; a later load brings a column.
    spark.createDataFrame([(0, "01"), (0, "1"), (1, None), (2, "a b/c")], "id long, part string").write.partitionBy("part").parquet(path)
    for i in range(2):
        spark.createDataFrame([(i, "x", "01"), (i, None, "1"), (3, "y", None)], "id long, note string, part string").write.mode(
            "append"
        ).partitionBy("part").parquet(path)
    before = rows(as_text(spark, path))
    single = [f for f in files(path) if f.startswith("part=a b")]

    cut_off(monkeypatch, f"{path}/part=01")
    with pytest.raises(OSError):
        compact_table(spark, path)
    monkeypatch.undo()
    assert compact_table(spark, path) == 0  # the replacement is finished, and nothing is left to merge
    assert rows(as_text(spark, path)) == before
    assert sorted(r["count"] for r in data_files(spark, path).groupBy("folder").count().collect()) == [1] * 3 + [1] * len(single)

    after = files(path)
    assert compact_table(spark, path) == 0 and files(path) == after
    load([(9, "z", "q")], "id long, note string, part string")
    assert rows(as_text(spark, path)).total() == before.total() + 1


def test_large_partitions_keep_several_files(spark, tmp_path):
    path = str(tmp_path / "large")
    spark.range(60_000).withColumn("noise", F.sha2(F.col("id").cast("string"), 256)).repartition(12).write.parquet(path)
    size = sum(r["bytes"] for r in data_files(spark, path).collect())
    compact_table(spark, path, target_bytes=size // 3)
    merged = data_files(spark, path).count()
    assert 1 < merged <= 4 and compact_table(spark, path, target_bytes=size // 3) == 0
    assert spark.read.parquet(path).distinct().count() == spark.read.parquet(path).count() == 60_000


def test_erased_customers_leave_no_trace(spark, tmp_path, monkeypatch):
    people, hits = str(tmp_path / "people"), str(tmp_path / "hits")
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "customer_id long, email string").write.parquet(people)
    visits = [(1, 1, 10, "d1"), (2, None, 11, "d1"), (3, 3, 12, "d2"), (4, 2, None, "d3"), (5, 1, 10, "d3")]
    spark.createDataFrame(visits, "hit long, customer_id long, visitor long, day string").write.partitionBy("day").parquet(hits)
    tables = [PersonalTable("people", people, "email"), PersonalTable("hits", hits, "hit", ["visitor"], ["day"])]
    requests = spark.createDataFrame([(1,), (1,), (None,), (8,)], "customer_id long")
    untouched = {f: t for f, t in files(hits).items() if f.startswith("day=d2")}

    cut_off(monkeypatch, people)
    with pytest.raises(OSError):
        erase_customers(requests, tables)
    monkeypatch.undo()
    done = [tuple(r) for r in erase_customers(requests, tables).collect()]
    assert done == [("people", 2, 0, 0, 2), ("hits", 5, 0, 2, 5)]  # the run cut off had deleted the customer
    assert {r["customer_id"] for r in spark.read.parquet(people).collect()} == {2, 3}
    assert {tuple(r) for r in spark.read.parquet(hits).collect()} == {
        (1, None, None, "d1"), (2, None, 11, "d1"), (3, 3, 12, "d2"), (4, 2, None, "d3"), (5, None, None, "d3")
    }
    assert untouched.items() <= files(hits).items()
    assert [tuple(r) for r in erase_customers(requests, tables).collect()] == [("people", 2, 0, 0, 2), ("hits", 5, 0, 0, 5)]
    assert spark.read.parquet(f"{people}_replacement/rows").count() == 0


def test_a_folder_of_others_is_left_alone(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    spark.range(3).write.parquet(str(tmp_path / "t_replacement"))
    with pytest.raises(ValueError):
        replace.replace_rows(spark.range(1), str(tmp_path / "t"))
    assert spark.read.parquet(str(tmp_path / "t_replacement")).count() == 3
