"""Bulk exports and watched log folders, on small files that the tests write. All lines are made up."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from lakeloom.functions.text import snake_case_columns
from lakeloom.sources.exports import load_bulk_export
from lakeloom.streaming import monitoring


def test_headers_are_renamed_unless_they_collide(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Order ID", "unit-price", "a.b/c\\d"])
    assert snake_case_columns(df).columns == ["order_id", "unit_price", "a_b_c_d"] and snake_case_columns(df).count() == 1
    with pytest.raises(ValueError, match="Unit-Price"):
        snake_case_columns(df.withColumnRenamed("Order ID", "Unit-Price"))


def test_exports_load_in_splits_with_bad_lines_in_quarantine(spark, tmp_path):
    schema = spark.range(0).selectExpr("id as order_id", "'' as ship_to", "1.5d as total").schema
    lines = [f'{{"Order-ID": {i}, "Ship.To": "street\\n{i}"}}' for i in range(5000)]
    bad = ['{"Order-ID": 1', '{"Order-ID": "one"}', "no json"]
    (tmp_path / "export.json").write_text("\n".join([*lines[:100], bad[1], "", bad[2], *lines[100:], lines[7], bad[0]]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows, quarantine = load_bulk_export(spark, str(tmp_path / "export.json"), schema, str(tmp_path / "table"))
        assert rows.inputFiles() and len(rows.inputFiles()) > 5
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.raw_line for r in quarantine.collect()) == sorted(bad)
    assert sorted(map(tuple, rows.collect())) == sorted([(i, f"street\n{i}", None) for i in [*range(5000), 7]])


def test_exports_are_stored_without_sorting_their_splits(spark, tmp_path, monkeypatch):
    plans, parquet, setting = [], DataFrameWriter.parquet, "spark.sql.maxConcurrentOutputFileWriters"

    def planned(self, *args, **kwargs):
        insert = spark.sql("EXPLAIN INSERT INTO stored_lines SELECT * FROM {lines}", lines=self._df).first()[0]
        plans.append(("WriteFiles" in insert, "Sort" in insert, int(spark.conf.get(setting))))
        parquet(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", planned)
    (tmp_path / "export.json").write_text('{"a b": 1}\n{"a b": 2')
    before = spark.conf.get(setting)
    spark.sql(f"CREATE TABLE stored_lines (a_b LONG, raw_line STRING, malformed BOOLEAN) USING parquet PARTITIONED BY (malformed) LOCATION '{tmp_path}/stored'")
    try:
        rows, quarantine = load_bulk_export(spark, str(tmp_path / "export.json"), spark.range(0).selectExpr("id as a_b").schema, str(tmp_path / "table"))
    finally:
        spark.sql("DROP TABLE stored_lines")
    # With as many files open as the setting says, Spark sorts the rest: two kinds of lines need three.
    assert plans == [(True, False, 3)] and spark.conf.get(setting) == before
    assert [r.a_b for r in rows.collect()] == [1] and [r.raw_line for r in quarantine.collect()] == ['{"a b": 2']


@pytest.mark.parametrize("line, message", [('{"a b": 1, "a-b": 2}', "collide"), ('{"a b": 1, "other": 2}', "lacks")])
def test_exports_with_fields_that_collide_or_have_no_column_fail(spark, tmp_path, line, message):
    (tmp_path / "export.json").write_text(line)
    with pytest.raises(ValueError, match=message):
        load_bulk_export(spark, str(tmp_path / "export.json"), spark.range(0).selectExpr("id as a_b").schema, str(tmp_path / "table"))


def request(path, status=200, hour=10):
    return f'10.0.0.1 - - [05/Mar/2024:{hour}:00:00 +0000] "GET {path} HTTP/1.1" {status} 50 "-" "agent"'


def test_log_files_count_once_whatever_fails(spark, tmp_path, monkeypatch):
    logs, target = tmp_path / "logs", str(tmp_path / "requests")
    (logs / "sub").mkdir(parents=True)
    (logs / "a.log").write_text("\r\n".join([request("/a"), request("/a", hour=12), "", "garbled"]))
    (logs / "sub" / "b.log").write_text("\n".join([request("/a"), request("/b", 500)]) + "\n")
    counts = lambda: {(r.path, r.status): (r.requests, r.bytes) for r in monitoring.watch_access_logs(spark, str(logs), target, 1).collect()}
    wanted = {("/a", 200): (3, 150), ("/b", 500): (1, 50), (None, None): (1, None)}
    assert counts() == wanted == counts()

    # A batch that fails after it has stored its counts is run again.
    (logs / "c.log").write_text(request("/b", 500))
    count = monitoring.count_requests

    class Failing:
        def __init__(self, df):
            self.df = df

        def __getattr__(self, name):
            return getattr(self.df, name) if name != "write" else self

        def mode(self, mode):
            return self

        def parquet(self, path):
            self.df.write.mode("overwrite").parquet(path)
            raise RuntimeError("the executor is gone")

    monkeypatch.setattr(monitoring, "count_requests", lambda lines: Failing(count(lines)))
    with pytest.raises(PySparkException):
        counts()
    monkeypatch.undo()
    assert counts() == wanted | {("/b", 500): (2, 100)}
