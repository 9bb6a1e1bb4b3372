from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.operators.compare import align_columns, assert_tables_equal, diff_sample, diff_tables

SCHEMA = "`a.b` int, x double, label string"


def test_align_columns_reorders_and_quotes(spark):
    exp = spark.createDataFrame([(1, 2.0, "p")], SCHEMA)
    act = exp.select("label", "x", "`a.b`")
    out = align_columns(exp, act)
    assert out.columns == ["a.b", "x", "label"]
    assert out.collect()[0]["a.b"] == 1


def test_align_columns_mismatch_lists_sorted_names(spark):
    exp = spark.createDataFrame([(1, 2.0, "p")], SCHEMA)
    act = exp.withColumnRenamed("label", "Label")
    with pytest.raises(ValueError) as err:
        align_columns(exp, act)
    assert "['Label', 'a.b', 'x']" in str(err.value) and "['a.b', 'label', 'x']" in str(err.value)


def test_diff_counts_duplicates_nulls_and_nan(spark):
    nan = float("nan")
    exp = spark.createDataFrame([(1, nan, None), (1, nan, None), (2, 1.0, "z"), (3, 0.5, "q")], SCHEMA)
    act = spark.createDataFrame([(1, nan, None), (2, 1.0, "z"), (2, 1.0, "z"), (2, 1.0, "z")], SCHEMA)
    got = {(r["side"], r["copies"], r["a.b"]) for r in diff_tables(exp, act).collect()}
    assert got == {("expected_only", 1, 1), ("expected_only", 1, 3), ("actual_only", 2, 2)}


def test_equal_tables_give_empty_diff(spark):
    exp = spark.createDataFrame([(1, 1.0, "a"), (None, None, None)], SCHEMA)
    assert diff_tables(exp, exp.select("x", "label", "`a.b`")).count() == 0


def test_one_side_empty(spark):
    exp = spark.createDataFrame([(1, 1.0, "a")], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert [r["side"] for r in diff_tables(exp, empty).collect()] == ["expected_only"]


def test_maps_are_compared_by_entries(spark):
    schema = "id int, tags map<string,int>"
    exp = spark.createDataFrame([(1, {"a": 1, "b": 2})], schema)
    act = spark.createDataFrame([(1, {"b": 2, "a": 1})], schema)
    assert diff_tables(exp, act).count() == 0


rows_strategy = st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "b", None])), max_size=12)


@settings(max_examples=25, deadline=None)
@given(rows_strategy, rows_strategy)
def test_diff_matches_counter(spark, left, right):
    schema = "k int, v string"
    got = {(r["side"], r["k"], r["v"]): r["copies"] for r in diff_tables(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).collect()}
    cl, cr = Counter(left), Counter(right)
    want = {}
    for row in set(cl) | set(cr):
        d = cl[row] - cr[row]
        if d:
            want[("expected_only" if d > 0 else "actual_only", *row)] = abs(d)
    assert got == want


def test_diff_sample_expands_copies_and_orders(spark):
    schema = "k int, v string"
    exp = spark.createDataFrame([(5, "e")] * 12 + [(1, None)], schema)
    act = spark.createDataFrame([(2, "x"), (0, "y")], schema)
    rows = diff_sample(exp, act).collect()
    exp_side = [(r["position"], r["k"]) for r in rows if r["side"] == "expected_only"]
    assert exp_side == [(1, 1)] + [(i, 5) for i in range(2, 11)]
    assert [(r["position"], r["k"]) for r in rows if r["side"] == "actual_only"] == [(1, 0), (2, 2)]


def test_assert_tables_equal_summary(spark):
    exp = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, "b")], SCHEMA)
    act = spark.createDataFrame([(1, "a", "n"), (1, "a", "n")], "`a.b` int, label string, note string")
    row = assert_tables_equal(exp, act).collect()[0]
    assert row["columns_match"] is False and row["missing_columns"] == ["x"] and row["extra_columns"] == ["note"]
    assert row["types_match"] is True and row["expected_only_rows"] == 1 and row["actual_only_rows"] == 1
    assert row["equal"] is False
    same = assert_tables_equal(exp, exp).collect()[0]
    assert same["equal"] is True
