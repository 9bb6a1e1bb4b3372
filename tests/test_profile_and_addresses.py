"""Column profiles and postal addresses against plain Python over rows made up for the tests."""

import datetime as dt
import os

import duckdb
import pytest

from lakeloom.operators.profile import profile_columns
from lakeloom.plans import jobs
from lakeloom.plans.addresses import silver_addresses_frame
from lakeloom.plans.customers import CRM_COLUMNS
from lakeloom.plans.references import References


def test_profile_of_small_tables_is_exact(spark):
    data = [("", 1, b"x", 0.5), ("  \n", 1, b"", None), ("a", None, None, 0.25), ("A", 2, b"x", 0.5), (None, 3, b"y", 0.5), ("a", 3, b"y", 0.5)]
    df = spark.createDataFrame(data, "`a.b` string, n long, raw binary, x double")
    assert [tuple(r) for r in profile_columns(df, "t").collect()] == [
        ("t", "a.b", 6, 1, 2, 4), ("t", "n", 6, 1, 0, 3), ("t", "raw", 6, 1, 0, 3), ("t", "x", 6, 1, 0, 2)
    ]
    assert [tuple(r)[1:] for r in profile_columns(df.limit(0), "t").collect()] == [(c, 0, 0, 0, 0) for c in df.columns]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_of_the_raw_tables(spark, data_root, folder):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.profile_tables(spark, os.path.join(data_root, folder)).collect()}
    con = duckdb.connect()
    want = {}
    for name in jobs.RAW_TABLES:
        table = f"read_parquet('{os.path.join(data_root, folder, name)}.parquet')"
        for column in [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM {table}").fetchall()]:
            want[name, column] = con.execute(f'SELECT count(*), count(*) - count("{column}"), count(DISTINCT "{column}") FROM {table}').fetchone()
    assert got.keys() == want.keys()
    for key, (total, nulls, distinct) in want.items():
        assert got[key][:2] == (total, nulls) and abs(got[key][3] - distinct) <= 0.05 * distinct, key


def test_addresses_come_from_the_newest_rows_in_one_format(spark, data_root):
    def export(number, updated, **values):
        row = dict.fromkeys(CRM_COLUMNS) | {"export_date": dt.date(2024, 1, 1), "customer_id": number, "updated_at": updated} | values
        return tuple(row[c] for c in CRM_COLUMNS)

    schema = ", ".join(f"{c} {dict(export_date='date', customer_id='long').get(c, 'string')}" for c in CRM_COLUMNS)
    crm = spark.createDataFrame(
        [
            export(1, "2024-01-01 10:00:00", city="Lyon", postcode="69001", country="FR"),
            export(1, "02/01/2024 10:00", city=" Saint-Étienne ", postcode=" ab 12\n3 ", country="FR"),
            export(2, None, city="-", postcode=" ", country="nowhere"),
            export(None, None, city="x"),
        ],
        schema,
    )
    files = spark.createDataFrame(
        [
            (1, 1, " 1 ", "2024-01-01 10:00:00", "old", None),
            (2, 1, "1", "2024-01-03 10:00:00", "older record of the file", None),
            (2, 2, "1", "03/01/2024 10:00", "12 bis, rue\nde l'Été", None),
            (3, 1, "1", "2024-01-09 10:00:00", None, None),
            (4, 1, "x1", "2024-01-09 10:00:00", "nobody's", None),
            (5, 1, None, None, None, "a broken line"),
        ],
        "file_id long, record_no int, customer_id string, updated_at string, address string, corrupt string",
    )
    found = silver_addresses_frame(crm, files, References(spark, os.path.join(data_root, "sf0.01"))).collect()
    assert {tuple(r) for r in found} == {(1, "12 BIS RUE DE L ETE", "AB123", "SAINT ETIENNE", "FR"), (2, None, None, None, None)}
