import datetime as dt
import os

import pytest

from lakeloom import cli
from lakeloom.plans import jobs

LANDING = "file_id bigint, source string, entity string, rel_path string, delivered_at timestamp, body binary"


def landing_folder(spark, folder, rows):
    spark.createDataFrame(rows, LANDING).write.parquet(os.path.join(folder, "landing_files.parquet"))
    return folder


def test_headers_are_snake_cased(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    folder = landing_folder(spark, scratch, [
        (1, "crm", "customers_v1", "a.csv", t, "﻿Customer Id,First-Name,e.mail\n1,a,b\n".encode()),
        (2, "opendata", "accident_v1", "b.csv", t, b"Accident ID;Date\r\n1;2\r\n"),
        (3, "opendata", "accident_v1", "c.csv", t, b""),
    ])
    got = {(r.source, r.original): r.snake for r in jobs.snake_case_headers(spark, folder).collect()}
    assert got == {("crm", "Customer Id"): "customer_id", ("crm", "First-Name"): "first_name", ("crm", "e.mail"): "e_mail",
                   ("opendata", "Accident ID"): "accident_id", ("opendata", "Date"): "date"}


def test_colliding_headers_fail(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    folder = landing_folder(spark, scratch, [(1, "crm", "customers_v1", "a.csv", t, b"Zip Code,zip-code\n1,2\n")])
    with pytest.raises(ValueError, match="collide"):
        jobs.snake_case_headers(spark, folder)


def test_cli_ignores_extra_arguments():
    args, extra = cli.parse_args(["--env", "dev", "--source", "crm", "--entity", "customers_v1", "--base-dir", "/lake", "--job-id", "7"])
    assert (args.env, args.source, args.entity, args.base_dir) == ("dev", "crm", "customers_v1", "/lake")
    assert extra == ["--job-id", "7"]


def test_cli_lands_a_descriptor(spark, scratch):
    base = f"{scratch}/artifacts"
    os.makedirs(f"{base}/source/opendata")
    with open(f"{base}/source/opendata/accident_v1.yml", "w") as fh:
        fh.write("source: opendata\nentity: accident_v1\ntransient_dir: '{{base_dir}}/t/{{env}}/accident_v1'\n")
    os.makedirs(f"{base}/t/qa/accident_v1")
    with open(f"{base}/t/qa/accident_v1/a.csv", "wb") as fh:
        fh.write(b"x;y\n")
    target = cli.main(["--env", "qa", "--source", "opendata", "--entity", "accident_v1", "--base-dir", base,
                       "--schema-location", f"{scratch}/db", "--unknown", "x"])
    assert target == "bronze_qa_raw_opendata.accident_v1"
    assert spark.table(target).count() == 1


def test_headers_of_replaced_deliveries_and_other_entities_count(spark, scratch):
    t, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    folder = landing_folder(spark, scratch, [
        (1, "crm", "customers_v1", "a.csv", t, b"Old Name\n1\n"),
        (2, "crm", "customers_v1", "a.csv", later, b"New Name\n1\n"),
        (3, "crm", "contracts_v1", "b.csv", t, b"Signed On\n1\n"),
    ])
    assert {r.snake for r in jobs.snake_case_headers(spark, folder).collect()} == {"old_name", "new_name", "signed_on"}
