"""The file parsers against straightforward Python parsing of the same landed files."""

import csv
import io
import json
import os
import re
import datetime as dt

import pyarrow.parquet as pq
import pytest

from lakeloom.plans import jobs


@pytest.fixture(scope="module")
def latest_files(sf001):
    table = pq.read_table(os.path.join(sf001, "landing_files.parquet")).to_pylist()
    best = {}
    for r in table:
        k = (r["source"], r["entity"], r["rel_path"])
        if k not in best or (r["delivered_at"], r["file_id"]) > (best[k]["delivered_at"], best[k]["file_id"]):
            best[k] = r
    return list(best.values())


def decode(body, latin1=False):
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        if not latin1:
            text = body.decode("utf-8", errors="replace")
        else:
            text = body.decode("latin-1")
    return text[1:] if text.startswith("﻿") else text


def test_customer_csv_matches_python_csv(spark, sf001, latest_files):
    want = {}
    for f in latest_files:
        if (f["source"], f["entity"]) != ("crm", "customers_v1") or not f["body"]:
            continue
        text = decode(f["body"], latin1=True)
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
        for no, fields in enumerate(records[1:], start=1):
            if len(fields) == 8:
                want[(f["file_id"], no)] = tuple(v if v != "" else None for v in fields) + (None,)
    got = {}
    for r in jobs.parse_customer_csv(spark, sf001).collect():
        if r.corrupt is None:
            got[(r.file_id, r.record_no)] = tuple(r)[2:]
    assert got == want


def test_user_json_matches_python_json(spark, sf001, latest_files):
    want = {}
    for f in latest_files:
        if (f["source"], f["entity"]) != ("external_api", "users_v2"):
            continue
        for no, line in enumerate(decode(f["body"]).splitlines(), start=1):
            if not line:
                continue
            try:
                obj = json.loads(line)
                ok = isinstance(obj, dict) and (obj.get("user_id") is None or isinstance(obj.get("user_id"), int))
            except ValueError:
                ok = False
            want[(f["file_id"], no)] = (obj.get("login") if ok else None, None if ok else line)
    got = {(r.file_id, r.line_no): (r.login, r.corrupt) for r in jobs.parse_user_json(spark, sf001).collect()}
    assert got == want


ACCESS = re.compile(r'^(\S+) - - \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) \+0000\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+) "([^"]*)" "([^"]*)"$')


def test_access_logs_match_python_re(spark, sf001, latest_files):
    want = {}
    for f in latest_files:
        if (f["source"], f["entity"]) != ("weblogs", "access_v1"):
            continue
        for no, line in enumerate(decode(f["body"]).split("\n"), start=1):
            line = line[:-1] if line.endswith("\r") else line
            if not line:
                continue
            m = ACCESS.match(line)
            if m:
                ts = dt.datetime.strptime(m.group(2), "%d/%b/%Y:%H:%M:%S")
                want[(f["file_id"], no)] = (m.group(1), ts, int(m.group(6)), None)
            else:
                want[(f["file_id"], no)] = (None, None, None, line)
    got = {(r.file_id, r.line_no): (r.client_ip, r.request_ts, r.status, r.corrupt) for r in jobs.parse_access_logs(spark, sf001).collect()}
    assert got == want


def test_accident_lines_split_like_python(spark, sf001, latest_files):
    want = {}
    for f in latest_files:
        if (f["source"], f["entity"]) != ("opendata", "accident_v1") or not f["body"]:
            continue
        lines = decode(f["body"]).replace("\r\n", "\n").split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        for no, line in enumerate(lines[1:], start=1):
            if line:
                want[(f["file_id"], no)] = len(line.split(";")) == 10
    got = {(r.file_id, r.line_no): (r.corrupt is None or len(r.corrupt.split(";")) == 10) for r in jobs.parse_accident_csv(spark, sf001).collect()}
    assert got == want
