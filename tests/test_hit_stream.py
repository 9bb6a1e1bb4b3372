"""Hits that a stream brings in any order. The hits are made up."""

import datetime as dt
import random
from pathlib import Path

import pytest

from lakeloom.plans.hits import HIT_COLUMNS, dedupe_hits
from lakeloom.sources.tables import read_table
from lakeloom.streaming.jobs import drain_hits_dedup

TYPES = {"ts": "timestamp", "received_at": "timestamp"} | dict.fromkeys(["hit_id", "visitor_id", "customer_id", "order_id"], "long")
COLUMNS = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in HIT_COLUMNS)


@pytest.mark.parametrize("seed", [1, 2])
def test_the_first_copy_stays_whatever_order_files_come_in(spark, tmp_path, seed):
    draw, start = random.Random(seed), dt.datetime(2024, 5, 1, 22, tzinfo=dt.timezone.utc)
    rows = []
    for number in range(300):
        first = start + dt.timedelta(seconds=draw.randint(0, 4 * 3600))
        copies = {first, *(first + dt.timedelta(seconds=draw.randint(1, 600)) for _ in range(draw.choice([0, 0, 1, 3])))}
        rows += [(number, 1, None, "s", first, at, "page_view", "/", None, None, None, "browser", None) for at in copies]
    # A day on which only a retry was received.
    night = dt.datetime(2024, 5, 9, 23, 58, tzinfo=dt.timezone.utc)
    late = [(999, 1, None, "s", night, night + dt.timedelta(minutes=m), "page_view", "/", None, None, None, "browser", None) for m in (5, 0)]
    hits = spark.createDataFrame(rows + late, COLUMNS)
    draw.shuffle(rows)
    target = str(tmp_path / "hits")
    for part in [rows[:200], late[:1], rows[200:350], rows[350:], late[1:]]:
        spark.createDataFrame(part, COLUMNS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        drain_hits_dedup(spark, str(tmp_path / "in"), target, 1, None)
    found = read_table(spark, target).select(*hits.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, dedupe_hits(hits).select(*hits.columns).collect()))
    assert len(list(Path(target, "_day=2024-05-01").glob("*.parquet"))) <= 3
