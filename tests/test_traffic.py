"""The daily traffic table under new, late, repeated and interrupted deliveries."""

import datetime as dt
from pathlib import Path

import pytest

from lakeloom.plans import traffic
from lakeloom.plans.references import References

COLUMNS = (
    "hit_id long, visitor_id long, customer_id long, session_id string, ts timestamp, received_at timestamp, event_name string,"
    " page_url string, campaign string, order_id long, referrer string, user_agent string, country string"
)


def hit(number, day, received, visitor=1, event="page_view", agent="browser"):
    at = lambda d: dt.datetime(2024, 1, d, 12, tzinfo=dt.timezone.utc)
    return (number, visitor, None, "s", at(day), at(received), event, "/", None, None, None, agent, None)


def files(path):
    return {str(p.relative_to(path)): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_only_days_with_new_hits_are_counted_again(spark, data_root, tmp_path, monkeypatch):
    refs = References(spark, f"{data_root}/sf0.01")
    hits, table = str(tmp_path / "hits"), str(tmp_path / "traffic")
    deliver = lambda name, *rows: traffic.refresh_daily_traffic(spark.createDataFrame(rows, COLUMNS), name, refs, hits, table)
    read = lambda: {r.day.day: (r.hits, r.bot_hits, r.visitors, r.purchase_hits, r.last_delivery) for r in spark.read.parquet(table).collect()}

    first = [hit(1, 1, 1), hit(2, 1, 1, visitor=None), hit(3, 2, 2, event="Purchase"), hit(3, 2, 3), hit(4, 3, 3, agent="a Bot")]
    assert len(deliver("a", *first)) == 3
    assert read() == {1: (2, 0, 1, 0, "a"), 2: (1, 0, 1, 1, "a"), 3: (1, 1, 1, 0, "a")}

    before = files(table)
    late = [hit(5, 2, 9, visitor=7), hit(1, 1, 9), hit(6, 9, 8)]  # new and late, known, from a clock that runs ahead
    assert deliver("b", *late) == [dt.date(2024, 1, 2)]
    assert read()[2] == (2, 0, 2, 1, "b") and len(read()) == 3
    assert {f: t for f, t in files(table).items() if "-02" not in f} == {f: t for f, t in before.items() if "-02" not in f}

    before = files(tmp_path)
    assert deliver("b", *late) == deliver("a", *first) == deliver("c") == [] and files(tmp_path) == before

    # A run that fails before it has stored the hits is made good by the next one.
    monkeypatch.setattr(traffic, "_append_hits", lambda hits, path: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        deliver("d", hit(7, 3, 10))
    monkeypatch.undo()
    assert deliver("d", hit(7, 3, 10)) == [dt.date(2024, 1, 3)] and read()[3] == (2, 1, 1, 0, "d")
