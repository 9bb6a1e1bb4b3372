"""As-of joins and sessions against plain loops over the events of each key."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakeloom.operators.timeline import as_of_join, sessions

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def events(seed, n, busy=0.4):
    """(id, key, time): a busy key, some null keys and many equal times."""
    draw = random.Random(seed)
    key = lambda: 1 if draw.random() < busy else draw.choice([None, 2, 3, 4, 5])
    return [(i, key(), START + dt.timedelta(minutes=draw.randint(0, 4000))) for i in range(n)]


@pytest.mark.parametrize("slice_seconds", [600, 86_400, 10**9])
def test_as_of_join_takes_the_latest_earlier_row(spark, slice_seconds):
    left, right = events(1, 300), events(2, 150) + [(999, 2, None)]
    a = spark.createDataFrame(left + [(998, 1, None)], "id long, key long, at timestamp")
    b = spark.createDataFrame(right, "no long, key long, at timestamp").withColumn("value", F.when(F.col("no") % 5 != 0, F.col("no")))
    found = as_of_join(a, b, "key", "at", "no", ["no", "value"], slice_seconds)
    assert found.columns == ["id", "key", "at", "no", "value"]
    wanted = {998: None}
    for i, key, at in left:
        earlier = [(t, no) for no, k, t in right if k is not None and k == key and t is not None and t <= at]
        wanted[i] = max(earlier)[1] if earlier else None
    rows = found.collect()
    assert {r.id: r.no for r in rows} == wanted and len(rows) == len(wanted)
    assert all(r.value == (r.no if r.no is not None and r.no % 5 else None) for r in rows)


@pytest.mark.parametrize("slice_seconds", [600, 3600, 10**9])
def test_sessions_end_where_a_gap_passes(spark, slice_seconds):
    rows = events(3, 500)
    df = spark.createDataFrame(rows, "id long, key long, at timestamp")
    found = sessions(df, "key", F.col("at"), 1800, {"n": (F.sum, F.lit(1)), "first": (F.min, F.struct("at", "id"))}, slice_seconds)
    wanted = [(None, t, t, 1, i) for i, k, t in rows if k is None]
    for key in range(1, 6):
        part = []
        for t, i in [*sorted((t, i) for i, k, t in rows if k == key), (None, None)]:
            if part and (t is None or t - part[-1][0] > dt.timedelta(minutes=30)):
                wanted.append((key, part[0][0], part[-1][0], len(part), part[0][1]))
                part = []
            part.append((t, i))
    utc = lambda t: t.astimezone(dt.timezone.utc)
    assert sorted(map(str, wanted)) == sorted(str((r.key, utc(r.started_at), utc(r.ended_at), r.n, r["first"].id)) for r in found.collect())


def test_no_events(spark):
    none = spark.createDataFrame([], "id long, key long, at timestamp")
    assert sessions(none, "key", F.col("at"), 60, {}).count() == 0
    assert as_of_join(none, none.withColumnRenamed("id", "no"), "key", "at", "no", ["no"]).count() == 0
