import datetime as dt
import os

from pyspark.sql import functions as F

from lakeloom.plans import gold
from lakeloom.plans import orders as ords
from lakeloom.plans.jobs import _Star
from lakeloom.sources.raw import read_raw
from lakeloom.sources.tables import read_table
from lakeloom.streaming import jobs as stream_jobs
from lakeloom.streaming import sinks


def test_star_keys_resolve_and_are_stable(spark, sf001):
    star = _Star(spark, sf001)
    fact = star.fact
    assert fact.join(star.dim_customer, "customer_key", "left_anti").count() == 0
    assert fact.join(star.dim_product, "product_key", "left_anti").count() == 0
    dc = star.dim_customer
    assert dc.select("customer_key").distinct().count() == dc.count()
    assert dc.filter(F.col("customer_id").isNull()).collect()[0]["customer_key"] == gold.UNKNOWN_KEY
    again = _Star(spark, sf001).dim_product
    assert sorted(again.collect()) == sorted(star.dim_product.collect())
    days = star.dim_date.orderBy("day").select("day").collect()
    assert all((b.day - a.day).days == 1 for a, b in zip(days, days[1:]))


def test_rollup_subtotals_add_up(spark, sf001):
    from lakeloom.plans.references import References

    latest = ords.latest_order_states(read_raw(spark, sf001, "order_feed"))
    rows = gold.revenue_rollup(latest, References(spark, sf001)).collect()
    total = [r for r in rows if r.level == "total"]
    regions = [r for r in rows if r.level == "region"]
    assert len(total) == 1 and sum(r.revenue for r in regions) == total[0].revenue
    assert sum(r.orders for r in regions) == total[0].orders
    for reg in regions:
        countries = [r for r in rows if r.level == "country" and r.region == reg.region]
        assert sum(r.revenue for r in countries) == reg.revenue


def test_stream_sink_resumes_without_duplicates(spark, scratch, sf001):
    feed = read_raw(spark, sf001, "order_feed")
    incoming, target = f"{scratch}/in", f"{scratch}/out/feed"
    cut = F.col("published_at") < F.lit(dt.datetime(2024, 1, 1))
    feed.filter(cut).write.parquet(incoming, mode="append")
    sinks.stream_to_path(sinks.stream_source(spark, incoming), target, partitions=["topic_partition"])
    first = read_table(spark, target).count()
    feed.filter(~cut).write.parquet(incoming, mode="append")
    sinks.stream_to_path(sinks.stream_source(spark, incoming), target, partitions=["topic_partition"])
    sinks.stream_to_path(sinks.stream_source(spark, incoming), target, partitions=["topic_partition"])
    out = read_table(spark, target)
    assert first == feed.filter(cut).count()
    assert out.count() == feed.count() and out.select("feed_offset").distinct().count() == feed.count()
    assert not os.path.exists(f"{target}/_checkpoint") and os.path.isdir(sinks.path_checkpoint(target))


def test_hit_dedup_stream_keeps_first_copy_within_and_across_batches(spark, scratch):
    schema = ("hit_id bigint, visitor_id bigint, customer_id bigint, session_id string, ts timestamp, received_at timestamp, "
              "event_name string, page_url string, campaign string, order_id bigint, referrer string, user_agent string, country string")
    t = dt.datetime(2024, 3, 1, 12, 0)

    def hit(hid, minutes):
        return (hid, 1, None, "s", t, t + dt.timedelta(minutes=minutes), "page_view", "/", None, None, None, "ua", "FR")

    incoming, target = f"{scratch}/in", f"{scratch}/hits"
    spark.createDataFrame([hit(1, 0), hit(1, 3), hit(2, 5)], schema).coalesce(1).write.parquet(incoming, mode="append")
    stream_jobs.drain_hits_dedup(spark, incoming, target, file_glob=None)
    spark.createDataFrame([hit(2, 9), hit(3, 12)], schema).coalesce(1).write.parquet(incoming, mode="append")
    stream_jobs.drain_hits_dedup(spark, incoming, target, file_glob=None)
    got = sorted((r.hit_id, r.received_at) for r in read_table(spark, target).collect())
    assert got == [(1, t), (2, t + dt.timedelta(minutes=5)), (3, t + dt.timedelta(minutes=12))]


def test_order_upsert_stream_never_rolls_back(spark, scratch):
    # Made-up order messages for the test; the last one deliberately carries an unreadable time.
    schema = "feed_offset bigint, topic_partition int, message_key string, published_at timestamp, payload string"

    def m(off, updated, status):
        payload = (f'{{"order_id":1,"customer_id":2,"email":"e","created_at":"2024-01-01T00:00:00Z","updated_at":"{updated}",'
                   f'"status":"{status}","currency":"EUR","campaign":null,"shipping":{{"country":"FR","fee":"0"}},"lines":[],"total_price":"1"}}')
        return (off, 0, "1", dt.datetime(2024, 1, 1), payload)

    incoming, target = f"{scratch}/in", f"{scratch}/orders"
    spark.createDataFrame([m(1, "2024-01-02T00:00:00Z", "paid")], schema).coalesce(1).write.parquet(incoming, mode="append")
    stream_jobs.drain_orders_upsert(spark, incoming, target, file_glob=None)
    spark.createDataFrame([m(2, "2024-01-01T00:00:00Z", "pending"), m(3, "not json", "x")], schema).coalesce(1).write.parquet(incoming, mode="append")
    stream_jobs.drain_orders_upsert(spark, incoming, target, file_glob=None)
    rows = read_table(spark, target).collect()
    assert [(r.order_id, r.status, r.feed_offset) for r in rows] == [(1, "paid", 1)]


def test_approx_visitors_within_bounds(spark):
    from lakeloom.plans.hits import approx_visitors_by_campaign_day

    sizes = {"A": 7, "B": 99, "C": 1000, "D": 25000}
    parts = [
        spark.range(n * 3).select(
            F.lit(code).alias("campaign"), (F.col("id") % n + 10**12).alias("visitor_id"),
            F.lit(dt.datetime(2024, 5, 1, 12)).alias("ts"), F.lit(False).alias("is_bot"),
        )
        for code, n in sizes.items()
    ]
    silver = parts[0]
    for p in parts[1:]:
        silver = silver.unionByName(p)
    got = {r.campaign: r.visitors for r in approx_visitors_by_campaign_day(silver).collect()}
    for code, n in sizes.items():
        if n < 100:
            assert got[code] == n
        else:
            assert abs(got[code] - n) <= 0.05 * n


def test_approx_quantiles_are_data_values_within_rank_bound(spark):
    from lakeloom.plans.gold import approx_basket_quantiles

    vals = [float((i * 7919) % 1000) + 0.25 for i in range(5000)]
    latest = spark.createDataFrame([(i, i % 3, "paid", v) for i, v in enumerate(vals)], "order_id bigint, customer_id bigint, status string, total_price double")
    latest = latest.withColumn("total_price", F.col("total_price").cast("decimal(18,2)"))
    cust = spark.createDataFrame([(0, "premium"), (1, "premium"), (2, None)], "customer_id bigint, segment string")
    rows = {r.segment: r for r in approx_basket_quantiles(latest, cust).collect()}
    by_seg = {"premium": sorted(v for i, v in enumerate(vals) if i % 3 in (0, 1)), None: sorted(v for i, v in enumerate(vals) if i % 3 == 2)}
    for seg, data in by_seg.items():
        n = len(data)
        assert rows[seg].orders == n
        for q, got in ((0.5, rows[seg].p50), (0.9, rows[seg].p90)):
            ranks = [k + 1 for k, x in enumerate(data) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n
