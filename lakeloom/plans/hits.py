"""Silver website hits: collector retries removed, names and campaign codes normalised, crawler
and clock problems flagged; plus the hit-based reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.text import strip
from lakeloom.layout import Lakehouse
from lakeloom.operators.aggregates import conversion_rate
from lakeloom.operators.dedupe import latest_per_key
from lakeloom.operators.joins import find_orphans
from lakeloom.plans.orders import _GOOD_MESSAGES
from lakeloom.plans.references import References
from lakeloom.session import use_utc
from lakeloom.sources.feed import parse_order_feed
from lakeloom.sources.raw import read_raw
from lakeloom.sources.tables import read_table, write_path

HIT_COLUMNS = [
    "hit_id", "visitor_id", "customer_id", "session_id", "ts", "received_at", "event_name", "page_url",
    "campaign", "order_id", "referrer", "user_agent", "country",
]
SILVER_HIT_COLUMNS = [
    "hit_id", "visitor_id", "customer_id", "session_id", "ts", "received_at", "event_name", "campaign_raw",
    "campaign", "order_id", "country", "is_bot", "clock_suspect",
]
CLOCK_SUSPECT_DAYS = 30
LATE_AFTER_SECONDS = 3600


def dedupe_hits(hits: DataFrame) -> DataFrame:
    """One row per hit_id: the copy with the least received_at (copies differ in nothing else)."""
    return latest_per_key(hits, ["hit_id"], [F.col("received_at")], pick="min", tie_columns=[])


def silver_hits_frame(hits: DataFrame, refs: References, columns: list[str] | None = None) -> DataFrame:
    """The silver columns (all, or `columns`) of each hit's first received copy.

    Copies of a hit agree on every column but received_at, so the per-row columns are derived
    first and only those are carried through the deduplication: a job that needs a few silver
    columns makes the scan read only their sources (no multi-KB urls or user agents)."""
    wanted = columns or SILVER_HIT_COLUMNS
    suspect = (F.col("ts") > F.col("received_at")) | (
        F.col("ts") < F.col("received_at") - F.expr(f"INTERVAL {CLOCK_SUSPECT_DAYS} DAYS")
    )
    derived = {
        "hit_id": F.col("hit_id"),
        "visitor_id": F.col("visitor_id"),
        "customer_id": F.col("customer_id"),
        "session_id": F.col("session_id"),
        "ts": F.col("ts"),
        "received_at": F.col("received_at"),
        "event_name": F.lower(strip("event_name")),
        "campaign_raw": F.col("campaign"),
        "campaign": F.upper(strip("campaign")),
        "order_id": F.col("order_id"),
        "country": F.col("country"),
        "is_bot": F.lower("user_agent").contains("bot"),
        "clock_suspect": F.coalesce(suspect, F.lit(False)),
    }
    keep = [c for c in SILVER_HIT_COLUMNS if c in wanted or c in ("hit_id", "received_at")]
    rows = hits.select(*[derived[c].alias(c) for c in keep])
    first = latest_per_key(rows, ["hit_id"], [F.col("received_at")], pick="min", tie_columns=[])
    if "campaign" in keep:
        first = first.join(refs.campaign_codes, F.col("campaign") == F.col("__code"), "left")
        first = first.withColumn("campaign", F.col("__code")).drop("__code")
    return first.select(*[c for c in SILVER_HIT_COLUMNS if c in wanted])


def write_silver_hits(silver: DataFrame, path: str) -> None:
    """Write the silver hits table partitioned by `_day`, the UTC date of received_at; a rerun
    replaces the whole table with the same rows."""
    write_path(silver.withColumn("_day", F.to_date("received_at")), path, mode="overwrite", partitions=["_day"])


def late_hit_report(silver: DataFrame) -> DataFrame:
    """Per UTC day of received_at: hits, hits received over an hour after ts, and the greatest
    delay in whole seconds; hits with a suspect clock are left out."""
    ok = silver.filter(~F.col("clock_suspect"))
    micros = F.unix_micros("received_at") - F.unix_micros("ts")
    return ok.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(micros > LATE_AFTER_SECONDS * 1_000_000, F.lit(1))).alias("late_hits"),
        F.floor(F.max(micros) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def campaign_hits(silver: DataFrame) -> DataFrame:
    """Human hits with a known visitor and a known campaign code."""
    return silver.filter(~F.col("is_bot") & F.col("visitor_id").isNotNull() & F.col("campaign").isNotNull())


def conversion_rate_by_campaign(silver: DataFrame) -> DataFrame:
    return conversion_rate(campaign_hits(silver), ["campaign"], "visitor_id", F.col("event_name") == "purchase")


def approx_visitors_by_campaign_day(silver: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct visitors per campaign and UTC day from mergeable HLL sketches
    (about 0.8% relative standard error at lg_config_k=14; small counts are kept as exact
    coupon lists)."""
    return (
        campaign_hits(silver)
        .groupBy("campaign", F.to_date("ts").alias("day"))
        .agg(F.hll_sketch_agg("visitor_id", lg_config_k).alias("__sk"))
        .select("campaign", "day", F.hll_sketch_estimate("__sk").alias("visitors"))
    )


def find_orphan_purchase_hits(hits: DataFrame, feed: DataFrame) -> DataFrame:
    """First copies of hits whose non-null order_id matches no order of a non-corrupt feed
    message."""
    first = dedupe_hits(hits.select("hit_id", "order_id", "received_at"))
    known = parse_order_feed(feed, keep=[]).filter(~F.col("corrupt")).select("order_id").distinct()
    return find_orphans(first, known, "order_id")


def build_silver_hits(spark: SparkSession, source_dir: str, lake: Lakehouse) -> str:
    use_utc(spark)
    refs = References(spark, source_dir)
    path = lake.path("silver", "web", "hits")
    write_silver_hits(silver_hits_frame(read_raw(spark, source_dir, "web_hits"), refs), path)
    return path


def read_silver_hits(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).select(*SILVER_HIT_COLUMNS)


# --- what the hit queries return, as SQL over the raw tables (DuckDB dialect) ----------------

_FIRST_COPIES = "SELECT * FROM web_hits QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY received_at) = 1"

DEDUPE_HITS_SQL = _FIRST_COPIES

LATE_HIT_REPORT_SQL = f"""
WITH h AS ({_FIRST_COPIES}),
ok AS (SELECT * FROM h WHERE NOT (ts > received_at OR ts < received_at - INTERVAL 30 DAY))
SELECT CAST(received_at AS DATE) AS day, count(*) AS hits,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_hits,
       CAST(max(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM ok GROUP BY 1
"""

CONVERSION_RATE_BY_CAMPAIGN_SQL = f"""
WITH h AS ({_FIRST_COPIES}),
s AS (SELECT h.visitor_id, lower(trim(h.event_name)) AS ev, c.code AS campaign
      FROM h JOIN campaigns c ON c.code = upper(trim(h.campaign))
      WHERE NOT contains(lower(h.user_agent), 'bot') AND h.visitor_id IS NOT NULL)
SELECT campaign, count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (WHERE ev = 'purchase') AS converters,
       count(DISTINCT visitor_id) FILTER (WHERE ev = 'purchase') / count(DISTINCT visitor_id) AS conversion_rate
FROM s GROUP BY 1
"""


FIND_ORPHAN_PURCHASE_HITS_SQL = f"""
WITH h AS ({_FIRST_COPIES})
SELECT hit_id, order_id, received_at FROM h
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM ({_GOOD_MESSAGES}))
"""

SILVER_HITS_SQL = f"""
WITH h AS ({_FIRST_COPIES})
SELECT h.hit_id, h.visitor_id, h.customer_id, h.session_id, h.ts, h.received_at, lower(trim(h.event_name)) AS event_name,
       h.campaign AS campaign_raw, c.code AS campaign, h.order_id, h.country, contains(lower(h.user_agent), 'bot') AS is_bot,
       coalesce(h.ts > h.received_at OR h.ts < h.received_at - INTERVAL 30 DAY, false) AS clock_suspect
FROM h LEFT JOIN campaigns c ON c.code = upper(trim(h.campaign))
"""
