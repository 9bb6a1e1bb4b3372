"""The gold table of daily website traffic, kept current as hits are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.plans.hits import SILVER_HITS_SQL, silver_hits_frame
from lakeloom.plans.references import References
from lakeloom.session import cut_lineage
from lakeloom.sources.tables import read_if_exists

TRAFFIC_HIT_COLUMNS = ["hit_id", "visitor_id", "ts", "received_at", "event_name", "is_bot", "clock_suspect"]
TRAFFIC_COLUMNS = ["day", "hits", "bot_hits", "visitors", "purchase_hits", "last_delivery"]


def daily_traffic(hits: DataFrame) -> DataFrame:
    """Hits, crawler hits, distinct visitors and purchases per `day`."""
    return hits.groupBy("day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if("is_bot").alias("bot_hits"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_if(F.col("event_name") == "purchase").alias("purchase_hits"),
    )


def _replace_days(counts: DataFrame, path: str) -> None:
    counts.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def _append_hits(hits: DataFrame, path: str) -> None:
    """Months as folders, each with few files in order of the day: a count of some days skips the rest."""
    hits = hits.withColumn("month", F.date_format("day", "yyyy-MM")).hint("rebalance", "month")
    hits.sortWithinPartitions("month", "day").write.mode("append").partitionBy("month").parquet(path)


def refresh_daily_traffic(delivery: DataFrame, name: str, refs: References, hits_path: str, traffic_path: str) -> list:
    """Take a delivery of raw hits into the hits at `hits_path` and count the days anew, by the UTC date of
    `ts`, that it brings new hits to; returns these days. All other days keep their files.

    A hit whose id an earlier delivery brought isn't new, so a repeated delivery changes nothing. Hits
    with a suspect clock are kept but not counted. The hits are appended last: when a run fails, they are
    still new to the next one, which counts the same days again."""
    spark = delivery.sparkSession
    known = read_if_exists(spark, hits_path)
    new = silver_hits_frame(delivery, refs, TRAFFIC_HIT_COLUMNS).withColumn("day", F.to_date("ts"))
    if known is not None:
        new = new.join(known.select("hit_id"), "hit_id", "left_anti")
    new = cut_lineage(new, spark)
    days = {r.day: r.counted for r in new.groupBy("day").agg(F.bool_or(~F.col("clock_suspect")).alias("counted")).collect()}
    touched = sorted(d for d, counted in days.items() if counted)
    if touched:
        hits = new
        if known is not None:
            months = sorted({f"{d:%Y-%m}" for d in touched})
            hits = new.unionByName(known.filter(F.col("month").isin(months)).drop("month"))
        counts = daily_traffic(hits.filter(F.col("day").isin(touched) & ~F.col("clock_suspect")))
        _replace_days(counts.withColumn("last_delivery", F.lit(name)), traffic_path)
    if days:
        _append_hits(new, hits_path)
    return touched


# What the counts of the table are at any time, as SQL over the hits delivered (DuckDB dialect).
DAILY_TRAFFIC_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(*) AS hits, count(*) FILTER (WHERE is_bot) AS bot_hits, count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchase_hits, strftime(max(received_at) AT TIME ZONE 'UTC', '%Y-%m') AS last_delivery
FROM ({SILVER_HITS_SQL}) WHERE NOT clock_suspect GROUP BY 1
"""
