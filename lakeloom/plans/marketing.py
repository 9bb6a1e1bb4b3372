"""The marketing side of the gold layer: website visits as sessions, and the campaigns that led to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.layout import Lakehouse
from lakeloom.operators.dedupe import latest_per_key
from lakeloom.operators.joins import enrich
from lakeloom.operators.timeline import as_of_join, sessions
from lakeloom.plans.gold import UNKNOWN_KEY
from lakeloom.plans.hits import SILVER_HITS_SQL
from lakeloom.plans.orders import _LATEST, sales_orders
from lakeloom.sources.tables import write_path

SESSION_GAP_SECONDS = 1800
ATTRIBUTION_COLUMNS = ["hit_id", "visitor_id", "ts", "event_name", "campaign", "order_id", "is_bot", "clock_suspect"]
SESSION_COLUMNS = ["hit_id", "visitor_id", "customer_id", "ts", "received_at", "event_name", "campaign", "is_bot", "clock_suspect"]


def attribution_hits(silver: DataFrame) -> DataFrame:
    """The hits that attribution needs: purchases of orders and campaign touches by human visitors, at
    times that can be trusted."""
    wanted = F.col("campaign").isNotNull() | ((F.col("event_name") == "purchase") & F.col("order_id").isNotNull())
    return silver.filter(~F.col("is_bot") & ~F.col("clock_suspect") & F.col("visitor_id").isNotNull() & wanted)


def attribute_orders(latest: DataFrame, hits: DataFrame) -> DataFrame:
    """Each sales order with the time of its purchase on the website and its touch: the last campaign its
    buyer came through until then. `hits` are those of `attribution_hits`.

    Of several purchase hits of an order, the earliest counts."""
    sales = sales_orders(latest).select("order_id", "total_price")
    purchases = hits.filter((F.col("event_name") == "purchase") & F.col("order_id").isNotNull()).select("order_id", "visitor_id", "ts", "hit_id")
    purchases = latest_per_key(purchases, ["order_id"], [F.col("ts"), F.col("hit_id")], pick="min", tie_columns=[])
    touches = hits.filter(F.col("campaign").isNotNull()).select("visitor_id", "ts", "hit_id", "campaign", F.col("ts").alias("touched_at"))
    bought = purchases.join(sales.select("order_id"), "order_id", "left_semi")
    touched = as_of_join(bought, touches, "visitor_id", "ts", "hit_id", ["campaign", "touched_at"])
    return sales.join(touched.withColumnRenamed("ts", "purchased_at"), "order_id", "left").select(
        "order_id", "total_price", "purchased_at", "campaign", "touched_at"
    )


def visit_sessions(silver: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per website visit: a visitor's hits until half an hour passes without one.

    A hit with a suspect clock counts at the time it was received. The campaign is that of the first hit
    with one, the customer that of the last hit with one; a customer the dimension lacks gets its
    unknown member."""
    time = F.when(F.col("clock_suspect"), F.col("received_at")).otherwise(F.col("ts"))
    with_value = lambda c: F.when(F.col(c).isNotNull(), F.struct(time.alias("at"), "hit_id", F.col(c).alias("value")))
    visits = sessions(
        silver,
        "visitor_id",
        time,
        SESSION_GAP_SECONDS,
        {
            "first": (F.min, F.struct(time.alias("at"), "hit_id")),
            "hits": (F.sum, F.lit(1).cast("bigint")),
            "purchase_hits": (F.sum, (F.col("event_name") == "purchase").cast("bigint")),
            "campaign": (F.min, with_value("campaign")),
            "is_bot": (F.max, F.col("is_bot")),
            "customer": (F.max, with_value("customer_id")),
        },
    )
    visits = visits.select(
        F.col("first.hit_id").alias("first_hit_id"), "visitor_id", "started_at", "ended_at", "hits", "purchase_hits",
        F.col("campaign.value").alias("campaign"), "is_bot", F.col("customer.value").alias("customer_id"),
    )
    customers = dim_customer.filter(F.col("customer_id").isNotNull())
    keyed = enrich(visits, customers, "customer_id", ["customer_key"], spread_by="first_hit_id")
    key = F.coalesce("customer_key", F.lit(UNKNOWN_KEY).cast("long")).alias("customer_key")
    return keyed.select(*visits.columns, key)


def publish_marketing_mart(lake: Lakehouse, visits: DataFrame, campaigns: DataFrame) -> dict[str, str]:
    """Write the visit fact table and the campaign dimension; returns their paths. The customer dimension
    is that of the sales star."""
    paths = {"fact_visits": lake.path("gold", "marketing", "fact_visits"), "dim_campaign": lake.path("gold", "marketing", "dim_campaign")}
    write_path(campaigns, paths["dim_campaign"], mode="overwrite")
    write_path(visits, paths["fact_visits"], mode="overwrite")
    return paths


# What the attribution returns, as SQL over the raw tables (DuckDB dialect).
ATTRIBUTE_ORDERS_SQL = f"""
WITH h AS MATERIALIZED (SELECT * FROM ({SILVER_HITS_SQL}) WHERE NOT is_bot AND NOT clock_suspect AND visitor_id IS NOT NULL),
p AS (SELECT order_id, visitor_id, ts FROM h WHERE event_name = 'purchase' AND order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, hit_id) = 1),
t AS (SELECT p.order_id, p.ts AS purchased_at, h.campaign, h.ts AS touched_at
      FROM p LEFT JOIN h ON h.visitor_id = p.visitor_id AND h.campaign IS NOT NULL AND h.ts <= p.ts
      QUALIFY row_number() OVER (PARTITION BY p.order_id ORDER BY h.ts DESC NULLS LAST, h.hit_id DESC) = 1)
SELECT o.order_id, o.total_price, t.purchased_at, t.campaign, t.touched_at
FROM ({_LATEST}) o LEFT JOIN t ON t.order_id = o.order_id WHERE lower(trim(o.status)) IN ('paid', 'shipped')
"""

# What the visit sessions return, save for customer_key.
VISIT_SESSIONS_SQL = f"""
WITH h AS (SELECT *, CASE WHEN clock_suspect THEN received_at ELSE ts END AS seen FROM ({SILVER_HITS_SQL})),
g AS (SELECT *, visitor_id IS NULL OR coalesce(seen - lag(seen) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM h
      WINDOW w AS (PARTITION BY visitor_id ORDER BY seen, hit_id)),
s AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY visitor_id ORDER BY seen, hit_id ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT arg_min(hit_id, (seen, hit_id)) AS first_hit_id, visitor_id, min(seen) AS started_at, max(seen) AS ended_at, count(*) AS hits,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchase_hits,
       arg_min(campaign, (seen, hit_id)) FILTER (WHERE campaign IS NOT NULL) AS campaign, bool_or(is_bot) AS is_bot,
       arg_max(customer_id, (seen, hit_id)) FILTER (WHERE customer_id IS NOT NULL) AS customer_id
FROM s GROUP BY visitor_id, visit
"""
