"""Silver orders from the order feed: newest state per order, order lines, integrity checks,
quarantine of corrupt messages, enrichment and entity normalisation."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.numbers import MONEY, parse_amount, parse_int
from lakeloom.functions.text import strip
from lakeloom.layout import Lakehouse
from lakeloom.operators.dedupe import latest_per_key
from lakeloom.operators.joins import enrich, find_orphans
from lakeloom.operators.validate import failed_rules
from lakeloom.plans.customers import SILVER_CUSTOMERS_SQL
from lakeloom.plans.references import References, with_country
from lakeloom.session import use_utc
from lakeloom.sources.feed import explode_lines, parse_order_feed, parse_payload
from lakeloom.sources.raw import read_raw
from lakeloom.sources.tables import write_path

MERGED_COLUMNS = [
    "order_id", "customer_id", "email", "created_at", "updated_at", "status", "campaign",
    "ship_country", "total_price", "n_lines", "feed_offset",
]
ORDER_STATUSES = ["pending", "paid", "shipped", "cancelled", "refunded"]
SALES_STATUSES = ["paid", "shipped"]


def latest_order_states(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per order_id, the non-corrupt message with the greatest updated_at, then feed_offset,
    with every parsed field and the raw `lines` array (or only `columns`, so that unused
    fields, the lines array above all, are not carried through the shuffle). Late messages
    for older states lose."""
    parsed = parse_order_feed(feed, keep=["feed_offset"], with_lines=True).filter(~F.col("corrupt")).drop("corrupt")
    if columns:
        parsed = parsed.select(*dict.fromkeys(["order_id", "updated_at", "feed_offset", *columns]))
    # feed_offset is unique, so (updated_at, feed_offset) never ties.
    return latest_per_key(parsed, ["order_id"], [F.col("updated_at"), F.col("feed_offset")], tie_columns=[])


SALES_COLUMNS = ["customer_id", "created_at", "status", "ship_country", "total_price"]


def merge_order_updates(feed: DataFrame) -> DataFrame:
    return latest_order_states(feed, MERGED_COLUMNS).select(*MERGED_COLUMNS)


def order_lines(latest: DataFrame, carry: list[str] | None = None) -> DataFrame:
    return explode_lines(latest, carry)


def sales_orders(latest: DataFrame) -> DataFrame:
    """Orders whose newest status, trimmed and lower-cased, is paid or shipped."""
    return latest.filter(F.lower(strip("status")).isin(SALES_STATUSES))


def _lines_total(lines: Column) -> Column:
    """Sum over the lines array of qty * unit_price - discount, null if any line is unparseable."""
    def amount(x):
        disc = F.when(x["discount"].isNull(), F.lit(0).cast(MONEY)).otherwise(parse_amount(x["discount"]))
        return (parse_int(x["qty"]).cast(MONEY) * parse_amount(x["unit_price"]) - disc).cast(MONEY)

    return F.aggregate(lines, F.lit(0).cast(MONEY), lambda acc, x: (acc + amount(x)).cast(MONEY))


# Integrity rules on an order's newest state: (rule name, passing condition); null fails.
def order_rules() -> list[tuple[str, Column]]:
    return [
        ("customer_missing", F.col("customer_id").isNotNull()),
        ("customer_unknown", F.col("customer_id").isNull() | F.col("__customer_known").isNotNull()),
        ("created_at_invalid", F.col("created_at").isNotNull()),
        ("updated_before_created", F.coalesce(F.col("updated_at") >= F.col("created_at"), F.lit(True))),
        ("total_mismatch", F.col("total_price") == _lines_total(F.col("lines")) + F.coalesce(F.col("shipping_fee"), F.lit(0))),
        ("unknown_sku", F.col("__sku_unknown").isNull()),
        ("country_unknown", F.col("__ship_code").isNotNull()),
    ]


def check_orders(latest: DataFrame, refs: References) -> DataFrame:
    """Each order's newest state with `__ship_code`, its country, and `failed`, the names of the
    integrity rules it breaks. Customers and skus are looked up in the CRM and the catalogue."""
    known = refs.table("crm_customers").select(F.col("customer_id").alias("__id")).filter("__id is not null").distinct()
    known = known.withColumn("__customer_known", F.lit(1))
    unknown = find_unknown_skus(order_lines(latest), refs.table("product_master"))
    unknown = unknown.select(F.col("order_id").alias("__order")).distinct().withColumn("__sku_unknown", F.lit(1))
    df = with_country(latest, "ship_country", refs, code="__ship_code", region=None)
    df = df.join(known, F.col("customer_id") == F.col("__id"), "left").join(unknown, F.col("order_id") == F.col("__order"), "left")
    return df.withColumn("failed", failed_rules(order_rules()))


def validate_orders(latest: DataFrame, refs: References) -> DataFrame:
    """Each order with its status and the names of the integrity rules its newest state breaks."""
    return check_orders(latest, refs).select("order_id", "status", "failed")


def silver_orders_frame(latest: DataFrame, refs: References) -> DataFrame:
    return check_orders(latest, refs).select(
        "order_id",
        "customer_id",
        F.lower(strip("email")).alias("email"),
        "created_at",
        "updated_at",
        F.lower(strip("status")).alias("status"),
        F.upper(strip("campaign")).alias("campaign"),
        F.col("__ship_code").alias("ship_country_code"),
        "shipping_fee",
        "total_price",
        "n_lines",
        (F.size("failed") == 0).alias("valid"),
    )


def corrupt_messages(feed: DataFrame) -> DataFrame:
    """Messages whose payload failed to parse, with their offset and raw payload."""
    corrupt, _ = parse_payload(F.col("payload"))
    return feed.filter(corrupt).select("feed_offset", "topic_partition", "message_key", "published_at", "payload")


def find_orphan_orders(merged: DataFrame, crm: DataFrame) -> DataFrame:
    known = crm.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return find_orphans(merged.select("order_id", "customer_id"), known, "customer_id")


def find_unknown_skus(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose sku is null or matches no catalogue sku (exact, case-sensitive)."""
    skus = products.select("sku").distinct()
    unknown = lines.join(skus, "sku", "left_anti")
    return unknown.select("order_id", "line_no", "sku")


def enrich_orders(merged: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Every order with its customer's segment, country_code and sales_region (null if unknown)."""
    attrs = ["segment", "country_code", "sales_region"]
    return enrich(merged, silver_customers, "customer_id", attrs, spread_by="order_id").select(
        "order_id", "customer_id", "status", "created_at", "total_price", "segment", "country_code", "sales_region"
    )


def normalize_order_entities(merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(customer entity table, orders pointer table) from the flat order records.

    A customer's email comes from its order with the greatest updated_at, then order_id."""
    with_ids = merged.filter(F.col("customer_id").isNotNull())
    entity = with_ids.groupBy("customer_id").agg(
        F.max(F.struct("updated_at", "order_id", F.lower(strip("email")).alias("email"))).alias("__e"),
        F.count(F.lit(1)).alias("orders"),
        F.max("created_at").alias("last_order_at"),
    ).select("customer_id", F.col("__e.email").alias("email"), "orders", "last_order_at")
    pointers = merged.drop("email")
    return entity, pointers


def build_silver_orders(spark: SparkSession, source_dir: str, lake: Lakehouse, feed: DataFrame | None = None) -> dict[str, str]:
    """Write the silver orders, order lines and corrupt-message quarantine tables, from `feed`
    (default: the order_feed table of `source_dir`). Lines carry what sales reports need of their
    order, so that those need no join back to it."""
    use_utc(spark)
    refs = References(spark, source_dir)
    feed = feed if feed is not None else read_raw(spark, source_dir, "order_feed")
    paths = {
        "orders": lake.path("silver", "shop", "orders"),
        "order_lines": lake.path("silver", "shop", "order_lines"),
        "quarantine": lake.path("silver", "shop", "order_messages_quarantine"),
    }
    # Three tables come from the newest states; keep them instead of recomputing them.
    latest = latest_order_states(feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_path(silver_orders_frame(latest, refs), paths["orders"], mode="overwrite")
        write_path(order_lines(latest, carry=["customer_id", "created_at", "status"]), paths["order_lines"], mode="overwrite")
        write_path(corrupt_messages(feed), paths["quarantine"], mode="overwrite")
    finally:
        latest.unpersist()
    return paths


# --- what the order queries return, as SQL over the raw tables (DuckDB dialect) --------------

_AMOUNT = "CASE WHEN regexp_full_match(replace(trim({c}), ',', '.'), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') THEN CAST(replace(trim({c}), ',', '.') AS DECIMAL(18,2)) END"
_INSTANT = "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:?\\d{{2}})?') THEN try_cast({c} AS TIMESTAMPTZ) END"

_PARSED_FEED = f"""
SELECT feed_offset, published_at, payload,
       CAST(json_extract(payload, '$.order_id') AS BIGINT) AS order_id,
       json_type(payload, '$.order_id') IN ('UBIGINT', 'BIGINT') AS int_id,
       CASE WHEN json_type(payload, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(payload, '$.customer_id') AS BIGINT) END AS customer_id,
       json_extract_string(payload, '$.email') AS email,
       {_INSTANT.format(c="json_extract_string(payload, '$.created_at')")} AS created_at,
       {_INSTANT.format(c="json_extract_string(payload, '$.updated_at')")} AS updated_at,
       json_extract_string(payload, '$.status') AS status,
       json_extract_string(payload, '$.currency') AS currency,
       json_extract_string(payload, '$.campaign') AS campaign,
       json_extract_string(payload, '$.shipping.country') AS ship_country,
       {_AMOUNT.format(c="json_extract_string(payload, '$.shipping.fee')")} AS shipping_fee,
       {_AMOUNT.format(c="json_extract_string(payload, '$.total_price')")} AS total_price,
       CAST(json_array_length(payload, '$.lines') AS INTEGER) AS n_lines
FROM order_feed WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'"""

_GOOD_MESSAGES = f"SELECT * FROM ({_PARSED_FEED}) WHERE int_id AND updated_at IS NOT NULL AND status IS NOT NULL"

_LATEST = f"""SELECT * FROM ({_GOOD_MESSAGES})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, feed_offset DESC) = 1"""

MERGE_ORDER_UPDATES_SQL = f"""
SELECT order_id, customer_id, email, created_at, updated_at, status, campaign, ship_country, total_price, n_lines, feed_offset
FROM ({_LATEST})
"""

PARSE_ORDER_FEED_SQL = f"""
SELECT f.feed_offset, f.published_at, g.order_id, g.customer_id, g.email, g.created_at, g.updated_at, g.status, g.currency,
       g.campaign, g.ship_country, g.shipping_fee, g.total_price, g.n_lines, g.feed_offset IS NULL AS corrupt
FROM order_feed f LEFT JOIN ({_GOOD_MESSAGES}) g ON g.feed_offset = f.feed_offset
"""

_LINES = f"""
SELECT l.order_id, CAST(u.i AS INTEGER) AS line_no,
       trim(json_extract_string(l.payload, '$.lines[' || (u.i - 1) || '].sku')) AS sku,
       CASE WHEN regexp_full_match(trim(json_extract_string(l.payload, '$.lines[' || (u.i - 1) || '].qty')), '[+-]?\\d+')
            THEN CAST(trim(json_extract_string(l.payload, '$.lines[' || (u.i - 1) || '].qty')) AS INTEGER) END AS qty,
       {_AMOUNT.format(c="json_extract_string(l.payload, '$.lines[' || (u.i - 1) || '].unit_price')")} AS unit_price,
       CASE WHEN json_extract_string(l.payload, '$.lines[' || (u.i - 1) || '].discount') IS NULL THEN CAST(0 AS DECIMAL(18,2))
            ELSE {_AMOUNT.format(c="json_extract_string(l.payload, '$.lines[' || (u.i - 1) || '].discount')")} END AS discount
FROM ({_LATEST}) l, LATERAL (SELECT unnest(range(1, coalesce(l.n_lines, 0) + 1)) AS i) u"""

EXPLODE_ORDER_LINES_SQL = f"""
SELECT order_id, line_no, sku, qty, unit_price, discount, CAST(qty * unit_price - discount AS DECIMAL(18,2)) AS line_amount
FROM ({_LINES})
"""

FIND_ORPHAN_ORDERS_SQL = f"""
SELECT order_id, customer_id FROM ({_LATEST}) o
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL)
"""

FIND_UNKNOWN_SKUS_SQL = f"""
SELECT order_id, line_no, sku FROM ({_LINES}) l
WHERE sku IS NULL OR sku NOT IN (SELECT sku FROM product_master)
"""


def _enrich_and_normalize_sql() -> tuple[str, str]:
    enrich = f"""
SELECT o.order_id, o.customer_id, o.status, o.created_at, o.total_price, s.segment, s.country_code, s.sales_region
FROM ({_LATEST}) o LEFT JOIN ({SILVER_CUSTOMERS_SQL}) s ON s.customer_id = o.customer_id
"""
    normalize = f"""
SELECT customer_id, arg_max(lower(trim(email)), (updated_at, order_id)) AS email, count(*) AS orders, max(created_at) AS last_order_at
FROM ({_LATEST}) WHERE customer_id IS NOT NULL GROUP BY 1
"""
    return enrich, normalize


ENRICH_ORDERS_SQL, NORMALIZE_ENTITIES_SQL = _enrich_and_normalize_sql()
