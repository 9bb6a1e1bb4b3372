"""Runnable jobs: each takes a session and the folder of bronze input tables, runs one piece of
the lakehouse on Spark and returns its result as a DataFrame. Jobs that publish tables write
them under a fresh lakehouse root (see `lakeloom.session.work_root`) and return what they read
back."""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.layout import Lakehouse
from lakeloom.operators.dedupe import drop_duplicate_rows as distinct_rows
from lakeloom.operators.aggregates import count_in_period
from lakeloom.operators.merge import upsert_into_buckets
from lakeloom.operators.profile import profile_columns
from lakeloom.plans import customers as cust
from lakeloom.plans import gold
from lakeloom.plans import hits as web
from lakeloom.plans import marketing
from lakeloom.plans import orders as ords
from lakeloom.plans import products as prod
from lakeloom.plans.addresses import silver_addresses_frame
from lakeloom.plans.references import References
from lakeloom.session import cut_lineage, use_utc, work_root
from lakeloom.sources import feed as feed_mod
from lakeloom.sources import files
from lakeloom.sources.raw import read_raw
from lakeloom.sources.tables import read_table, write_path
from lakeloom.functions.dates import parse_date_patterns
from lakeloom.functions.text import snake_case


def _lake(spark: SparkSession) -> Lakehouse:
    use_utc(spark)
    return Lakehouse(work_root(spark))


def _write_read(df: DataFrame, path: str, partitions: list[str] | None = None) -> DataFrame:
    write_path(df, path, mode="overwrite", partitions=partitions)
    return read_table(df.sparkSession, path)


# --- bronze -----------------------------------------------------------------------------------


def bronze_file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source and entity: deliveries, bytes, empty and marker files, distinct and redelivered
    paths (with changed bytes), first and last delivery."""
    use_utc(spark)
    landing = read_raw(spark, source_dir, "landing_files")
    name = F.element_at(F.split("rel_path", "/"), -1)
    per_path = landing.groupBy("source", "entity", "rel_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.sha2("body", 256)).alias("versions"),
        F.sum(F.length("body")).alias("bytes"),
        F.count(F.when(F.length("body") == 0, F.lit(1))).alias("empty"),
        F.count(F.when(name.startswith("_") | name.startswith("."), F.lit(1))).alias("markers"),
        F.min("delivered_at").alias("first"),
        F.max("delivered_at").alias("last"),
    )
    return per_path.groupBy("source", "entity").agg(
        F.sum("n").cast("long").alias("files"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.sum("empty").cast("long").alias("empty_files"),
        F.sum("markers").cast("long").alias("marker_files"),
        F.count(F.lit(1)).alias("distinct_paths"),
        F.count(F.when(F.col("n") > 1, F.lit(1))).alias("redelivered_paths"),
        F.count(F.when((F.col("n") > 1) & (F.col("versions") > 1), F.lit(1))).alias("changed_redeliveries"),
        F.min("first").alias("first_delivery"),
        F.max("last").alias("last_delivery"),
    )


RAW_TABLES = ["web_hits", "order_feed", "crm_customers", "product_master", "landing_files", "campaigns", "countries", "value_fixes"]


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of every raw table: rows, nulls, blank texts and distinct values (within 5 %, exact if few)."""
    return reduce(DataFrame.unionByName, [profile_columns(read_raw(spark, source_dir, name), name) for name in RAW_TABLES])


def parse_customer_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return files.parse_customer_csv(read_raw(spark, source_dir, "landing_files"))


def parse_user_json(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return files.parse_user_json(read_raw(spark, source_dir, "landing_files"))


def parse_accident_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return files.parse_accident_csv(read_raw(spark, source_dir, "landing_files"))


def parse_access_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return files.parse_access_logs(read_raw(spark, source_dir, "landing_files"))


def snake_case_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header fields of the CRM and open-data CSV files with their snake-case names; fails when
    two fields of one header would get the same name."""
    fields = files.header_fields(read_raw(spark, source_dir, "landing_files"), {"crm": ",", "opendata": ";"})
    fields = fields.withColumn("snake", snake_case("field"))
    clashes = (
        fields.groupBy("source", "header", "snake")
        .agg(F.collect_list("field").alias("fields"))
        .filter(F.size("fields") > 1)
        .limit(5)
        .collect()
    )
    if clashes:
        detail = "; ".join(f"{r['source']}: {sorted(r['fields'])} -> {r['snake']}" for r in clashes)
        raise ValueError(f"snake-case renaming would make columns collide: {detail}")
    return fields.select("source", F.col("field").alias("original"), "snake").distinct()


def parse_order_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return feed_mod.parse_order_feed(read_raw(spark, source_dir, "order_feed"))


def explode_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return ords.order_lines(ords.latest_order_states(read_raw(spark, source_dir, "order_feed")))


# --- silver: customers ------------------------------------------------------------------------


def snake_case_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return prod.snake_case_values(read_raw(spark, source_dir, "product_master"))


def drop_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_rows(read_raw(spark, source_dir, "crm_customers"))


def deduplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return cust.deduplicate_customers(read_raw(spark, source_dir, "crm_customers"))


def standardize_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.standardize_countries(read_raw(spark, source_dir, "crm_customers"), References(spark, source_dir))


def standardize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.standardize_dates(read_raw(spark, source_dir, "crm_customers"))


def standardize_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.standardize_contacts(read_raw(spark, source_dir, "crm_customers"))


def apply_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.corrections_report(read_raw(spark, source_dir, "crm_customers"), References(spark, source_dir))


def validate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return cust.validate_customers(read_raw(spark, source_dir, "crm_customers"), References(spark, source_dir))


def quarantine_invalid_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write valid and quarantined CRM rows; returns the quarantine table."""
    lake = _lake(spark)
    paths = cust.build_silver_customers(spark, source_dir, lake)
    return read_table(spark, paths["quarantine"])


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _lake(spark)
    paths = cust.build_silver_customers(spark, source_dir, lake)
    return read_table(spark, paths["customers"])


def silver_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the postal address of every customer and read it back."""
    lake = _lake(spark)
    crm, files_read = read_raw(spark, source_dir, "crm_customers"), parse_customer_csv(spark, source_dir)
    addresses = silver_addresses_frame(crm, files_read, References(spark, source_dir))
    return _write_read(addresses, lake.path("silver", "crm", "addresses"))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return cust.customer_history(read_raw(spark, source_dir, "crm_customers"), References(spark, source_dir))


def resolve_customer_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.resolve_customer_identity(read_raw(spark, source_dir, "crm_customers"))


def _silver_customers_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return cust.silver_customers_frame(read_raw(spark, source_dir, "crm_customers"), References(spark, source_dir))


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return cust.new_customers_by_month(_silver_customers_frame(spark, source_dir))


def count_customers_in_period(
    spark: SparkSession, source_dir: str, start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2024, 4, 1)
) -> DataFrame:
    """Distinct customers whose signup date lies in [start, end) (default: first quarter 2024)."""
    use_utc(spark)
    chosen = cust.deduplicate_customers(read_raw(spark, source_dir, "crm_customers"))
    dated = chosen.withColumn("__signup", parse_date_patterns("signup_date"))
    return count_in_period(dated, "customer_id", "__signup", start, end)


# --- silver: products, orders, hits -----------------------------------------------------------


def harmonize_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return prod.harmonize_categories(read_raw(spark, source_dir, "product_master"))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _lake(spark)
    return read_table(spark, prod.build_silver_products(spark, source_dir, lake))


def merge_order_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest state per order, upserted into the silver orders table and read back."""
    lake = _lake(spark)
    path = lake.path("silver", "shop", "orders_state")
    latest = ords.merge_order_updates(read_raw(spark, source_dir, "order_feed"))
    upsert_into_buckets(latest, path, ["order_id"], [F.col("updated_at"), F.col("feed_offset")])
    return read_table(spark, path).select(*ords.MERGED_COLUMNS)


def validate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    latest = ords.latest_order_states(read_raw(spark, source_dir, "order_feed"))
    return ords.validate_orders(latest, References(spark, source_dir))


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _lake(spark)
    return read_table(spark, ords.build_silver_orders(spark, source_dir, lake)["orders"])


def find_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    merged = ords.merge_order_updates(read_raw(spark, source_dir, "order_feed"))
    return ords.find_orphan_orders(merged, read_raw(spark, source_dir, "crm_customers"))


def find_unknown_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    lines = ords.order_lines(ords.latest_order_states(read_raw(spark, source_dir, "order_feed")))
    return ords.find_unknown_skus(lines, read_raw(spark, source_dir, "product_master"))


def enrich_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    merged = ords.merge_order_updates(read_raw(spark, source_dir, "order_feed"))
    return ords.enrich_orders(merged, _silver_customers_frame(spark, source_dir))


def normalize_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer entity and order pointer tables; returns the entity table."""
    lake = _lake(spark)
    entity, pointers = ords.normalize_order_entities(ords.merge_order_updates(read_raw(spark, source_dir, "order_feed")))
    write_path(pointers, lake.path("silver", "shop", "order_pointers"), mode="overwrite")
    return _write_read(entity, lake.path("silver", "shop", "order_customers"))


def dedupe_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    return web.dedupe_hits(read_raw(spark, source_dir, "web_hits"))


def _silver_hits_frame(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return web.silver_hits_frame(read_raw(spark, source_dir, "web_hits"), References(spark, source_dir), columns)


def silver_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _lake(spark)
    return web.read_silver_hits(spark, web.build_silver_hits(spark, source_dir, lake))


def late_hit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return web.late_hit_report(_silver_hits_frame(spark, source_dir, ["ts", "received_at", "clock_suspect"]))


CAMPAIGN_HIT_COLUMNS = ["visitor_id", "ts", "event_name", "campaign", "is_bot"]


def conversion_rate_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    return web.conversion_rate_by_campaign(_silver_hits_frame(spark, source_dir, CAMPAIGN_HIT_COLUMNS))


def approx_visitors_by_campaign_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return web.approx_visitors_by_campaign_day(_silver_hits_frame(spark, source_dir, CAMPAIGN_HIT_COLUMNS))


def find_orphan_purchase_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return web.find_orphan_purchase_hits(read_raw(spark, source_dir, "web_hits"), read_raw(spark, source_dir, "order_feed"))


# --- gold -------------------------------------------------------------------------------------


class _Star:
    """The sales star built from the bronze tables of one source folder. Members are built on
    first use, so a job pays only for the parts it reads."""

    STAR_ORDER_COLUMNS = ["customer_id", "created_at", "status", "lines"]

    def __init__(self, spark: SparkSession, source_dir: str):
        use_utc(spark)
        self.spark, self.source_dir = spark, source_dir

    @cached_property
    def refs(self) -> References:
        return References(self.spark, self.source_dir)

    @cached_property
    def latest(self) -> DataFrame:
        return ords.latest_order_states(read_raw(self.spark, self.source_dir, "order_feed"), self.STAR_ORDER_COLUMNS)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return cust.silver_customers_frame(read_raw(self.spark, self.source_dir, "crm_customers"), self.refs)

    @cached_property
    def silver_products(self) -> DataFrame:
        return prod.silver_products_frame(read_raw(self.spark, self.source_dir, "product_master"))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.build_dim_customer(self.silver_customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.build_dim_product(self.silver_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.build_dim_date(self.latest)

    @cached_property
    def product_sales(self) -> DataFrame:
        return gold.product_sales(gold.sales_lines(self.latest), self.dim_product)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.build_fact_sales(gold.sales_lines(self.latest), self.dim_customer, self.dim_product)


def build_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _lake(spark)
    return _write_read(_Star(spark, source_dir).dim_customer, lake.path("gold", "sales", "dim_customer"))


def build_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _lake(spark)
    return _write_read(_Star(spark, source_dir).dim_product, lake.path("gold", "sales", "dim_product"))


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _lake(spark)
    return _write_read(_Star(spark, source_dir).dim_date, lake.path("gold", "sales", "dim_date"))


def build_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _lake(spark)
    return _write_read(_Star(spark, source_dir).fact, lake.path("gold", "sales", "fact_sales"))


def gold_sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the three dimensions and the fact table; returns a row count per published table."""
    lake = _lake(spark)
    star = _Star(spark, source_dir)
    # The newest order states feed the date dimension and the fact table, and the customer and
    # product dimensions are written and also resolve the fact's keys: keep them for the job.
    shared = [star.latest, star.dim_customer, star.dim_product]
    star.latest, star.dim_customer, star.dim_product = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in shared)
    try:
        paths = gold.publish_star(lake, star.dim_customer, star.dim_product, star.dim_date, star.fact)
    finally:
        for df in (star.latest, star.dim_customer, star.dim_product):
            df.unpersist()
    counts = None
    for name, path in paths.items():
        c = read_table(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), F.lit(path).alias("path"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _Star(spark, source_dir)
    return gold.revenue_by_category_month(star.product_sales, star.dim_product)


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _Star(spark, source_dir)
    return gold.top_products_by_category(star.product_sales, star.dim_product)


def revenue_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored gold aggregate, written and read back."""
    lake = _lake(spark)
    latest = ords.latest_order_states(read_raw(spark, source_dir, "order_feed"), ords.SALES_COLUMNS)
    out = gold.revenue_by_region_month(latest, References(spark, source_dir))
    return _write_read(out, lake.path("gold", "sales", "revenue_by_region_month"))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    latest = ords.latest_order_states(read_raw(spark, source_dir, "order_feed"), ords.SALES_COLUMNS)
    return gold.revenue_rollup(latest, References(spark, source_dir))


def avg_basket_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    latest = ords.latest_order_states(read_raw(spark, source_dir, "order_feed"), ords.SALES_COLUMNS)
    return gold.avg_basket_by_segment(latest, _silver_customers_frame(spark, source_dir))


def revenue_by_segment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per customer segment as it was when each order was placed."""
    latest = ords.latest_order_states(read_raw(spark, source_dir, "order_feed"), ords.SALES_COLUMNS)
    return gold.revenue_by_segment_history(latest, customer_history(spark, source_dir))


def approx_basket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    latest = ords.latest_order_states(read_raw(spark, source_dir, "order_feed"), ords.SALES_COLUMNS)
    return gold.approx_basket_quantiles(latest, _silver_customers_frame(spark, source_dir))


def campaign_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales revenue per marketing campaign against its budget."""
    use_utc(spark)
    latest = ords.latest_order_states(read_raw(spark, source_dir, "order_feed"), [*ords.SALES_COLUMNS, "campaign"])
    return gold.campaign_roi(latest, read_raw(spark, source_dir, "campaigns"))


def drill_across_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    latest = ords.latest_order_states(read_raw(spark, source_dir, "order_feed"), ords.SALES_COLUMNS)
    hits = _silver_hits_frame(spark, source_dir, ["customer_id", "event_name", "is_bot"])
    return gold.drill_across_customer(latest, hits, _silver_customers_frame(spark, source_dir))


def attribute_orders_to_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last campaign that each sale's buyer came through before purchasing."""
    hits = marketing.attribution_hits(_silver_hits_frame(spark, source_dir, marketing.ATTRIBUTION_COLUMNS))
    latest = ords.latest_order_states(read_raw(spark, source_dir, "order_feed"), ords.SALES_COLUMNS)
    # Purchases and touches are both taken from these hits, a small part of all.
    return marketing.attribute_orders(latest, cut_lineage(hits, spark))


def gold_marketing_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the marketing mart: website visits, campaigns, and the customer dimension that it shares with
    the sales star; returns the visits."""
    lake = _lake(spark)
    customers = _write_read(_Star(spark, source_dir).dim_customer, lake.path("gold", "sales", "dim_customer"))
    visits = marketing.visit_sessions(_silver_hits_frame(spark, source_dir, marketing.SESSION_COLUMNS), customers)
    return read_table(spark, marketing.publish_marketing_mart(lake, visits, read_raw(spark, source_dir, "campaigns"))["fact_visits"])


# What the inventory returns, as SQL over landing_files (DuckDB dialect).
BRONZE_FILE_INVENTORY_SQL = """
WITH p AS (
  SELECT source, entity, rel_path, count(*) AS n, count(DISTINCT sha256(body)) AS versions, sum(octet_length(body)) AS bytes,
         count(*) FILTER (WHERE octet_length(body) = 0) AS empty,
         count(*) FILTER (WHERE regexp_matches(regexp_extract(rel_path, '[^/]*$'), '^[_.]')) AS markers,
         min(delivered_at) AS first, max(delivered_at) AS last
  FROM landing_files GROUP BY 1, 2, 3)
SELECT source, entity, CAST(sum(n) AS BIGINT) AS files, CAST(sum(bytes) AS BIGINT) AS bytes, CAST(sum(empty) AS BIGINT) AS empty_files,
       CAST(sum(markers) AS BIGINT) AS marker_files, count(*) AS distinct_paths, count(*) FILTER (WHERE n > 1) AS redelivered_paths,
       count(*) FILTER (WHERE n > 1 AND versions > 1) AS changed_redeliveries, min(first) AS first_delivery, max(last) AS last_delivery
FROM p GROUP BY 1, 2
"""
