"""Gold layer: the sales star (customer, product and date dimensions, order-line fact) and the
business aggregates built on it and on the silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.dates import date_key
from lakeloom.functions.text import strip
from lakeloom.layout import Lakehouse
from lakeloom.operators.aggregates import average_basket, exact_sum, revenue_by_period
from lakeloom.operators.joins import enrich
from lakeloom.plans.customers import _KEY, _SILVER_SEGMENT, CUSTOMER_HISTORY_SQL, SILVER_CUSTOMERS_SQL
from lakeloom.plans.hits import SILVER_HITS_SQL
from lakeloom.plans.orders import _LATEST, _LINES, order_lines, sales_orders
from lakeloom.plans.products import _HARMONIZED
from lakeloom.plans.references import References, with_country
from lakeloom.sources.tables import write_path

# Surrogate keys. Integer natural keys map through a fixed 64-bit mask (a bijection, so keys
# never collide); text keys hash with xxhash64. Unknown members have the fixed key 0.
CUSTOMER_KEY_MASK = 0x5DEECE66D1B873A5
UNKNOWN_KEY = 0
UNKNOWN_REGION = "UNKNOWN"


def customer_key(c: Column) -> Column:
    return c.bitwiseXOR(F.lit(CUSTOMER_KEY_MASK).cast("long"))


def product_key(c: Column) -> Column:
    return F.xxhash64(F.lit("product"), c)


def _with_unknown(dim: DataFrame, key: str) -> DataFrame:
    spark = dim.sparkSession
    unknown = spark.createDataFrame([(UNKNOWN_KEY,)], f"{key} long")
    for f in dim.schema.fields:
        if f.name != key:
            unknown = unknown.withColumn(f.name, F.lit(None).cast(f.dataType))
    return dim.unionByName(unknown.select(*dim.columns))


def build_dim_customer(silver_customers: DataFrame) -> DataFrame:
    dim = silver_customers.select(
        customer_key(F.col("customer_id")).alias("customer_key"),
        "customer_id", "segment", "country_code", "sales_region", "signup_date",
    )
    return _with_unknown(dim, "customer_key")


def build_dim_product(silver_products: DataFrame) -> DataFrame:
    dim = silver_products.select(
        product_key(F.col("sku")).alias("product_key"), "sku", "product_name", "category", "subcategory", "brand"
    )
    return _with_unknown(dim, "product_key")


def build_dim_date(orders: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last UTC order date, without gaps."""
    bounds = orders.filter(F.col("created_at").isNotNull()).agg(
        F.min(F.to_date("created_at")).alias("lo"), F.max(F.to_date("created_at")).alias("hi")
    )
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    iso_dow = ((F.dayofweek("day") + 5) % 7 + 1).cast("int")
    return days.select(
        date_key(F.col("day")).alias("date_key"),
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.weekofyear("day").alias("iso_week"),
        iso_dow.alias("day_of_week"),
        (iso_dow >= 6).alias("is_weekend"),
    )


def sales_lines(latest: DataFrame) -> DataFrame:
    """Lines of the sales orders, each with its order's customer_id and created_at."""
    orders = sales_orders(latest).select("order_id", "customer_id", "created_at", "lines")
    return order_lines(orders, carry=["customer_id", "created_at"])


def product_sales(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales lines with their date and product keys: all that product reports need of the fact."""
    products = dim_product.filter(F.col("sku").isNotNull())
    return enrich(lines, products, "sku", ["product_key"], spread_by="order_id").select(
        "order_id",
        "line_no",
        date_key(F.col("created_at")).alias("date_key"),
        F.coalesce("product_key", F.lit(UNKNOWN_KEY).cast("long")).alias("product_key"),
        "customer_id",
        "sku",
        "qty",
        "line_amount",
    )


def build_fact_sales(lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Order-line grain fact of sales orders; every key resolves to a dimension row."""
    customers = dim_customer.filter(F.col("customer_id").isNotNull())
    fact = enrich(product_sales(lines, dim_product), customers, "customer_id", ["customer_key"], spread_by="order_id")
    return fact.select(
        "order_id",
        "line_no",
        "date_key",
        F.coalesce("customer_key", F.lit(UNKNOWN_KEY).cast("long")).alias("customer_key"),
        "product_key",
        "customer_id",
        "sku",
        "qty",
        "line_amount",
    )


def revenue_by_category_month(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    lines = fact.filter(F.col("date_key").isNotNull()).join(dim_product.select("product_key", "category"), "product_key")
    month = F.format_string("%04d-%02d", (F.col("date_key") / 10000).cast("int"), ((F.col("date_key") / 100).cast("int") % 100))
    return lines.groupBy("category", month.alias("month")).agg(
        F.sum("qty").cast("long").alias("units"),
        exact_sum("line_amount").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def order_regions(orders: DataFrame, refs: References) -> DataFrame:
    """Orders with country_code (ship_country standardised) and region ('UNKNOWN' if no code)."""
    df = with_country(orders, "ship_country", refs, code="country_code", region="__region")
    return df.withColumn("region", F.coalesce("__region", F.lit(UNKNOWN_REGION))).drop("__region")


def revenue_by_region_month(latest: DataFrame, refs: References) -> DataFrame:
    sales = order_regions(sales_orders(latest), refs).filter(F.col("created_at").isNotNull())
    return revenue_by_period(sales, ["region"], "created_at", "total_price")


LEVELS = {0: "country_year", 1: "country", 3: "region", 7: "total"}


def revenue_rollup(latest: DataFrame, refs: References) -> DataFrame:
    """Revenue by region, country and year with a subtotal row at each level and a grand total;
    `level` names the grouping of each row and rolled-up columns are null."""
    sales = order_regions(sales_orders(latest), refs).filter(F.col("created_at").isNotNull())
    sales = sales.withColumn("year", F.year("created_at"))
    rolled = sales.rollup("region", "country_code", "year").agg(
        F.grouping_id().alias("__g"), F.count(F.lit(1)).alias("orders"), exact_sum("total_price").alias("revenue")
    )
    level = F.lit(None).cast("string")
    for gid, name in LEVELS.items():
        level = F.when(F.col("__g") == gid, F.lit(name)).otherwise(level)
    return rolled.select(level.alias("level"), "region", "country_code", F.col("year").cast("int").alias("year"), "orders", "revenue")


def avg_basket_by_segment(latest: DataFrame, silver_customers: DataFrame) -> DataFrame:
    sales = sales_orders(latest).select("order_id", "customer_id", "total_price")
    sales = enrich(sales, silver_customers, "customer_id", ["segment"], spread_by="order_id")
    return average_basket(sales, "segment", "total_price")


def revenue_by_segment_history(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Sales orders and revenue per month and the segment that the customer had when ordering. An order
    from before the customer's first known version counts for that version's segment.

    `history` has the versions of `customer_history`. They are gathered per customer, so the join keeps
    one row per order."""
    versions = history.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("valid_from", "segment"))).alias("versions"))
    sales = sales_orders(latest).filter(F.col("created_at").isNotNull()).select("order_id", "customer_id", "created_at", "total_price")
    sales = enrich(sales, versions, "customer_id", ["versions"], spread_by="order_id")
    begun = F.filter("versions", lambda v: v["valid_from"] <= F.to_date("created_at"))
    version = F.coalesce(F.get(begun, F.size(begun) - 1), F.get("versions", F.lit(0)))
    found = revenue_by_period(sales.withColumn("segment", version["segment"]), ["segment"], "created_at", "total_price")
    return found.select("month", "segment", "orders", "revenue")


def approx_basket_quantiles(latest: DataFrame, silver_customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order value per segment: each is one of the
    segment's own values, with rank error at most n / accuracy."""
    sales = sales_orders(latest).select("order_id", "customer_id", "total_price")
    df = enrich(sales, silver_customers, "customer_id", ["segment"], spread_by="order_id")
    q = F.percentile_approx(F.col("total_price").cast("double"), [0.5, 0.9], accuracy)
    return df.groupBy("segment").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q")).select(
        "segment", "orders", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


def drill_across_customer(latest: DataFrame, silver_hits: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Per customer: sales orders and revenue beside human web hits and purchase hits.

    Each mart is aggregated to one row per customer first, then the two are full-joined
    through the shared customer id; in_crm marks ids known to the customer dimension."""
    sales = sales_orders(latest).filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("total_price").alias("revenue")
    )
    web = silver_hits.filter(~F.col("is_bot") & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("hits"), F.count(F.when(F.col("event_name") == "purchase", F.lit(1))).alias("purchase_hits")
    )
    both = sales.join(web, "customer_id", "full")
    known = silver_customers.select("customer_id", F.lit(True).alias("__known"))
    out = both.join(known, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0).cast("decimal(18,2)")).alias("revenue"),
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.coalesce("purchase_hits", F.lit(0)).cast("long").alias("purchase_hits"),
        F.coalesce("__known", F.lit(False)).alias("in_crm"),
    )


def top_products_by_category(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The `n` products with the most revenue within each category and year (ties by sku)."""
    lines = fact.filter(F.col("date_key").isNotNull() & (F.col("product_key") != UNKNOWN_KEY))
    lines = lines.withColumn("year", (F.col("date_key") / 10000).cast("int"))
    per_product = lines.groupBy("product_key", "year").agg(exact_sum("line_amount").alias("revenue"))
    named = per_product.join(dim_product.select("product_key", "sku", "category"), "product_key")
    w = Window.partitionBy("category", "year").orderBy(F.col("revenue").desc_nulls_last(), F.col("sku").asc_nulls_last())
    ranked = named.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select("category", "year", "rank", "sku", "revenue")


def campaign_roi(latest: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sales orders and revenue per known campaign code (the order's campaign, trimmed and
    upper-cased), beside the campaign's channel and budget; revenue_per_budget_euro is null
    when the budget is null or zero. Campaigns without sales orders are listed with zeros."""
    sales = sales_orders(latest).select(F.upper(strip("campaign")).alias("code"), "total_price")
    per_code = sales.groupBy("code").agg(F.count(F.lit(1)).alias("orders"), exact_sum("total_price").alias("revenue"))
    joined = campaigns.select(F.col("code").alias("campaign"), "channel", "budget_eur").join(
        per_code, F.col("campaign") == F.col("code"), "left"
    )
    revenue = F.coalesce("revenue", F.lit(0).cast("decimal(18,2)"))
    return joined.select(
        "campaign",
        "channel",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        revenue.alias("revenue"),
        "budget_eur",
        F.try_divide(revenue.cast("double"), F.when(F.col("budget_eur") != 0, F.col("budget_eur").cast("double"))).alias(
            "revenue_per_budget_euro"
        ),
    )


def publish_star(
    lake: Lakehouse, dim_customer: DataFrame, dim_product: DataFrame, dim_date: DataFrame, fact: DataFrame
) -> dict[str, str]:
    """Write the three dimensions and the fact table to the gold layer; returns their paths."""
    paths = {
        "dim_customer": lake.path("gold", "sales", "dim_customer"),
        "dim_product": lake.path("gold", "sales", "dim_product"),
        "dim_date": lake.path("gold", "sales", "dim_date"),
        "fact_sales": lake.path("gold", "sales", "fact_sales"),
    }
    write_path(dim_customer, paths["dim_customer"], mode="overwrite")
    write_path(dim_product, paths["dim_product"], mode="overwrite")
    write_path(dim_date, paths["dim_date"], mode="overwrite")
    write_path(fact, paths["fact_sales"], mode="overwrite")
    return paths


# --- what the gold queries return, as SQL over the raw tables (DuckDB dialect) ---------------


def _lines_of(orders_sql: str) -> str:
    return _LINES.replace(f"FROM ({_LATEST}) l", f"FROM ({orders_sql}) l").replace(
        "SELECT l.order_id,", "SELECT l.order_id, l.created_at,", 1
    )


def _reference_sql() -> dict[str, str]:
    sales = f"SELECT * FROM ({_LATEST}) WHERE lower(trim(status)) IN ('paid', 'shipped')"
    regions = f"""
SELECT s.*, coalesce(ci.iso2, f.right_value) AS country_code
FROM ({sales}) s
LEFT JOIN countries ci ON ci.iso2 = {_KEY.format(c='s.ship_country')}
LEFT JOIN value_fixes f ON f.field = 'country' AND f.wrong_value = {_KEY.format(c='s.ship_country')}"""
    with_region = f"""
SELECT x.*, coalesce(r.sales_region, 'UNKNOWN') AS region FROM ({regions}) x LEFT JOIN countries r ON r.iso2 = x.country_code"""
    return {
        "revenue_by_region_month": f"""
SELECT region, strftime(created_at, '%Y-%m') AS month, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue
FROM ({with_region}) WHERE created_at IS NOT NULL GROUP BY 1, 2""",
        "revenue_rollup": f"""
SELECT CASE grouping(region, country_code, year) WHEN 0 THEN 'country_year' WHEN 1 THEN 'country' WHEN 3 THEN 'region' ELSE 'total' END AS level,
       region, country_code, CAST(year AS INTEGER) AS year, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue
FROM (SELECT *, year(created_at) AS year FROM ({with_region}) WHERE created_at IS NOT NULL)
GROUP BY ROLLUP (region, country_code, year)""",
        "avg_basket_by_segment": f"""
SELECT seg.segment, count(*) AS orders, CAST(sum(s.total_price) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(s.total_price) AS DOUBLE) / count(*) AS avg_basket
FROM ({sales}) s LEFT JOIN ({_SILVER_SEGMENT}) seg ON seg.customer_id = s.customer_id GROUP BY 1""",
        "revenue_by_category_month": f"""
WITH lines AS ({_lines_of(sales)}),
h AS ({_HARMONIZED})
SELECT h.category, strftime(l.created_at, '%Y-%m') AS month, CAST(sum(l.qty) AS BIGINT) AS units,
       CAST(sum(l.qty * l.unit_price - l.discount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT l.order_id) AS orders
FROM lines l LEFT JOIN product_master p ON p.sku = l.sku LEFT JOIN h ON h.raw IS NOT DISTINCT FROM p.category AND p.sku IS NOT NULL
WHERE l.created_at IS NOT NULL GROUP BY 1, 2""",
        "drill_across_customer": f"""
WITH s AS (SELECT customer_id, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue
           FROM ({sales}) WHERE customer_id IS NOT NULL GROUP BY 1),
w AS (SELECT customer_id, count(*) AS hits, count(*) FILTER (WHERE event_name = 'purchase') AS purchase_hits
      FROM ({SILVER_HITS_SQL}) WHERE NOT is_bot AND customer_id IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(s.customer_id, w.customer_id) AS customer_id, coalesce(s.orders, 0) AS orders,
             coalesce(s.revenue, CAST(0 AS DECIMAL(18,2))) AS revenue, coalesce(w.hits, 0) AS hits, coalesce(w.purchase_hits, 0) AS purchase_hits
      FROM s FULL JOIN w ON s.customer_id = w.customer_id)
SELECT j.*, j.customer_id IN (SELECT customer_id FROM ({SILVER_CUSTOMERS_SQL})) AS in_crm FROM j""",
        "campaign_roi": f"""
WITH s AS (SELECT upper(trim(campaign)) AS code, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue
           FROM ({sales}) GROUP BY 1)
SELECT c.code AS campaign, c.channel, coalesce(s.orders, 0) AS orders, coalesce(s.revenue, CAST(0 AS DECIMAL(18,2))) AS revenue,
       c.budget_eur, CAST(coalesce(s.revenue, 0) AS DOUBLE) / CAST(nullif(c.budget_eur, 0) AS DOUBLE) AS revenue_per_budget_euro
FROM campaigns c LEFT JOIN s ON s.code = c.code""",
        "build_dim_date": f"""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS day, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, CAST(weekofyear(d) AS INTEGER) AS iso_week,
       CAST(isodow(d) AS INTEGER) AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(min(CAST(created_at AS DATE)), max(CAST(created_at AS DATE)), INTERVAL 1 DAY)) AS d
      FROM ({_LATEST}) WHERE created_at IS NOT NULL)""",
    }


REFERENCE_SQL = _reference_sql()
REVENUE_BY_REGION_MONTH_SQL = REFERENCE_SQL["revenue_by_region_month"]
REVENUE_ROLLUP_SQL = REFERENCE_SQL["revenue_rollup"]
AVG_BASKET_BY_SEGMENT_SQL = REFERENCE_SQL["avg_basket_by_segment"]
BUILD_DIM_DATE_SQL = REFERENCE_SQL["build_dim_date"]
CAMPAIGN_ROI_SQL = REFERENCE_SQL["campaign_roi"]
REVENUE_BY_CATEGORY_MONTH_SQL = REFERENCE_SQL["revenue_by_category_month"]
DRILL_ACROSS_CUSTOMER_SQL = REFERENCE_SQL["drill_across_customer"]

REVENUE_BY_SEGMENT_HISTORY_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) = 1 AS is_first FROM ({CUSTOMER_HISTORY_SQL})),
o AS (SELECT * FROM ({_LATEST}) WHERE lower(trim(status)) IN ('paid', 'shipped') AND created_at IS NOT NULL)
SELECT strftime(o.created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, v.segment, count(*) AS orders, CAST(sum(o.total_price) AS DECIMAL(18,2)) AS revenue
FROM o LEFT JOIN v ON v.customer_id = o.customer_id
  AND (v.valid_from <= CAST(o.created_at AS DATE) OR v.is_first) AND (v.valid_to > CAST(o.created_at AS DATE) OR v.valid_to IS NULL)
GROUP BY 1, 2
"""
