"""Each query against SQL that states what it returns, run by DuckDB over the same tables."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from lakeloom.plans import customers, gold, hits, jobs, marketing, orders, products

TABLES = ["web_hits", "order_feed", "crm_customers", "product_master", "landing_files", "campaigns", "countries", "value_fixes"]

CASES = {
    "dedupe_hits": (jobs.dedupe_hits, hits.DEDUPE_HITS_SQL),
    "late_hit_report": (jobs.late_hit_report, hits.LATE_HIT_REPORT_SQL),
    "conversion_rate_by_campaign": (jobs.conversion_rate_by_campaign, hits.CONVERSION_RATE_BY_CAMPAIGN_SQL),
    "find_orphan_purchase_hits": (jobs.find_orphan_purchase_hits, hits.FIND_ORPHAN_PURCHASE_HITS_SQL),
    "deduplicate_customers": (jobs.deduplicate_customers, customers.DEDUPLICATE_CUSTOMERS_SQL),
    "drop_duplicate_rows": (jobs.drop_duplicate_rows, customers.DROP_DUPLICATE_ROWS_SQL),
    "standardize_dates": (jobs.standardize_dates, customers.STANDARDIZE_DATES_SQL),
    "standardize_contacts": (jobs.standardize_contacts, customers.STANDARDIZE_CONTACTS_SQL),
    "standardize_countries": (jobs.standardize_countries, customers.STANDARDIZE_COUNTRIES_SQL),
    "apply_corrections": (jobs.apply_corrections, customers.APPLY_CORRECTIONS_SQL),
    "count_in_period": (jobs.count_customers_in_period, customers.COUNT_IN_PERIOD_SQL),
    "new_customers_by_month": (jobs.new_customers_by_month, customers.NEW_CUSTOMERS_BY_MONTH_SQL),
    "merge_order_updates": (jobs.merge_order_updates, orders.MERGE_ORDER_UPDATES_SQL),
    "parse_order_feed": (jobs.parse_order_feed, orders.PARSE_ORDER_FEED_SQL),
    "explode_order_lines": (jobs.explode_order_lines, orders.EXPLODE_ORDER_LINES_SQL),
    "find_orphan_orders": (jobs.find_orphan_orders, orders.FIND_ORPHAN_ORDERS_SQL),
    "find_unknown_skus": (jobs.find_unknown_skus, orders.FIND_UNKNOWN_SKUS_SQL),
    "revenue_by_region_month": (jobs.revenue_by_region_month, gold.REVENUE_BY_REGION_MONTH_SQL),
    "revenue_rollup": (jobs.revenue_rollup, gold.REVENUE_ROLLUP_SQL),
    "avg_basket_by_segment": (jobs.avg_basket_by_segment, gold.AVG_BASKET_BY_SEGMENT_SQL),
    "build_dim_date": (jobs.build_dim_date, gold.BUILD_DIM_DATE_SQL),
    "campaign_roi": (jobs.campaign_roi, gold.CAMPAIGN_ROI_SQL),
    "revenue_by_category_month": (jobs.revenue_by_category_month, gold.REVENUE_BY_CATEGORY_MONTH_SQL),
    "drill_across_customer": (jobs.drill_across_customer, gold.DRILL_ACROSS_CUSTOMER_SQL),
    "snake_case_values": (jobs.snake_case_values, products.SNAKE_CASE_VALUES_SQL),
    "harmonize_categories": (jobs.harmonize_categories, products.HARMONIZE_CATEGORIES_SQL),
    "bronze_file_inventory": (jobs.bronze_file_inventory, jobs.BRONZE_FILE_INVENTORY_SQL),
    "silver_customers": (jobs.silver_customers, customers.SILVER_CUSTOMERS_SQL),
    "customer_history": (jobs.customer_history, customers.CUSTOMER_HISTORY_SQL),
    "silver_hits": (jobs.silver_hits, hits.SILVER_HITS_SQL),
    "silver_products": (jobs.silver_products, products.SILVER_PRODUCTS_SQL),
    "enrich_orders": (jobs.enrich_orders, orders.ENRICH_ORDERS_SQL),
    "normalize_entities": (jobs.normalize_entities, orders.NORMALIZE_ENTITIES_SQL),
    "attribute_orders_to_campaigns": (jobs.attribute_orders_to_campaigns, marketing.ATTRIBUTE_ORDERS_SQL),
    "gold_marketing_mart": (lambda *at: jobs.gold_marketing_mart(*at).drop("customer_key"), marketing.VISIT_SESSIONS_SQL),
    "revenue_by_segment_history": (jobs.revenue_by_segment_history, gold.REVENUE_BY_SEGMENT_HISTORY_SQL),
}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v.quantize(Decimal("0.01")) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


# sf0.01, and the small copy with nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks(data_root):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, folder, t)}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, ducks, folder, name):
    job, sql = CASES[name]
    df = job(spark, os.path.join(data_root, folder))
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    cur = ducks[folder].execute(sql)
    names = [d[0] for d in cur.description]
    want = Counter(tuple(norm(x) for x in r) for r in cur.fetchall())
    assert names == df.columns
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
