"""Physical plans of the core jobs: no row-at-a-time Python, no cartesian products, and scans
that read only the needed columns."""

import pytest

from lakeloom.plans import jobs

PYTHON_FREE = [
    "dedupe_hits", "late_hit_report", "conversion_rate_by_campaign", "deduplicate_customers", "standardize_countries",
    "validate_customers", "customer_history", "parse_order_feed", "explode_order_lines", "revenue_rollup",
    "revenue_by_region_month", "avg_basket_by_segment", "drill_across_customer", "find_unknown_skus",
    "parse_customer_csv", "parse_access_logs", "bronze_file_inventory",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PYTHON_FREE)
def test_core_jobs_stay_in_the_jvm(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plan has {node}"


@pytest.mark.parametrize("name", ["late_hit_report", "conversion_rate_by_campaign", "find_orphan_purchase_hits", "drill_across_customer"])
def test_hit_scans_read_only_needed_columns(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    scan = [line for line in plan.splitlines() if "web_hits.parquet" in line][0]
    assert "page_url" not in scan and "referrer" not in scan
