import os

import pytest

from lakeloom.layout import Lakehouse
from lakeloom.plans.refresh import Refresh, StepFailed
from lakeloom.sources.tables import read_table


def test_refresh_resumes_after_a_failure(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    lake = Lakehouse(f"{scratch}/house")
    refresh = Refresh(spark, lake, src)
    with pytest.raises(StepFailed):
        refresh.run("r1", fail_before="gold_star")
    assert refresh.finished("r1") == {"bronze_files", "bronze_orders", "silver_customers", "silver_products", "silver_orders", "silver_hits"}
    log = refresh.run("r1").collect()
    assert sorted(r.step for r in log) == sorted(name for name, _ in refresh.steps())
    bronze = read_table(spark, lake.path("bronze", "shop", "orders_raw")).count()
    refresh.run("r2")
    assert read_table(spark, lake.path("bronze", "shop", "orders_raw")).count() == bronze
    fact = read_table(spark, lake.path("gold", "sales", "fact_sales"))
    assert fact.join(read_table(spark, lake.path("gold", "sales", "dim_product")), "product_key", "left_anti").count() == 0
