"""End-to-end slice on the order tables: write orders partitioned by year, read recent years
back through a partition-pruned predicate, join to regions and total revenue by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.aggregates import revenue_by_period
from lakeloom.session import use_utc, work_root
from lakeloom.sources.raw import read_raw
from lakeloom.sources.tables import read_where, write_path


def revenue_by_region_month_from_orders(
    spark: SparkSession, source_dir: str, target: str, since_year: int = 1998
) -> DataFrame:
    """Write `orders` to `target` partitioned by `_year`, read back `_year >= since_year`, join
    customer, nation and region, and total revenue (exact decimal sum) per region and month."""
    use_utc(spark)
    orders = read_raw(spark, source_dir, "orders").withColumn("_year", F.year("o_orderdate"))
    write_path(orders, target, mode="overwrite", partitions=["_year"])
    recent = read_where(spark, target, F.col("_year") >= since_year)
    customer = read_raw(spark, source_dir, "customer").select("c_custkey", "c_nationkey")
    nation = read_raw(spark, source_dir, "nation").select("n_nationkey", "n_regionkey")
    region = read_raw(spark, source_dir, "region").select("r_regionkey", F.col("r_name").alias("region"))
    joined = (
        recent.join(customer, recent.o_custkey == customer.c_custkey)
        .join(nation, F.col("c_nationkey") == nation.n_nationkey)
        .join(region, F.col("n_regionkey") == region.r_regionkey)
    )
    out = revenue_by_period(joined, ["region"], "o_orderdate", "o_totalprice", count_name="n_orders")
    return out.withColumn("revenue", F.col("revenue").cast("double"))


def flagship_revenue_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slice with a fresh target folder under the session's work root."""
    return revenue_by_region_month_from_orders(spark, source_dir, f"{work_root(spark)}/orders_by_year")


# What the slice computes, as SQL over the same tables (for tests).
FLAGSHIP_REVENUE_SQL = """
SELECT r_name AS region, strftime(o_orderdate, '%Y-%m') AS month, count(*) AS n_orders,
       CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE year(o_orderdate) >= 1998
GROUP BY 1, 2
"""
