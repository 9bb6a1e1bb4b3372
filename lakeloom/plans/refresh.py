"""The scheduled end-to-end refresh: bronze landing, silver rebuilds, gold star and aggregates.

Every step writes its tables with overwrite (or, for bronze, as an exactly-once incremental
load), so running a step twice gives the same tables. A step log beside the lakehouse records
the steps each run has finished; rerunning a run after a failure skips those and resumes at the
first unfinished step."""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.layout import Lakehouse
from lakeloom.plans import customers as cust
from lakeloom.plans import gold
from lakeloom.plans import hits as web
from lakeloom.plans import orders as ords
from lakeloom.plans import products as prod
from lakeloom.plans.references import References
from lakeloom.session import use_utc
from lakeloom.sources import landing
from lakeloom.sources.tables import path_exists, read_table, write_path
from lakeloom.streaming import jobs as stream_jobs
from lakeloom.streaming.sinks import path_checkpoint, stream_source, stream_to_path

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("step", T.StringType(), False),
        T.StructField("table_path", T.StringType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("finished_at", T.TimestampType(), False),
    ]
)


class StepFailed(RuntimeError):
    """Raised by a deliberately failing step (used to exercise restarts)."""


class Refresh:
    """One refresh of a lakehouse from a folder of bronze inputs (and optionally a drop zone)."""

    def __init__(self, spark: SparkSession, lake: Lakehouse, source_dir: str, drop_dir: str | None = None):
        use_utc(spark)
        self.spark, self.lake, self.source_dir, self.drop_dir = spark, lake, source_dir, drop_dir
        self.refs = References(spark, source_dir)
        self.log_path = f"{lake.root.rstrip('/')}/_refresh_log"

    # --- log ---
    def finished(self, run_id: str) -> set[str]:
        if not path_exists(self.spark, self.log_path):
            return set()
        rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).filter(F.col("run_id") == run_id).select("step").collect()
        return {r["step"] for r in rows}

    def _record(self, run_id: str, step: str, path: str | None) -> None:
        count = read_table(self.spark, path).count() if path else None
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(run_id, step, path, count, now)], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.log_path)

    def log(self, run_id: str) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).filter(F.col("run_id") == run_id)

    # --- steps ---
    def bronze_files(self) -> str | None:
        if not self.drop_dir:
            return None
        target = self.lake.path("bronze", "landing", "raw_files")
        landing.land_files(self.spark, self.drop_dir, target)
        return target

    def bronze_orders(self) -> str:
        target = self.lake.path("bronze", "shop", "orders_raw")
        stream = stream_jobs.bronze_orders(stream_source(self.spark, self.source_dir, stream_jobs.FEED_GLOB))
        stream_to_path(stream, target, checkpoint=path_checkpoint(target))
        return target

    def _feed(self) -> DataFrame:
        return read_table(self.spark, self.lake.path("bronze", "shop", "orders_raw")).select(*stream_jobs.FEED_COLUMNS)

    def _silver_orders(self) -> DataFrame:
        orders = read_table(self.spark, self.lake.path("silver", "shop", "orders"))
        return orders.withColumnRenamed("ship_country_code", "ship_country")

    def silver_customers(self) -> str:
        return cust.build_silver_customers(self.spark, self.source_dir, self.lake)["customers"]

    def silver_products(self) -> str:
        return prod.build_silver_products(self.spark, self.source_dir, self.lake)

    def silver_orders(self) -> str:
        return ords.build_silver_orders(self.spark, self.source_dir, self.lake, feed=self._feed())["orders"]

    def silver_hits(self) -> str:
        return web.build_silver_hits(self.spark, self.source_dir, self.lake)

    def gold_star(self) -> str:
        lines = ords.sales_orders(read_table(self.spark, self.lake.path("silver", "shop", "order_lines")))
        customers = read_table(self.spark, self.lake.path("silver", "crm", "customers"))
        products = read_table(self.spark, self.lake.path("silver", "erp", "products"))
        dim_c, dim_p = gold.build_dim_customer(customers), gold.build_dim_product(products)
        dim_date, fact = gold.build_dim_date(self._silver_orders()), gold.build_fact_sales(lines, dim_c, dim_p)
        paths = gold.publish_star(self.lake, dim_c, dim_p, dim_date, fact)
        return paths["fact_sales"]

    def gold_aggregates(self) -> str:
        orders = self._silver_orders()
        customers = read_table(self.spark, self.lake.path("silver", "crm", "customers"))
        fact = read_table(self.spark, self.lake.path("gold", "sales", "fact_sales"))
        dim_p = read_table(self.spark, self.lake.path("gold", "sales", "dim_product"))
        hits = web.read_silver_hits(self.spark, self.lake.path("silver", "web", "hits"))
        outputs = {
            "revenue_by_region_month": gold.revenue_by_region_month(orders, self.refs),
            "revenue_by_category_month": gold.revenue_by_category_month(fact, dim_p),
            "avg_basket_by_segment": gold.avg_basket_by_segment(orders, customers),
            "conversion_rate_by_campaign": web.conversion_rate_by_campaign(hits),
        }
        for name, df in outputs.items():
            write_path(df, self.lake.path("gold", "sales", name), mode="overwrite")
        return self.lake.path("gold", "sales", "revenue_by_region_month")

    def stages(self) -> list[list[tuple[str, Callable[[], str | None]]]]:
        """Steps in dependency order; the steps of one stage are independent of each other."""
        return [
            [("bronze_files", self.bronze_files), ("bronze_orders", self.bronze_orders)],
            [
                ("silver_customers", self.silver_customers),
                ("silver_products", self.silver_products),
                ("silver_orders", self.silver_orders),
                ("silver_hits", self.silver_hits),
            ],
            [("gold_star", self.gold_star)],
            [("gold_aggregates", self.gold_aggregates)],
        ]

    def steps(self) -> list[tuple[str, Callable[[], str | None]]]:
        return [step for stage in self.stages() for step in stage]

    def run(self, run_id: str, fail_before: str | None = None) -> DataFrame:
        """Run (or resume) the refresh `run_id`; returns its step log.

        The pending steps of a stage run as concurrent Spark jobs, and each is logged when it
        finishes; a stage with a failed step stops the run after its other steps are done.
        `fail_before` makes the named step raise StepFailed before it starts, to exercise
        restarts."""
        done = self.finished(run_id)
        lock = threading.Lock()

        def attempt(name: str, step: Callable[[], str | None]) -> None:
            if name == fail_before:
                raise StepFailed(f"step {name} failed")
            path = step()
            with lock:
                self._record(run_id, name, path)

        for stage in self.stages():
            pending = [(name, step) for name, step in stage if name not in done]
            if not pending:
                continue
            with ThreadPoolExecutor(max_workers=len(pending)) as pool:
                futures = [pool.submit(attempt, name, step) for name, step in pending]
            errors = [f.exception() for f in futures if f.exception() is not None]
            if errors:
                raise errors[0]
        return self.log(run_id)
