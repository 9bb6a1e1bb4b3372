"""Silver postal addresses: one per customer, from the CRM exports and the customer files that carry streets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.numbers import parse_int
from lakeloom.functions.text import blank_to_null, plain_upper
from lakeloom.operators.dedupe import latest_per_key
from lakeloom.plans.customers import deduplicate_customers, with_updated_ts
from lakeloom.plans.references import References, apply_field_corrections, with_country


def newest_streets(files: DataFrame) -> DataFrame:
    """customer_id and address of each customer's newest record in the parsed CRM files that has an address."""
    records = files.filter(F.col("corrupt").isNull() & F.col("address").isNotNull())
    records = with_updated_ts(records.withColumn("customer_id", parse_int("customer_id", "bigint"))).filter("customer_id is not null")
    rows = records.select("customer_id", "updated_ts", "file_id", "record_no", "address")
    order = [F.col("updated_ts"), F.col("file_id"), F.col("record_no")]
    return latest_per_key(rows, ["customer_id"], order, tie_columns=[]).select("customer_id", "address")


def silver_addresses_frame(crm: DataFrame, files: DataFrame, refs: References) -> DataFrame:
    """One address per customer of the CRM exports, from its newest row; the street is that of `files`, the parsed
    CRM files. Street and city are upper-case without accents and punctuation, the postcode has no white space."""
    rows = with_country(deduplicate_customers(crm), "country", refs, region=None)
    rows = apply_field_corrections(rows, "city", "city", refs, out="__city")
    return rows.join(newest_streets(files), "customer_id", "left").select(
        "customer_id",
        plain_upper("address").alias("street"),
        blank_to_null(F.upper(F.regexp_replace("postcode", r"(?U)\s+", ""))).alias("postcode"),
        plain_upper("__city").alias("city"),
        "country_code",
    )
