"""Silver customers from the raw CRM exports: standardisation, corrections, validation and
quarantine, one row per customer, change history, identity resolution and daily merges."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.contacts import email_std, email_valid, phone_std
from lakeloom.functions.dates import parse_date_patterns, parse_timestamp_patterns
from lakeloom.functions.text import squish, strip
from lakeloom.layout import Lakehouse
from lakeloom.operators.dedupe import latest_per_key
from lakeloom.operators.merge import upsert_into_buckets, upsert_latest
from lakeloom.operators.validate import failed_rules, split_valid
from lakeloom.plans.references import References, apply_field_corrections, with_country
from lakeloom.session import cut_lineage, use_utc
from lakeloom.sources.raw import read_raw
from lakeloom.sources.tables import write_path

CRM_COLUMNS = [
    "export_date", "customer_id", "first_name", "last_name", "email", "phone", "country", "city",
    "postcode", "segment", "signup_date", "updated_at", "opt_in",
]
CRM_STRING_COLUMNS = CRM_COLUMNS[2:]
SEGMENTS = ["particulier", "professionnel", "premium"]
OPT_IN_TRUE = ["true", "1", "oui", "yes"]
OPT_IN_FALSE = ["false", "0", "non", "no"]
SILVER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "country_code", "sales_region", "city",
    "segment", "signup_date", "opt_in", "updated_ts", "export_date",
]


def with_updated_ts(crm: DataFrame) -> DataFrame:
    """Add updated_ts: updated_at read as 'yyyy-MM-dd HH:mm:ss' or 'dd/MM/yyyy HH:mm' (UTC)."""
    return crm.withColumn("updated_ts", parse_timestamp_patterns(F.col("updated_at")))


def _rank() -> list[Column]:
    return [F.col("updated_ts"), F.col("export_date")]


def deduplicate_customers(crm: DataFrame, per_export: bool = False) -> DataFrame:
    """One row per customer_id (per export too when `per_export`): the latest updated_ts, then
    the latest export_date, then the greatest string columns in table order; null ids dropped."""
    rows = with_updated_ts(crm.filter(F.col("customer_id").isNotNull()))
    keys = ["export_date", "customer_id"] if per_export else ["customer_id"]
    best = latest_per_key(rows, keys, _rank(), tie_columns=CRM_STRING_COLUMNS)
    return best.select("customer_id", *[c for c in CRM_COLUMNS if c != "customer_id"], "updated_ts")


def standardize_countries(crm: DataFrame, refs: References) -> DataFrame:
    """raw -> (country_code, sales_region) for each distinct country value, null included."""
    return with_country(crm.select(F.col("country").alias("raw")).distinct(), "raw", refs).select(
        "raw", "country_code", "sales_region"
    )


def standardize_dates(crm: DataFrame) -> DataFrame:
    return crm.select(F.col("signup_date").alias("raw")).distinct().select("raw", parse_date_patterns("raw").alias("signup_date"))


def standardize_contacts(crm: DataFrame) -> DataFrame:
    pairs = crm.select("email", "phone").distinct()
    std = email_std("email")
    return pairs.select(
        "email", "phone", std.alias("email_std"), email_valid(std).alias("email_valid"), phone_std("phone").alias("phone_std")
    )


def corrections_report(crm: DataFrame, refs: References, fields=("segment", "city")) -> DataFrame:
    """field, raw and corrected value for each distinct raw value of the corrected columns."""
    parts = []
    for field in fields:
        distinct = crm.select(F.col(field).alias("raw")).distinct()
        fixed = apply_field_corrections(distinct, "raw", field, refs, out="corrected")
        parts.append(fixed.select(F.lit(field).alias("field"), "raw", "corrected"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _opt_in(c: Column) -> Column:
    v = F.lower(strip(c))
    return F.when(v.isin(OPT_IN_TRUE), F.lit(True)).when(v.isin(OPT_IN_FALSE), F.lit(False))


def clean_customers(rows: DataFrame, refs: References) -> DataFrame:
    """Standardise CRM rows (with updated_ts) into the silver customer columns."""
    df = with_country(rows, "country", refs)
    df = apply_field_corrections(df, "city", "city", refs, out="__city")
    df = apply_field_corrections(df, "segment", "segment", refs, out="__segment")
    seg = F.lower(strip(F.col("__segment")))
    std = email_std("email")
    return df.select(
        "customer_id",
        squish("first_name").alias("first_name"),
        squish("last_name").alias("last_name"),
        F.when(email_valid(std), std).alias("email"),
        phone_std("phone").alias("phone"),
        "country_code",
        "sales_region",
        strip("__city").alias("city"),
        F.when(seg.isin(SEGMENTS), seg).alias("segment"),
        parse_date_patterns("signup_date").alias("signup_date"),
        _opt_in(F.col("opt_in")).alias("opt_in"),
        "updated_ts",
        "export_date",
    )


def silver_customers_frame(crm: DataFrame, refs: References) -> DataFrame:
    return clean_customers(deduplicate_customers(crm), refs)


# Validation rules, in the order failures are listed: (rule name, passing condition). A
# condition that evaluates to null counts as failed.
def customer_rules() -> list[tuple[str, Column]]:
    signup, updated = parse_date_patterns("signup_date"), parse_timestamp_patterns(F.col("updated_at"))
    return [
        ("customer_id_missing", F.col("customer_id").isNotNull()),
        ("email_format", email_valid(email_std("email"))),
        ("signup_date_invalid", signup.isNotNull()),
        ("updated_at_invalid", updated.isNotNull()),
        ("signup_after_update", F.coalesce(signup <= F.to_date(updated), F.lit(True))),
        ("country_unknown", F.col("__country_code").isNotNull()),
    ]


def check_customers(crm: DataFrame, refs: References) -> DataFrame:
    """Every CRM row with `failed`, the names of the format rules it breaks (empty if none)."""
    df = with_country(crm, "country", refs, code="__country_code", region=None)
    return df.select(*CRM_COLUMNS, failed_rules(customer_rules()).alias("failed"))


def validate_customers(crm: DataFrame, refs: References) -> DataFrame:
    """The checked fields of every CRM row and the names of the rules it breaks."""
    fields = ["export_date", "customer_id", "email", "signup_date", "updated_at", "country", "failed"]
    return check_customers(crm, refs).select(*fields)


def customer_history(crm: DataFrame, refs: References) -> DataFrame:
    """Validity intervals of each customer's (email, country_code, segment), one row per version.

    A version starts at an export whose tracked values differ (null-safely) from the previous
    export of that customer; valid_to is the next version's start, null for the current one."""
    per_export = clean_customers(deduplicate_customers(crm, per_export=True), refs)
    tracked = F.struct("email", "country_code", "segment")
    w = Window.partitionBy("customer_id").orderBy("export_date")
    marked = per_export.select("customer_id", "export_date", "email", "country_code", "segment", tracked.alias("__t"))
    marked = marked.withColumn(
        "__new", F.when(F.lag("__t").over(w).eqNullSafe(F.col("__t")), F.lit(0)).otherwise(F.lit(1))
    ).withColumn("__version", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = marked.groupBy("customer_id", "__version").agg(
        F.min("export_date").alias("valid_from"), F.min_by("__t", "export_date").alias("__t")
    )
    wv = Window.partitionBy("customer_id").orderBy("valid_from")
    return versions.select(
        "customer_id",
        "valid_from",
        F.lead("valid_from").over(wv).alias("valid_to"),
        F.lead("valid_from").over(wv).isNull().alias("is_current"),
        F.col("__t.email").alias("email"),
        F.col("__t.country_code").alias("country_code"),
        F.col("__t.segment").alias("segment"),
    )


def resolve_customer_identity(crm: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Connected groups of customer ids linked by a shared valid email or phone number.

    The graph is kept bipartite (customer -> email/phone value), so a value shared by many ids
    costs one edge per id, never all pairs. Each round gives every value the least label of its
    ids and every id the least label of its values, then jumps each label to its own label
    (pointer jumping), until no label changes. person_id is the least id of the group."""
    spark = crm.sparkSession
    ids = crm.filter(F.col("customer_id").isNotNull())
    std = email_std("email")
    emails = ids.select("customer_id", F.when(email_valid(std), F.concat(F.lit("e:"), std)).alias("attr"))
    phones = ids.select("customer_id", F.concat(F.lit("p:"), phone_std("phone")).alias("attr"))
    edges = cut_lineage(emails.unionByName(phones).filter(F.col("attr").isNotNull()).distinct(), spark)
    labels = cut_lineage(ids.select("customer_id").distinct().withColumn("label", F.col("customer_id")), spark)
    for _ in range(max_rounds):
        attr_label = edges.join(labels, "customer_id").groupBy("attr").agg(F.min("label").alias("alabel"))
        offered = edges.join(attr_label, "attr").groupBy("customer_id").agg(F.min("alabel").alias("offer"))
        stepped = labels.join(offered, "customer_id", "left").select(
            "customer_id", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        parent = stepped.select(F.col("customer_id").alias("__p"), F.col("label").alias("__pl"))
        jumped = stepped.join(parent, stepped.label == parent.__p, "left").select(
            "customer_id", F.least("label", F.coalesce("__pl", "label")).alias("label")
        )
        jumped = cut_lineage(jumped, spark)
        changed = jumped.join(labels.withColumnRenamed("label", "__old"), "customer_id").filter(
            F.col("label") != F.col("__old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError("identity resolution did not converge")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("person_id"), "group_size")


def new_customers_by_month(silver: DataFrame) -> DataFrame:
    return (
        silver.filter(F.col("signup_date").isNotNull())
        .groupBy(F.date_format("signup_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def merge_customer_delivery(current: DataFrame | None, delivery: DataFrame, refs: References) -> DataFrame:
    """Upsert one CRM delivery (raw export rows) into the curated customers table.

    The delivery is deduplicated and cleaned as in the silver build; an incoming row replaces
    the stored row of its customer when its (updated_ts, export_date) ranks at or above it."""
    incoming = clean_customers(deduplicate_customers(delivery), refs)
    return upsert_latest(current, incoming, ["customer_id"], _rank())


def replay_customer_deliveries(crm: DataFrame, refs: References) -> DataFrame:
    """The curated customers table after every export day in `crm` was merged in date order, one by one.

    Merging is by customer, so a backlog of any length takes one pass: each customer's rows, one per
    delivery, are put in order and applied to what is stored by the rule of `merge_customer_delivery`."""
    incoming = clean_customers(deduplicate_customers(crm, per_export=True), refs)
    delivery = F.struct(F.col("export_date").alias("day"), F.struct(*incoming.columns).alias("row"))
    deliveries = incoming.groupBy("customer_id").agg(F.sort_array(F.collect_list(delivery)).alias("deliveries"))
    rank = lambda d: F.struct(d["row"]["updated_ts"], d["row"]["export_date"])
    merged = F.reduce("deliveries", F.get("deliveries", F.lit(0)), lambda stored, new: F.when(rank(new) >= rank(stored), new).otherwise(stored))
    return deliveries.select(merged["row"].alias("row")).select("row.*")


def store_customers(path: str, customers: DataFrame, buckets: int = 64) -> list[int]:
    """Upsert clean customer rows into the table at `path`, rewriting only the customer-id hash buckets that
    they touch."""
    return upsert_into_buckets(customers, path, ["customer_id"], _rank(), buckets)


def merge_customer_delivery_into(path: str, delivery: DataFrame, refs: References, buckets: int = 64) -> list[int]:
    """Merge one CRM delivery into the curated customers table stored at `path`."""
    return store_customers(path, clean_customers(deduplicate_customers(delivery), refs), buckets)


# --- jobs over a source folder -------------------------------------------------------------


def build_silver_customers(spark: SparkSession, source_dir: str, lake: Lakehouse) -> dict[str, str]:
    """Write silver customers, plus valid and quarantined export rows; returns the table paths."""
    use_utc(spark)
    refs = References(spark, source_dir)
    crm = read_raw(spark, source_dir, "crm_customers")
    paths = {
        "customers": lake.path("silver", "crm", "customers"),
        "valid": lake.path("silver", "crm", "customer_rows_valid"),
        "quarantine": lake.path("silver", "crm", "customer_rows_quarantine"),
    }
    write_path(silver_customers_frame(crm, refs), paths["customers"], mode="overwrite")
    # Both sides of the split come from one validation pass.
    validated = check_customers(crm, refs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, bad = split_valid(validated)
        write_path(valid, paths["valid"], mode="overwrite")
        write_path(bad, paths["quarantine"], mode="overwrite")
    finally:
        validated.unpersist()
    return paths


# --- what the customer queries return, as SQL over the raw tables (DuckDB dialect) -----------

_UPDATED_TS = """coalesce(
  CASE WHEN regexp_full_match(updated_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') THEN try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match(updated_at, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}') THEN try_strptime(updated_at, '%d/%m/%Y %H:%M') END)"""


def _signup_sql(col: str) -> str:
    v = f"trim({col})"
    return f"""coalesce(
  CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match({v}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime({v}, '%d/%m/%Y') AS DATE) END,
  CASE WHEN regexp_full_match({v}, '\\d{{8}}') THEN CAST(try_strptime({v}, '%Y%m%d') AS DATE) END,
  CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') THEN CAST(try_strptime({v}, '%Y-%m-%dT%H:%M:%S') AS DATE) END)"""


_CHOSEN_ROWS = f"""
SELECT customer_id, export_date, first_name, last_name, email, phone, country, city, postcode, segment,
       signup_date, updated_at, opt_in, {_UPDATED_TS} AS updated_ts
FROM crm_customers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_ts DESC NULLS LAST, export_date DESC,
  first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
  country DESC NULLS LAST, city DESC NULLS LAST, postcode DESC NULLS LAST, segment DESC NULLS LAST,
  signup_date DESC NULLS LAST, updated_at DESC NULLS LAST, opt_in DESC NULLS LAST) = 1"""

DEDUPLICATE_CUSTOMERS_SQL = _CHOSEN_ROWS

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM crm_customers"

STANDARDIZE_DATES_SQL = f"SELECT raw, {_signup_sql('raw')} AS signup_date FROM (SELECT DISTINCT signup_date AS raw FROM crm_customers)"

STANDARDIZE_CONTACTS_SQL = """
WITH p AS (SELECT DISTINCT email, phone FROM crm_customers),
s AS (SELECT email, phone, nullif(lower(trim(email)), '') AS email_std, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM p)
SELECT email, phone, email_std,
       coalesce(regexp_full_match(email_std, '[^@\\s]+@[^@\\s]*\\.[^@\\s]*') AND NOT contains(email_std, '..'), false) AS email_valid,
       CASE WHEN length(digits) = 10 AND starts_with(digits, '0') THEN '+33' || substr(digits, 2)
            WHEN length(digits) = 11 AND starts_with(digits, '33') THEN '+' || digits END AS phone_std
FROM s
"""

_KEY = "upper(regexp_replace(trim({c}), '\\s+', ' ', 'g'))"

STANDARDIZE_COUNTRIES_SQL = f"""
WITH k AS (SELECT raw, {_KEY.format(c='raw')} AS key FROM (SELECT DISTINCT country AS raw FROM crm_customers)),
c AS (SELECT k.raw, coalesce(ci.iso2, f.right_value) AS country_code FROM k
      LEFT JOIN countries ci ON ci.iso2 = k.key
      LEFT JOIN value_fixes f ON f.field = 'country' AND f.wrong_value = k.key)
SELECT c.raw, c.country_code, r.sales_region FROM c LEFT JOIN countries r ON r.iso2 = c.country_code
"""

APPLY_CORRECTIONS_SQL = f"""
SELECT 'segment' AS field, raw, coalesce(f.right_value, raw) AS corrected
FROM (SELECT DISTINCT segment AS raw FROM crm_customers) d
LEFT JOIN value_fixes f ON f.field = 'segment' AND f.wrong_value = {_KEY.format(c='raw')}
UNION ALL
SELECT 'city' AS field, raw, coalesce(f.right_value, raw) AS corrected
FROM (SELECT DISTINCT city AS raw FROM crm_customers) d
LEFT JOIN value_fixes f ON f.field = 'city' AND f.wrong_value = {_KEY.format(c='raw')}
"""

COUNT_IN_PERIOD_SQL = f"""
SELECT count(DISTINCT customer_id) AS customers FROM ({_CHOSEN_ROWS})
WHERE {_signup_sql('signup_date')} >= DATE '2024-01-01' AND {_signup_sql('signup_date')} < DATE '2024-04-01'
"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""
SELECT strftime(d, '%Y-%m') AS month, count(*) AS new_customers
FROM (SELECT {_signup_sql('signup_date')} AS d FROM ({_CHOSEN_ROWS})) WHERE d IS NOT NULL GROUP BY 1
"""

_SILVER_SEGMENT = f"""
SELECT ch.customer_id,
       CASE WHEN lower(trim(coalesce(f.right_value, ch.segment))) IN ('particulier', 'professionnel', 'premium')
            THEN lower(trim(coalesce(f.right_value, ch.segment))) END AS segment
FROM ({_CHOSEN_ROWS}) ch
LEFT JOIN value_fixes f ON f.field = 'segment' AND f.wrong_value = {_KEY.format(c='ch.segment')}"""


def _cleaned_sql(chosen: str) -> str:
    """The silver cleaning rules applied to chosen CRM rows, as SQL."""
    return f"""
WITH ch AS ({chosen}),
k AS (SELECT ch.*, {_KEY.format(c='country')} AS ckey, {_KEY.format(c='city')} AS citykey, {_KEY.format(c='segment')} AS segkey,
             nullif(lower(trim(email)), '') AS email_std, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM ch),
c AS (SELECT k.*, coalesce(ci.iso2, fc.right_value) AS country_code,
             coalesce(fcity.right_value, k.city) AS city_fixed, lower(trim(coalesce(fseg.right_value, k.segment))) AS seg
      FROM k
      LEFT JOIN countries ci ON ci.iso2 = k.ckey
      LEFT JOIN value_fixes fc ON fc.field = 'country' AND fc.wrong_value = k.ckey
      LEFT JOIN value_fixes fcity ON fcity.field = 'city' AND fcity.wrong_value = k.citykey
      LEFT JOIN value_fixes fseg ON fseg.field = 'segment' AND fseg.wrong_value = k.segkey)
SELECT c.customer_id,
       regexp_replace(trim(c.first_name), '\\s+', ' ', 'g') AS first_name,
       regexp_replace(trim(c.last_name), '\\s+', ' ', 'g') AS last_name,
       CASE WHEN regexp_full_match(c.email_std, '[^@\\s]+@[^@\\s]*\\.[^@\\s]*') AND NOT contains(c.email_std, '..') THEN c.email_std END AS email,
       CASE WHEN length(c.digits) = 10 AND starts_with(c.digits, '0') THEN '+33' || substr(c.digits, 2)
            WHEN length(c.digits) = 11 AND starts_with(c.digits, '33') THEN '+' || c.digits END AS phone,
       c.country_code, r.sales_region, trim(c.city_fixed) AS city,
       CASE WHEN c.seg IN ('particulier', 'professionnel', 'premium') THEN c.seg END AS segment,
       {_signup_sql('c.signup_date')} AS signup_date,
       CASE WHEN lower(trim(c.opt_in)) IN ('true', '1', 'oui', 'yes') THEN true
            WHEN lower(trim(c.opt_in)) IN ('false', '0', 'non', 'no') THEN false END AS opt_in,
       c.updated_ts, c.export_date
FROM c LEFT JOIN countries r ON r.iso2 = c.country_code"""


SILVER_CUSTOMERS_SQL = _cleaned_sql(_CHOSEN_ROWS)

_CHOSEN_PER_EXPORT = _CHOSEN_ROWS.replace("PARTITION BY customer_id", "PARTITION BY export_date, customer_id")

CUSTOMER_HISTORY_SQL = f"""
WITH s AS ({_cleaned_sql(_CHOSEN_PER_EXPORT)}),
m AS (SELECT customer_id, export_date, email, country_code, segment,
             CASE WHEN lag(email) OVER w IS NOT DISTINCT FROM email AND lag(country_code) OVER w IS NOT DISTINCT FROM country_code
                       AND lag(segment) OVER w IS NOT DISTINCT FROM segment AND lag(export_date) OVER w IS NOT NULL THEN 0 ELSE 1 END AS new
      FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY export_date)),
v AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY export_date ROWS UNBOUNDED PRECEDING) AS ver FROM m),
g AS (SELECT customer_id, ver, min(export_date) AS valid_from, arg_min(email, export_date) AS email,
             arg_min(country_code, export_date) AS country_code, arg_min(segment, export_date) AS segment FROM v GROUP BY 1, 2)
SELECT customer_id, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current, email, country_code, segment
FROM g
"""
