import datetime as dt
import random

import pytest

from lakeloom.operators.dedupe import drop_duplicate_rows, latest_per_key
from lakeloom.operators.merge import upsert_latest
from lakeloom.plans import customers as cust
from lakeloom.plans.products import harmonize_categories, silver_products_frame
from lakeloom.plans.references import References
from pyspark.sql import functions as F

CRM = ("export_date date, customer_id bigint, first_name string, last_name string, email string, phone string, "
       "country string, city string, postcode string, segment string, signup_date string, updated_at string, opt_in string")


# Made-up CRM export rows for the tests (names, emails and phones are invented).
def crm_row(day, cid, email="a@x.fr", phone="0601020304", country="FR", segment="particulier", updated="2024-01-01 10:00:00", city="Lyon", signup="2024-01-05"):
    return (dt.date(2024, 1, day), cid, " Ana  ", "Roux", email, phone, country, city, "69001", segment, signup, updated, "oui")


@pytest.fixture(scope="module")
def refs(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("refs")
    spark.createDataFrame(
        [("FR", "France", "France", "FRANCE", True), ("BE", "Belgique", "Belgium", "BENELUX", True)],
        "iso2 string, name_fr string, name_en string, sales_region string, in_eu boolean",
    ).write.parquet(f"{root}/countries.parquet")
    spark.createDataFrame(
        [(1, "country", "BELGIQUE", "BE"), (2, "segment", "PART.", "particulier"), (3, "city", "LYONS", "Lyon"), (4, "country", "FR", "BE")],
        "fix_id bigint, field string, wrong_value string, right_value string",
    ).write.parquet(f"{root}/value_fixes.parquet")
    spark.createDataFrame([(1, "ALWAYSON_SEARCH")], "campaign_id bigint, code string").write.parquet(f"{root}/campaigns.parquet")
    return References(spark, str(root))


def test_latest_per_key_survives_ties_deterministically(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 3, "z"), (2, None, "q"), (2, 1, "p")], "k int, t int, v string")
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], [F.col("t")]).collect()}
    assert got == {1: (5, "b"), 2: (1, "p")}
    least = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("t")], pick="min").collect()}
    assert least == {1: "z", 2: "q"}


def test_drop_duplicate_rows_keeps_case_and_null_distinctions(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("A", None), ("a", "")], "x string, y string")
    assert drop_duplicate_rows(df).count() == 3


def test_deduplicate_customers_ranks_unknown_times_lowest(spark):
    crm = spark.createDataFrame([
        crm_row(1, 1, updated="2024-01-01 10:00:00"),
        crm_row(2, 1, updated="garbage", email="late@x.fr"),
        crm_row(3, 2, updated="02/01/2024 09:00"),
        crm_row(1, 2, updated="2024-01-02 09:00:00", email="z@x.fr"),
        crm_row(1, None),
    ], CRM)
    got = {r.customer_id: (r.export_date.day, r.email) for r in cust.deduplicate_customers(crm).collect()}
    assert got == {1: (1, "a@x.fr"), 2: (3, "a@x.fr")}


def test_country_and_corrections_rules(spark, refs):
    crm = spark.createDataFrame([crm_row(1, 1, country=c) for c in [" fr ", "Belgique", "belgique ", "Mars", None, ""]], CRM)
    got = {r.raw: (r.country_code, r.sales_region) for r in cust.standardize_countries(crm, refs).collect()}
    assert got == {" fr ": ("FR", "FRANCE"), "Belgique": ("BE", "BENELUX"), "belgique ": ("BE", "BENELUX"),
                   "Mars": (None, None), None: (None, None), "": (None, None)}
    crm2 = spark.createDataFrame([crm_row(1, 1, segment=s, city=c) for s, c in [(" part. ", "lyons"), ("Pro", None)]], CRM)
    fixes = {(r.field, r.raw): r.corrected for r in cust.corrections_report(crm2, refs).collect()}
    assert fixes == {("segment", " part. "): "particulier", ("segment", "Pro"): "Pro", ("city", "lyons"): "Lyon", ("city", None): None}


def test_silver_customer_cleaning(spark, refs):
    crm = spark.createDataFrame([crm_row(1, 1, email=" ANA@X.FR ", segment="PART.", city=" LYONS", phone="+33 6 01 02 03 04"),
                                 crm_row(1, 2, email="bad-email", segment="gold", signup="2024-02-30")], CRM)
    rows = {r.customer_id: r for r in cust.silver_customers_frame(crm, refs).collect()}
    a, b = rows[1], rows[2]
    assert (a.first_name, a.email, a.phone, a.country_code, a.city, a.segment, a.opt_in) == ("Ana", "ana@x.fr", "+33601020304", "FR", "Lyon", "particulier", True)
    assert (b.email, b.segment, b.signup_date) == (None, None, None)


def test_quarantine_split_keeps_every_row(spark, refs):
    crm = spark.createDataFrame([crm_row(1, 1, signup="2020-01-01"), crm_row(1, 1, signup="2020-01-01"), crm_row(1, None, email="x", signup="2020-01-01"), crm_row(2, 3, country="Mars", signup="2020-01-01")], CRM)
    validated = cust.check_customers(crm, refs)
    valid, bad = cust.split_valid(validated)
    assert valid.count() + bad.count() == 4
    reasons = sorted(tuple(r.failed) for r in bad.collect())
    assert reasons == [("country_unknown",), ("customer_id_missing", "email_format")]


def test_history_versions(spark, refs):
    crm = spark.createDataFrame([
        crm_row(1, 1), crm_row(2, 1), crm_row(3, 1, email="b@x.fr"), crm_row(4, 1), crm_row(5, 1, segment=None),
    ], CRM)
    got = [(r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current, r.email, r.segment)
           for r in cust.customer_history(crm, refs).orderBy("valid_from").collect()]
    assert got == [(1, 3, False, "a@x.fr", "particulier"), (3, 4, False, "b@x.fr", "particulier"),
                   (4, 5, False, "a@x.fr", "particulier"), (5, None, True, "a@x.fr", None)]


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_identity_resolution_matches_union_find(spark):
    rng = random.Random(7)
    rows, by_attr = [], {}
    for cid in range(1, 80):
        email = f"p{rng.randint(0, 40)}@x.fr" if rng.random() < 0.7 else None
        phone = f"06{rng.randint(0, 30):08d}" if rng.random() < 0.5 else None
        shown = email.upper() if email and rng.random() < 0.3 else email
        rows.append(crm_row(1, cid, email=shown, phone=phone))
        for key in (email and ("e", email), phone and ("p", phone)):
            if key:
                by_attr.setdefault(key, []).append(cid)
    pairs = [(ids[0], other) for ids in by_attr.values() for other in ids[1:]]
    want = _components(pairs, list(range(1, 80)))
    got = {r.customer_id: (r.person_id, r.group_size) for r in cust.resolve_customer_identity(spark.createDataFrame(rows, CRM)).collect()}
    assert got == want


def test_merge_is_order_safe_and_idempotent(spark):
    schema = "id bigint, t timestamp, v string"

    def t(h):
        return dt.datetime(2024, 1, 1, h)

    base = spark.createDataFrame([(1, t(5), "new"), (2, t(1), "old")], schema)
    incoming = spark.createDataFrame([(1, t(3), "older"), (2, t(2), "newer"), (3, t(1), "fresh")], schema)
    merged = upsert_latest(base, incoming, ["id"], [F.col("t")])
    assert {r.id: r.v for r in merged.collect()} == {1: "new", 2: "newer", 3: "fresh"}
    again = upsert_latest(merged, incoming, ["id"], [F.col("t")])
    assert sorted(again.collect()) == sorted(merged.collect())


def test_harmonize_categories_merges_variants(spark):
    raw = ["Électronique", "électronique", "electronique", "  ELECTRONIQUE ", "Électronique", "Électronique", "Jardin", None]
    df = spark.createDataFrame([(f"S{i}", c) for i, c in enumerate(raw)], "sku string, category string")
    got = {r.raw: r.category for r in harmonize_categories(df).collect()}
    assert set(got.values()) == {"Électronique", "Jardin", None}
    assert got[None] is None and got["Électronique"] == "Électronique"
    labels = spark.createDataFrame([(v,) for v in set(got.values()) if v], "category string")
    assert {r.category for r in harmonize_categories(labels).collect()} == {"Électronique", "Jardin"}
    given = {r.raw: r.category for r in harmonize_categories(df, canonical={"electronique": "Electronics"}).collect()}
    assert given["electronique"] == "Electronics" and given["Jardin"] == "Jardin"


def test_silver_products_tidies_names(spark):
    schema = ("sku string, product_name string, category string, subcategory string, brand string, list_price decimal(12,2), "
              "unit_cost decimal(12,2), weight_g int, active boolean, updated_at timestamp, description string")
    df = spark.createDataFrame([("S1", " Lampe   LED  ", " maison", None, "Br  and", None, None, None, True, dt.datetime(2024, 1, 1), "d")], schema)
    r = silver_products_frame(df).collect()[0]
    assert (r.product_name, r.category, r.brand) == ("Lampe LED", "maison", "Br and")


def test_identity_on_the_crm_rows_matches_union_find(spark, sf001):
    import os

    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(sf001, "crm_customers.parquet"), columns=["customer_id", "email", "phone"]).to_pylist()
    ids = sorted({r["customer_id"] for r in rows if r["customer_id"] is not None})
    by_attr = {}
    for r in rows:
        if r["customer_id"] is None:
            continue
        e = (r["email"] or "").strip().lower()
        if e and e.count("@") == 1 and e.split("@")[0] and "." in e.split("@")[1] and ".." not in e and not any(c.isspace() for c in e):
            by_attr.setdefault(("e", e), set()).add(r["customer_id"])
        digits = "".join(c for c in (r["phone"] or "") if c.isdigit())
        phone = "+33" + digits[1:] if len(digits) == 10 and digits[0] == "0" else ("+" + digits if len(digits) == 11 and digits.startswith("33") else None)
        if phone:
            by_attr.setdefault(("p", phone), set()).add(r["customer_id"])
    pairs = [(min(g), other) for g in by_attr.values() for other in g]
    want = _components(pairs, ids)
    got = {r.customer_id: (r.person_id, r.group_size) for r in cust.resolve_customer_identity(spark.read.parquet(os.path.join(sf001, "crm_customers.parquet"))).collect()}
    assert got == want


def test_upsert_leaves_unknown_data_alone_and_resumes_after_a_crash(spark, scratch):
    from lakeloom.operators.merge import _record_layout, upsert_into_buckets

    row = spark.createDataFrame([(1, 1)], "id bigint, t int")
    spark.range(100).write.parquet(f"{scratch}/plain")
    with pytest.raises(ValueError, match="no upsert wrote"):
        upsert_into_buckets(row, f"{scratch}/plain", ["id"], [F.col("t")])
    assert spark.read.parquet(f"{scratch}/plain").count() == 100
    _record_layout(spark, f"{scratch}/begun", 64)  # what a crash before the first data leaves
    for t in (1, 2):
        upsert_into_buckets(row.withColumn("t", F.lit(t)), f"{scratch}/begun", ["id"], [F.col("t")])
    assert [(r.id, r.t) for r in spark.read.parquet(f"{scratch}/begun").collect()] == [(1, 2)]


def test_each_customer_rule_has_a_failing_row(spark, refs):
    good = {"signup": "2020-01-01"}
    cases = [{}, {"email": None}, {"signup": "2024-02-30"}, {"signup": "2099-01-01"}, {"country": None}]
    crm = spark.createDataFrame([crm_row(1, i, **(good | case)) for i, case in enumerate(cases)] + [crm_row(1, None, **good)], CRM)
    failed = {r.customer_id: r.failed for r in cust.validate_customers(crm, refs).collect()}
    assert failed == {0: [], 1: ["email_format"], 2: ["signup_date_invalid"], 3: ["signup_after_update"], 4: ["country_unknown"], None: ["customer_id_missing"]}


def test_bucketed_upsert_keeps_its_bucket_count(spark, scratch):
    from lakeloom.operators.merge import upsert_into_buckets

    schema = "id bigint, t int, v string"
    path = f"{scratch}/b"
    upsert_into_buckets(spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], schema), path, ["id"], [F.col("t")], buckets=4)
    upsert_into_buckets(spark.createDataFrame([(1, 2, "a2"), (3, 1, "c"), (2, 0, "old")], schema), path, ["id"], [F.col("t")], buckets=4)
    got = {r.id: r.v for r in spark.read.parquet(path).collect()}
    assert got == {1: "a2", 2: "b", 3: "c"}
    with pytest.raises(ValueError):
        upsert_into_buckets(spark.createDataFrame([(4, 1, "d")], schema), path, ["id"], [F.col("t")], buckets=8)


def test_deduplication_and_standardisation_are_idempotent(spark, refs):
    crm = spark.createDataFrame([
        crm_row(1, 1, country=" belgique "), crm_row(2, 1, updated="2024-01-03 00:00:00", country="fr"),
        crm_row(1, 2, country="Mars"), crm_row(1, 2, country="Mars"), crm_row(3, 3, country=None),
    ], CRM)
    once = cust.deduplicate_customers(crm)
    twice = cust.deduplicate_customers(once.drop("updated_ts").select(*crm.columns))
    assert sorted(once.collect()) == sorted(twice.collect())
    codes = cust.standardize_countries(crm, refs).filter(F.col("country_code").isNotNull())
    again = cust.standardize_countries(codes.select(F.col("country_code").alias("country")), refs)
    assert all(r.raw == r.country_code for r in again.collect())
    dates = cust.standardize_dates(crm).filter(F.col("signup_date").isNotNull())
    redone = cust.standardize_dates(dates.select(F.col("signup_date").cast("string").alias("signup_date")))
    assert all(str(r.signup_date) == r.raw for r in redone.collect())
