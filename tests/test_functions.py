import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeloom.functions.contacts import email_std, email_valid, phone_std
from lakeloom.functions.dates import parse_date_patterns, parse_iso_instant, parse_timestamp_patterns
from lakeloom.functions.numbers import parse_amount
from lakeloom.functions.text import lookup_key, snake_case, squish, strip


def one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_snake_case_examples(spark):
    got = one(spark, ["A b/C.d\\e--F camelCase", None, "Électronique  Grand-Public"], snake_case("v"))
    assert got == ["a_b_c_d_e__f_camelcase", None, "électronique__grand_public"]


def _snake_rule(s):
    return "".join("_" if ch in " /.\\-" else ch for ch in s.lower())


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="aB zZ/.\\-_é9", max_size=12), min_size=1, max_size=8))
def test_snake_case_matches_rule_and_is_idempotent(spark, values):
    got = one(spark, values, snake_case("v"))
    assert got == [_snake_rule(v) for v in values]
    twice = one(spark, got, snake_case("v"))
    assert twice == got


def test_strip_squish_and_lookup_key(spark):
    got = one(spark, ["  a \t b  ", " x ", None, ""], squish("v"))
    assert got == ["a b", "x", None, ""]
    assert one(spark, ["  Royaume  Uni "], lookup_key("v")) == ["ROYAUME UNI"]
    assert one(spark, [" a  b "], strip("v")) == ["a  b"]


def test_signup_date_patterns_in_order(spark):
    values = ["2024-01-05", "05/01/2024", "20240105", "2024-01-05T10:11:12", "2024-02-30", "", None, " 2023-12-31 ", "2024-1-5"]
    got = one(spark, values, parse_date_patterns("v"))
    d = dt.date(2024, 1, 5)
    assert got == [d, d, d, d, None, None, None, dt.date(2023, 12, 31), None]


def test_crm_update_times(spark):
    got = one(spark, ["2024-03-01 10:00:00", "01/03/2024 10:00", "2024/03/01", None], parse_timestamp_patterns("v"))
    t = dt.datetime(2024, 3, 1, 10, 0)
    assert got == [t, t, None, None]


def test_iso_instants_with_zones(spark):
    got = one(spark, ["2023-01-01T04:38:25+01:00", "2023-01-01T03:38:25Z", "2023-01-01 03:38:25", "yesterday"], parse_iso_instant("v"))
    t = dt.datetime(2023, 1, 1, 3, 38, 25)
    assert got == [t, t, t, None]


def test_emails(spark):
    values = [" Anna.B@Example.COM ", "no-at.example.com", "a@b", "a..b@x.fr", "a@@x.fr", "@x.fr", "", None, "a b@x.fr"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(email_std("v").alias("s"))
    rows = df.select("s", email_valid("s").alias("ok")).collect()
    assert rows[0]["s"] == "anna.b@example.com" and rows[0]["ok"] is True
    assert [r["ok"] for r in rows[1:]] == [False] * 8
    assert rows[6]["s"] is None and rows[7]["s"] is None


def test_phones(spark):
    values = ["06.01.48.12.94", "+33 6 77 23 33 06", "0764851553", "12345", None, "0033 6 77 23 33 06"]
    assert one(spark, values, phone_std("v")) == ["+33601481294", "+33677233306", "+33764851553", None, None, None]


def test_amounts_with_decimal_comma(spark):
    got = one(spark, ["4.99", "4,99", " 12 ", "1.234,56", "abc", None], parse_amount("v"))
    assert got == [Decimal("4.99"), Decimal("4.99"), Decimal("12.00"), None, None, None]
