"""Secrets in texts: assignments, access keys, long hexadecimal strings, and random strings.

Random strings are found by Shannon entropy. A window slides over each candidate string; its
character counts and entropy are updated by the character that comes and the one that goes. The
highest entropy of a window decides, against a limit for the string's character class, unless
the string is on the allow-list. All of it is DataFrame functions, so the work stays in the JVM."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.spans import find_spans

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}+"
HEX = "[0-9a-f]{24,}+"
KINDS = ("assign", "access", "hex")
RANDOM = "random"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
CANDIDATE = r"(?:(?<![A-Za-z0-9+/_=-])|\G)[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
# Bits per character that some window must reach, by the characters a string is made of: of random
# strings of WINDOW such characters, 99.5 % do.
HEX_BITS, ONE_CASE_BITS, UPPER_DIGITS_BITS, LOWER_DIGITS_BITS, LETTERS_BITS, MIXED_BITS = 2.82, 3.14, 3.28, 3.34, 3.52, 3.58
# Pairs of letters that make up nine tenths of words in Latin script, and a quarter of random letters.
COMMON_PAIR = (
    "(?i)(?=a[bcdgilmnprstuy]|b[aeiloru]|c[aehiklortu]|d[aeio]|e[acdefgilmnprstvx]|f[aeio]|g[aehir]|h[aeiot]|i[abcdefglmnoprstv]|ke|l[adeilostuy]|m[abeiop]"
    "|n[acdeginost]|o[cdlmnoprstuvw]|p[aeiloprt]|qu|r[acdegimnorstuy]|s[acehiopstu]|t[aehiorstuy]|u[aceilmnrst]|v[aei]|w[aei])"
)
PAIR = "(?=[A-Za-z][A-Za-z0-9]|[0-9][A-Za-z])"
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^(https?|www|/[A-Za-z0-9_-]*/)",  # addresses and paths
    r"(?i)(example|placeholder|xxxx|your[_-]?(key|token|secret))",
)


def most_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest entropy, in bits per character, of a window over the string's characters."""
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(string, i + 1, F.lit(1)))
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def slide(state: Column, i: Column) -> Column:
        comes, goes = place(i), F.when(i >= window, place(i - window)).otherwise(F.lit(0))
        more, less = F.get(state["counts"], comes - 1), F.get(state["counts"], goes - 1)
        change = weight(more + 1) - weight(more) + F.when(goes > 0, weight(less - 1) - weight(less)).otherwise(F.lit(0.0))
        total = state["sum"] + F.when(comes == goes, F.lit(0.0)).otherwise(change)
        counts = F.transform(state["counts"], lambda n, k: n + (k + 1 == comes).cast("int") - (k + 1 == goes).cast("int"))
        bits = F.when(i >= window - 1, math.log2(window) - total / window).otherwise(F.lit(0.0))
        return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(state["best"], bits).alias("best"))

    return F.aggregate(F.sequence(F.lit(0), F.length(string) - 1), start, slide, lambda s: s["best"])


def looks_random(string: Column) -> Column:
    """Whether a string or a long enough part of it, between slashes or other joints, looks random. What
    stands before a key, such as an address, must not hide it."""
    parts = lambda joints: F.split(string, joints)
    long = F.filter(F.array_distinct(F.concat(F.array(string), parts("/"), parts("[/_=-]"))), lambda p: F.length(p) >= WINDOW)
    return F.exists(long, is_random)


def is_random(string: Column) -> Column:
    has = lambda pattern: F.regexp_like(string, F.lit(pattern))
    # Words, also joined ones, and numbers, which have no pairs with a letter.
    allowed = 5 * F.regexp_count(string, F.lit(COMMON_PAIR)) >= 3 * F.regexp_count(string, F.lit(PAIR))
    for pattern in ALLOWED:
        allowed = allowed | has(pattern)
    lower, upper, digit = has("[a-z]"), has("[A-Z]"), has("[0-9]")
    limit = F.when(has("^[0-9a-f]+$") | has("^[0-9A-F]+$"), HEX_BITS).when(lower & upper, F.when(digit, MIXED_BITS).otherwise(LETTERS_BITS))
    limit = limit.when(digit, F.when(lower, LOWER_DIGITS_BITS).otherwise(UPPER_DIGITS_BITS)).otherwise(ONE_CASE_BITS)
    return F.when(~allowed, most_entropy(string) >= limit).otherwise(F.lit(False))


def secret_spans(text: Column) -> tuple[Column, Column]:
    """(base, random) spans of a text, each sorted."""
    value = lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 6
    base = F.array_sort(F.concat(find_spans(text, ASSIGN, "assign", 0, value), find_spans(text, ACCESS, "access", 1), find_spans(text, HEX, "hex", 2)))
    return base, find_spans(text, CANDIDATE, RANDOM, len(KINDS), looks_random)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `base_spans` (assignments, access keys, hexadecimal strings) and `spans` (these and
    the random strings that overlap none of them), both sorted. A null text has no spans. Columns
    so named are replaced."""
    kept = [c for c in docs.columns if c not in ("base_spans", "spans")]
    base, random = secret_spans(F.col(text))
    found = docs.select(*[f"`{c}`" for c in kept], base.alias("base_spans"), random.alias("__random"))
    apart = lambda r: ~F.exists("base_spans", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", F.filter("__random", apart)))).drop("__random")
