"""Removal of personal data and of the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern; each value is a
protected entity. Words in the same text as an entity are measured by what they tell of it: the
co-occurrence counts of the whole corpus give the chance that the entity is meant where the word
is used, p(entity | word), and so the bits that the word discloses, log2(p(entity | word) /
p(entity)). A word that leaves less than `max_bits_left` of the entity's own information open, and
was seen with it in enough different texts, is a disclosing term and is masked too.

Everything is DataFrame functions: the work stays in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.graph import saved
from lakeloom.llm.spans import NONE, find_spans, replace_spans

LOCAL = "[A-Za-z0-9._%+-]"
# Possessive repeats and the look at what stands before keep the time linear in long runs. They
# find what the plain patterns find: those too can only start where a run starts or goes on
# after a match (\G).
EMAIL = rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"
KINDS = ("email", "ip", "card", "phone")
TERM = "term"
SIGN = r"[\p{L}\p{M}\p{N}]"  # with marks: Indic scripts write vowels so
WORD = rf"(?<!{SIGN})\p{{L}}{SIGN}*+"
THREE_WORDS = r"(?<!\S)(?=(\S++\s++\S++\s++\S++))"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a correct Luhn check digit."""
    digit = lambda i: F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), lambda s, i: s + F.when(i % 2 == 1, doubled(digit(i))).otherwise(digit(i)))
    return total % 10 == 0


def personal_spans(text: Column) -> Column:
    """Sorted spans of e-mail addresses, IP addresses, card numbers and phone numbers."""
    card = lambda m: F.length(digits(m)).between(12, 19) & luhn(digits(m))
    return F.array_sort(
        F.concat(
            find_spans(text, EMAIL, "email", 0),
            find_spans(text, IP, "ip", 1, lambda m: F.regexp_like(m, F.lit(IP_PARTS))),
            find_spans(text, CARD, "card", 2, card),
            find_spans(text, PHONE, "phone", 3, lambda m: F.length(digits(m)).between(9, 15)),
        )
    )


def words_of(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def content_id(text: Column) -> Column:
    """The least hash of three words in a row: the same for copies and for most near copies, and
    different for texts that share little more than a phrase."""
    hashes = F.transform(F.regexp_extract_all(F.lower(text), F.lit(THREE_WORDS), F.lit(1)), lambda w: F.xxhash64(w))
    return F.coalesce(F.array_min(hashes), F.xxhash64(F.lower(text)))


def term_uses(found: DataFrame, words: Column, min_contexts: int, max_bits_left: float) -> DataFrame | None:
    """(row, terms) of the rows that use disclosing terms, or None if there are no such terms.

    `found` has row, content, spans and the entities' text. Texts of equal content count once, however
    many copies there are."""
    texts = saved(found.filter(F.size("entities") > 0).select("content", "entities", words.alias("words")))
    entities = texts.select("content", "words", F.explode("entities").alias("entity"))
    # An entity in too few texts has no terms, so its words needn't be counted.
    often = entities.select("entity", "content").distinct().groupBy("entity").count().filter(F.col("count") >= min_contexts)
    seen = entities.join(often.select("entity"), "entity", "left_semi").select("entity", "content", F.explode("words").alias("term")).distinct()
    joint = saved(seen.groupBy("term", "entity").agg(F.count(F.lit(1)).alias("joint")).filter(F.col("joint") >= min_contexts))
    # Most words are also used beside other entities, and need no count of the texts without any.
    bits_left = lambda used: -F.log2(F.least(F.lit(1.0), F.col("joint") / F.col(used)))  # of the entity's information
    beside = texts.select("content", F.explode("words").alias("term")).join(joint.select("term").distinct(), "term", "left_semi")
    beside = beside.distinct().groupBy("term").agg(F.count(F.lit(1)).alias("beside"))
    joint = saved(joint.join(beside, "term").filter(bits_left("beside") <= max_bits_left).select("term", "joint"))
    if joint.isEmpty():
        return None
    uses = found.select("row", "content", F.explode(words).alias("term"))
    uses = saved(uses.join(joint.select("term").distinct(), "term", "left_semi"))
    used = uses.select("term", "content").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("used"))
    terms = joint.join(used, "term").filter(bits_left("used") <= max_bits_left).select("term").distinct()
    return saved(uses.join(terms, "term", "left_semi").groupBy("row").agg(F.array_sort(F.collect_set("term")).alias("terms")))


def marked_rows(docs: DataFrame, text: str, min_contexts: int, max_bits_left: float) -> DataFrame:
    """(doc, base_spans, spans) of every row, where `doc` holds the row itself."""
    body, spans = F.col(f"doc.`{text}`"), F.col("base_spans")
    # What costs most is computed once, and kept with a number for each row: ids may be missing or repeated.
    found = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"), personal_spans(F.col(text)).alias("base_spans"))
    found = saved(found.select("*", content_id(body).alias("content")))
    value = lambda s: F.lower(F.substring(body, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    words = words_of(replace_spans(body, spans, lambda kind: F.lit(" ")))
    uses = term_uses(found.withColumn("entities", F.array_distinct(F.transform(spans, value))), words, min_contexts, max_bits_left)
    if uses is None:
        return found.select("doc", "base_spans", spans.alias("spans"))
    pattern = F.concat(F.lit(f"(?iu)(?<!{SIGN})(?:"), F.array_join("terms", "|"), F.lit(f")(?!{SIGN})"))
    more = F.when(F.col("terms").isNotNull(), find_spans(body, pattern, TERM, len(KINDS))).otherwise(NONE())
    return found.join(uses, "row", "left").select("doc", "base_spans", F.array_sort(F.concat(spans, more)).alias("spans"))


def find_personal_data(docs: DataFrame, text: str = "text", min_contexts: int = 3, max_bits_left: float = 0.5) -> DataFrame:
    """`docs` with `base_spans` (the patterns' matches) and `spans` (these and the disclosing terms),
    both sorted; columns so named are replaced.

    A null text has no spans. Spans of different kinds may overlap."""
    kept = [f"doc.`{c}`" for c in docs.columns if c not in ("base_spans", "spans")]
    return marked_rows(docs, text, min_contexts, max_bits_left).select(*kept, "base_spans", "spans")


def sanitise(docs: DataFrame, text: str = "text", min_contexts: int = 3, max_bits_left: float = 0.5) -> DataFrame:
    """`docs` with personal data and disclosing terms in `text` replaced: entities by their kind, as
    in [EMAIL], and terms, of which nothing more general is known, by [TERM]. Null and empty texts stay."""
    found = marked_rows(docs, text, min_contexts, max_bits_left)
    clean = replace_spans(F.col(f"doc.`{text}`"), F.col("spans"), lambda kind: F.concat(F.lit("["), F.upper(kind), F.lit("]")))
    return found.select(*[clean.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])
