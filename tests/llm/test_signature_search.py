"""Search by signatures against a plain restatement of the ranking."""

import math
import random
import re
from collections import Counter

import pytest

from lakeloom.llm import signature_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, count):
    """{(item, rank, doc, score)}"""
    counts = [(k, Counter(terms(t))) for k, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in set(items):
        scored = []
        for k, c in counts:
            m = 25 + 75 * c.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            scored.append((-score, k))
        found |= {(item, rank, k, -s) for rank, (s, k) in enumerate(sorted(scored)[:count], 1) if s}
    return found


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeéñ漢0", k=draw.randint(1, 4))) for _ in range(600)]
    rare = lambda: words[int(600 * draw.random() ** 3)]
    join = lambda n: "".join(rare().title() + draw.choice([" ", "-", "\n", "_", ". "]) for _ in range(n))
    docs = [join(int(5 * 1.05 ** draw.randint(0, 120))) for _ in range(700)]
    docs += [docs[5]] * 40 + [None, "", "?!", "a " * 30_000]
    items = [(i, docs[i][:80]) for i in range(60)] + [(60, None), (61, "- -"), (62, "unheardof"), (63, "a a A"), (63, "ÉÑ é"), (5, docs[5][:80])]
    return list(enumerate(docs)), items


@pytest.mark.parametrize("count", [1, 10])
def test_the_best_documents_are_those_of_a_full_comparison(spark, corpus, count):
    docs, items = corpus
    rows = spark.createDataFrame([(k, t, 0) for k, t in docs], "doc_id long, text string, query int").repartition(6)
    index = signature_search.build_index(rows)
    found = signature_search.search(index, rows, spark.createDataFrame(items, "item_id long, text string"), count=count)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == plain_search(docs, items, count)


def test_queries_in_several_blocks(spark, corpus, monkeypatch):
    docs, items = corpus
    monkeypatch.setattr(signature_search, "BLOCK_TERMS", 200)
    rows = spark.createDataFrame(docs[:200], "doc_id long, text string")
    found = signature_search.search(signature_search.build_index(rows), rows, spark.createDataFrame(items[:40], "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == plain_search(docs[:200], items[:40], 10)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "red fox"), (1, "red fox"), (1, "red fox"), (1, "blue sky"), (2, "red sky")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "Fox!"), (7, "Fox!")], "item_id long, text string")
    search = lambda docs, items: signature_search.search(signature_search.build_index(docs), docs, items).collect()
    found = search(rows, items)
    assert sorted((r.item_id or 0, r.rank, r.doc_id or 0) for r in found) == [(i, k + 1, d) for i in (0, 7) for k, d in enumerate([0, 1, 1])]
    assert search(rows.filter("false"), items) == [] and search(rows, items.filter("false")) == []
