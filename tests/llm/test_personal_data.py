"""Masking of terms that disclose a person. All names, letters and addresses are made up for the tests."""

import random

from pyspark.sql import functions as F

from lakeloom.llm import disclosure


def filler(seed, n=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("bcdfgaeiou", k=9)) for _ in range(n))


def test_names_in_every_script_and_in_rows_without_an_id_are_masked(spark):
    for name in ["Ann", "सुनीता", "Ω", "Никола́й"]:
        letters = [(None if i % 2 else i, f"Dear {name}, {filler(i)} write at box@mail.example today") for i in range(8)]
        other = [(100 + i, f"Dear all, {filler(50 + i)} write at once today") for i in range(20)]
        docs = spark.createDataFrame(letters + other, "doc_id long, text string")
        clean = {r.text for r in disclosure.sanitise(docs).collect()}
        assert clean == {t.replace(name, "[TERM]").replace("box@mail.example", "[EMAIL]") for _, t in letters} | {t for _, t in other}


def test_a_term_is_found_throughout_very_long_texts(spark):
    letters = [(i, f"Zanzibar {filler(i, 30_000)} box@mail.example {filler(-i, 30_000)} zanzibar") for i in range(4)]
    other = [(10 + i, filler(100 + i, 30_000)) for i in range(4)]
    docs = spark.createDataFrame(letters + other, "doc_id long, text string").repartition(8)
    for r in disclosure.find_personal_data(docs).collect():
        at = [(s.start, s.kind) for s in r.spans]
        assert at == ([] if r.doc_id >= 10 else [(0, "term"), (r.text.index("box@"), "email"), (len(r.text) - 8, "term")])


def test_odd_rows_keep_their_columns(spark):
    rows = [(1, None, 5, "a"), (1, "", 5, "b"), (2, "call +33 1 23 45 67 89", 5, "c"), (2, "call +33 1 23 45 67 89", 5, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int, `row` string")
    masked = sorted((tuple(r) for r in disclosure.sanitise(docs).collect()), key=str)
    assert masked == sorted([(1, None, 5, "a"), (1, "", 5, "b"), *[(2, "call [PHONE]", 5, "c")] * 2], key=str)
    found = disclosure.find_personal_data(docs)
    assert found.columns == ["doc_id", "text", "row", "base_spans", "spans"]
    assert found.filter(F.size("spans") == 1).count() == 2 and found.filter(F.size("spans") == 0).count() == 2
    assert disclosure.sanitise(docs.filter("false")).count() == 0
