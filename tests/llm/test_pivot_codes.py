"""Vector codes against a plain restatement that compares every part with every entry."""

import math
import random

from lakeloom.llm import pivot_codes


def plain_codes(vectors, parts, entries, scale, rounds):
    """{key: (code, error)} and codebooks; `vectors` are (key, vector) of sound vectors in order of key."""
    cut = lambda v: [v[i * len(v) // parts : (i + 1) * len(v) // parts] for i in range(parts)]
    whole = [(k, cut([math.floor(scale * x) for x in v])) for k, v in vectors]
    books = [[v[p] for _, v in whole[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, p: min((apart(part, e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        members = {}
        for _, v in whole:
            for p, part in enumerate(v):
                members.setdefault((p, nearest(part, p)[1]), []).append(part)
        for (p, i), own in members.items():
            books[p][i] = [math.floor(sum(x) / len(own)) for x in zip(*own)]
    found = {k: [nearest(part, p) for p, part in enumerate(v)] for k, v in whole}
    return {k: (bytes(i for _, i in f), sum(d for d, _ in f)) for k, f in found.items()}, books


def test_codes_are_those_of_a_full_comparison(spark):
    draw = random.Random(1)
    vectors = [(i, [draw.choice([draw.gauss(0, 1), 0.0, 0.5]) for _ in range(12)]) for i in range(400)]
    vectors += [(400 + i, vectors[3][1]) for i in range(50)]
    odd = [(None, None), (-1, None), (-2, [1.0, None] * 6), (-3, [float("nan")] * 12), (-4, [float("inf")] * 12), (500, []), (501, [1.0])]
    rows = spark.createDataFrame([(k, v, "x") for k, v in vectors + odd], "vec_id long, embedding array<double>, code string")
    coded, books = pivot_codes.code_vectors(rows.repartition(5), parts=4, entries=16, scale=8)
    wanted, plain_books = plain_codes(vectors, 4, 16, 8, 2)
    assert books.tolist() == plain_books
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == wanted
    assert coded.columns == ["vec_id", "embedding", "code", "error"]


def test_few_vectors_and_none(spark):
    rows = spark.createDataFrame([(2, [1.0, 2.0, 3.0]), (1, [0.0, 0.0, 9.0])], "vec_id long, embedding array<float>")
    coded, books = pivot_codes.code_vectors(rows, parts=2)
    assert books.shape == (2, 2, 2) and {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == {1: (b"\0\0", 0), 2: (b"\1\1", 0)}
    coded, books = pivot_codes.code_vectors(rows.filter("false"))
    assert coded.count() == 0 and books.size == 0
