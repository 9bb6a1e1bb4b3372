"""Operators over pairs and groups, against brute force on small invented rows."""

import base64
import hashlib
import random

import numpy as np
import pytest

from lakeloom.llm import embedding_join, graph, jaccard_join, warc


def least_reachable(ids, linked):
    least = {i: i for i in range(len(ids))}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b], key=lambda i: ids[i])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return [ids[least[i]] for i in range(len(ids))]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 200), (7, 7)]
    found = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [256, 4])
def test_near_copies_as_by_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join.similar_sets, "__defaults__", (*jaccard_join.similar_sets.__defaults__[:-1], block))
    draw, texts = random.Random(8), [None, "", "  ", "a b", "A B", "one two three four five"]
    for _ in range(8):
        base = draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.choice([12, 60, 150]))
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice("xyzXYZ")
            texts.append(" ".join(copy))
    ids = random.Random(1).sample(range(1000), len(texts))
    sets = [shingles(t) for t in texts]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(docs).collect()}
    assert found == dict(zip(ids, zip(map(len, sets), least_reachable(ids, linked))))
    assert jaccard_join.jaccard_components(docs.filter("false")).count() == 0


def test_embeddings_as_by_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + rng.normal(size=8) * 0.25).astype(np.float32).tolist() for i in range(120)]
    vectors += [vectors[0]] * 3 + [[0.0] * 8, None, [], [float("nan")] * 8, [None] * 8, [1.0, 2.0], [1e30] * 8]
    found = embedding_join.embedding_components(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()
    sound = [i for i, v in enumerate(vectors) if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)]
    units = {i: np.array(vectors[i], float) / np.linalg.norm(np.array(vectors[i], float)) for i in sound}
    linked = [(a, b) for a in sound for b in sound if a < b and units[a] @ units[b] >= 0.9]
    counts = np.bincount(np.array(linked).ravel(), minlength=len(vectors))
    least = least_reachable(range(len(vectors)), linked)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (counts[i], least[i], least[i] == i) for i in range(len(vectors))}


@pytest.mark.parametrize("kind", ["float", "double"])
def test_embeddings_in_many_blocks_are_compared_without_a_shuffle(spark, monkeypatch, kind):
    monkeypatch.setattr(embedding_join, "BLOCK", 32)
    plans, compare = [], embedding_join.block_links

    def planned(*args):
        found = compare(*args)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(embedding_join, "block_links", planned)
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(40, 16)), 8, axis=0) + rng.normal(size=(320, 16)) * 0.3
    vectors = vectors.astype(np.float32).astype(float)
    found = embedding_join.embedding_components(spark.createDataFrame(list(enumerate(vectors.tolist())), f"vec_id long, embedding array<{kind}>")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = np.argwhere(np.triu(units @ units.T >= 0.9, 1)).tolist()
    counts = np.bincount(np.array(linked).ravel(), minlength=320)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == dict(enumerate(zip(counts, least_reachable(range(320), linked))))
    assert len(plans) == 1 and "CartesianProduct" in plans[0] and "Exchange" not in plans[0]


def test_embeddings_of_each_length_are_joined(spark):
    vectors = [[1.0, 0.0, 0.0]] * 3 + [[0.0, 1.0], [0.0, 2.0], [1.0, 0.0], [5.0], [6.0]]
    found = embedding_join.embedding_components(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (1, 6), 7: (1, 6)}


def test_archives_give_back_every_page(spark):
    html = ["<p>é</p>", "<p>é</p>", None, "", "x\r\n\r\ny" * 2000, "<p>é</p>"]
    urls = ["http://b.example/x", "http://a.example/y?q=1", None, "http://[bad", "http://a.example/ü\r\n", "http://a.example/y?q=1"]
    pages = spark.createDataFrame(list(zip([5, 3, 8, 9, 1, 4], urls, html)), "page_id long, url string, html string").repartition(3)
    found = warc.archive_pages(pages).collect()
    first = {5: 3, 4: 3, 9: 8}
    for r in found:
        payload = (html[[5, 3, 8, 9, 1, 4].index(r.page_id)] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", first[r.page_id]) if r.page_id in first else ("response", None))
    assert len(found) == 6 and [(r.url_key, r.captured_at) for r in found] == sorted((r.url_key, r.captured_at) for r in found)


def test_capture_histories_are_in_order_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_CAPTURES", 4)
    # Half of the pages have no id and one address, so their captures are equal.
    rows = [(None if i % 2 else i, f"http://host{'' if i % 2 else i % 3}.example/", f"<p>{i}</p>") for i in range(24)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.archive_pages(pages.repartition(3)).collect()
    keys = [(r.url_key, r.captured_at, -1 if r.page_id is None else r.page_id, r.run, r.archive_offset) for r in found]
    assert keys == sorted(set(keys)) and len(keys) == 24
    assert {r.payload_digest for r in found} == {base64.b32encode(hashlib.sha1(h.encode()).digest()).decode() for _, _, h in rows}
    assert warc.archive_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7])
def test_loser_tree_merges(count):
    draw = random.Random(count)
    runs = [sorted(draw.choices(range(50), k=draw.randint(0, 20))) for _ in range(count)]
    assert list(warc.merge_runs(runs, lambda x: x)) == sorted(x for run in runs for x in run)
