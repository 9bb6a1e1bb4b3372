"""Ranked lexical search over bit-sliced document signatures, with exact results.

The index holds a Bloom signature of each document's terms. Signatures of many documents are stored
as slices: one row of bits per position, with a bit for each document, so that a few rows combined
tell which documents may hold a term. A term that occurs twice, three times and so on sets further
bits, so the slices also limit how often it can occur. They may say too much, never too little:
summed with the terms' weights, they give an upper bound on each document's score.

1. The documents of highest bound are scored by their texts. The worst of the best is a limit that
   a document must reach to be in the result.
2. Every document whose bound reaches that limit is scored by its text, and the best are returned.

Queries are handled in blocks of about BLOCK_TERMS terms, each of which reads the whole index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.graph import saved
from lakeloom.llm.words import gather_ragged, mix64, strings, text_slices, word_codes

# A byte's place in the result of bytes.translate: A-Z in lower case, other letters, digits and all
# bytes of non-ASCII characters as they are, the rest as spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
LEVELS = np.array([1, 2, 3, 4, 6, 9, 16, 64])  # occurrences from which a term sets more bits
ROWS = 4  # bits for each term and level
BITS = 16  # of a signature, for each term and level that it has room for
BLOCK_BITS = 1 << 24
BLOCK_TERMS = 200_000
ONE = 1_000_000_000


def term_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(codes, edges, distinct): the terms of text i are distinct[codes[edges[i]:edges[i + 1]]]. Terms are
    runs of letters, digits and non-ASCII characters; only A-Z are lower-cased. Null texts have none."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    data = pa.py_buffer((data.to_pybytes() if data else b"").translate(TERM_BYTES))
    return word_codes(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, data], offset=texts.offset))


def term_hashes(terms: list[str]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


def entry_hashes(terms: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    """What stands in a signature for terms (by their hashes) that occur as often as `level` says."""
    return mix64(terms + (np.atleast_1d(level).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def slice_rows(entries: np.ndarray, size: int) -> np.ndarray:
    """(ROWS, entries): which of `size` slices tell of each entry."""
    low = np.uint64(0xFFFFFFFF)
    steps = np.arange(ROWS, dtype=np.uint64)[:, None] * (entries >> np.uint64(32) | np.uint64(1))
    return (((entries + steps) & low) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


@dataclass
class SignatureIndex:
    """`blocks` (keys, lengths, size, slices) and `terms` (term, df) of a corpus, where a term may have
    several rows to add up; the number of its documents that have terms, and of their terms with repeats."""

    blocks: DataFrame
    terms: DataFrame
    documents: int
    length: int


class Block:
    """Documents whose signatures have the same size, gathered until their slices are large enough."""

    def __init__(self, size: int):
        self.size, self.count = size, 0
        self.keys, self.lengths, self.owners, self.entries = [], [], [], []

    def add(self, keys: pa.Array, lengths: np.ndarray, owners: np.ndarray, entries: np.ndarray) -> None:
        self.keys.append(keys)
        self.lengths.append(lengths)
        self.owners.append(owners + self.count)
        self.entries.append(entries)
        self.count += len(keys)

    def batch(self) -> pa.RecordBatch:
        bits = np.zeros((self.size, self.count), bool)
        bits[slice_rows(np.concatenate(self.entries), self.size), np.concatenate(self.owners)] = True
        keys = pa.ListArray.from_arrays(pa.array([0, self.count], pa.int32()), pa.concat_arrays(self.keys))
        lengths = pa.array([np.concatenate(self.lengths)], pa.list_(pa.int64()))
        return pa.record_batch([keys, lengths, pa.array([self.size]), pa.array([np.packbits(bits, axis=1).tobytes()])], names=["keys", "lengths", "size", "slices"])


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> SignatureIndex:
    """Index all of `docs`. Documents without terms aren't in it, as no query finds them."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, Block] = {}
        for part in (p for batch in batches for p in text_slices(batch, "text")):
            codes, edges, distinct = term_codes(part.column(1))
            owner = np.repeat(np.arange(part.num_rows), np.diff(edges))
            held, times = np.unique(owner * max(1, len(distinct)) + codes, return_counts=True)
            owner, codes = np.divmod(held, max(1, len(distinct)))
            yield widened(pa.record_batch([distinct, pa.array(np.bincount(codes, minlength=len(distinct)))], names=["term", "df"]))
            # One entry per document, term and level. A signature has room for the next power of two.
            levels = np.searchsorted(LEVELS, times, side="right")
            first = np.cumsum(levels) - levels
            level = np.arange(levels.sum()) - np.repeat(first, levels)
            entries = entry_hashes(np.repeat(term_hashes(strings(distinct))[codes], levels), level)
            edge = np.append(first, len(entries))[np.searchsorted(owner, np.arange(part.num_rows + 1))]
            counts = np.diff(edge)
            for room in np.unique(np.ceil(np.log2(counts[counts > 0]))).astype(int):
                members = np.flatnonzero((counts > 2**room // 2) & (counts <= 2**room))
                block = blocks.setdefault(room, Block(BITS * 2**room))
                owners = np.repeat(np.arange(len(members)), counts[members])
                block.add(part.column(0).take(pa.array(members)), np.diff(edges)[members], owners, gather_ragged(entries, edge[members], counts[members]))
                if block.count * block.size >= BLOCK_BITS:
                    yield widened(blocks.pop(room).batch())
        yield from (widened(b.batch()) for b in blocks.values())

    kind = docs.schema[key].dataType
    key_type = docs.select(docs[key].alias("key")).limit(0).toArrow().schema.field("key").type
    types = {"term": pa.string(), "df": pa.int64(), "keys": pa.list_(key_type), "lengths": pa.list_(pa.int64()), "size": pa.int64(), "slices": pa.binary()}

    def widened(batch: pa.RecordBatch) -> pa.RecordBatch:
        there = dict(zip(batch.schema.names, batch.columns))
        return pa.record_batch([there[n].cast(t) if n in there else pa.nulls(batch.num_rows, t) for n, t in types.items()], names=list(types))

    schema = f"term string, df bigint, keys array<{kind.simpleString()}>, lengths array<bigint>, size bigint, slices binary"
    index = saved(docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(sign, schema))
    blocks = index.filter("size is not null").select("keys", "lengths", "size", "slices")
    terms = index.filter("term is not null").select("term", "df")
    total = lambda values: F.coalesce(F.sum(values), F.lit(0))
    documents, length = blocks.select(total(F.size("lengths")), total(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()
    return SignatureIndex(blocks, terms, documents, length)


def length_terms(lengths: np.ndarray, index_size: tuple[int, int]) -> np.ndarray:
    """What a document's length adds to the divisor of its scores."""
    documents, length = index_size
    return 8 * (25 + 75 * lengths * documents // max(length, 1))


@dataclass
class Queries:
    """Queries of one block: weights[edges[q]:edges[q + 1]] are query q's weights of the terms `used`."""

    terms: list[str]
    used: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    index_size: tuple[int, int]

    def of(self, query: int) -> slice:
        return slice(self.edges[query], self.edges[query + 1])


def upper_bounds(queries: Queries, hashes: np.ndarray, lengths: np.ndarray, size: int, slices: bytes) -> np.ndarray:
    """(queries, documents): what each document of a block can score at most."""
    slices = np.frombuffer(slices, np.uint8).reshape(size, -1)
    divisor = length_terms(lengths, queries.index_size)
    bounds = np.zeros((len(queries.edges) - 1, len(lengths)), np.int64)
    terms, before = np.arange(len(hashes)), 0
    may = np.full((len(hashes), slices.shape[1]), 255, np.uint8)
    for level, most in enumerate([*(LEVELS[1:] - 1), None]):
        may = reduce(np.bitwise_and, (slices[rows] for rows in slice_rows(entry_hashes(hashes[terms], level), size)), may)
        there = may.any(axis=1)
        terms, may = terms[there], may[there]
        if not len(terms):
            break
        times = lengths if most is None else np.minimum(lengths, most)
        worth = ONE * times // (1000 * times + divisor)
        place = np.full(len(hashes), -1)
        place[terms] = np.arange(len(terms))
        bits = np.unpackbits(may, axis=1, count=len(lengths))
        for query in range(len(bounds)):
            own = queries.of(query)
            at = place[queries.used[own]]
            if (at >= 0).any():
                bounds[query] += (queries.weights[own][at >= 0].astype(np.float64) @ bits[at[at >= 0]]).astype(np.int64) * (worth - before)
        before = worth
    return bounds


def likely_best(index: SignatureIndex, queries: Queries, count: int) -> DataFrame:
    """(query, key): documents of each query's highest bounds, `count` from each task."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n = term_hashes(queries.terms), len(queries.edges) - 1
        best, keys = [np.zeros(0, np.int64)] * n, [pa.nulls(0, key_type)] * n
        for batch in batches:
            for i in range(batch.num_rows):
                own = batch.column(0)[i].values
                bounds = upper_bounds(queries, hashes, batch.column(1)[i].values.to_numpy(), batch.column(2)[i].as_py(), batch.column(3)[i].as_py())
                least = np.array([b.min() if len(b) >= count else 0 for b in best])
                for q in np.flatnonzero(bounds.max(axis=1) > least):
                    merged = np.concatenate([best[q], bounds[q]])
                    top = np.argsort(-merged, kind="stable")[:count]
                    top = top[merged[top] > 0]
                    keys[q], best[q] = pa.concat_arrays([keys[q], own]).take(pa.array(top)), merged[top]
        numbers = np.repeat(np.arange(n), [len(b) for b in best])
        yield pa.record_batch([pa.array(numbers, pa.int32()), pa.concat_arrays(keys), pa.array(np.concatenate(best))], names=["query", "key", "bound"])

    key_type, kind = key_types(index)
    found = index.blocks.mapInArrow(choose, f"query int, key {kind}, bound bigint")
    return top(found, "bound", count).select("query", "key")


def not_excluded(index: SignatureIndex, queries: Queries, limits: np.ndarray) -> DataFrame:
    """(query, key): the documents whose bound reaches the query's limit."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = term_hashes(queries.terms)
        for batch in batches:
            for i in range(batch.num_rows):
                bounds = upper_bounds(queries, hashes, batch.column(1)[i].values.to_numpy(), batch.column(2)[i].as_py(), batch.column(3)[i].as_py())
                query, at = np.nonzero(bounds >= limits[:, None])
                yield pa.record_batch([pa.array(query, pa.int32()), batch.column(0)[i].values.take(pa.array(at))], names=["query", "key"])

    return index.blocks.mapInArrow(choose, f"query int, key {key_types(index)[1]}")


def key_types(index: SignatureIndex) -> tuple[pa.DataType, str]:
    element = index.blocks.schema["keys"].dataType.elementType
    return index.blocks.limit(0).toArrow().schema.field("keys").type.value_type, element.simpleString()


def top(found: DataFrame, by: str, count: int) -> DataFrame:
    """The `count` rows of each query that are highest in `by`, then lowest in key, with their rank."""
    order = Window.partitionBy("query").orderBy(F.desc(by), "key")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def exact_scores(pairs: DataFrame, docs: DataFrame, queries: Queries) -> DataFrame:
    """(query, key, score) of the pairs whose score is above 0. `docs` has key and text; `pairs` may name
    a pair twice, and documents may share a key: each is scored."""
    wanted = saved(pairs.groupBy(F.col("key").alias("of")).agg(F.collect_set("query").alias("queries")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = pa.array(queries.terms, pa.large_string())
        for batch in batches:
            for part in text_slices(batch, "text"):
                codes, edges, distinct = term_codes(part.column(1))
                asked_codes = pc.fill_null(pc.index_in(distinct.cast(pa.large_string()), value_set=terms), len(terms)).to_numpy()[codes]
                divisor = length_terms(np.diff(edges), queries.index_size)
                rows, found, scores = [], [], []
                for i, asked in enumerate(part.column(2).to_pylist()):
                    counts = np.bincount(asked_codes[edges[i] : edges[i + 1]], minlength=len(terms) + 1)
                    for query in asked:
                        own = queries.of(query)
                        times = counts[queries.used[own]]
                        rows.append(i)
                        found.append(query)
                        scores.append(int((queries.weights[own] * (ONE * times // (1000 * times + divisor[i]))).sum()))
                yield pa.record_batch([pa.array(found, pa.int32()), part.column(0).take(pa.array(rows, pa.int64())), pa.array(scores, pa.int64())], names=["query", "key", "score"])

    found = docs.join(wanted, F.col("key").eqNullSafe(F.col("of"))).select("key", "text", "queries")
    return found.mapInArrow(score, f"query int, key {docs.schema['key'].dataType.simpleString()}, score bigint").filter("score > 0")


def query_terms(items: DataFrame, item: str, text: str, index: SignatureIndex) -> DataFrame:
    """(block, query, item, terms) of the queries that share a term with the corpus, numbered from 0 in each
    block; terms are (term, times, df)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                codes, edges, distinct = term_codes(part.column(1))
                rows = pa.array(np.repeat(np.arange(part.num_rows), np.diff(edges)))
                yield pa.record_batch([part.column(0).take(rows), part.column(2).take(rows), distinct.take(pa.array(codes)).cast(pa.string())], names=["item", "content", "term"])

    rows = items.select(items[item].alias("item"), items[text].alias("text"), F.xxhash64(items[text]).alias("content")).distinct()
    terms = rows.mapInArrow(split, f"item {items.schema[item].dataType.simpleString()}, content bigint, term string")
    terms = saved(terms.groupBy("item", "content", "term").agg(F.count(F.lit(1)).alias("times")))
    df = index.terms.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df"))
    terms = terms.join(df, "term")
    found = saved(terms.groupBy("item", "content").agg(F.collect_list(F.struct("term", "times", "df")).alias("terms")))
    blocks = math.ceil((found.select(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK_TERMS)
    number = F.row_number().over(Window.partitionBy("block").orderBy("item", "content")) - 1
    return saved(found.withColumn("block", F.pmod(F.xxhash64("item", "content"), F.lit(max(1, blocks)))).select("block", number.alias("query"), "item", "terms"))


def search(index: SignatureIndex, docs: DataFrame, items: DataFrame, item: str = "item_id", item_text: str = "text", key: str = "doc_id", text: str = "text", count: int = 10) -> DataFrame:
    """item, rank (from 1), key and score of the `count` best documents of each item, fewer if fewer score
    above 0; equal scores are in order of key. `docs` are those indexed.

    A document scores, for each term of the item with repeats, the term's weight, which is high for
    terms of few documents, times a share that grows with the term's occurrences and falls with the
    document's length. Items without text or without a term of the corpus give no rows. Equal items
    count once; items that share only their id are ranked apart."""
    asked = query_terms(items, item, item_text, index)
    docs = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    results = []
    for (block,) in asked.select("block").distinct().orderBy("block").collect():
        rows = asked.filter(F.col("block") == block).orderBy("query").select("terms").collect()
        queries = block_queries([r.terms for r in rows], (index.documents, index.length))
        first = top(exact_scores(likely_best(index, queries, count), docs, queries), "score", count)
        limits = np.ones(len(rows), np.int64)
        for query, score in first.filter(F.col("rank") == count).select("query", "score").collect():
            limits[query] = score
        best = top(exact_scores(not_excluded(index, queries, limits), docs, queries), "score", count)
        results.append(saved(best.select(F.lit(block).alias("block"), "query", "rank", "key", "score")))
    if not results:
        results = [asked.select("block", "query", F.lit(0).alias("rank"), F.lit(None).cast(kind).alias("key"), F.lit(0).cast("bigint").alias("score"))]
    found = reduce(DataFrame.union, results).join(asked.drop("terms"), ["block", "query"])
    return found.select(F.col("item").alias(item), F.col("rank").cast("int").alias("rank"), F.col("key").alias(key), "score")


def block_queries(rows: list[list], index_size: tuple[int, int]) -> Queries:
    frequency = {t.term: t.df for terms in rows for t in terms}
    place = {term: i for i, term in enumerate(frequency)}
    weight = {t: math.floor(1000 * math.log((2 * index_size[0] + 2) / (2 * df + 1))) for t, df in frequency.items()}
    used = np.array([place[t.term] for terms in rows for t in terms], np.int64)
    weights = np.array([weight[t.term] * t.times for terms in rows for t in terms], np.int64)
    return Queries(list(place), used, weights, np.cumsum([0, *map(len, rows)]), index_size)
