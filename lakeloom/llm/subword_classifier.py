"""Text quality classifier on supervised subword embeddings.

Every word, pair of adjacent words and character n-gram of a text is hashed to a learned vector;
a text is the average of its vectors and goes through a softmax layer. Vectors and layer are
trained together in numpy by stochastic gradient descent on a bounded sample of labelled rows.
A word that repeats the one before it is read as one special word, which lets the model see
repetition whatever is repeated.

With two classes the softmax depends on one number per hashed feature, so scoring is a table
lookup: the table is sent to the tasks, and distinct words are hashed once per batch."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.words import gather_ragged, mix64, segment_sums, strings, text_slices, word_codes

BUCKET_BITS = 18
NGRAMS = (2, 3, 4)
# The training sample: at most so many rows, of texts that have at most so many characters.
SAMPLE_ROWS = 2000
SAMPLE_CHARS = 20_000
AGAIN = np.uint64(0xA5A5A5A5)


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def ngram_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, owners): hashed character n-grams of the words, each with its word's number.
    A word's start and end count as characters."""
    points = np.frombuffer((" " + " ".join(strings(words)) + " ").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    space = points == 32
    number = np.cumsum(space)
    found, owners = [], []
    for n in NGRAMS:
        m = len(points) - n + 1
        if m <= 0:
            continue
        whole = np.ones(m, bool)  # no space but at the ends
        hashes = np.full(m, n, np.uint64)
        for k in range(n):
            hashes = hashes * np.uint64(0x100000001B3) + points[k : k + m]
            if 0 < k < n - 1:
                whole &= ~space[k : k + m]
        if n == 2:
            whole &= ~(space[:m] & space[1 : m + 1])
        found.append(buckets(hashes[whole]))
        owners.append(number[:m][whole] - 1)
    return (np.concatenate(found), np.concatenate(owners)) if found else (np.zeros(0, np.int32), np.zeros(0, np.int64))


@dataclass
class Features:
    """Features of a batch of texts: word and word-pair buckets by position, and n-grams by word."""

    edges: np.ndarray
    codes: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    pair_there: np.ndarray
    ngrams: np.ndarray
    ngram_starts: np.ndarray
    ngram_counts: np.ndarray


def features(texts: pa.Array) -> Features:
    import xxhash

    codes, edges, distinct = word_codes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(edges))
    inside = owner[1:] == owner[:-1]
    codes = codes.astype(np.int64)
    again = np.concatenate([[False], (codes[1:] == codes[:-1]) & inside]) if len(codes) else np.zeros(0, bool)
    codes = np.where(again, len(distinct), codes)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, strings(distinct)), np.uint64, len(distinct))
    hashes = np.append(hashes, AGAIN)
    grams, owners = ngram_features(distinct) if len(distinct) else (np.zeros(0, np.int32), np.zeros(0, np.int64))
    order = np.argsort(owners, kind="stable")
    counts = np.bincount(owners, minlength=len(distinct) + 1)
    pairs = buckets(hashes[codes[:-1]] * np.uint64(31) + hashes[codes[1:]])
    return Features(edges, codes, buckets(hashes), pairs, inside, grams[order], np.cumsum(counts) - counts, counts)


def feature_bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct buckets and their shares of its features."""
    f = features(texts)
    bags = []
    for a, b in zip(f.edges, f.edges[1:]):
        own = f.codes[a:b]
        grams = gather_ragged(f.ngrams, f.ngram_starts[own], f.ngram_counts[own])
        found, counts = np.unique(np.concatenate([f.words[own], f.pairs[a : max(a, b - 1)], grams]), return_counts=True)
        bags.append((found, (counts / max(1, counts.sum())).astype(np.float32)))
    return bags


@dataclass
class SubwordClassifier:
    """`margins`: by bucket, how far its vector moves the log odds of class 1; `bias`: the rest."""

    margins: np.ndarray
    bias: float

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, dim: int = 8, epochs: int = 8, rate: float = 8.0, batch: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-0.5 / dim, 0.5 / dim, (1 << BUCKET_BITS, dim)).astype(np.float32)
        layer = rng.normal(0, 0.5, (dim, 2)).astype(np.float32)
        bias = np.zeros(2, np.float32)
        bags = feature_bags(texts)
        wanted = np.eye(2, dtype=np.float32)[np.asarray(labels, np.int64)]
        steps, step = epochs * -(-len(bags) // batch), 0
        for _ in range(epochs):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                found = np.concatenate([bags[i][0] for i in rows])
                share = np.concatenate([bags[i][1] for i in rows])
                owner = np.repeat(np.arange(len(rows)), [len(bags[i][0]) for i in rows])
                weighted = vectors[found] * share[:, None]
                mean = np.stack([np.bincount(owner, weighted[:, k], len(rows)) for k in range(dim)], 1).astype(np.float32)
                scores = mean @ layer + bias
                odds = np.exp(scores - scores.max(1, keepdims=True))
                error = (odds / odds.sum(1, keepdims=True) - wanted[rows]) / len(rows)
                now = rate * (1 - step / steps)
                back = error @ layer.T
                layer -= 0.1 * now * mean.T @ error
                bias -= 0.02 * now * error.sum(0)
                np.subtract.at(vectors, found, now * len(rows) * back[owner] * share[:, None] * 4)
                step += 1
        return cls((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text; one without words gets what the bias alone says."""
        f = features(texts)
        by_word = segment_sums(self.margins[f.ngrams], np.append(f.ngram_starts, len(f.ngrams))) + self.margins[f.words]
        total = segment_sums(by_word[f.codes], f.edges)
        pair = np.append(np.where(f.pair_there, self.margins[f.pairs], 0.0), 0.0)[: len(f.codes)]
        total += segment_sums(pair, f.edges)
        n_words = np.diff(f.edges)
        count = segment_sums(f.ngram_counts[f.codes] + 1, f.edges) + np.maximum(n_words - 1, 0)
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = SAMPLE_ROWS) -> SubwordClassifier:
    """Train on at most `rows` labelled texts of at most SAMPLE_CHARS characters, picked by hash.

    Rows with a null key, text or label are not used. Raises if fewer than two classes are there."""
    picked = (
        labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1))
        .select(F.col(key).alias("__key"), F.col(label).cast("int").alias("__label"))
        .orderBy(F.xxhash64("__key"), "__key", "__label")
        .limit(2 * rows)
    )
    sample = (
        docs.select(F.col(key).alias("__key"), F.col(text).alias("__text"))
        .filter(F.length("__text") <= SAMPLE_CHARS)
        .join(F.broadcast(picked), "__key")  # 2 * rows small rows at most
        .orderBy(F.xxhash64("__key"), "__key", "__label", F.xxhash64("__text"))
        .limit(rows)
        .toArrow()
    )
    known = sample.column("__label").to_numpy()
    if len(np.unique(known)) < 2:
        raise ValueError("the labelled rows must hold both classes")
    return SubwordClassifier.fit(sample.column("__text").combine_chunks(), known)


def score_quality(docs: DataFrame, model: SubwordClassifier, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """`docs` with `score` (0 to 1, higher: better) and `predicted` (1 from `threshold` on) added.

    Null and empty texts get the score of a text without features. Columns so named are replaced."""
    others = [c for c in docs.columns if c not in ("score", "predicted")]
    source = docs.select(*[f"`{c}`" for c in others])
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 MB, whatever the input

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                found = shared.value.scores(part.column(text))
                columns = [*part.columns, pa.array(found), pa.array((found >= threshold).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "score", "predicted"])

    return source.mapInArrow(score, f"{own}, score double, predicted int")
