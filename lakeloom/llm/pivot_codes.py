"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are trained by rounds of assigning all parts and averaging. The nearest entry is searched
with pivots (LAESA): the distances from each part to a few fixed points are computed once and kept.
In every round, the distances from these points to the entries tell how far an entry is from the
part at least: |d(part, pivot) - d(pivot, entry)|. Entries are tried in order of that bound, until it
passes the best distance found. All is done on integers, so results are the same on any cluster."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.graph import saved

PIVOTS = 4
CHUNK = 4096


def integers(embedding: Column, scale: int) -> Column:
    """Components as floor(scale * x); null for a vector that is null, empty, or holds null or non-finite ones."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite & (F.size(embedding) > 0), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def as_parts(values: pa.Array, parts: int, width: int) -> np.ndarray:
    """(parts, rows, width) of lists of equal length, padded with zeros."""
    flat = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    return np.pad(flat, [(0, 0), (0, parts * width - flat.shape[1])]).reshape(len(flat), parts, width).transpose(1, 0, 2)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(2).astype(np.float64))


def far_pivots(entries: np.ndarray) -> np.ndarray:
    """A few of the entries that lie far from each other."""
    chosen = [0] if len(entries) else []
    while 0 < len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(distances(entries, entries[chosen]).min(1).argmax()))
    return entries[chosen]


def nearest(values: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each value, the first of equally near ones, and the squared distance."""
    between = distances(pivots, entries)
    least = np.zeros((len(values), len(entries)))
    for own, far in zip(to_pivots.T, between):
        np.maximum(least, np.abs(own[:, None] - far), out=least)
    # Single precision and the root round: a bound must never exceed the true distance.
    least = np.maximum(0, least - 1e-6 * (to_pivots.max(1, initial=0)[:, None] + between.max(initial=0))) ** 2
    order = np.argsort(least, axis=1)
    found, best = np.zeros(len(values), np.int64), np.full(len(values), np.iinfo(np.int64).max)
    rows = np.arange(len(values))
    for entry in range(len(entries)):
        tried = order[rows, entry]
        near = least[rows, tried] <= best[rows]
        rows, tried = rows[near], tried[near]
        if not len(rows):
            break
        gap = ((values[rows] - entries[tried]) ** 2).sum(1)
        better = (gap < best[rows]) | ((gap == best[rows]) & (tried < found[rows]))
        found[rows[better]], best[rows[better]] = tried[better], gap[better]
    return found, best


def assigned(batch: pa.RecordBatch, pivots: np.ndarray, books: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(part, its values, entries, squared distances) of a batch with the columns values and to_pivots."""
    parts, _, width = books.shape
    values = as_parts(batch.column("values"), parts, width)
    kept = as_parts(batch.column("to_pivots"), parts, pivots.shape[1])
    for part in range(parts):
        yield part, values[part], *nearest(values[part], kept[part], pivots[part], books[part])


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            yield batch.slice(start, CHUNK)


def averaged(placed: DataFrame, pivots: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the average of its parts, rounded down."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in chunks(batches):
            for part, values, found, _ in assigned(batch, pivots, books):
                np.add.at(total, part * entries + found, np.pad(values, [(0, 0), (0, 1)], constant_values=1))
        used = np.flatnonzero(total[:, width])
        yield pa.record_batch([pa.array(used), *map(pa.array, total[used].T)], names=["cell", *sums])

    sums = [f"s{i}" for i in range(width + 1)]
    found = placed.select("values", "to_pivots").mapInArrow(add, "cell bigint, " + ", ".join(f"{s} bigint" for s in sums))
    books = books.copy()
    for cell, *total, count in found.groupBy("cell").agg(*[F.sum(s) for s in sums]).collect():
        books[cell // entries, cell % entries] = np.array(total, np.int64) // count
    return books


def code_vectors(
    vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", parts: int = 16, entries: int = 64, scale: int = 256, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """`vectors` with `code` (bytes, one for each part) and `error` (squared distance to what the code
    stands for), columns so named being replaced, and the codebooks (parts, entries, width).

    Codebooks start as the parts of the vectors with the smallest keys (null keys last, equal keys by
    vector). Dropped are vectors that are null, empty, or hold null or non-finite components, and those
    of another length than the vector with the smallest key. If `parts` doesn't divide the length,
    vectors are padded with zeros. Components times `scale` must stay below 2^29, so that distances fit
    64 bits. An empty table gives no rows and no entries."""
    whole = vectors.select(F.struct("*").alias("row"), integers(F.col(embedding), scale).alias("values")).filter("values is not null")
    ordered = whole.orderBy(F.col(f"row.`{key}`").asc_nulls_last(), "values")
    length = len((ordered.select("values").first() or [[]])[0])
    width = -(-length // parts)
    whole, ordered = (df.filter(F.size("values") == length) for df in (whole, ordered))
    first = [r[0] for r in ordered.select("values").limit(entries).collect()]
    books = as_parts(pa.array(first, pa.list_(pa.int64())), parts, width) if first else np.zeros((parts, 0, 0), np.int64)
    pivots = np.stack([far_pivots(book) for book in books])

    @F.arrow_udf("array<float>")
    def to_pivots(values: pa.Array) -> pa.Array:
        found = [distances(v, p) for v, p in zip(as_parts(values, parts, width), pivots)]
        flat = np.concatenate(found, axis=1).astype(np.float32)
        return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], flat.ravel())

    @F.arrow_udf("code binary, error bigint")
    def encode(values: pa.Array, kept: pa.Array) -> pa.Array:
        codes, errors = [], []
        for batch in chunks([pa.record_batch([values, kept], names=["values", "to_pivots"])]):
            found = list(assigned(batch, pivots, books))
            codes += map(bytes, np.stack([f for _, _, f, _ in found], axis=1).astype(np.uint8))
            errors.append(sum(e for *_, e in found))
        return pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(np.concatenate(errors) if errors else [], pa.int64())], ["code", "error"])

    placed = saved(whole.withColumn("to_pivots", to_pivots("values")))
    for _ in range(rounds if first else 0):
        books = averaged(placed, pivots, books)
    kept = [f"row.`{c}`" for c in vectors.columns if c not in ("code", "error")]
    return placed.withColumn("found", encode("values", "to_pivots")).select(*kept, "found.code", "found.error"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
