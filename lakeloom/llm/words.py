"""Words of many texts at once, as integer codes in Arrow and numpy arrays.

A word is a run of characters other than the six ASCII white-space characters. Functions here
work on one Arrow batch inside a task; Spark decides which rows a task sees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time in a task. A single longer text is still handled whole.
SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces whose texts hold about `max_bytes`, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def segment_sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of values[edges[i]:edges[i + 1]] for each i, empty segments giving 0."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[edges[1:]] - total[edges[:-1]]


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(codes, edges, distinct): the words of text i are distinct[codes[edges[i]:edges[i + 1]]].

    A null text has no words."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    there = pc.greater(pc.binary_length(words), 0)
    counted = np.concatenate([[0], np.cumsum(there.to_numpy(zero_copy_only=False))])
    offsets = split.offsets.to_numpy()
    coded = words.filter(there).dictionary_encode()
    return coded.indices.to_numpy(), counted[offsets - offsets[0]], coded.dictionary


def strings(array: pa.Array) -> list:
    """The array's values as a list; much faster than to_pylist() for strings."""
    return array.to_numpy(zero_copy_only=False).tolist()


def gather_ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of values[s:s + n] for each (s, n)."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of `width` values (unsigned 64-bit), in order."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix64(out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n] + np.uint64(k + 1))
    return out
