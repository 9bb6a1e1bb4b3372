"""Packing of tokenised documents into training sequences of several context sizes.

Documents are routed to tiers by length: a document belongs to the smallest context size that
holds it, and one longer than the largest is first cut into full windows. Tiers are packed from
the longest to the shortest. What a document leaves open in its window is filled with the
largest documents of shorter tiers that fit, and the last gap with the front of one that is cut
there. Every sequence is therefore full, but for the last of each task, which are cut to powers
of two. Full sequences of one tier are numbered into step groups of equal token counts."""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lakeloom.llm.words import gather_ragged, strings, text_slices, word_codes

TIERS = (4096, 2048, 1024, 512)
STEP_TOKENS = 1 << 18
CACHED_WORDS = 300_000
# Letters then punctuation: both parts are tokens of their own to the pre-tokenizer, and lower
# case and composition are plain for these letters.
PLAIN_WORD = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-/:-@\[-`{-~]*)$"

OUTPUT = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, window int, step_group bigint"


class WordTokens:
    """Token ids of texts by a `tokenizers` model that lower-cases and drops white space.

    Such a model encodes each white-space separated word by itself, so a word is encoded once
    and then looked up. The table starts anew when it holds CACHED_WORDS entries."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {"": b""}  # ids as unsigned 32-bit integers

    def _learn(self, words: list[str], tokenizer) -> None:
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            found = tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, np.uint32)
            ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(new)))
            data = ids.tobytes()
            self.known.update((word, data[4 * a : 4 * b]) for word, a, b in zip(new, [0, *ends.tolist()], ends.tolist()))

    def of_words(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, lengths) of distinct words."""
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        parts = pc.extract_regex(distinct, PLAIN_WORD)
        is_plain = pc.is_valid(parts)
        stems = strings(pc.utf8_lower(pc.fill_null(pc.struct_field(parts, "stem"), "")))
        tails = strings(pc.fill_null(pc.struct_field(parts, "tail"), ""))
        others = strings(distinct.filter(pc.invert(is_plain)))
        self._learn(stems, self.plain)
        self._learn(tails, self.plain)
        # Kept apart from plain words: a whole word may also be the lower-case stem of another.
        self._learn([f" {w}" for w in others], self.whole)
        rest = iter(others)
        known = self.known
        pieces = []
        for plain, stem, tail in zip(strings(is_plain), stems, tails):
            pieces += (known[stem], known[tail]) if plain else (known[f" {next(rest)}"], known[""])
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)).reshape(-1, 2).sum(1) // 4
        return np.frombuffer(b"".join(pieces), np.uint32), np.cumsum(sizes) - sizes, sizes

    def of_texts(self, texts: pa.Array, end: int | None) -> Iterator[np.ndarray]:
        """Ids of each text, with `end` after them if given."""
        codes, edges, distinct = word_codes(texts)
        ids, starts, lengths = self.of_words(distinct)
        last = np.array([] if end is None else [end], np.uint32)
        for i in range(len(texts)):
            own = codes[edges[i] : edges[i + 1]]
            yield np.concatenate([gather_ragged(ids, starts[own], lengths[own]), last])


class TierPacker:
    """Packs (key, ids) documents; `pieces` collects one tuple per piece of a document."""

    def __init__(self, tiers: tuple[int, ...], first_sequence: int, step_tokens: int = STEP_TOKENS):
        self.tiers = tiers
        self.largest = max(tiers)
        self.next_sequence = first_sequence
        self.first_group = first_sequence
        self.step_tokens = step_tokens
        self.packed = dict.fromkeys(tiers, 0)  # tokens so far, by tier
        self.waiting: list[tuple[int, int]] = []  # (length, number of the rest), sorted
        self.rests: dict[int, tuple] = {}  # key, ids, start
        self.n_rests = 0
        self.total = 0
        self.pieces: list[tuple] = []

    def add(self, key, ids: np.ndarray) -> None:
        start = 0
        while len(ids) - start >= self.largest:
            self._place(key, ids, start, self.largest, self._open(self.largest), 0, self.largest)
            start += self.largest
        self._wait(key, ids, start)

    def _wait(self, key, ids: np.ndarray, start: int) -> None:
        if start < len(ids):
            self.n_rests += 1
            self.rests[self.n_rests] = key, ids, start
            insort(self.waiting, (len(ids) - start, self.n_rests))
            self.total += len(ids) - start

    def _take(self, at: int) -> tuple:
        length, number = self.waiting.pop(at)
        self.total -= length
        return self.rests.pop(number)

    def _open(self, window: int) -> tuple[int, int]:
        """A new sequence and its step group: groups hold `step_tokens` tokens of one tier."""
        sequence, self.next_sequence = self.next_sequence, self.next_sequence + 1
        tier = min((t for t in self.tiers if t >= window), default=self.largest)
        group = self.packed[tier] // self.step_tokens * len(self.tiers) + self.tiers.index(tier)
        self.packed[tier] += window
        return sequence, self.first_group + group

    def _place(self, key, ids, start: int, length: int, sequence: tuple[int, int], offset: int, window: int) -> None:
        crc = zlib.crc32(ids[start : start + length].astype("<u4", copy=False).tobytes())
        self.pieces.append((key, start, length, crc, len(ids), sequence[0], offset, window, sequence[1]))

    def _fill(self, window: int) -> None:
        """One sequence of `window` tokens, of which at least as many must be waiting."""
        sequence, offset = self._open(window), 0
        while offset < window:
            fits = bisect_right(self.waiting, (window - offset, self.n_rests))
            key, ids, start = self._take(fits - 1 if fits else 0)
            length = min(len(ids) - start, window - offset)
            self._place(key, ids, start, length, sequence, offset, window)
            self._wait(key, ids, start + length)
            offset += length

    def pack(self, last: bool = False) -> None:
        """Fill sequences from what waits, each in the tier of the longest document. What can't
        fill one waits on; after the `last` documents it is cut to powers of two."""
        while self.waiting:
            window = min(t for t in self.tiers if t >= self.waiting[-1][0])
            if self.total < window:
                if not last:
                    break
                window = 1 << (self.total.bit_length() - 1)
            self._fill(window)


def pack_documents(
    docs: DataFrame, tokenizer: str, end: int | None, key: str = "doc_id", text: str = "text", tiers: tuple[int, ...] = TIERS
) -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids, its length, the
    CRC-32 of its ids (unsigned 32-bit, little-endian), the document's token count, and its
    sequence, offset, context window and step group.

    `tokenizer` is the path of a `tokenizers` file on the executors, `end` the id put after each
    document. A null or empty text is just that id, and without `end` gives no row. Repeated keys
    are packed as documents of their own. Each task packs what it reads, so nothing is shuffled
    and a lost task is redone alone. Columns other than the two named are ignored."""
    tiers = tuple(sorted(tiers, reverse=True))
    key_type = docs.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer)
        packer = TierPacker(tiers, TaskContext.get().partitionId() << 40)

        def rows(schema: pa.Schema) -> pa.RecordBatch:
            found, packer.pieces = packer.pieces, []
            types = [schema.field(0).type, *[pa.int64()] * 6, pa.int32(), pa.int64()]
            columns = list(zip(*found)) or [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        schema = None
        for batch in batches:
            schema = batch.schema
            for part in text_slices(batch, "text"):
                for k, ids in zip(part.column(0).to_pylist(), tokens.of_texts(part.column(1), end)):
                    packer.add(k, ids)
                packer.pack()
                yield rows(schema)
        if schema is not None:
            packer.pack(last=True)
            yield rows(schema)

    names = [key, *[c.split()[0] for c in OUTPUT.split(", ")]]
    source = docs.select(docs[key], docs[text].alias("text"))
    return source.mapInArrow(pack, f"`{key}` {key_type}, {OUTPUT}")
