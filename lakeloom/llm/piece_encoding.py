"""SentencePiece merge-type (BPE) encoding by backtracking, without running the merges.

The pieces of a correct encoding are those of which each adjacent pair, merged anew from its
characters, falls back into the same two pieces. The encoder walks a word from left to right,
takes the longest piece that an Aho-Corasick automaton found at a position and is compatible
with the piece before it, and on a dead end steps back and takes the next shorter one. A bit field
of failed positions keeps it from trying the same end twice."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeloom.llm.words import strings, text_slices

SPACE = "▁"
# A piece never has a space after another character, so these units are encoded alone.
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_CHARACTERS = 40_000_000
CACHED_PAIRS = 400_000


class PieceEncoder:
    """Encodes as the given sentencepiece BPE model with byte fallback does."""

    def __init__(self, model):
        import ahocorasick

        size = model.get_piece_size()
        self.bytes = {}
        self.ids, self.score = {}, {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = str(i)
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece], self.score[piece] = str(i), model.get_score(i)
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) or any(c not in self.ids for c in p) for p in self.ids):
            raise ValueError("the model has pieces that reach over a space or hold unknown characters")
        self.rank = {p: 1 - s if len(p) > 1 else 0 for p, s in self.score.items()}  # lowest merges first; characters are there before
        self.halves: dict[str, tuple[str, str]] = {}  # the two pieces that each piece is merged from
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        # The longest piece that each piece starts with, itself aside; "" if none.
        prefixes = lambda p: (p[:n] for n in range(len(p) - 1, 0, -1))
        self.shorter = {p: next(filter(self.automaton.exists, prefixes(p)), "") for p in self.automaton.keys()}
        self.reach = max(map(len, self.shorter))
        self.characters = {p for p in self.ids if len(p) == 1}
        self.fits: dict[tuple[str, str], bool] = {}
        self.units: dict[str, str] = {}
        self.cached = 0  # characters of the units and their ids

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the best-scored pair first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.score[p], i) for i, p in enumerate(map(str.__add__, parts, parts[1:])) if p in self.score]
            if not pairs:
                break
            _, i = min(pairs)
            left, right = parts[i : i + 2]
            parts[i : i + 2] = [left + right]
            self.halves[left + right] = left, right
        return parts

    def compatible(self, left: str, right: str) -> bool:
        found = self.fits.get((left, right))
        if found is None:
            if len(self.fits) >= CACHED_PAIRS:
                self.fits.clear()
            found = self.fits[left, right] = self.apart(left, right)
        return found

    def apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces anew gives the two again: takes their merges
        back, the last one first, and looks for a merge over the border that would have come earlier."""
        rank, limit = self.rank, float("inf")
        while True:
            if rank.get(left + right, limit) < limit:
                return False
            a, b = rank[left], rank[right]
            if a > b:
                limit, left = a, self.halves[left][1]
            elif b:
                limit, right = b + 1e-9 * b, self.halves[right][0]  # of equal merges, the one on the left comes first
            else:
                return True

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all in the vocabulary."""
        longest = [text[end + 1 - length : end + 1] for end, length in self.automaton.iter_long(text)]
        sound = 1  # pieces before the first that doesn't fit: the walk would take the same
        for fits in map(self.compatible, longest, longest[1:]):
            if not fits:
                break
            sound += 1
        else:
            return longest
        out = longest[:sound]
        at, failed = sum(map(len, out)), bytearray(len(text) // 8 + 1)
        ahead = dict(zip(accumulate(map(len, longest), initial=0), longest))  # longest pieces by their start
        piece = self.shorter[longest[sound]]
        while True:
            while piece and (failed[(end := at + len(piece)) >> 3] >> (end & 7) & 1 or out and not self.compatible(out[-1], piece)):
                piece = self.shorter[piece]
            if piece:
                out.append(piece)
                at += len(piece)
                if at == len(text):
                    return out
                if piece := ahead.get(at):
                    continue
                # Every character is a piece, so the first match starts where the window does.
                window = text[at : at + self.reach]
                piece = window[: next(self.automaton.iter_long(window))[1]]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                at -= len(piece)
                piece = self.shorter[piece]

    def unit(self, text: str) -> str:
        """Ids of a unit, joined by commas. Characters outside the vocabulary never
        merge: they become their bytes, and what lies between them is encoded alone."""
        if self.characters.issuperset(text):
            return ",".join(map(self.ids.__getitem__, self.pieces(text)))
        ids, known = [], ""
        for c in [*text, None]:
            if c in self.ids:
                known += c
                continue
            if known:
                ids += map(self.ids.get, self.pieces(known))
                known = ""
            if c is not None:
                ids += map(self.bytes.get, c.encode())
        return ",".join(ids)

    def encode(self, text: str) -> tuple[int, str]:
        """(number of ids, ids joined by commas) of a whole text."""
        if not text:
            return 0, ""
        # Units are looked up without the space that starts most of them.
        words = text.split(" ")
        if "" in words or SPACE in text:
            words = [w[1:] for w in UNIT.findall(SPACE + text.replace(" ", SPACE))]
        units = self.units
        if self.cached > CACHED_CHARACTERS:
            units.clear()
            self.cached = 0
        for w in set(words).difference(units):
            ids = units[w] = self.unit(SPACE + w)
            self.cached += len(w) + len(ids)
        joined = ",".join(map(units.__getitem__, words))
        return joined.count(",") + 1, joined


def encode_texts(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """`docs` without its text, with `n_tokens`, `ids` (array<int>), and `decoded`, the text that
    the model makes of the ids. A null text counts as empty, which has no ids."""
    return _encoded(docs, model, text, "n_tokens bigint, ids array<int>, decoded string", lambda n, ids, joined, back: (n, ids, back))


def encoding_digests(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """As `encode_texts`, but with SHA-256 digests in hex: of the decimal ids joined by commas
    (`ids_sha256`) and of the decoded text in UTF-8 (`decoded_sha256`)."""
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return _encoded(
        docs, model, text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", lambda n, ids, joined, back: (n, digest(joined), digest(back))
    )


def _encoded(docs: DataFrame, model: str, text: str, added: str, result) -> DataFrame:
    names = [c.split()[0] for c in added.split(", ")]
    kinds = {"bigint": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    types = [kinds[c.split()[1]] for c in added.split(", ")]
    others = [c for c in docs.columns if c != text and c not in names]
    source = docs.select(*[docs[c] for c in others], docs[text].alias("__text"))
    own = "".join(f"`{c}` {source.schema[c].dataType.simpleString()}, " for c in others)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=model)
        encoder = PieceEncoder(library)
        for batch in batches:
            for part in text_slices(batch, "__text"):
                rows = []
                for t in strings(part.column(part.num_columns - 1)):
                    n, joined = encoder.encode(t or "")
                    ids = np.fromstring(joined, np.int32, sep=",").tolist() if n else []
                    rows.append(result(n, ids, joined, library.decode(ids) if n else ""))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=[*others, *names])

    return source.mapInArrow(encode, own + added)
