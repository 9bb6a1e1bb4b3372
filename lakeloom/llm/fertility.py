"""Quality rules from tokeniser fertility.

Public subword vocabularies are trained on ordinary text, so ordinary text costs them few tokens
per character. Each text is measured by characters per token, the share of tokens that are raw
bytes (characters outside the vocabulary) and the entropy of its tokens, and is rejected when a
measure leaves the band of its language, or of its script where the language has none. Where the
vocabulary knows a script by single letters at most, entropy is that of the words, and where it
lacks the letters too, entropy alone decides. Characters that spell bytes, as in text read in a wrong
encoding, are tokens to the vocabulary but bytes all the same, and are looked for apart."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lakeloom.llm.words import gather_ragged, mix64, segment_sums, strings, text_slices, window_hashes, word_codes

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5


@dataclass(frozen=True)
class Band:
    """What a text may measure. Entropy is relative: bits per token over the bits that as many
    all-different tokens would have, so short texts are not punished for being short."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_relative_entropy: float


# By language code where known, else by script; "" is for texts of no one script.
BANDS = {
    "en": Band(1.4, 8.0, 0.10, 0.45),
    "fr": Band(1.4, 8.0, 0.10, 0.45),
    "de": Band(1.4, 8.0, 0.10, 0.45),
    "es": Band(1.4, 8.0, 0.10, 0.45),
    "latin": Band(1.3, 8.0, 0.15, 0.45),
    "toned latin": Band(0.8, 8.0, 0.25, 0.45),
    "cyrillic": Band(0.3, 8.0, 0.80, 0.40),
    "greek": Band(0.3, 8.0, 0.80, 0.40),
    "armenian": Band(0.3, 8.0, 0.80, 0.40),
    "georgian": Band(0.3, 8.0, 0.80, 0.40),
    "hebrew": Band(0.3, 8.0, 0.80, 0.40),
    "arabic": Band(0.3, 8.0, 0.80, 0.40),
    "devanagari": Band(0.3, 8.0, 0.80, 0.40),
    "thai": Band(0.3, 8.0, 0.80, 0.40),
    "hangul": Band(0.3, 8.0, 0.80, 0.40),
    "cjk": Band(0.3, 8.0, 0.80, 0.40),
    "": Band(0.3, 8.0, 0.80, 0.40),
}
ENTROPY_ALONE = Band(0.0, float("inf"), 1.0, 0.40)  # for scripts without a band
IN_PIECES = {"latin", "toned latin", "cyrillic", ""}  # scripts of which the vocabulary has more than letters
SCRIPT_OF_NAME = dict.fromkeys(("hiragana", "katakana", "katakana-hiragana", "ideographic"), "cjk")
SCRIPT_OF_NAME |= dict.fromkeys(("combining", "mathematical", "fullwidth", "halfwidth", "modifier"), "")
# Letters of languages that write tones, such as Vietnamese and Yoruba; the vocabulary has few of them.
TONED = r"[\x{1E00}-\x{1EFF}\x{0300}-\x{036F}]"
# UTF-8 sequences of two to four bytes, spelled as the characters that Latin-1 or Windows-1252 has for them.
TRAILING = "[\u0080-\u00bf€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ]"
SPELLED_BYTES = f"[Â-ß]{TRAILING}|[à-ï]{TRAILING}{{2}}|[ð-ô]{TRAILING}{{3}}"

OUTPUT = pa.schema(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()),
        ("chars_per_token", pa.float64()),
        ("byte_share", pa.float64()),
        ("relative_entropy", pa.float64()),
        ("kept", pa.bool_()),
    ]
)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines per text that hold a word and equal an earlier line of the text."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = split.flatten()
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    there = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    owner = owner[there.to_numpy(zero_copy_only=False)]
    coded = lines.filter(there).dictionary_encode()
    distinct = np.unique(owner * np.int64(len(coded.dictionary) + 1) + coded.indices.to_numpy())
    firsts = distinct // (len(coded.dictionary) + 1)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(firsts, minlength=len(texts))


def repeated_window_words(codes: np.ndarray, edges: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """Words per text that lie in a `width`-word window found more than once in the text."""
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    hashes = window_hashes(codes.astype(np.uint64), width)
    covered = np.zeros(len(codes) + 1, np.int64)
    if len(hashes):
        at = np.flatnonzero(owner[: len(hashes)] == owner[width - 1 :])
        keys = hashes[at] ^ mix64(owner[at].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(keys), bool)
        again[1:] |= same
        again[:-1] |= same
        found = at[order[again]]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + width, -1)
    return segment_sums(np.cumsum(covered)[:-1] > 0, edges)


@lru_cache(maxsize=None)
def letter_script(code: int) -> str:
    """Script of a letter or mark, the first word of its Unicode name; "" for other characters."""
    if unicodedata.category(chr(code))[0] not in "LM":
        return ""
    name = unicodedata.name(chr(code), "").split(" ")[0].lower()
    return SCRIPT_OF_NAME.get(name, name)


def script_of(texts: pa.Array, n_chars: np.ndarray) -> list[str]:
    """The script of at least half the characters in words of each text, or ""."""
    latin = pc.count_substring_regex(pc.fill_null(texts, ""), r"\p{Latin}").to_numpy(zero_copy_only=False)
    toned = pc.count_substring_regex(pc.fill_null(texts, ""), TONED).to_numpy(zero_copy_only=False)
    found = np.where(50 * toned > n_chars, "toned latin", "latin").tolist()
    for i in np.flatnonzero(2 * latin < n_chars):
        codes, counts = np.unique(np.frombuffer(texts[i].as_py().encode("utf-32-le"), np.uint32), return_counts=True)
        letters = Counter()
        for code, n in zip(codes.tolist(), counts.tolist()):
            letters[letter_script(code)] += n
        del letters[""]
        script, n = max(letters.items(), key=lambda x: x[1], default=("", 0))
        found[i] = script if 2 * n >= n_chars[i] else ""
    return found


def is_garbled(texts: pa.Array) -> np.ndarray:
    """Whether half of a text's non-ASCII characters, and several, spell bytes: text read in a wrong encoding."""
    count = lambda pattern: pc.count_substring_regex(pc.fill_null(texts, ""), pattern).to_numpy(zero_copy_only=False)
    spelled = count(SPELLED_BYTES)
    return (spelled >= 3) & (4 * spelled >= count(r"[^\x00-\x7F]"))


def text_rules(texts: pa.Array, langs: list, pieces, bands: dict[str, Band] = BANDS) -> pa.RecordBatch:
    """The measures and verdicts of a batch of texts. `pieces`: a loaded sentencepiece model with
    byte fallback. Every word is tokenised by itself, once per batch."""
    codes, edges, distinct = word_codes(texts)
    n_words = np.diff(edges)
    word_chars = segment_sums(pc.utf8_length(distinct).to_numpy()[codes], edges)
    n_symbols = segment_sums(pc.count_substring_regex(distinct, SYMBOLS).to_numpy()[codes], edges)
    n_repeat = repeated_window_words(codes, edges)
    base_failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)

    encoded = pieces.encode(strings(distinct), num_threads=1)
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    ids = np.fromiter((i for word in encoded for i in word), np.int32, int(lengths.sum()))
    starts = np.cumsum(lengths) - lengths
    is_byte = np.fromiter(map(pieces.is_byte, range(len(pieces))), bool, len(pieces))
    bytes_of = segment_sums(is_byte[ids], np.append(starts, len(ids)))
    n_tokens = segment_sums(lengths[codes], edges)
    byte_share = segment_sums(bytes_of[codes], edges) / np.maximum(n_tokens, 1)
    per_token = word_chars / np.maximum(n_tokens, 1)

    unknown = np.array([x not in bands for x in langs], bool)
    scripts = iter(script_of(texts.filter(pa.array(unknown)), word_chars[unknown]))
    names = [next(scripts) if new else x for x, new in zip(langs, unknown)]
    by_word = np.array([new and x not in IN_PIECES for x, new in zip(names, unknown)], bool)
    entropy, n_units = np.ones(len(texts)), np.where(by_word, n_words, n_tokens)
    for i in np.flatnonzero(n_units > 1):
        own = codes[edges[i] : edges[i + 1]]
        counts = np.unique(own, return_counts=True)[1] if by_word[i] else np.bincount(gather_ragged(ids, starts[own], lengths[own]))
        counts = counts[counts > 0]
        bits = np.log2(n_units[i]) - (counts * np.log2(counts)).sum() / n_units[i]
        entropy[i] = bits / np.log2(min(n_units[i], len(pieces)))
    limits = np.array([[b.min_chars_per_token, b.max_chars_per_token, b.max_byte_share, b.min_relative_entropy] for b in (bands.get(x, ENTROPY_ALONE) for x in names)]).reshape(-1, 4)
    usual = (per_token >= limits[:, 0]) & (per_token <= limits[:, 1]) & (byte_share <= limits[:, 2]) & (entropy >= limits[:, 3])
    columns = [n_words, word_chars, n_symbols, repeated_lines(texts), n_repeat, base_failed, per_token, byte_share, entropy, usual & ~base_failed & ~is_garbled(texts)]
    return pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, OUTPUT)], schema=OUTPUT)


def fertility_rules(docs: DataFrame, model: str, text: str = "text", lang: str | None = "lang", bands: dict[str, Band] = BANDS) -> DataFrame:
    """`docs` with the counts, measures and verdict (`kept`) of every text added.

    `model` is the path of a sentencepiece model on the executors. Null and empty texts have no
    words, fail the base rules and are not kept. Columns of `docs` named like an added one are
    replaced. Without `lang`, or where a language has no band, the script decides."""
    kept = [c for c in docs.columns if c not in OUTPUT.names]
    source = docs.select(*[f"`{c}`" for c in kept])
    added = ", ".join(f"{f.name} {'boolean' if f.type == pa.bool_() else 'double' if f.type == pa.float64() else 'bigint'}" for f in OUTPUT)
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        for batch in batches:
            for part in text_slices(batch, text):
                langs = part.column(lang).to_pylist() if lang in part.schema.names else [None] * part.num_rows
                found = text_rules(part.column(text), langs, pieces, bands)
                yield pa.RecordBatch.from_arrays([*part.columns, *found.columns], names=[*part.schema.names, *OUTPUT.names])

    return source.mapInArrow(measure, f"{own}, {added}")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
