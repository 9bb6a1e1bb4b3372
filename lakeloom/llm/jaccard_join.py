"""Similarity join of documents on their sets of word n-grams (shingles), with exact results.

Two sets of Jaccard similarity t or more share a token among the first n - ceil(t * n) + 1 of
each, whichever order all tokens are put in. The join uses several orders, all of them rare tokens
first but with ties broken differently, and compares only pairs that pass under each.

1. Every document becomes a set of hashed shingles. Equal sets are one node from here on.
2. Tokens go, packed, to the range of hashes they belong to, where those in one document only
   are dropped. A document with too few tokens left can't have a partner and is dropped too.
3. Documents that share a prefix token under the first order are linked, and the components are
   the clusters within which partners can lie. A cluster is compared in blocks, so no task holds
   more than two blocks, and a block returns links that connect what is similar, not all pairs.
4. Components of these links, with the copies of each set, are the result.

Sets and tokens are known by 64-bit hashes: among a billion different sets, the chance that any
two are taken for equal is below 3 %."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.graph import components, saved
from lakeloom.llm.words import mix64, strings, text_slices, window_hashes, word_codes

WIDTH = 5
PERCENT = 75
ORDERS = 3
BLOCK = 256
DOC_BITS = 16


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A-Z count as a-z; a text of fewer than `width`
    words is one shingle, one without words has none."""
    import xxhash

    codes, edges, distinct = word_codes(pc.ascii_lower(texts))
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, strings(distinct)), np.uint64, len(distinct))[codes]
    hashes = window_hashes(words, width)
    out = []
    for a, b in zip(edges, edges[1:]):
        if b - a >= width:
            out.append(np.unique(hashes[a : b - width + 1]))
        else:
            out.append(window_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


def set_id(shingles: np.ndarray) -> int | None:
    import xxhash

    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def set_table(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """key, n_shingles and set_id of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part.column(1), width)
                yield pa.record_batch([part.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(set_id, sets), pa.int64())], names=[key, "n_shingles", "set_id"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key], docs[text].alias("text")).mapInArrow(measure, f"`{key}` {kind}, n_shingles bigint, set_id bigint")


def least_shared(n, percent: int):
    """Tokens that a set of n shares at least with any similar set: percent of n, rounded up."""
    return -(-n * percent // 100)


def packed_tokens(docs: DataFrame, text: str, width: int, ranges: int) -> DataFrame:
    """Blocks of documents: one row per block and range of hashes with its tokens, each 48 bits of
    hash and 16 of the document's place in the block, and one with the block's sets (bucket of
    the block's number, is_head)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for small in (batch.slice(i, 1 << DOC_BITS) for i in range(0, batch.num_rows, 1 << DOC_BITS)):
                for part in text_slices(small, "text"):
                    sets = {set_id(s): s for s in shingle_sets(part.column(0), width) if len(s)}
                    if not sets:
                        continue
                    sizes = np.array([len(s) for s in sets.values()], np.int64)
                    tokens = np.concatenate(list(sets.values()))
                    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
                    bucket = ((tokens >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                    order = np.argsort(bucket, kind="stable")
                    data = ((tokens << np.uint64(DOC_BITS)) | owner)[order]
                    ends = np.cumsum(np.bincount(bucket, minlength=ranges))
                    cells = [x.tobytes() for x in np.split(data, ends[:-1])]
                    head = np.stack([np.fromiter(sets, np.int64, len(sets)), sizes]).tobytes()
                    yield pa.record_batch(
                        [
                            pa.array([*range(ranges), block % ranges], pa.int32()),
                            pa.array([block] * (ranges + 1), pa.int64()),
                            pa.array([False] * ranges + [True]),
                            pa.array([*cells, head], pa.binary()),
                        ],
                        names=["bucket", "block", "is_head", "data"],
                    )
                    block += 1

    return docs.select(docs[text].alias("text")).mapInArrow(pack, "bucket int, block bigint, is_head boolean, data binary")


def drop_single_tokens(table: pa.Table) -> pa.Table:
    """Of one range of hashes, the tokens found in two documents or more, each with the size class
    (binary logarithm) of its document count."""
    heads = table.filter(table["is_head"])
    rows = table.filter(pc.invert(table["is_head"]))
    cells = [np.frombuffer(x, np.uint64) for x in rows["data"].to_pylist()]
    out = []
    if cells:
        all_tokens = np.concatenate(cells)
        order = np.argsort(all_tokens >> np.uint64(DOC_BITS))
        ordered = all_tokens[order] >> np.uint64(DOC_BITS)
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
        counts = np.diff(np.append(first, len(ordered)))
        times = np.zeros(len(ordered), np.int64)
        times[order] = np.repeat(counts, counts)
        at = 0
        for cell in cells:
            own = times[at : at + len(cell)]
            kept = own > 1
            out.append(cell[kept].tobytes() + np.log2(own[kept]).astype(np.uint8).tobytes())
            at += len(cell)
    names = ["bucket", "block", "is_head", "data"]
    kept = pa.table([rows["bucket"], rows["block"], rows["is_head"], pa.array(out, pa.binary())], names=names)
    return pa.concat_tables([heads.select(names), kept.filter(pc.greater(pc.binary_length(kept["data"]), 0))])


def possible_partners(percent: int):
    """Of one block, the documents that share enough tokens with others, with these tokens."""

    def gather(table: pa.Table) -> pa.Table:
        head = table.filter(table["is_head"])["data"][0].as_py()
        ids, sizes = np.frombuffer(head, np.int64).reshape(2, -1)
        tokens, classes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)]
        rows = table.filter(pc.invert(table["is_head"]))
        for bucket, data in zip(rows["bucket"].to_pylist(), rows["data"].to_pylist()):
            n = len(data) // 9
            cell = np.frombuffer(data, np.uint64, n)
            # The bucket tells the bits that packing left out.
            tokens.append(cell ^ mix64(np.uint64([bucket])) << np.uint64(DOC_BITS))
            classes.append(np.frombuffer(data, np.uint8, n, 8 * n))
        tokens, classes = np.concatenate(tokens), np.concatenate(classes)
        owner = (tokens & np.uint64((1 << DOC_BITS) - 1)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        counts = np.bincount(owner, minlength=len(ids))
        ends = np.cumsum(counts)
        kept = np.flatnonzero((counts >= least_shared(sizes, percent)) & (counts > 0))
        parts = [order[ends[i] - counts[i] : ends[i]] for i in kept]
        return pa.table(
            [
                pa.array(ids[kept]),
                pa.array(sizes[kept]),
                pa.array([(tokens[p] >> np.uint64(DOC_BITS)).tobytes() for p in parts], pa.binary()),
                pa.array([classes[p].tobytes() for p in parts], pa.binary()),
            ],
            names=["set_id", "size", "tokens", "classes"],
        )

    return gather


def prefix(size: int, tokens: np.ndarray, classes: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The shared tokens in a set's prefix under an order: the set's other tokens come first, then
    the rarest ones, equals by a hash that differs by order."""
    wanted = size - int(least_shared(size, percent)) + 1 - (size - len(tokens))
    ranks = mix64(tokens + np.uint64(order * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) >> np.uint64(8) | classes.astype(np.uint64) << np.uint64(56)
    return tokens[np.argpartition(ranks, wanted - 1)[:wanted]] if wanted < len(tokens) else tokens


def prefix_rows(sets: DataFrame, percent: int) -> DataFrame:
    """(token, set_id) for the prefix of every set under the first order."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(i).to_pylist() for i in range(4))
            found = [(i, prefix(n, np.frombuffer(t, np.uint64), np.frombuffer(c, np.uint8), 0, percent)) for i, n, t, c in zip(*columns)]
            if found:
                ids = np.repeat(np.array([i for i, _ in found], np.int64), [len(p) for _, p in found])
                yield pa.record_batch([pa.array(np.concatenate([p for _, p in found]).view(np.int64)), pa.array(ids)], names=["token", "set_id"])

    return sets.select("set_id", "size", "tokens", "classes").mapInArrow(emit, "token bigint, set_id bigint")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share, as a square matrix."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shared = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    out = np.zeros((len(sets), len(sets)), np.float32)
    there = shared[column]
    row, column = row[there], place[column[there]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    columns = int(shared.sum())
    step = max(1, min(columns, (1 << 24) // len(sets)))
    for start in range(0, columns, step):  # 64 MB of the incidence matrix at most
        a, b = np.searchsorted(column, [start, start + step])
        there = np.zeros((len(sets), step), np.float32)
        there[row[a:b], column[a:b] - start] = 1
        out += there @ there.T
    return out


def spanning_links(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the first of its component under a symmetric boolean matrix."""
    label = np.arange(len(ids))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(ids)).min(1))
        least = least[least]
        if (least == label).all():
            break
        label = least
    other = label != np.arange(len(ids))
    return ids[other], ids[label[other]]


def similar_in_block(percent: int, orders: int):
    def compare(table: pa.Table) -> pa.Table:
        ids, sizes = table["set_id"].to_numpy(), table["size"].to_numpy()
        tokens = [np.frombuffer(t, np.uint64) for t in table["tokens"].to_pylist()]
        classes = [np.frombuffer(c, np.uint8) for c in table["classes"].to_pylist()]
        may = 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
        np.fill_diagonal(may, False)
        for order in range(orders):
            if may.any():
                may &= overlaps([prefix(n, t, c, order, percent) for n, t, c in zip(sizes, tokens, classes)]) > 0
        there = np.flatnonzero(may.any(1))
        if len(there):
            shared = overlaps([tokens[i] for i in there]).astype(np.int64)
            union = np.add.outer(sizes[there], sizes[there]) - shared
            a, b = spanning_links(may[np.ix_(there, there)] & (100 * shared >= percent * union), ids[there])
        else:
            a = b = np.zeros(0, np.int64)
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return compare


def similar_sets(docs: DataFrame, text: str, width: int = WIDTH, percent: int = PERCENT, orders: int = ORDERS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between set ids that connect all similar sets; not every similar pair is one."""
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = packed_tokens(docs, text, width, ranges).groupBy("bucket").applyInArrow(drop_single_tokens, "bucket int, block bigint, is_head boolean, data binary")
    sets = shared.groupBy("block").applyInArrow(possible_partners(percent), "set_id bigint, size bigint, tokens binary, classes binary")
    sets = saved(sets)

    postings = prefix_rows(sets, percent).distinct()
    hubs = postings.groupBy("token").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).filter("b != last")
    clusters = saved(components(postings.join(hubs, "token").select(F.col("set_id").alias("a"), "b")))
    parts = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))

    # Each two blocks of a cluster meet in one group; a set goes to all groups of its block.
    own = F.pmod(F.xxhash64("set_id"), "parts").cast("int")
    placed = (
        clusters.join(parts, "component")
        .select(F.col("node").alias("set_id"), "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("set_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    grouped = sets.dropDuplicates(["set_id"]).join(placed, "set_id").groupBy("component", "i", "j")
    return grouped.applyInArrow(similar_in_block(percent, orders), "a bigint, b bigint")


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """key, n_shingles and component_id of every row of `docs`: the least key that is reachable over
    pairs of documents whose shingle sets have a Jaccard similarity of `percent` or more.

    Null texts and texts without words have no shingles and stand alone. Rows that repeat a key
    are documents of their own. A row with a null key may link others but gives them no id. Other
    columns are ignored. `docs` must read the same rows in the same order each time, as a stored
    table does. The number of hash ranges follows spark.sql.shuffle.partitions."""
    rows = saved(set_table(docs, key, text, width))
    found = components(similar_sets(docs, text, width, percent))
    sets = rows.filter("set_id is not null").groupBy("set_id").agg(F.min(key).alias("least"))
    sets = sets.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "least", F.coalesce("component", "set_id").alias("component"))
    least = sets.groupBy("component").agg(F.min("least").alias("component_id"))
    named = sets.join(least, "component").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
