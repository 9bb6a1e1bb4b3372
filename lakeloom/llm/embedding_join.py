"""Cosine similarity join of embeddings by epsilon grid order, with exact results.

On the unit sphere a cosine of at least c is a distance of at most eps = sqrt(2 - 2c). Vectors are
sorted by the eps-wide grid cells of their leading principal coordinates and cut into blocks,
which are intervals of that order. Two blocks are joined only if their bounding boxes come within
eps, and a join halves its intervals again and again, skipping distant halves. What is left is
multiplied in single precision by its leading coordinates, with the length of the rest as one
more: by Cauchy-Schwarz that product is never below the cosine, so nothing is lost. Only rows that
reach the threshold there are multiplied in full and in double precision.

Blocks are stored once, and each task reads the two groups of blocks that it compares, so the disk
space follows the number of vectors, though the comparisons can grow with its square."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.llm.graph import components, saved
from lakeloom.llm.jaccard_join import spanning_links

AXES = 6  # principal coordinates of the bounding boxes; the first GRID of them make the cells
GRID = 3
BLOCK = 4096
LEAF = 1024
SAMPLE = 5000  # vectors that the axes are fitted on; they steer speed only


def principal_axes(rows: DataFrame, classes: DataFrame) -> np.ndarray:
    """The leading principal axes of a sample of distinct vectors: five eighths of them, at least AXES."""
    last = classes.orderBy("class").limit(SAMPLE).agg(F.max("class")).first()[0]
    sample = rows.filter(F.col("class") <= last).groupBy("class").agg(F.first("embedding").alias("embedding")).select("embedding")
    units = unit_rows(matrix(sample.toArrow().column(0).combine_chunks()))
    return np.linalg.eigh(units.T @ units)[1][:, ::-1][:, : max(AXES, units.shape[1] * 5 // 8)]


def matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)  # no overflow in squares
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def shortened(places: np.ndarray) -> np.ndarray:
    """Coordinates of unit vectors on some axes, and the length of what these leave out."""
    rest = np.sqrt(np.maximum(0, 1 - (places * places).sum(1, keepdims=True)))
    return np.hstack([places, rest]).astype(np.float32)


def apart(a: np.ndarray, b: np.ndarray, eps: float) -> bool:
    """Whether the bounding boxes of two sets of coordinates are more than eps apart."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float((gap * gap).sum()) > eps * eps * (1 + 1e-9)


def join_intervals(a, b, i: slice, j: slice, least: float, eps: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of the intervals i of a and j of b, and a matrix of which have a cosine of `least` or more; each pair once.
    a, b: unit vectors and their `shortened` coordinates. `same`: both are one interval."""
    short_a, short_b = a[1][i], b[1][j]
    if apart(short_a[:, :AXES], short_b[:, :AXES], eps + 1e-5):
        return
    if max(len(short_a), len(short_b)) <= LEAF:
        bound = short_a @ short_b.T
        least_bound = least - 1e-6 * (short_a.shape[1] + 10)  # more than single precision can be off
        if bound.max() >= least_bound:
            may = bound >= least_bound
            x, y = np.flatnonzero(may.any(1)), np.flatnonzero(may.any(0))
            linked = a[0][i][x] @ b[0][j][y].T >= least
            if same:
                linked &= np.less.outer(x, y)
            if linked.any():
                yield x + i.start, y + j.start, linked
        return
    halves = lambda s: (slice(s.start, m := (s.start + s.stop) // 2), slice(m, s.stop)) if s.stop - s.start > LEAF else (s,)
    for k, x in enumerate(halves(i)):
        for m, y in enumerate(halves(j)):
            if not same or k <= m:
                yield from join_intervals(a, b, x, y, least, eps, same and k == m)


def forest(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the first of its component under the links (a, b), which are positions in `ids`."""
    label = np.arange(len(ids))
    while True:
        least, low = label.copy(), np.minimum(label[a], label[b])
        for side in (a, b, label[a], label[b]):
            np.minimum.at(least, side, low)
        least = least[least]
        if (least == label).all():
            break
        label = least
    other = label != np.arange(len(ids))
    return ids[other], ids[label[other]]


def embedding_components(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", least: float = 0.9) -> DataFrame:
    """key, n_links, component_id and kept of every row of `vectors`.

    n_links counts the other rows at a cosine of `least` or more, in double precision; component_id
    is the least key reachable over such links, and kept is whether that is the row's own. Vectors
    that are null, empty, zero, or hold null or non-finite components link with nothing, others only
    with vectors of their length. Equal vectors are compared once. Other columns are ignored."""
    rows = vectors.select(F.col(key).alias("id"), F.col(embedding).alias("embedding"))
    if rows.schema["embedding"].dataType.elementType != T.FloatType():
        rows = rows.withColumn("embedding", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sound = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    found = rows.filter(~sound).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    for (length,) in rows.filter(sound).select(F.size("embedding")).distinct().collect():
        found = found.union(linked_vectors(rows.filter(sound & (F.size("embedding") == length)), least))
    return found.select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def linked_vectors(rows: DataFrame, least: float) -> DataFrame:
    """id, n_links and component_id of `rows` (id, embedding), whose vectors are sound and of one length."""
    # A class is one vector with all its copies. Only the blocks hold vectors; all else goes by the class.
    rows = rows.withColumn("class", F.xxhash64("embedding"))
    classes = saved(rows.groupBy("class").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")))
    axes, eps = principal_axes(rows, classes), float(np.sqrt(max(0.0, 2 - 2 * least)))
    blocks = saved(grid_blocks(rows, -(-classes.count() // BLOCK), axes, eps))
    found = saved(block_links(blocks, vector_type(rows), axes, eps, least))
    counts = found.filter("b is null").groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("others"))
    groups = components(found.filter("b is not null")).withColumnRenamed("node", "class")
    named = classes.join(counts, "class", "left").join(groups, "class", "left")
    named = named.select("class", "least", F.coalesce("component", "class").alias("component"), (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    least_ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least_ids, "component").select("class", "n_links", "component_id")
    return rows.select("id", "class").join(named, "class").select("id", "n_links", F.coalesce("component_id", "id").alias("component_id"))


def grid_blocks(rows: DataFrame, parts: int, axes: np.ndarray, eps: float) -> DataFrame:
    """Blocks of distinct vectors that follow each other in grid order, with their bounding boxes."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = matrix(batch.column(2))
                cell = np.floor(unit_rows(values) @ axes[:, :GRID] / eps).astype(np.int32)
                data = pa.array([v.tobytes() for v in values], pa.binary())
                yield pa.record_batch([*batch.columns[:2], data, *map(pa.array, cell.T)], names=["id", "n", "vector", *order])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, kept = TaskContext.get().partitionId() << 32, []
        for batch in (*batches, None):
            if batch is not None and batch.num_rows:
                kept.append(batch.select(["id", "n", "vector"]))
            table = pa.Table.from_batches(kept) if kept else None
            while table is not None and table.num_rows >= (BLOCK if batch is not None else 1):
                part, table = table.slice(0, BLOCK), table.slice(BLOCK)
                data = b"".join(part["vector"].to_pylist())
                place = unit_rows(np.frombuffer(data, kind).reshape(part.num_rows, -1)) @ axes[:, :AXES]
                row = [number, part["id"].to_numpy().tobytes(), part["n"].to_numpy().tobytes(), data, place.min(0).tolist(), place.max(0).tolist()]
                yield pa.record_batch([pa.array([x], t) for x, t in zip(row, types)], names=["block", "ids", "counts", "vectors", "low", "high"])
                number += 1
            kept = table.to_batches() if table is not None else []

    kind = vector_type(rows)
    order = [f"c{i}" for i in range(min(GRID, axes.shape[1]))]
    types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
    classes = rows.groupBy("embedding").agg(F.count(F.lit(1)).alias("n")).select(F.xxhash64("embedding").alias("id"), "n", "embedding")
    placed = classes.mapInArrow(cells, "id bigint, n bigint, vector binary, " + ", ".join(f"{c} int" for c in order))
    placed = placed.repartitionByRange(parts, *order, "id").sortWithinPartitions(*order, "id")
    return placed.mapInArrow(cut, "block bigint, ids binary, counts binary, vectors binary, low array<double>, high array<double>")


def vector_type(rows: DataFrame) -> type:
    return np.float32 if rows.schema["embedding"].dataType.elementType == T.FloatType() else np.float64


def block_links(blocks: DataFrame, kind: type, axes: np.ndarray, eps: float, least: float) -> DataFrame:
    """From each two near blocks: (a, null, n), the rows linked to a, and links (a, b, null) that
    connect what is linked."""
    side = lambda s: blocks.select(*[F.col(c).alias(s + c) for c in blocks.columns])
    gaps = F.transform(F.arrays_zip("alow", "ahigh", "blow", "bhigh"), lambda x: F.greatest(F.lit(0.0), x.alow - x.bhigh, x.blow - x.ahigh))
    near = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g) <= eps * eps * (1 + 1e-9)
    # Every two partitions of stored blocks meet in a task that reads both: no vector is shuffled.
    both = side("a").hint("shuffle_replicate_nl").join(side("b"), (F.col("ablock") <= F.col("bblock")) & near)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                read = lambda name, kind: np.frombuffer(batch.column(name)[k].as_buffer(), kind)
                same = batch.column("ablock")[k] == batch.column("bblock")[k]
                ids, counts, sides = [], [], []
                for s in "a" if same else "ab":
                    ids.append(read(s + "ids", np.int64))
                    counts.append(read(s + "counts", np.int64))
                    units = unit_rows(read(s + "vectors", kind).reshape(len(ids[-1]), -1))
                    sides.append((units, shortened(units @ axes)))
                nodes, weights = np.concatenate(ids), np.concatenate(counts)
                others, start = np.zeros(len(nodes), np.int64), len(nodes) - len(ids[-1])
                links = [(np.zeros(0, np.int64),) * 2]
                for x, y, linked in join_intervals(sides[0], sides[-1], slice(0, len(ids[0])), slice(0, len(ids[-1])), least, eps, same):
                    y = y + start
                    others[x] += linked @ weights[y]
                    others[y] += weights[x] @ linked
                    square = np.zeros((len(x) + len(y),) * 2, bool)
                    square[: len(x), len(x) :], square[len(x) :, : len(x)] = linked, linked.T
                    links.append(spanning_links(square, np.concatenate([x, y])))
                a, b = forest(*map(np.concatenate, zip(*links)), nodes)
                known = np.flatnonzero(others)
                none = lambda n: pa.nulls(n, pa.int64())
                yield pa.record_batch(
                    [
                        pa.array(np.concatenate([nodes[known], a])),
                        pa.concat_arrays([none(len(known)), pa.array(b)]),
                        pa.concat_arrays([pa.array(others[known]), none(len(a))]),
                    ],
                    names=["a", "b", "n"],
                )

    return both.select("ablock", "aids", "acounts", "avectors", "bblock", "bids", "bcounts", "bvectors").mapInArrow(compare, "a bigint, b bigint, n bigint")
