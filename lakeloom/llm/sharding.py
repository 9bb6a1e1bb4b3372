"""Shuffling rows into shards by a permutation that can be computed for any row.

Rows are numbered in the order of key columns. A Feistel network, a few rounds that each mix one
half of a number into the other, permutes the numbers below a power of four; a number that lands
outside the table is sent on until it lands inside (cycle walking), which leaves a permutation of the
table's own row numbers. The place found is dealt to the shards like cards, so the shards' sizes
differ by one row at most. Neither the order nor the shards depend on how the table was split, and
`row_numbers_at` gives the row behind any slot, so that a reader can go on from where it stopped."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.graph import saved
from lakeloom.llm.words import mix64

ROUNDS = 6
TASK_ROWS = 33  # bits below the task's number in monotonically_increasing_id


def permuted(numbers: np.ndarray, total: int, seed: int, back: bool = False) -> np.ndarray:
    """Places of `numbers`, all of 0 to total - 1, in the seed's permutation of these; with `back`,
    the numbers at such places."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix64(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix64(np.array([seed % (1 << 64)], np.uint64)))
    out = np.array(numbers, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for key in keys[::-1] if back else keys:
            if back:
                left, right = right ^ (mix64(left + key) & low), left
            else:
                left, right = right, left ^ (mix64(right + key) & low)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def row_numbers_at(shard: int, slots: np.ndarray, total: int, shards: int, seed: int = 0) -> np.ndarray:
    """Numbers of the rows in these slots of a shard, of a table of `total` rows."""
    return permuted(np.asarray(slots, np.int64) * shards + shard, total, seed, back=True)


def shard_rows(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """`rows` with `row_number` (from 0, in the order of the columns `order`, nulls first), `shard` and
    `slot` (from 0 without gaps in each shard); columns so named are replaced.

    Rows that are equal in `order` follow each other in any order. They may be a large part of the
    table, as they are split over tasks too. An empty table gives none."""
    tied = rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("tie"))
    keys = [F.col(f"row.`{c}`") for c in order] + [F.col("tie")]
    sorted_rows = tied.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = saved(sorted_rows.select("row", F.monotonically_increasing_id().alias("at")))
    # One count a task, so the driver only learns where each task's rows begin.
    counts = dict(placed.groupBy(F.shiftright("at", TASK_ROWS).alias("task")).count().collect())
    tasks = sorted(counts)
    first = np.zeros(max(tasks, default=-1) + 1, np.int64)
    first[tasks] = [0, *accumulate(counts[t] for t in tasks)][:-1]
    total = sum(counts.values())

    @F.pandas_udf("row_number long, shard int, slot long")
    def place(at: pd.Series) -> pd.DataFrame:
        at = at.to_numpy()
        numbers = first[at >> TASK_ROWS] + (at & ((1 << TASK_ROWS) - 1))
        places = permuted(numbers, total, seed)
        return pd.DataFrame({"row_number": numbers, "shard": (places % shards).astype(np.int32), "slot": places // shards})

    kept = [f"row.`{c}`" for c in rows.columns if c not in ("row_number", "shard", "slot")]
    return placed.withColumn("place", place("at")).select(*kept, "place.row_number", "place.shard", "place.slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write what `shard_rows` returned to one folder per shard, whose files hold its rows by slot when
    read in order of their names. A shard may be split over several tasks."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
