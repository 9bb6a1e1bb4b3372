from collections import defaultdict

import numpy as np
import pytest

from lakeloom.llm import sharding


@pytest.mark.parametrize("total", [1, 2, 3, 24, 1000, 4097])
def test_places_are_a_permutation_that_can_be_undone(total):
    numbers = np.arange(total)
    places = sharding.permuted(numbers, total, seed=5)
    assert sorted(places) == numbers.tolist()
    assert (sharding.permuted(places, total, seed=5, back=True) == numbers).all()


def test_the_shuffle_leaves_no_trace_of_the_order():
    places = sharding.permuted(np.arange(100_000), 100_000, seed=1)
    assert abs(np.corrcoef(np.arange(100_000), places)[0, 1]) < 0.02
    assert abs((np.diff(places) > 0).mean() - 0.5) < 0.01 and (places != sharding.permuted(np.arange(100_000), 100_000, seed=2)).mean() > 0.999


def test_rows_are_dealt_evenly_whatever_the_partitions(spark):
    data = [(i, f"t{i}", "old") for i in range(500)] + [(7, "copy", "old")] * 300 + [(None, None, None)] * 5
    rows = spark.createDataFrame(data, "id long, text string, shard string")
    dealt = [sharding.shard_rows(rows.repartition(n), ["id", "text"], 24, seed=3) for n in (1, 7)]
    found = [sorted(map(str, d.collect())) for d in dealt]
    assert found[0] == found[1] and dealt[0].columns == ["id", "text", "row_number", "shard", "slot"]
    slots = defaultdict(list)
    for r in dealt[0].collect():
        slots[r.shard].append(r.slot)
        assert sharding.row_numbers_at(r.shard, [r.slot], len(data), 24, seed=3) == [r.row_number]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(data) // 24, len(data) // 24 + 1} and len(slots) == 24
    ordered = [r.id for r in sorted(dealt[0].collect(), key=lambda r: r.row_number)]
    assert ordered == sorted((d[0] for d in data), key=lambda i: -1 if i is None else i)


def test_empty_tables_and_fewer_rows_than_shards(spark):
    rows = spark.range(3)
    assert sharding.shard_rows(rows.filter("false"), ["id"], 24).count() == 0
    assert len({r.shard for r in sharding.shard_rows(rows, ["id"], 24).collect()}) == 3


def test_written_shards_hold_their_rows_by_slot(spark, tmp_path):
    path = str(tmp_path / "shards")
    sharding.write_shards(sharding.shard_rows(spark.range(1000).repartition(3), ["id"], 4), path)
    for shard in range(4):
        slots = []
        for file in sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet")):
            slots += [r.slot for r in spark.read.parquet(str(file)).collect()]
        assert slots == list(range(250))
