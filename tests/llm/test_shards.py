"""Shards hold every record once, in slots without gaps, and move few when one is added.

All records are made up for the tests.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm.shards import read_shards, rendezvous_shard, write_shards


def test_written_shards(spark, scratch_dir):
    # A third of the rows share one key, some have none, and two columns clash.
    rows = [(i if i % 3 else None if i % 2 else 7, f"text {i % 50}", "x", i) for i in range(3_000)]
    rows += [(1, None, None, None), (1, None, None, None)]
    schema = "doc_id long, text string, Shard string, slot int"
    records = spark.createDataFrame(rows, schema).repartition(5)
    write_shards(records, f"{scratch_dir}/shards", [1, 2, 1])
    found = read_shards(spark, f"{scratch_dir}/shards")
    assert found.columns == ["doc_id", "text", "shard", "slot"]
    slots, of_key = defaultdict(list), defaultdict(set)
    for row in (found := found.collect()):
        slots[row.shard].append(row.slot)
        of_key[row.doc_id].add(row.shard)
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())
    assert all(len(shards) == 1 for shards in of_key.values())
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r[0], r[1]) for r in rows)


def test_no_records(spark, scratch_dir):
    write_shards(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/none", [1.0])
    found = read_shards(spark, f"{scratch_dir}/none")
    assert found.columns == ["doc_id", "text", "shard", "slot"]
    assert found.count() == 0


@pytest.mark.parametrize("weights", [[1.0] * 16, [1.0, 3.0, 0.5, 2.0]])
def test_few_records_move(spark, weights):
    keys = spark.range(40_000)
    grown = [*weights, 1.0]
    both = keys.select(
        rendezvous_shard("id", weights).alias("old"), rendezvous_shard(F.col("id"), grown).alias("new")
    ).collect()
    assert all(row.new in (row.old, len(weights)) for row in both)
    for shards, found in ((weights, [r.old for r in both]), (grown, [r.new for r in both])):
        share = Counter(found)
        for shard, weight in enumerate(shards):
            expected = len(both) * weight / sum(shards)
            assert abs(share[shard] - expected) < 5 * expected**0.5
    with pytest.raises(ValueError):
        rendezvous_shard("id", [1.0, 0.0])
