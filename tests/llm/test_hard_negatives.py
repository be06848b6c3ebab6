"""Hard negatives against a plain search over all rows; vectors are made up for the tests."""

from __future__ import annotations

import random

import ledgerspark.llm.vectors as shared
from ledgerspark.llm.hard_negatives import hard_negatives

SCHEMA = "id long, label long, vector array<double>, positive_id string, slot string"


def plain_negatives(rows, anchors, positives, negatives):
    def score(a, b):
        return int(sum(x * y for x, y in zip(a, b)))

    found = set()
    for anchor in anchors:
        own_label, vector = rows[anchor]
        scored = [(-score(vector, v), i, label) for i, (label, v) in rows.items()]
        near = sorted((s, i) for s, i, label in scored if label == own_label and i != anchor)
        for best, positive in near[:positives]:
            fits = sorted(
                (s, i) for s, i, label in scored if label != own_label and 50 * -best <= 100 * -s <= 95 * -best
            )
            for rank, (s, i) in enumerate(fits[:negatives], 1):
                found.add((anchor, positive, rank, i, -best, -s))
    return found


def frame(spark, rows):
    return spark.createDataFrame([(i, *row, "x", "y") for i, row in rows], SCHEMA)


def test_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr(shared, "GROUP_BYTES", 8 * 4 * 8)  # several groups of anchors
    rng = random.Random(8)
    rows = {}
    for i in range(900):
        label = rng.randrange(4) if i % 3 else 0
        vector = [float(rng.randrange(-6, 30 if d == label else 8)) for d in range(8)]
        rows[i] = (label, rng.choice([vector, vector[:5]]))
    rows |= {i: (0, [9.0] * 8) for i in range(900, 960)}  # copies
    rows |= {960: (1, [9.0] * 8), 961: (2, [0.0] * 8), 962: (0, [-5.0] * 8), 963: (7, [1.0] * 8)}
    anchors = [0, 1, 2, 3, 4, 5, 900, 910, 960, 961, 962, 963]
    odd = [(1_000, (None, [99.0] * 8)), (1_001, (1, None)), (1_002, (1, [None] * 8)), (None, (1, [99.0] * 8))]
    odd += [(1_003, (1, [float("nan")] * 8)), (5, rows[5]), (900, (6, [99.0] * 8))]
    vectors = frame(spark, [*rows.items(), *odd]).repartition(3)
    found = hard_negatives(vectors, vectors.where(vectors.id.isin(anchors)))
    assert set(map(tuple, found.collect())) == plain_negatives(rows, anchors, 5, 3)


def test_no_anchors(spark):
    vectors = frame(spark, [(1, (1, [1.0])), (2, (None, [1.0]))])
    assert hard_negatives(vectors, vectors.where("id = 2")).count() == 0
    assert hard_negatives(vectors, vectors).count() == 0
    assert hard_negatives(vectors.limit(0), vectors).count() == 0
