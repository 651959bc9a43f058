import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelake.llm.hard_negatives import SortedLists, mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, shard int"


def by_hand(rows, every, positives=5, negatives=10):
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, *_ in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in rows.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in rows.items() if i != a and len(w) == len(v))
        for p, pid, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a, pid, rank, nid, -p, -s) for rank, (s, nid, _) in enumerate(fits, 1)]
    return sorted(out)


def made(rng, n, dims, labels):
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(labels)]
    rows = []
    for i in range(n):
        label = rng.randrange(labels)
        v = [0.3 * c + rng.gauss(0, 0.3) for c in centres[label]]
        rows.append((i, v, label if rng.random() < 0.8 else rng.randrange(labels), "x", 1))
    return rows


@pytest.mark.parametrize("tile", [64, 100000])
def test_equals_search_by_hand(spark, tile):
    rng = random.Random(3)
    rows = made(rng, 400, 6, 4)
    rows += [(1000 + i, rows[0][1], i % 3, None, None) for i in range(150)]      # one very common vector: ties
    rows += [(2000, None, 1, "", 0), (2001, [1.0, None] * 3, 1, "", 0), (2002, [float("nan")] * 6, 1, "", 0),
             (2003, [float("inf")] * 6, 1, "", 0), (2004, [0.5] * 6, None, "", 0), (None, [0.5] * 6, 1, "", 0),
             (2010, [0.0] * 6, 1, "", 0), (2020, [], 1, "", 0), (2021, [], 1, "", 0), (2022, [], 2, "", 0),
             (2030, [0.5, 0.2], 1, "", 0), (2031, [0.5, 0.1], 1, "", 0), (2032, [0.3, 0.1], 2, "", 0)]
    frame = spark.createDataFrame(rows + rows[:20], SCHEMA)
    out = mine_negatives(frame, F.col("id") % 10 == 0, tile_rows=tile, tile_anchors=tile)
    assert out.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == by_hand(rows, 10) and len(got) > 1000


def test_no_rows(spark):
    assert mine_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0


def test_reading_stops_before_all_rows_are_met():
    rng = np.random.default_rng(1)
    rows = rng.integers(-20, 20, (5000, 3))
    rows[:5] = 100
    lists = SortedLists(np.arange(5000), rows)
    scored = []
    lists.values = type("Counted", (), {"__getitem__": lambda self, at, v=lists.values: scored.extend(at) or v[at]})()
    ((ids, scores),) = lists.best(np.array([5, 7, 3]), np.ones(5000, bool), [(0, 10**6)], 5)
    assert list(ids) == [0, 1, 2, 3, 4] and set(scores) == {1500}
    assert len(scored) < 200


def test_large_components_are_exact():
    big = 1 << 25
    lists = SortedLists(np.arange(3), np.array([[big, 1], [big, 2], [big, 0]]))
    ((ids, scores),) = lists.best(np.array([big, 1]), np.ones(3, bool), [(0, 1 << 62)], 2)
    assert list(ids) == [1, 0] and list(scores) == [big * big + 2, big * big + 1]
