"""Hard negatives against a search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm import hard_negatives
from payrisk.llm.hard_negatives import hard_negatives as mine

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute(rows, every, positives=5, negatives=5):
    usable = {(i, tuple(np.floor(256 * np.array(v, np.float32).astype(float)).astype(int).tolist()), label) for i, v, label, *_ in rows
              if None not in (i, v, label) and None not in v and np.isfinite(v).all()}

    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    out = []
    anchors = {}
    for i, v, label in sorted(usable, key=lambda r: (r[0], r[2])):
        if i % every == 0:
            anchors.setdefault(i, (v, label))
    for i, (v, label) in anchors.items():
        ranked = sorted(((-score(v, w), j, other) for j, w, other in usable))
        for good, j, _ in [r for r in ranked if r[2] == label and r[1] != i][:positives]:
            fit = [r for r in ranked if r[2] != label and 80 * -good <= 100 * -r[0] <= 100 * -good][:negatives]
            out += [(i, j, rank, k, -good, -bad) for rank, (bad, k, _) in enumerate(fit, 1)]
    return sorted(out)


def made_up(count, width, spread, seed=1):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, width))
    rows = [(i, (centres[i % 6] + spread * random.normal(size=width)).tolist(), int(i % 6 if i % 5 else i % 4), "x") for i in range(count)]
    return [(i, [float(np.float32(x / 4)) for x in v], label, s) for i, v, label, s in rows]


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_lists_give_what_all_pairs_give(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "STRIDE", 16)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 50)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ANCHORS", 4)
    rows = made_up(600, 8, spread)
    got = mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 7 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, 7)


def test_odd_rows_ties_and_repeats(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1, "x"), (None, [1.0, 0.0], 1, "x"), (3, None, 1, "x"), (4, [1.0, None], 1, "x"), (5, [1.0, 0.0], None, "x"),
            (6, [nan, 1.0], 2, "x"), (7, [inf, 1.0], 2, "x"), (8, [], 1, "x"), (9, [0.5], 1, "x"), (9, [0.5], 1, "x"),
            *[(i, [0.9, 0.1], 1 + i % 2, "x") for i in range(11, 39)], (50, [-1.0, 0.0], 3, "x"), (51, [-2.0, 0.0], 3, "x"),
            (60, [30000.0, 0.0], 4, "x"), (61, [3e7, 1.0], 4, "x"), (62, [3e7, -1.0], 5, "x")]
    got = mine(spark.createDataFrame(rows, SCHEMA).repartition(2), F.col("vec_id") % 10 == 0)
    want = brute(rows, 10)
    assert want and sorted(map(tuple, got.collect())) == want
    assert mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_close_clusters_leave_most_of_the_list_unread(monkeypatch):
    rows = made_up(3000, 8, 0.05)
    vectors = np.floor(256 * np.array([v for _, v, *_ in rows])).astype(np.int64)
    ids, labels = np.arange(3000), np.array([r[2] for r in rows])
    count = len(ids[::10])
    asks = hard_negatives.Asks(ids[::10], labels[::10], vectors[::10], np.arange(count), np.zeros(count, np.int32),
                               np.full(count, hard_negatives.NONE), np.full(count, 1 << 60), True, 5)
    results, read = hard_negatives.Results(asks), []
    add = results.add
    monkeypatch.setattr(results, "add", lambda rows, scores, *rest: (read.append(scores.size), add(rows, scores, *rest)))
    monkeypatch.setattr(hard_negatives, "STRIDE", 64)
    hard_negatives.walk_lists(results, hard_negatives.cluster_anchors(asks.vectors), ids, labels, vectors)
    assert sum(read) < 0.5 * count * len(ids)
