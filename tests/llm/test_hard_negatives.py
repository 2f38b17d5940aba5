import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from camwatch.llm import hard_negatives
from camwatch.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, rows int"


def by_hand(rows, every):
    kept = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, label, v in rows}
    for a in sorted(i for i in kept if i % every == 0):
        label, vector = kept[a]
        scored = sorted((-int(vector @ v), i, other) for i, (other, v) in kept.items() if i != a)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, i) for s, i, other in scored if other != label and 30 * -positive <= 100 * -s <= 90 * -positive]
            for rank, (s, i) in enumerate(near[:10], 1):
                yield a, p, rank, i, -positive, -s


def mine(spark, rows, every=10):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return sorted(map(tuple, mine_hard_negatives(df, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("tree_rows, leaf_rows, anchors", [(2048, 64, 512), (50, 4, 7)])
def test_equals_a_scan_of_all_rows(spark, monkeypatch, tree_rows, leaf_rows, anchors):
    for name, value in {"TREE_ROWS": tree_rows, "LEAF_ROWS": leaf_rows, "ANCHORS": anchors}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(5, 6))
    # Half of the rows have one label, and coarse steps give many ties.
    rows = [(i, int(draw.choice(5, p=[.5, .2, .1, .1, .1])), None) for i in range(400)]
    rows = [(i, label, (np.round(4 * (centres[label] + draw.normal(size=6))) / 8).tolist()) for i, label, _ in rows]
    expected = sorted(by_hand(rows, 10))
    assert len(expected) > 500
    assert mine(spark, random.Random(1).sample(rows, len(rows))) == expected


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, 1, [1.0, 0.5]), (1, 1, [1.0, 0.25]), (2, 2, [0.5, 0.25]), (3, 2, [0.25, 0.5]), (10, 1, [-1.0, -1.0]),
            (20, 3, [0.0, 0.0])]
    odd = [(30, None, [1.0, 1.0]), (40, 1, None), (50, 1, [None, 1.0]), (60, 2, [nan, 1.0]), (70, 2, [inf, 1.0]),
           (None, 2, [1.0, 1.0]), (0, 1, [1.0, 0.5])]
    expected = sorted(by_hand(good, 10))
    assert expected and mine(spark, good + odd) == expected
    # A shorter vector counts as ending in zeros.
    assert mine(spark, good + [(4, 2, [0.5])]) == sorted(by_hand(good + [(4, 2, [0.5, 0.0])], 10))
    large = [(i, label, [x * 2.0 ** 18 for x in v]) for i, label, v in good]
    assert mine(spark, large) == sorted(by_hand(large, 10))


def test_no_rows(spark):
    assert mine(spark, []) == mine(spark, [(0, 1, [1.0])]) == mine(spark, [(0, None, [1.0])]) == []


def test_anchors_open_each_leaf_together(monkeypatch):
    draw = np.random.default_rng(5)
    points, anchors = draw.integers(-9, 9, (2000, 4)), draw.integers(-9, 9, (300, 4))
    ids, labels = draw.permutation(2000), draw.integers(0, 3, 2000)
    opened = []
    monkeypatch.setattr(hard_negatives.Lists, "add", lambda self, *rows, add=hard_negatives.Lists.add: opened.append(add(self, *rows)))
    lists = hard_negatives.Lists(np.full(300, 2), np.tile([-50, 20], 300), np.tile([10, 90], 300), 7)
    hard_negatives.Tree(ids, labels, points).search(anchors, lists, lambda i, label, anchor: label != anchor % 3)
    assert len(opened) <= -(-2000 // hard_negatives.LEAF_ROWS)
    for a, (low, high) in [(a, band) for a in range(300) for band in ((-50, 10), (20, 90))]:
        found = [(s, i) for s, i, label in zip(-(points @ anchors[a]), ids, labels) if label != a % 3 and low <= -s <= high]
        at = 2 * a + (low > 0)
        kept = lists.ids[at] != hard_negatives.MOST
        assert list(zip(-lists.scores[at][kept], lists.ids[at][kept])) == sorted(found)[:7]
