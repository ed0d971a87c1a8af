"""Hard negatives against a plain search over all rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscore.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<bigint>, label int, id string, tree int"


def brute_force(rows, step, positives=5, negatives=3, low=50, high=95):
    """``rows`` of (id, vector, label); ties by id."""
    found = set()
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, vector, label in rows:
        if anchor % step:
            continue
        scored = sorted((-score(vector, v), i, other) for i, v, other in rows if i != anchor)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p]
            found |= {(anchor, i, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fits[:negatives])}
    return found


def found_by(df):
    return {(r["anchor_id"], r["positive_id"], r["rank"], r["negative_id"], r["positive_score"], r["negative_score"]) for r in df.collect()}


@pytest.mark.parametrize("spread, offset", [(3, 0), (100, 40), (1_000_000, 0)])
def test_matches_plain_search(spark, monkeypatch, spread, offset):
    """Small numbers tie often; large ones need wider number types."""
    monkeypatch.setattr(hn, "MIN_TREE_ROWS", 100)
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 20)
    draw = random.Random(spread)
    rows = [(i, [draw.randint(-spread, spread) + offset for _ in range(6)], draw.choice([1, 1, 2, 3])) for i in range(400)]
    rows += [(i, rows[7][1], 2) for i in range(400, 480)]  # copies of one vector
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    assert found_by(hn.hard_negatives(df, F.col("vec_id") % 9 == 0)) == brute_force(rows, 9)


def test_odd_rows(spark):
    rows = [(0, [3, 4], 1), (1, [3], 1), (2, [2, 4, 9], 2), (4, [], 2), (5, [1 << 40, 1], 3), (10, [2, 3], 1)]
    odd = [(3, None, 1), (6, [1, None], 1), (7, [5, 5], None), (None, [9, 9], 1), (0, [9, 9], 2), rows[1]]
    df = spark.createDataFrame([(*r, "x", 0) for r in rows + odd], SCHEMA)
    bounded = [(i, [min(x, hn.MAX_COMPONENT) for x in v], label) for i, v, label in rows]
    assert found_by(hn.hard_negatives(df, F.col("vec_id") % 5 == 0)) == brute_force(bounded, 5)


def test_no_rows_or_no_anchors(spark):
    df = spark.createDataFrame([(1, [1, 2], 1, "x", 0)], SCHEMA)
    assert hn.hard_negatives(df.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert hn.hard_negatives(df, F.col("vec_id") % 5 == 0).count() == 0


def test_tree_leaves_out_boxes(monkeypatch):
    """Rows in tight clusters: most leaves are never opened, and results stay right."""
    monkeypatch.setattr(hn, "LEAF_ROWS", 16)
    draw = np.random.default_rng(3)
    centres = draw.integers(-100, 100, (40, 5))
    vectors = (np.repeat(centres, 100, 0) + draw.integers(-2, 3, (4000, 5))).astype(np.float64)
    ids, labels = np.arange(4000), np.zeros(4000, np.int64)
    tree = hn.RTree(ids, labels, vectors)

    class Opened(np.ndarray):
        """Counts the rows whose scores are computed."""

        rows = 0

        def __getitem__(self, key):
            if isinstance(key, slice):
                Opened.rows += key.stop - key.start
            return np.asarray(super().__getitem__(key))

    tree.vectors = tree.vectors.view(Opened)
    window = np.full((1, 1), 1e9)
    got = [(row, score) for _, _, row, score in tree.best(np.array([0]), labels[:1], vectors[:1], -window, window, 5, True)]
    scores = vectors @ vectors[0]
    best = [i for i in np.lexsort((ids, -scores)) if i][:5]
    assert sorted(got) == sorted((i, scores[i]) for i in best)
    assert Opened.rows < 1000
