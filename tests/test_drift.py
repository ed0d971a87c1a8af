"""Distances between two sets of rows against a plain computation."""

import random
import statistics

import pytest

from reelscore.operators.drift import drift_report

COLUMNS = ["flag", "amount", "same"]


def made_up(seed: int, n: int) -> list:
    draw = random.Random(seed)
    return [(float(draw.random() < 0.2 * seed), draw.gauss(seed, 3) if draw.random() < 0.6 else 1.0000004, 5.0) for _ in range(n)]


def test_distances_match_a_plain_computation(spark):
    a, b = made_up(1, 700), made_up(2, 300)
    frames = [spark.createDataFrame(rows, ", ".join(f"{c} double" for c in COLUMNS)).repartition(3) for rows in (a, b)]
    got, swapped = ({r["feature"]: r for r in drift_report(*pair, COLUMNS).collect()} for pair in (frames, frames[::-1]))
    for i, c in enumerate(COLUMNS):
        x, y = ([round(r[i], 6) for r in rows] for rows in (a, b))
        distance = max(abs(sum(v <= at for v in x) / len(x) - sum(v <= at for v in y) / len(y)) for at in {*x, *y})
        assert got[c]["distance"] == pytest.approx(distance) == swapped[c]["distance"]
        assert (got[c]["position"], got[c]["n_stored"], got[c]["n_delivered"]) == (i + 1, 700, 300)
        assert got[c]["stored_mean"] == pytest.approx(statistics.fmean(r[i] for r in a))
        assert got[c]["delivered_mean"] == pytest.approx(statistics.fmean(r[i] for r in b))
    assert got["flag"]["distance"] == pytest.approx(abs(got["flag"]["stored_mean"] - got["flag"]["delivered_mean"]))


def test_flags_counted_together_give_the_same_report(spark):
    values = [0.0, 1.0, 1.0, 0.0, 1.0, 2.0, 0.5]  # the last two are no flags
    sides = [[(float(i % k == 0), values[i % n], i / 7) for i in range(200)] for k, n in ((3, 7), (5, 5))]
    frames = [spark.createDataFrame(rows, "a double, b double, amount double").repartition(3) for rows in sides]
    columns = ["a", "amount", "b"]
    alone, together = ([tuple(r) for r in drift_report(*frames, columns, flags).orderBy("position").collect()] for flags in ([], ["a", "b"]))
    assert [r[:4] for r in together] == [r[:4] for r in alone] == [(i + 1, c, 200, 200) for i, c in enumerate(columns)]
    for got, want in zip(together, alone):
        assert got[4:] == pytest.approx(want[4:])


def test_a_side_without_rows(spark):
    some = spark.createDataFrame(made_up(1, 5), ", ".join(f"{c} double" for c in COLUMNS))
    for pair in ((some, some.limit(0)), (some.limit(0), some), (some.limit(0), some.limit(0))):
        rows = drift_report(*pair, COLUMNS).collect()
        assert len(rows) == 3 and all(r["distance"] is None for r in rows)
        assert all((r["stored_mean"] is None) == (r["n_stored"] == 0) for r in rows)
