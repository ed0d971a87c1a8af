"""Splits: exact sizes, balance, and independence from partitioning."""

import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelscore.operators import cuts, ranking, scaling, splits
from reelscore.operators.profiling import histogram
from reelscore.plans import splits as plans
from reelscore.sources.tables import read_table
from reelscore.sources.split_files import split_counts, write_split_halves
from tests.helpers import data_dir


def test_rank_within_matches_plain_window(spark):
    # A heavy group (user 1) holds a third of the rows.
    rows = [(i, 1 if i % 3 == 0 else i % 17, (i * 7919) % 100003) for i in range(3000)]
    df = spark.createDataFrame(rows, "line_no long, user_id long, k long")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("k", "line_no")))
    for slice_rows in (100, 300, 10_000):  # all users are cut into slices, only the heavy one, none
        got = ranking.rank_within(df, "k", "user_id", tiebreak=["line_no"], slice_rows=slice_rows)
        assert sorted(got.collect()) == sorted(want.collect())


def test_positions_follow_total_order(spark):
    df = spark.createDataFrame([(i, (i * 31) % 7, i % 5) for i in range(500)], "line_no long, a long, b long")
    got = ranking.positions(df, [F.col("a"), F.col("b"), F.col("line_no")], partitions=4)
    want = sorted(df.collect(), key=lambda r: (r.a, r.b, r.line_no))
    assert [r.line_no for r in got.orderBy("pos").collect()] == [r.line_no for r in want]
    assert [r.pos for r in got.orderBy("pos").collect()] == list(range(1, 501))


def test_positional_folds_do_not_depend_on_partitioning(spark):
    lines = read_table(spark, data_dir("sf0.001"), "ratings").select("line_no")
    a = splits.positional_folds(lines, 5).collect()
    b = splits.positional_folds(lines.repartition(7), 5).collect()
    assert sorted(a) == sorted(b)
    sizes = [r["count"] for r in splits.positional_folds(lines, 5).groupBy("fold").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == lines.count()


def test_stratified_split_sizes_are_exact(spark):
    units = spark.createDataFrame([(i, 1 if i % 10 < 6 else 0) for i in range(1003)], "line_no long, liked int")
    s = splits.stratified_split(units)
    n_test = s.where("side = 'test'").count()
    assert n_test == math.ceil(0.2 * 1003)
    by = {(r.liked, r.side): r["count"] for r in s.groupBy("liked", "side").count().collect()}
    n_train = 1003 - n_test
    assert by[(1, "train")] + by[(0, "train")] == n_train
    for c, n_c in ((1, 602), (0, 401)):
        assert abs(by[(c, "train")] - n_train * n_c / 1003) < 1
    again = splits.stratified_split(units.repartition(5))
    assert sorted(s.collect()) == sorted(again.collect())


def test_stratified_folds_are_balanced(spark):
    units = spark.createDataFrame([(i, i % 3 == 0) for i in range(997)], "line_no long, liked boolean")
    units = units.withColumn("liked", F.col("liked").cast("int"))
    f = splits.stratified_folds(units, 5)
    per = {(r.liked, r.fold): r["count"] for r in f.groupBy("liked", "fold").count().collect()}
    for c in (0, 1):
        n_c = units.where(F.col("liked") == c).count()
        assert all(per[(c, k)] in (n_c // 5, -(-n_c // 5)) for k in range(1, 6))
    totals = [sum(per[(c, k)] for c in (0, 1)) for k in range(1, 6)]
    assert max(totals) - min(totals) <= 1


def test_holdout_cap_is_global(spark):
    rows = [(i, i % 4) for i in range(1, 201)]
    lines = spark.createDataFrame(rows, "line_no long, user_id long")
    h = splits.per_user_holdout(lines, 1, 10, 25)
    test = h.where("side = 'test'").orderBy("line_no").collect()
    assert len(test) == 25 and [r.line_no for r in test] == list(range(1, 26))


def test_histogram_counts_and_single_value(spark):
    df = spark.createDataFrame([(v,) for v in [7, 7, 8, 30, 73]], "x int")
    h = histogram(df, "x", 30).collect()
    assert len(h) == 30 and sum(r.n for r in h) == 5 and h[-1].n == 1 and h[0].n == 3
    one = histogram(spark.createDataFrame([(5,), (5,)], "x int"), "x", 50).collect()
    assert [r.bin for r in one if r.n] == [26] and one[0].lower == 4.5


def test_rows_at_finds_exact_positions(spark):
    # Few values of the leading column, so that slices hold ties, and both ends of its range.
    rows = [((i * 7919) % 13 * 2**59 - 2**62, i) for i in range(2000)] + [(-(2**63), 5000), (2**63 - 1, 5001)]
    df = spark.createDataFrame(rows, "h long, k long").repartition(5)
    places = [1, 2, 777, 778, 1500, 2002]
    found = cuts.rows_at(df, ["h", "k"], places, sorted_rows=50)
    assert found == {place: sorted(rows)[place - 1] for place in places}
    for place in places:
        assert df.where(cuts.up_to(["h", "k"], found[place])).count() == place


def test_passes_do_not_grow_with_the_number_of_cuts(spark, monkeypatch):
    passes, refined = [], cuts._refined
    monkeypatch.setattr(cuts, "_refined", lambda *args: passes.append(1) or refined(*args))
    df = spark.range(100_000).select((F.col("id") * 3 - 7).alias("k"))
    for places in ([50_000], list(range(1, 100_000, 2500))):
        passes.clear()
        assert cuts.rows_at(df, ["k"], places, sorted_rows=500) == {p: (3 * p - 10,) for p in places}
        assert len(passes) == 1
    assert cuts.rows_at(df, ["k"], []) == {}


def test_sides_of_several_holdouts(spark):
    # One user holds a third of the lines, some have fewer than a range asks for, some lines name none.
    rows = [(i, 1 if i % 3 == 0 else None if i % 7 == 0 else i % 170) for i in range(1, 1500)]
    lines = spark.createDataFrame(rows, "line_no long, user_id long").repartition(4)
    for cap in (0, 60, 100_000):
        got = splits.holdout_sides(lines, {"a": (1, 10), "b": (4, 6)}, cap)
        for name, (start, stop) in {"a": (1, 10), "b": (4, 6)}.items():
            want = splits.per_user_holdout(lines, start, stop, cap).select("line_no", "side")
            assert sorted(got.select("line_no", name).collect()) == sorted(want.collect())


def test_quotas_of_very_large_classes():
    n = 10_000_000_000
    assert splits.training_quotas({0: n, 1: n}) == {0: 8_000_000_000, 1: 8_000_000_000}
    assert splits.training_quotas({0: n + 1, 1: n}) == {0: 8_000_000_000, 1: 8_000_000_000}
    assert splits.training_quotas({}) == {}


def test_scaled_features_are_standard_on_training_rows(spark):
    rows = plans.scaled_features(spark, data_dir("sf0.001"))
    for c in ("user_avg_rating", "age", "genre_match_score", "drama"):
        mean, std = rows.where("side = 'train'").agg(F.avg(c), F.stddev_pop(c)).first()
        assert abs(mean) < 1e-9 and abs(std - 1) < 1e-9


def test_split_files_hold_sorted_lines(spark, tmp_path):
    plans.write_fold_splits(spark, data_dir("sf0.001"), str(tmp_path))
    lines = read_table(spark, data_dir("sf0.001"), "ratings").count()
    total = 0
    for half in ("base", "test"):
        text = "".join(f.read_text() for f in sorted(tmp_path.rglob("part-*")) if f"half={half}" in str(f) and "split=u1" in str(f))
        keys = [tuple(int(v or -1) for v in line.split("\t")[:2]) for line in text.splitlines()]
        assert keys == sorted(keys)
        total += len(keys)
    assert total == lines


def test_scaling_statistics_with_missing_and_constant_features(spark):
    draw = random.Random(5)
    rows = [(1e9 + draw.random(), 3, None, draw.choice([None, 1, 5, 7]), float(i % 2)) for i in range(1000)]
    df = spark.createDataFrame(rows, "a double, b int, c int, d int, e double").repartition(4)
    got = {r["feature"]: (r["position"], r["mean"], r["std"]) for r in scaling.scaler_stats(df, df.columns).collect()}
    for i, (c, values) in enumerate(zip(df.columns, zip(*rows))):
        known = [v for v in values if v is not None]
        assert got[c][0] == i + 1
        if not known:
            assert got[c][1:] == (None, None)
            continue
        assert got[c][1] == pytest.approx(statistics.fmean(known), rel=1e-12)
        assert got[c][2] == pytest.approx(statistics.pstdev(known), rel=1e-6, abs=1e-12)
    scaled = scaling.apply_scaler(df, scaling.scaler_stats(df, df.columns), df.columns)
    assert scaled.agg(F.max("b"), F.count("c")).first() == (0.0, 0)
    none = scaling.scaler_stats(df.limit(0), df.columns)
    assert none.count() == 0 and scaling.apply_scaler(df, none, df.columns).agg(F.max("b")).first() == (3.0,)


def test_written_lines_move_once_for_all_splits(spark, tmp_path, monkeypatch):
    frame = type(spark.range(1))
    moved, deal = [], frame.repartitionByRange

    def counted(rows, *args):
        moved.append(rows.count())
        return deal(rows, *args)

    monkeypatch.setattr(frame, "repartitionByRange", counted)
    lines = spark.range(60).selectExpr("id AS line_no", "id % 7 AS user_id", "id % 11 AS item_id", "3 AS rating", "id AS timestamp")
    halves = {f"s{i}": F.when(F.col("line_no") % 4 == i, "test").otherwise("base") for i in range(4)}
    write_split_halves(lines, halves, str(tmp_path / "splits"))
    counts = {(r["split"], r["half"]): r["rows"] for r in split_counts(spark, str(tmp_path / "splits")).collect()}
    assert counts == {(s, half): n for s in halves for half, n in (("test", 15), ("base", 45))}
    assert moved == [60]
