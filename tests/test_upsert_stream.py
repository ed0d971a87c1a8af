"""Upserts, incremental refresh and the streaming jobs on small built inputs."""

import datetime as dt
import os
import shutil
import tempfile
import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from reelscore.operators.features import genre_share_drift, movie_profile, user_profile
from reelscore.plans.refresh import initial_load, stored_profiles, write_part
from reelscore.schema import ALL_GENRES, MOVIE_ATTRIBUTES, MOVIES_SCHEMA, RATINGS_SCHEMA


def _lines(spark, rows):
    base = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(n, u, i, r, ts, base + dt.timedelta(seconds=s)) for n, u, i, r, ts, s in rows], RATINGS_SCHEMA
    )


def test_incremental_refresh_matches_full_recompute(spark):
    rows = [(n, n % 3, 1, (n % 5) + 1 if n % 7 else None, 0, n) for n in range(1, 60)]
    lines = _lines(spark, rows)
    table = tempfile.mkdtemp(prefix="profiles-")
    write_part(lines.where("line_no < 30"), table, "a")
    write_part(lines.where("line_no >= 30"), table, "b")
    write_part(lines.where("line_no >= 30"), table, "b")
    got = {r.user_id: r for r in stored_profiles(spark, table).collect()}
    want = {r.user_id: r for r in user_profile(lines).collect()}
    assert set(got) == set(want)
    for u, w in want.items():
        assert got[u].user_num_ratings == w.user_num_ratings
        assert got[u].user_avg_rating == pytest.approx(w.user_avg_rating)
        assert got[u].user_rating_std == pytest.approx(w.user_rating_std)


def _stage(spark, lines, chunks):
    src = tempfile.mkdtemp(prefix="arrivals-")
    for i, (lo, hi) in enumerate(chunks):
        lines.where((F.col("line_no") >= lo) & (F.col("line_no") < hi)).coalesce(1).write.parquet(f"{src}/chunk={i:03d}")
    return src


class _StateUpdates(StreamingQueryListener):
    """How many groups each micro-batch updated in the state store."""

    def __init__(self):
        self.rows, self.ended = [], threading.Event()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.rows += [(event.progress.batchId, s.numRowsUpdated) for s in event.progress.stateOperators if event.progress.numInputRows]

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.ended.set()


def _movie(item, **flags):
    return (item, *[None] * len(MOVIE_ATTRIBUTES), *[flags.get(g, 0) for g in ALL_GENRES])


def test_genre_share_drift_by_hand(spark):
    utc = dt.timezone.utc
    before, after = dt.datetime(2026, 9, 1, tzinfo=utc), dt.datetime(2026, 11, 1, tzinfo=utc)
    movies = spark.createDataFrame(
        # Movie 2 has two rows (drama, then comedy); movie 99 is unknown.
        [_movie(1, action=1), _movie(2, drama=1), _movie(2, comedy=1), _movie(3, action=1, drama=1)],
        MOVIES_SCHEMA,
    )
    lines = spark.createDataFrame(
        [
            (1, 10, 1, 4, 0, before), (2, 10, 2, 3, 0, before), (3, 10, 3, 5, 0, after),
            (4, 10, 99, 2, 0, after), (5, 20, 1, 4, 0, after), (6, 30, 2, None, 0, None),
            (7, None, 1, 5, 0, before),
        ],
        RATINGS_SCHEMA,
    )
    got = {(r.user_id, r.genre): r for r in genre_share_drift(lines, movies, initial_load()).collect()}
    assert len(got) == 3 * (len(ALL_GENRES) - 1)
    third = 100.0 / 3
    # User 10: three movie rows before the cut, four in all (movie 99 adds none).
    for g, (i, r) in {"action": (third, 50.0), "drama": (third, 50.0), "comedy": (third, 25.0), "war": (0.0, 0.0)}.items():
        row = got[(10, g)]
        assert row.initial_pct == pytest.approx(i) and row.refreshed_pct == pytest.approx(r)
        assert row.change == pytest.approx(r - i)
    # Users 20 (only after the cut) and 30 (no arrival time) have no initial load.
    assert got[(20, "action")].initial_pct is None and got[(20, "action")].refreshed_pct == 100.0
    assert got[(20, "action")].change is None
    assert got[(30, "drama")].refreshed_pct == 50.0 and got[(30, "comedy")].refreshed_pct == 50.0
