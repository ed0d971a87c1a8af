"""Scores of deliveries, reports by slice, and recommendations."""

import datetime
import shutil

import pytest
from pyspark.sql import functions as F
from reelscore.operators.recommendations import recommend
from reelscore.schema import MOVIES_SCHEMA, RATINGS_SCHEMA, VIEWERS_SCHEMA
from reelscore.sources.tables import read_table
from tests.helpers import data_dir


def _recommended(rows) -> dict:
    lists = {}
    for r in sorted(rows.collect(), key=lambda r: (r["user_id"], r["rank"])):
        lists.setdefault(r["user_id"], []).append(r)
    return lists


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recommendations_are_the_best_unrated_movies(spark, scale):
    ratings, movies, viewers = (read_table(spark, data_dir(scale), t) for t in ("ratings", "movies", "viewers"))
    lists = _recommended(recommend(ratings, movies, viewers))
    items = {r[0] for r in movies.select("item_id").collect()} - {None}
    rated = {}
    for r in ratings.select("user_id", "item_id").collect():
        rated.setdefault(r["user_id"], set()).add(r["item_id"])
    people = {r[0] for r in viewers.select("user_id").collect()} - {None}
    assert set(lists) == {u for u in people if items - rated.get(u, set())}
    for user, rows in lists.items():
        picked = [r["item_id"] for r in rows]
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(items - rated.get(user, set()))) + 1))
        assert len(set(picked)) == len(picked) and not set(picked) & rated.get(user, set()) and set(picked) <= items
        assert all(1 >= a["score"] >= b["score"] >= 0 for a, b in zip(rows, rows[1:]))


def test_a_viewer_gets_what_is_left_of_the_list(spark):
    at = datetime.datetime(2026, 1, 1)
    # Movies 1 to 4 are liked by falling numbers of viewers; viewer 1 rated 1 and 3.
    likes = [(u, m) for m, n in ((1, 9), (2, 7), (3, 5), (4, 3)) for u in range(100 * m, 100 * m + n)]
    lines = [(i, u, m, 5, i, at) for i, (u, m) in enumerate([*likes, (1, 1), (1, 3)])] + [(99, 5, 5, 1, 0, at)]
    ratings = spark.createDataFrame(lines, RATINGS_SCHEMA)
    movies = spark.createDataFrame([(m, *[None] * 4, *[0] * 19) for m in range(1, 6)], MOVIES_SCHEMA)
    viewers = spark.createDataFrame([(1, 30, "F", None, None), (2, None, None, None, None)], VIEWERS_SCHEMA)
    lists = {u: [r["item_id"] for r in rows] for u, rows in _recommended(recommend(ratings, movies, viewers, n=3)).items()}
    assert lists == {1: [2, 4, 5], 2: [1, 2, 3]}
