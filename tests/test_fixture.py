"""The hand-checkable fixture: four viewers, four movies, seven rating lines.

It has an orphan item (99), an unmapped gender (X), a viewer with no
ratings, groups of one rating and a movie whose only genre is unknown.  The
expected feature rows were worked out by hand from the formulas.
"""

import pytest
from pyspark.sql import functions as F

from reelscore.operators import features as ft
from reelscore.schema import ALL_GENRES, MOVIES_SCHEMA, RATINGS_SCHEMA, VIEWERS_SCHEMA


def _tables(spark):
    viewers = spark.createDataFrame(
        [(1, 30, "M", "x", "00001"), (2, 45, "F", "x", "00002"), (3, 19, "X", "x", "00003"), (4, 52, "F", "x", "00004")],
        VIEWERS_SCHEMA,
    )
    flags = {10: {"action", "comedy"}, 20: {"comedy"}, 30: {"drama"}, 40: {"unknown"}}
    movies = spark.createDataFrame(
        [(i, f"m{i}", None, None, None, *[1 if g in fl else 0 for g in ALL_GENRES]) for i, fl in flags.items()],
        MOVIES_SCHEMA,
    )
    lines = [(1, 10, 5), (1, 20, 3), (1, 30, 4), (1, 99, 2), (2, 10, 4), (2, 40, 1), (3, 20, 2)]
    ratings = spark.createDataFrame(
        [(n + 1, u, i, r, 0, None) for n, (u, i, r) in enumerate(lines)], RATINGS_SCHEMA
    )
    return ratings, movies, viewers


EXPECTED = {
    # (user, item): liked, user avg, user std, user n, item avg, item std, item n, gender, match, diff
    (1, 10): (1, 3.5, 1.290994, 4, 4.5, 0.707107, 2, 1, 100.0, 1.0),
    (1, 20): (0, 3.5, 1.290994, 4, 2.5, 0.707107, 2, 1, 66.666667, 1.0),
    (1, 30): (1, 3.5, 1.290994, 4, 4.0, 0.0, 1, 1, 33.333333, 0.5),
    (2, 10): (1, 2.5, 2.121320, 2, 4.5, 0.707107, 2, 0, 100.0, 2.0),
    (2, 40): (0, 2.5, 2.121320, 2, 1.0, 0.0, 1, 0, 0.0, 1.5),
    (3, 20): (0, 2.0, 0.0, 1, 2.5, 0.707107, 2, 0, 100.0, 0.5),
}


def test_feature_table_matches_hand_computation(spark):
    ratings, movies, viewers = _tables(spark)
    rows = ft.sanitize(ft.feature_table(ratings, movies, viewers)).collect()
    assert len(rows) == len(EXPECTED)
    for r in rows:
        want = EXPECTED[(r.user_id, r.item_id)]
        got = (r.liked, r.user_avg_rating, r.user_rating_std, r.user_num_ratings, r.movie_avg_rating,
               r.movie_rating_std, r.movie_num_ratings, r.gender_encoded, r.genre_match_score, r.rating_diff)
        assert got == pytest.approx(want, abs=1e-6)


def test_genre_share_denominator_skips_unknown_movies(spark):
    ratings, movies, _ = _tables(spark)
    prefs = {r.user_id: r for r in ft.genre_preferences(ratings, movies).collect()}
    # User 1 has four lines but only three match a movie.
    assert prefs[1].pct_comedy == pytest.approx(200 / 3)
    assert prefs[2].pct_action == pytest.approx(50.0)
    assert set(prefs) == {1, 2, 3}


def test_unmapped_gender_is_null_before_cleaning(spark):
    _, _, viewers = _tables(spark)
    codes = {r.user_id: r.gender_encoded for r in ft.encode_gender(viewers).collect()}
    assert codes == {1: 1, 2: 0, 3: None, 4: 0}
