"""How rating lines travel to their features."""

from reelscore.operators import features as ft
from reelscore.schema import GENRES
from reelscore.storage import save_table


def test_genres_travel_as_one_number_and_come_back_as_they_were(spark, monkeypatch):
    sides = []

    def noted(df, path):
        sides.append(df.columns)
        return save_table(df, path)

    monkeypatch.setattr(ft, "save_table", noted)
    flags = {1: [1, 0, 1] + [0] * 15, 2: [None, 1, 7] + [0] * 15}
    movies = spark.createDataFrame([(i, *f) for i, f in flags.items()], "item_id long, " + ", ".join(f"{g} int" for g in GENRES))
    ratings = spark.createDataFrame([(1, 1, 1, 4, 1), (2, 1, 2, 3, 2)], "line_no long, user_id long, item_id long, rating int, timestamp long")
    viewers = spark.createDataFrame([(1, 30, "F")], "user_id long, age int, gender string")
    rows = ft.feature_table(ratings, movies, viewers).collect()
    assert {r["item_id"]: [r[g] for g in GENRES] for r in rows} == flags
    assert {r["item_id"]: r["genre_match_score"] for r in rows} == {1: 100.0, 2: 50.0}
    assert not any(g in columns for columns in sides for g in GENRES)
