"""Feature queries: labels, profiles, genre shares and the model input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.operators import features as ft
from reelscore.plans.sqlparts import (
    FEATURE_CTES,
    GENRE_FLAGS,
    GENRE_PREFERENCES_CTE,
    MOVIE_PROFILE_CTE,
    USER_PROFILE_CTE,
    clean_sql,
)
from reelscore.schema import FEATURES, GENRES
from reelscore.sources.tables import read_star
from reelscore.storage import new_work_dir, save_table


def liked_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every rating line liked (1) when its rating is at least 4."""
    return ft.label_liked(read_star(spark, tables_dir).ratings)


LIKED_LABELS_SQL = """
SELECT line_no, rating, CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS liked FROM ratings
"""


def gender_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer gender as a number: exactly 'M' is 1, exactly 'F' is 0, else null."""
    return ft.encode_gender(read_star(spark, tables_dir).viewers)


GENDER_ENCODING_SQL = """
SELECT user_id, gender,
       CAST(CASE WHEN gender = 'M' THEN 1 WHEN gender = 'F' THEN 0 END AS INTEGER) AS gender_encoded
FROM viewers
"""


def ratings_with_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines with their movie's attributes and flags; unknown movies dropped."""
    t = read_star(spark, tables_dir)
    return ft.ratings_with_movies(t.ratings, t.movies)


RATINGS_WITH_MOVIES_SQL = f"""
SELECT r.line_no, r.user_id, r.item_id, r.rating, r.timestamp,
       m.title, m.release_date, m.video_release_date, m.imdb_url, m.unknown, {GENRE_FLAGS}
FROM ratings r JOIN movies m ON r.item_id = m.item_id
"""


def enriched_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star join of rating lines with movie and viewer rows, plus the liked label."""
    t = read_star(spark, tables_dir)
    return ft.enriched_ratings(t.ratings, t.movies, t.viewers)


ENRICHED_RATINGS_SQL = f"""
SELECT r.line_no, r.user_id, r.item_id, r.rating, r.timestamp,
       m.title, m.release_date, m.video_release_date, m.imdb_url, m.unknown, {GENRE_FLAGS},
       v.age, v.gender, v.occupation, v.zip_code,
       CASE WHEN r.rating >= 4 THEN 1 ELSE 0 END AS liked
FROM ratings r JOIN movies m ON r.item_id = m.item_id JOIN viewers v ON r.user_id = v.user_id
"""


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample std and count of each user's ratings."""
    return ft.user_profile(read_star(spark, tables_dir).ratings)


USER_PROFILE_SQL = "WITH" + USER_PROFILE_CTE + " SELECT * FROM user_profile"


def movie_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample std and count of each movie's ratings."""
    return ft.movie_profile(read_star(spark, tables_dir).ratings)


MOVIE_PROFILE_SQL = "WITH" + MOVIE_PROFILE_CTE + " SELECT * FROM movie_profile"


def genre_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the percent of their rated movies that carry each of 18 genres."""
    t = read_star(spark, tables_dir)
    return ft.genre_preferences(t.ratings, t.movies)


GENRE_PREFERENCES_SQL = "WITH" + GENRE_PREFERENCES_CTE + " SELECT * FROM genre_preferences"


def genre_match_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each rated movie's genres match the user's genre shares."""
    t = read_star(spark, tables_dir)
    return ft.genre_match_scores(t.ratings, t.movies)


GENRE_MATCH_SCORES_SQL = (
    "WITH"
    + GENRE_PREFERENCES_CTE
    + """
SELECT r.line_no, r.user_id, r.item_id, CAST("""
    + " + ".join(f"gp.pct_{g} * (CASE WHEN m.{g} = 1 THEN 1 ELSE 0 END)" for g in GENRES)
    + """ AS DOUBLE) AS genre_match_score
FROM ratings r JOIN movies m ON r.item_id = m.item_id JOIN genre_preferences gp ON r.user_id = gp.user_id
"""
)


def profile_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """|user average - movie average| per rating line."""
    return ft.rating_gap(read_star(spark, tables_dir).ratings)


PROFILE_RATING_GAP_SQL = (
    "WITH" + USER_PROFILE_CTE + "," + MOVIE_PROFILE_CTE + """
SELECT r.line_no, r.user_id, r.item_id, abs(up.user_avg_rating - mp.movie_avg_rating) AS rating_diff
FROM ratings r JOIN user_profile up ON r.user_id = up.user_id JOIN movie_profile mp ON r.item_id = mp.item_id
"""
)


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_star(spark, tables_dir)
    return ft.feature_table(t.ratings, t.movies, t.viewers)


def feature_table(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The model input table, written as Parquet and returned from the stored copy."""
    path = output_path or new_work_dir(spark, "feature_table")
    return save_table(build_feature_table(spark, tables_dir), path)


FEATURE_TABLE_SQL = FEATURE_CTES + " SELECT * FROM feature_table"


def sanitized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with null, NaN and infinite feature values set to 0.0."""
    return ft.sanitize(build_feature_table(spark, tables_dir))


SANITIZED_FEATURES_SQL = (
    FEATURE_CTES
    + " SELECT line_no, user_id, item_id, liked, "
    + ", ".join(f"{clean_sql(c)} AS {c}" for c in FEATURES)
    + " FROM feature_table"
)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and the 28 cleaned features in model order, one array per row."""
    return ft.feature_matrix(ft.sanitize(build_feature_table(spark, tables_dir)))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of liked and not-liked feature rows, and their ratio."""
    rows = build_feature_table(spark, tables_dir)
    agg = rows.agg(
        F.count_if(F.col("liked") == 0).alias("n_0"), F.count_if(F.col("liked") == 1).alias("n_1")
    )
    total = F.col("n_0") + F.col("n_1")
    return agg.select(
        "n_0", "n_1",
        F.try_divide(F.col("n_0") * 100.0, total).alias("pct_0"),
        F.try_divide(F.col("n_1") * 100.0, total).alias("pct_1"),
        F.try_divide(F.col("n_1").cast("double"), F.col("n_0").cast("double")).alias("ratio"),
    )


CLASS_BALANCE_SQL = FEATURE_CTES + """
, c AS (SELECT count(*) FILTER (WHERE liked = 0) AS n_0, count(*) FILTER (WHERE liked = 1) AS n_1 FROM feature_table)
SELECT n_0, n_1,
       CASE WHEN n_0 + n_1 > 0 THEN 100.0 * n_0 / (n_0 + n_1) END AS pct_0,
       CASE WHEN n_0 + n_1 > 0 THEN 100.0 * n_1 / (n_0 + n_1) END AS pct_1,
       CASE WHEN n_0 > 0 THEN n_1 * 1.0 / n_0 END AS ratio
FROM c
"""
