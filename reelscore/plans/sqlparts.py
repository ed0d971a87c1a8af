"""Shared fragments for the reference SQL of the queries (DuckDB dialect)."""

from __future__ import annotations

from reelscore.schema import GENRES

GENRE_FLAGS = ", ".join(GENRES)


def flag_set(alias: str, g: str) -> str:
    return f"(CASE WHEN {alias}.{g} = 1 THEN 1 ELSE 0 END)"


USER_PROFILE_CTE = """
user_profile AS (
    SELECT user_id,
           avg(rating) AS user_avg_rating,
           coalesce(stddev_samp(rating), 0) AS user_rating_std,
           count(rating) AS user_num_ratings
    FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id)"""

MOVIE_PROFILE_CTE = """
movie_profile AS (
    SELECT item_id,
           avg(rating) AS movie_avg_rating,
           coalesce(stddev_samp(rating), 0) AS movie_rating_std,
           count(rating) AS movie_num_ratings
    FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id)"""

GENRE_PREFERENCES_CTE = (
    """
genre_preferences AS (
    SELECT u.user_id, """
    + ",\n           ".join(
        f"CASE WHEN count(m.item_id) > 0 THEN 100.0 * sum(CASE WHEN m.{g} = 1 THEN 1 ELSE 0 END) "
        f"/ count(m.item_id) ELSE 0.0 END AS pct_{g}"
        for g in GENRES
    )
    + """
    FROM ratings u LEFT JOIN movies m ON u.item_id = m.item_id
    WHERE u.user_id IS NOT NULL GROUP BY u.user_id)"""
)

GENRE_MATCH_EXPR = " + ".join(f"gp.pct_{g} * {flag_set('m', g)}" for g in GENRES)

FEATURE_TABLE_CTE = f"""
feature_table AS (
    SELECT r.line_no, r.user_id, r.item_id,
           CASE WHEN r.rating >= 4 THEN 1 ELSE 0 END AS liked,
           up.user_avg_rating, up.user_rating_std, up.user_num_ratings,
           mp.movie_avg_rating, mp.movie_rating_std, mp.movie_num_ratings,
           v.age,
           CASE WHEN v.gender = 'M' THEN 1 WHEN v.gender = 'F' THEN 0 END AS gender_encoded,
           CAST({GENRE_MATCH_EXPR} AS DOUBLE) AS genre_match_score,
           abs(up.user_avg_rating - mp.movie_avg_rating) AS rating_diff,
           {", ".join("m." + g for g in GENRES)}
    FROM ratings r
    JOIN movies m ON r.item_id = m.item_id
    JOIN viewers v ON r.user_id = v.user_id
    JOIN user_profile up ON r.user_id = up.user_id
    JOIN movie_profile mp ON r.item_id = mp.item_id
    JOIN genre_preferences gp ON r.user_id = gp.user_id)"""

FEATURE_CTES = (
    "WITH" + USER_PROFILE_CTE + "," + MOVIE_PROFILE_CTE + "," + GENRE_PREFERENCES_CTE + "," + FEATURE_TABLE_CTE
)


def clean_sql(c: str) -> str:
    """DuckDB form of replacing null, NaN and +/-Inf by 0.0."""
    return (
        f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) "
        f"THEN 0.0 ELSE CAST({c} AS DOUBLE) END"
    )
