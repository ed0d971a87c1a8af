"""Audit queries: shapes, missing cells, repeats, invalid and orphan lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscore.operators import features as ft
from reelscore.operators import quality as q
from reelscore.plans.sqlparts import FEATURE_CTES
from reelscore.schema import FEATURES
from reelscore.sources.tables import read_star
from reelscore.storage import new_work_dir, save_table


def _base(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = read_star(spark, tables_dir)
    return {"ratings": t.ratings, "movies": t.movies, "viewers": t.viewers}


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of ratings, movies and viewers."""
    return q.table_shapes(_base(spark, tables_dir))


TABLE_SHAPES_SQL = """
SELECT 'ratings' AS table_name, count(*) AS n_rows, 6 AS n_columns FROM ratings
UNION ALL SELECT 'movies', count(*), 24 FROM movies
UNION ALL SELECT 'viewers', count(*), 5 FROM viewers
"""


def missing_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null cells per base table over all of its columns."""
    return q.missing_cells(_base(spark, tables_dir))


def _null_sum_sql(table: str, cols: list[str]) -> str:
    return f"SELECT '{table}' AS table_name, CAST(" + " + ".join(
        f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols
    ) + f" AS BIGINT) AS missing FROM {table}"


MISSING_CELLS_SQL = " UNION ALL ".join([
    _null_sum_sql("ratings", ["line_no", "user_id", "item_id", "rating", "timestamp", "received_at"]),
    _null_sum_sql("movies", ["item_id", "title", "release_date", "video_release_date", "imdb_url"]
                  + ["unknown"] + [c for c in FEATURES[10:]]),
    _null_sum_sql("viewers", ["user_id", "age", "gender", "occupation", "zip_code"]),
])


def duplicate_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rating lines and surplus lines of repeated user-item pairs."""
    return q.duplicate_rating_rows(read_star(spark, tables_dir).ratings)


DUPLICATE_RATING_ROWS_SQL = """
SELECT
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM ratings
     GROUP BY user_id, item_id, rating, timestamp)) AS duplicate_lines,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM ratings
     WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id)) AS repeated_pairs
"""


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows per key in movies (item_id) and viewers (user_id)."""
    t = read_star(spark, tables_dir)
    return q.union_all([
        q.duplicate_keys(t.movies, "movies", "item_id"),
        q.duplicate_keys(t.viewers, "viewers", "user_id"),
    ])


def _dup_keys_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})) AS surplus_rows,
  (SELECT count(*) FROM (SELECT count(*) AS n FROM {table} GROUP BY {key}) WHERE n > 1) AS repeated_keys,
  (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {table} GROUP BY ALL_COLS)) AS exact_copies
"""


DUPLICATE_DIMENSION_KEYS_SQL = (
    _dup_keys_sql("movies", "item_id").replace(
        "ALL_COLS", "item_id, title, release_date, video_release_date, imdb_url, unknown, " + ", ".join(FEATURES[10:])
    )
    + " UNION ALL "
    + _dup_keys_sql("viewers", "user_id").replace("ALL_COLS", "user_id, age, gender, occupation, zip_code")
)


def invalid_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines with a rating outside 1 to 5 (null is not out of range)."""
    return q.invalid_ratings(read_star(spark, tables_dir).ratings)


INVALID_RATINGS_SQL = "SELECT * FROM ratings WHERE rating < 1 OR rating > 5"


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the star join drops, by reason, with distinct missing ids."""
    t = read_star(spark, tables_dir)
    return q.orphan_ratings(t.ratings, t.movies, t.viewers)


ORPHAN_RATINGS_SQL = """
SELECT 'null_user' AS reason, count(*) AS lines, CAST(0 AS BIGINT) AS distinct_ids FROM ratings WHERE user_id IS NULL
UNION ALL
SELECT 'null_item', count(*), 0 FROM ratings WHERE item_id IS NULL
UNION ALL
SELECT 'unknown_user', count(*), count(DISTINCT user_id) FROM ratings
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM viewers)
UNION ALL
SELECT 'unknown_item', count(*), count(DISTINCT item_id) FROM ratings
  WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM movies)
"""


def feature_non_finite_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-or-NaN and infinite cells per model feature, before cleaning."""
    t = read_star(spark, tables_dir)
    return q.non_finite_counts(ft.feature_table(t.ratings, t.movies, t.viewers))


FEATURE_NON_FINITE_COUNTS_SQL = FEATURE_CTES + "\n" + " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS feature, "
    f"count(*) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE))) AS missing, "
    f"count(*) FILTER (WHERE isinf(CAST({c} AS DOUBLE))) AS infinite FROM feature_table"
    for i, c in enumerate(FEATURES)
)


def data_quality_audit(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The load-time audit table, written as Parquet; the inputs stay unchanged."""
    b = _base(spark, tables_dir)
    audit = q.quality_audit(b["ratings"], b["movies"], b["viewers"])
    return save_table(audit, output_path or new_work_dir(spark, "data_quality_audit"))


DATA_QUALITY_AUDIT_SQL = (
    "SELECT 'missing_cells' AS \"check\", table_name, missing AS value FROM (" + MISSING_CELLS_SQL + ")"
    + """
UNION ALL SELECT 'duplicate_rows', 'ratings', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM ratings
     GROUP BY user_id, item_id, rating, timestamp))
UNION ALL SELECT 'duplicate_keys', 'movies', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM movies GROUP BY item_id))
UNION ALL SELECT 'duplicate_keys', 'viewers', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM viewers GROUP BY user_id))
UNION ALL SELECT 'invalid_ratings', 'ratings', count(*) FROM ratings WHERE rating < 1 OR rating > 5
"""
)
