"""Profiling queries: distributions, summaries, outliers, histograms, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.operators import profiling as pr
from reelscore.operators import quality as q
from reelscore.plans.audit import DATA_QUALITY_AUDIT_SQL
from reelscore.schema import GENRES
from reelscore.sources.tables import read_star
from reelscore.storage import new_work_dir, save_table


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines per non-null rating value, in value order."""
    return pr.value_counts(read_star(spark, tables_dir).ratings, "rating")


RATING_DISTRIBUTION_SQL = (
    "SELECT rating, count(*) AS lines FROM ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating"
)


def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, sample std, min and max of the non-null ratings."""
    return pr.numeric_summary(read_star(spark, tables_dir).ratings, "rating")


def _summary_sql(table: str, col: str) -> str:
    return (
        f"SELECT count({col}) AS n, avg({col}) AS mean, stddev_samp({col}) AS std, "
        f"min({col}) AS min, max({col}) AS max FROM {table}"
    )


RATING_SUMMARY_SQL = _summary_sql("ratings", "rating")


def age_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, sample std, min and max of viewer age (every row with an age)."""
    return pr.numeric_summary(read_star(spark, tables_dir).viewers, "age")


AGE_SUMMARY_SQL = _summary_sql("viewers", "age")


def age_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of viewer age with linear interpolation."""
    return pr.quartiles(read_star(spark, tables_dir).viewers, "age")


AGE_QUARTILES_SQL = """
SELECT count(age) AS n, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
       quantile_cont(age, 0.75) AS q3 FROM viewers WHERE age IS NOT NULL
"""


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines per user."""
    return pr.key_counts(read_star(spark, tables_dir).ratings, "user_id")


USER_ACTIVITY_SQL = "SELECT user_id, count(*) AS n FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id"


def movie_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines per movie id seen in the ratings."""
    return pr.key_counts(read_star(spark, tables_dir).ratings, "item_id")


MOVIE_POPULARITY_SQL = "SELECT item_id, count(*) AS n FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id"


def user_activity_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of lines per user and the users outside the 1.5 IQR fences."""
    return pr.iqr_outliers(pr.key_counts(read_star(spark, tables_dir).ratings, "user_id"))


def movie_popularity_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of lines per movie and the movies outside the 1.5 IQR fences."""
    return pr.iqr_outliers(pr.key_counts(read_star(spark, tables_dir).ratings, "item_id"))


def _outliers_sql(key: str) -> str:
    return f"""
WITH c AS (SELECT {key}, count(*) AS n FROM ratings WHERE {key} IS NOT NULL GROUP BY {key}),
s AS (SELECT count(*) AS n_keys, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median,
             quantile_cont(n, 0.75) AS q3 FROM c),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s)
SELECT n_keys, q1, median, q3, lower, upper,
       (SELECT count(*) FROM c WHERE n < f.lower OR n > f.upper) AS outliers,
       100.0 * (SELECT count(*) FROM c WHERE n < f.lower OR n > f.upper) / n_keys AS outlier_pct
FROM f
"""


USER_ACTIVITY_OUTLIERS_SQL = _outliers_sql("user_id")
MOVIE_POPULARITY_OUTLIERS_SQL = _outliers_sql("item_id")


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users and movies appearing in the ratings."""
    return pr.distinct_counts(read_star(spark, tables_dir).ratings)


DISTINCT_COUNTS_SQL = "SELECT count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS movies FROM ratings"


def matrix_sparsity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of empty cells of the user-by-movie matrix, from lines and distinct ids."""
    return pr.matrix_sparsity(read_star(spark, tables_dir).ratings)


MATRIX_SPARSITY_SQL = """
SELECT count(*) AS lines, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS movies,
       CASE WHEN count(DISTINCT user_id) * count(DISTINCT item_id) > 0
            THEN 1 - count(*) / (CAST(count(DISTINCT user_id) AS DOUBLE) * count(DISTINCT item_id)) END AS sparsity
FROM ratings
"""


def activity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty-bin histogram of lines per user, with the mean."""
    return pr.histogram(pr.key_counts(read_star(spark, tables_dir).ratings, "user_id"), "n", 50)


def popularity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty-bin histogram of lines per movie, with the mean."""
    return pr.histogram(pr.key_counts(read_star(spark, tables_dir).ratings, "item_id"), "n", 50)


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-bin histogram of viewer age, with the mean."""
    return pr.histogram(read_star(spark, tables_dir).viewers, "age", 30)


def _histogram_sql(values: str, bins: int) -> str:
    return f"""
WITH v AS ({values}),
s AS (SELECT min(x) AS lo, max(x) AS hi, avg(x) AS mean FROM v),
b AS (SELECT CAST(CASE WHEN s.hi > s.lo THEN least(CAST(floor((v.x - s.lo) * {bins} / (s.hi - s.lo)) AS BIGINT) + 1, {bins})
                  ELSE {bins // 2 + 1} END AS INTEGER) AS bin FROM v, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, {bins + 1}) t(i))
SELECT g.bin,
       CASE WHEN s.hi > s.lo THEN s.lo + (g.bin - 1) * ((s.hi - s.lo) / {bins}.0)
            ELSE s.lo - 0.5 + (g.bin - 1) * (1.0 / {bins}) END AS lower,
       CASE WHEN s.hi > s.lo THEN s.lo + g.bin * ((s.hi - s.lo) / {bins}.0)
            ELSE s.lo - 0.5 + g.bin * (1.0 / {bins}) END AS upper,
       coalesce(c.n, 0) AS n, s.mean
FROM g CROSS JOIN s LEFT JOIN c ON g.bin = c.bin ORDER BY g.bin
"""


ACTIVITY_HISTOGRAM_SQL = _histogram_sql(
    "SELECT count(*) AS x FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id", 50
)
POPULARITY_HISTOGRAM_SQL = _histogram_sql(
    "SELECT count(*) AS x FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id", 50
)
AGE_HISTOGRAM_SQL = _histogram_sql("SELECT age AS x FROM viewers WHERE age IS NOT NULL", 30)


def genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies rows per genre (18 genres, unknown left out), largest first."""
    t = read_star(spark, tables_dir)
    return pr.genre_counts(t.movies, t.genres)


GENRE_COUNTS_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(
        f"SELECT '{g}' AS genre, count(*) FILTER (WHERE {g} = 1) AS movies FROM movies" for g in GENRES
    )
    + """)
SELECT c.genre, g.label, c.movies,
       CAST(row_number() OVER (ORDER BY c.movies DESC, g.genre_id) AS INTEGER) AS rank
FROM c JOIN genres g ON c.genre = g.genre
"""
)


def gender_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percent of viewers rows per stored gender value, largest first."""
    return pr.category_shares(read_star(spark, tables_dir).viewers, "gender")


GENDER_SHARES_SQL = """
WITH c AS (SELECT gender, count(*) AS n FROM viewers WHERE gender IS NOT NULL GROUP BY gender)
SELECT gender, n, 100.0 * n / (SELECT sum(n) FROM c) AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, gender) AS INTEGER) AS rank
FROM c
"""


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and movies from fixed-size sketches (about 1% error)."""
    return pr.approx_distinct_counts(read_star(spark, tables_dir).ratings)


def approx_activity_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quartiles of lines per user and the 1.5 IQR fences from them."""
    return pr.approx_quartiles(pr.key_counts(read_star(spark, tables_dir).ratings, "user_id"))


def approx_popularity_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quartiles of lines per movie."""
    counts = pr.key_counts(read_star(spark, tables_dir).ratings, "item_id")
    return pr.approx_quartiles(counts).select("n_keys", "q1", "median", "q3")


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, audit and profile figures as one (section, metric, value) table.

    The rating lines are read twice: once for the audit, and once to count them
    by user, movie and rating.  All other figures come from those stored counts.
    """
    t = read_star(spark, tables_dir)
    r, m, v = t.ratings, t.movies, t.viewers
    counts = save_table(pr.counts_by_each(r, ["user_id", "item_id", "rating"]), new_work_dir(spark, "rating_counts"), ["key"])
    users, items, ratings = (counts.where(F.col("key") == key) for key in ("user_id", "item_id", "rating"))
    known_users, known_items = users.where("value IS NOT NULL"), items.where("value IS NOT NULL")

    def long(df: DataFrame, section: str, metrics: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(section).alias("section"), F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in metrics
        ])))

    shape = long(q.single_row(
        r, rows_ratings=ratings.agg(F.coalesce(F.sum("n"), F.lit(0))), rows_movies=m.agg(F.count("*")), rows_viewers=v.agg(F.count("*"))
    ), "shape", ["rows_ratings", "rows_movies", "rows_viewers"])
    audit = q.quality_audit(r, m, v).select(
        F.lit("audit").alias("section"), F.concat_ws("_", "check", "table_name").alias("metric"),
        F.col("value").cast("double").alias("value"),
    )
    dist = ratings.where("value IS NOT NULL").select(
        F.lit("ratings").alias("section"), F.concat(F.lit("count_"), F.col("value").cast("string")).alias("metric"),
        F.col("n").cast("double").alias("value"),
    )
    summary = ["mean", "std", "min", "max"]
    outliers = ["outliers", "outlier_pct", "q1", "median", "q3"]
    matrix = pr.sparsity(q.single_row(
        r, lines=ratings.agg(F.coalesce(F.sum("n"), F.lit(0))), users=known_users.agg(F.count("*")), movies=known_items.agg(F.count("*"))
    ))
    return q.union_all([
        shape, audit, dist,
        long(pr.counted_summary(ratings), "ratings", summary),
        long(pr.iqr_outliers(known_users), "user_activity", outliers),
        long(pr.iqr_outliers(known_items), "movie_popularity", outliers),
        long(pr.numeric_summary(v, "age"), "age", summary),
        long(pr.quartiles(v, "age"), "age", ["q1", "median", "q3"]),
        long(matrix, "matrix", ["users", "movies", "sparsity"]),
    ])


def _long_sql(section: str, select: str, metrics: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{section}' AS section, '{mname}' AS metric, CAST({mname} AS DOUBLE) AS value FROM ({select})"
        for mname in metrics
    )


PROFILE_REPORT_SQL = " UNION ALL ".join([
    "SELECT 'shape' AS section, 'rows_' || table_name AS metric, CAST(n_rows AS DOUBLE) AS value FROM ("
    + """SELECT 'ratings' AS table_name, count(*) AS n_rows FROM ratings
          UNION ALL SELECT 'movies', count(*) FROM movies UNION ALL SELECT 'viewers', count(*) FROM viewers)""",
    "SELECT 'audit', \"check\" || '_' || table_name, CAST(value AS DOUBLE) FROM (" + DATA_QUALITY_AUDIT_SQL + ")",
    "SELECT 'ratings', 'count_' || CAST(rating AS VARCHAR), CAST(count(*) AS DOUBLE) FROM ratings "
    "WHERE rating IS NOT NULL GROUP BY rating",
    _long_sql("ratings", RATING_SUMMARY_SQL, ["mean", "std", "min", "max"]),
    _long_sql("user_activity", USER_ACTIVITY_OUTLIERS_SQL, ["outliers", "outlier_pct", "q1", "median", "q3"]),
    _long_sql("movie_popularity", MOVIE_POPULARITY_OUTLIERS_SQL, ["outliers", "outlier_pct", "q1", "median", "q3"]),
    _long_sql("age", AGE_SUMMARY_SQL, ["mean", "std", "min", "max"]),
    _long_sql("age", AGE_QUARTILES_SQL, ["q1", "median", "q3"]),
    _long_sql("matrix", MATRIX_SPARSITY_SQL, ["users", "movies", "sparsity"]),
])
