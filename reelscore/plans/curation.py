"""Curated tables for modelling, and the intake of delivered updates."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.operators import features as ft
from reelscore.operators.upsert import latest_per_key
from reelscore.plans.loading import load_ratings_text, merge_catalog_updates, merge_member_updates
from reelscore.sources.tables import read_table
from reelscore.storage import list_subdirs, new_work_dir, save_table

PAIR = ["user_id", "item_id"]
COPY_KEYS = [*PAIR, "rating", "timestamp"]


def with_reject_reason(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """``ratings`` plus ``reason``: the first fault of the line itself, or null."""
    users = viewers.select("user_id").distinct().withColumn("_known_user", F.lit(True))
    items = movies.select("item_id").distinct().withColumn("_known_item", F.lit(True))
    reason = (
        F.when(F.col("user_id").isNull() | F.col("item_id").isNull(), "null_id")
        .when(F.col("_known_user").isNull(), "unknown_user")
        .when(F.col("_known_item").isNull(), "unknown_movie")
        .when(F.col("rating").isNull() | ~F.col("rating").between(1, 5), "bad_rating")
    )
    marked = ratings.join(users, "user_id", "left").join(items, "item_id", "left")
    return marked.select(*ratings.columns, reason.alias("reason"))


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Each viewer's latest rating of each movie: by ``timestamp`` (null lowest),
    then ``received_at``, then ``line_no``.

    The whole line travels in the compared value, so one aggregate that combines
    before the shuffle is enough, however often a pair is rated.
    """
    line = F.struct("timestamp", "received_at", "line_no", "rating")
    latest = ratings.groupBy(*PAIR).agg(F.max(line).alias("_l"))
    return latest.select(*PAIR, "_l.*").select(*ratings.columns)


def curated_ratings(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One valid rating per viewer and movie, the base of clean training data.

    Writes ``ratings`` (returned), ``rejected`` (all other lines with their
    reason), and ``movies`` and ``viewers`` with one row per id.
    """
    out = output_dir or new_work_dir(spark, "curated")
    movies = save_table(_one_per_id(read_table(spark, tables_dir, "movies"), "item_id"), f"{out}/movies")
    viewers = save_table(_one_per_id(read_table(spark, tables_dir, "viewers"), "user_id"), f"{out}/viewers")
    ratings = read_table(spark, tables_dir, "ratings")
    marked = save_table(with_reject_reason(ratings, movies, viewers), f"{out}/marked_lines")
    valid = marked.where(F.col("reason").isNull()).select(*ratings.columns)
    curated = save_table(latest_per_pair(valid), f"{out}/ratings")
    superseded = valid.join(curated.select("line_no"), "line_no", "left_anti").withColumn("reason", F.lit("superseded"))
    save_table(marked.where(F.col("reason").isNotNull()).unionByName(superseded), f"{out}/rejected")
    return curated


def _one_per_id(rows: DataFrame, key: str) -> DataFrame:
    return latest_per_key(rows, key, rows.columns).select(*rows.columns)


CURATED_RATINGS_SQL = """
WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IN (SELECT user_id FROM viewers) AND item_id IN (SELECT item_id FROM movies) AND rating BETWEEN 1 AND 5
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY "timestamp" DESC NULLS LAST, received_at DESC, line_no DESC) AS place
    FROM valid
)
SELECT line_no, user_id, item_id, rating, "timestamp", received_at FROM ranked WHERE place = 1
"""


def new_deliveries(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """The first delivered line of each group of copies that ``stored`` lacks.

    Lines are copies when user, movie, rating and time are equal, nulls included.
    """
    first = delivered.groupBy(*COPY_KEYS).agg(F.min(F.struct("file_path", "line_no")).alias("_f"))
    first = first.select("_f.*", *COPY_KEYS)
    known = stored.select(*[F.col(c).alias(f"_{c}") for c in COPY_KEYS])
    return first.join(known, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in COPY_KEYS]), "left_anti")


def apply_deliveries(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Take in delivered files and return the model's input rows of the new ratings.

    Below ``store_dir`` the movies and viewers tables get a new version, new
    ratings are appended to ``ratings``, and lines that do not parse are set
    aside.  Features count old and new ratings alike.  Running the same
    deliveries again appends nothing and returns no rows.
    """
    store = store_dir or new_work_dir(spark, "deliveries")
    movies = merge_catalog_updates(spark, tables_dir, f"{store}/movies")
    viewers = merge_member_updates(spark, tables_dir, f"{store}/viewers")
    run = new_work_dir(spark, "delivery_run")
    delivered = load_ratings_text(spark, tables_dir, f"{run}/parsed")
    stored = read_table(spark, tables_dir, "ratings").select("line_no", *COPY_KEYS)
    new_columns = ["file_path", "line_no", *COPY_KEYS]
    if "ratings" in list_subdirs(spark, store):
        stored = stored.unionByName(spark.read.parquet(f"{store}/ratings").select("line_no", *COPY_KEYS))
    new = save_table(new_deliveries(delivered, stored).select(*new_columns), f"{run}/new_ratings")
    # The history is fixed before the append, which changes the stored folder.
    history = save_table(stored.unionByName(new.drop("file_path")), f"{run}/history")
    new.write.mode("append").parquet(f"{store}/ratings")
    rows = ft.leak_free_feature_table(new, movies, viewers, history, extra=["file_path"])
    return rows.select("file_path", *ft.FEATURE_TABLE_COLUMNS)
