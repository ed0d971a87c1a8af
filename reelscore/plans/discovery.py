"""Finding the next movie: similar movies, and whether recommendations come true."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.operators.recommendations import recommend, recommend_most_liked
from reelscore.operators.similarity import similar_by_fans
from reelscore.plans.curation import curated_ratings
from reelscore.sources.tables import read_table
from reelscore.storage import new_work_dir, save_table

BACKTEST_FROM = datetime(2026, 10, 1, tzinfo=timezone.utc)
LISTS = ["model", "popular"]


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every movie, the ten movies that most share its fans: 'viewers who
    liked this also liked'."""
    return similar_by_fans(curated_ratings(spark, tables_dir))


SIMILAR_MOVIES_SQL = """
WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IN (SELECT user_id FROM viewers) AND item_id IN (SELECT item_id FROM movies) AND rating BETWEEN 1 AND 5
), latest AS (
    SELECT user_id, item_id, rating FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY "timestamp" DESC NULLS LAST, received_at DESC, line_no DESC) = 1
), fan AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS fans FROM latest WHERE rating >= 4
), pair AS (
    SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS common_fans,
           count(*) / (any_value(a.fans) + any_value(b.fans) - count(*)) AS similarity
    FROM fan a JOIN fan b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, common_fans DESC, similar_item_id) AS rank,
       similar_item_id, common_fans, similarity
FROM pair QUALIFY rank <= 10
"""


def backtest(ratings: DataFrame, movies: DataFrame, viewers: DataFrame, since: datetime, n: int = 10) -> DataFrame:
    """Per viewer, how many of the movies they rated and liked from ``since`` on
    were recommended from their earlier ratings.

    Compares the recommendations (``model``) with the most liked movies
    (``popular``).  Only movies new to the viewer count, each once; ratings
    without a time take no part.  Viewers who rated nothing new have no row.
    """
    cut = int(since.timestamp())
    past = ratings.where(F.col("timestamp") < cut)
    new = ratings.where(F.col("timestamp") >= cut).groupBy("user_id", "item_id").agg(
        F.coalesce(F.max((F.col("rating") >= 4).cast("int")), F.lit(0)).alias("liked")
    )
    new = new.join(viewers, "user_id", "left_semi").join(movies, "item_id", "left_semi").join(past, ["user_id", "item_id"], "left_anti")
    for name, picks in zip(LISTS, (recommend(past, movies, viewers, n), recommend_most_liked(past, movies, viewers, n))):
        new = new.join(picks.select("user_id", "item_id", F.lit(1).alias(name)), ["user_id", "item_id"], "left")
    hits = [c for name in LISTS for c in (F.count(name).alias(f"{name}_rated"), F.count_if(F.col(name).isNotNull() & (F.col("liked") == 1)).alias(f"{name}_liked"))]
    return new.groupBy("user_id").agg(F.count("*").alias("rated"), F.sum("liked").alias("liked"), *hits)


def recommendation_backtest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check the recommendations against what viewers rated afterwards.

    Writes ``viewers`` (returned) and ``totals``: per list, the picks that were
    rated and liked, and their share of all new movies rated and liked.
    """
    out = output_dir or new_work_dir(spark, "backtest")
    tables = (read_table(spark, tables_dir, name) for name in ("ratings", "movies", "viewers"))
    rows = save_table(backtest(*tables, BACKTEST_FROM), f"{out}/viewers")
    lists = F.explode(F.array(*[F.struct(F.lit(m).alias("list"), F.col(f"{m}_rated").alias("r"), F.col(f"{m}_liked").alias("l")) for m in LISTS]))
    totals = rows.select("rated", "liked", lists.alias("x")).groupBy("x.list").agg(
        F.count("*").alias("viewers"), F.sum("x.r").alias("picks_rated"), F.sum("x.l").alias("picks_liked"),
        F.try_divide(F.sum("x.r"), F.sum("rated")).alias("share_of_rated"), F.try_divide(F.sum("x.l"), F.sum("liked")).alias("share_of_liked"),
    )
    save_table(totals, f"{out}/totals")
    return rows
