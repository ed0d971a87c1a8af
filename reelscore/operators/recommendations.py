"""Movies that viewers have not rated and will probably like.

Viewers who like the same genre most form a taste group.  A movie's score in a
group is its share of ratings of 4 or more there, drawn towards its share among
all viewers, and that towards the share of all ratings, the fewer ratings there
are.  Each group has one ranked list of movies; a viewer gets the first movies
of the list that they have not rated.

The pairs of viewers and movies are never listed: the place of a viewer's n-th
unrated movie follows from the places of the rated ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscore.functions.columns import liked_flag
from reelscore.operators.features import movie_genre_counts
from reelscore.operators.ranking import positions
from reelscore.schema import GENRES
from reelscore.storage import new_work_dir, save_table

NO_TASTE = "none"
PRIOR_RATINGS = 20.0  # so many ratings weigh as much as the share they are drawn towards


def favourite_genres(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """``taste`` per viewer: the genre of most of the lines they liked, the
    first in genre order on a tie, ``none`` for viewers who liked no genre."""
    liked = ratings.where("rating >= 4").join(movie_genre_counts(movies), "item_id")
    sums = liked.groupBy("user_id").agg(*[F.sum((F.col(f"_n_{g}") > 0).cast("int")).alias(g) for g in GENRES])
    most = F.greatest(*[F.col(g) for g in GENRES])
    first = F.coalesce(*[F.when((F.col(g) == most) & (most > 0), F.lit(g)) for g in GENRES])
    people = viewers.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return people.join(sums.select("user_id", first.alias("taste")), "user_id", "left").fillna(NO_TASTE, ["taste"])


def ranked_lists(ratings: DataFrame, movies: DataFrame, tastes: DataFrame) -> DataFrame:
    """``place`` (from 1) and ``score`` of every movie in the list of every taste."""
    known = ratings.where(F.col("rating").isNotNull() & F.col("item_id").isNotNull()).withColumn("liked", liked_flag("rating"))
    counts = [F.sum("liked").alias("liked"), F.count("*").alias("n")]
    in_group = known.join(tastes, "user_id", "left").fillna(NO_TASTE, ["taste"]).groupBy("taste", "item_id").agg(*counts)
    in_group = save_table(in_group, new_work_dir(ratings.sparkSession, "taste_counts"))
    of_movie = in_group.groupBy("item_id").agg(F.sum("liked").alias("all_liked"), F.sum("n").alias("all_n"))
    share = in_group.select(F.coalesce(F.try_divide(F.sum("liked"), F.sum("n")), F.lit(0.5))).scalar()

    every = movies.where(F.col("item_id").isNotNull()).select("item_id").distinct().join(of_movie, "item_id", "left")
    every = every.withColumn("taste", F.explode(F.array(*map(F.lit, [*GENRES, NO_TASTE])))).join(in_group, ["taste", "item_id"], "left").fillna(0)
    overall = (F.col("all_liked") + PRIOR_RATINGS * share) / (F.col("all_n") + PRIOR_RATINGS)
    score = (F.col("liked") + PRIOR_RATINGS * overall) / (F.col("n") + PRIOR_RATINGS)
    placed = positions(every.select("taste", "item_id", score.alias("score")), [F.col("taste"), F.col("score").desc(), F.col("item_id")])
    first = placed.groupBy("taste").agg(F.min("pos").alias("first"))
    return placed.join(first, "taste").select("taste", "item_id", "score", (F.col("pos") - F.col("first") + 1).alias("place"))


def first_unrated(ratings: DataFrame, groups: DataFrame, lists: DataFrame, n: int) -> DataFrame:
    """The first ``n`` movies of each viewer's list that they have not rated.

    ``groups`` names the list (``taste``) of every viewer; ``lists`` holds
    ``taste``, ``place`` (from 1, no gaps), ``item_id`` and ``score``.
    """
    rated = ratings.select("user_id", "item_id").distinct().join(groups, "user_id").join(lists, ["taste", "item_id"])
    # Before a viewer's i-th rated movie of the list lie place - i unrated ones.
    nth = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    skipped = rated.select("user_id", (F.col("place") - nth).alias("unrated_before")).groupBy("user_id").agg(
        F.array(*[F.count_if(F.col("unrated_before") < r) for r in range(1, n + 1)]).alias("skipped")
    )
    none = F.array_repeat(F.lit(0).cast("bigint"), n)
    wanted = groups.join(skipped, "user_id", "left").select("user_id", "taste", F.posexplode(F.coalesce("skipped", none)).alias("before", "passed"))
    wanted = wanted.select("user_id", "taste", (F.col("before") + 1).alias("rank"), (F.col("before") + 1 + F.col("passed")).alias("place"))
    return wanted.join(lists, ["taste", "place"]).select("user_id", "rank", "item_id", "score")


def recommend(ratings: DataFrame, movies: DataFrame, viewers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most promising unrated movies of every viewer, best first.

    Any line that names viewer and movie counts as rated, whatever its rating.
    """
    work = new_work_dir(ratings.sparkSession, "recommendations")
    tastes = save_table(favourite_genres(ratings, movies, viewers), f"{work}/tastes")
    return first_unrated(ratings, tastes, save_table(ranked_lists(ratings, movies, tastes), f"{work}/lists"), n)


def recommend_most_liked(ratings: DataFrame, movies: DataFrame, viewers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` unrated movies of every viewer with the most ratings of 4 or
    more by anyone (``score``), ties to the smaller id: a plain list to compare with."""
    liked = ratings.where("rating >= 4").groupBy("item_id").agg(F.count("*").alias("score"))
    every = movies.where(F.col("item_id").isNotNull()).select("item_id").distinct().join(liked, "item_id", "left").fillna(0, ["score"])
    ranked = positions(every, [F.col("score").desc(), F.col("item_id")], out="place").withColumn("taste", F.lit(NO_TASTE))
    ranked = save_table(ranked, new_work_dir(ratings.sparkSession, "most_liked"))
    people = viewers.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("taste", F.lit(NO_TASTE))
    return first_unrated(ratings, people, ranked, n)
