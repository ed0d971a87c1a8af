"""Feature engineering: profiles, genre preferences and the model input table.

Plan shape of ``feature_table`` (two shuffles of the rating lines):

1. rating lines joined to ``movies`` plus the per-movie profile on ``item_id``;
2. that result joined to ``viewers`` plus the per-user profile and genre shares
   on ``user_id``.

Profiles and genre shares are grouped aggregates, so Spark combines them
map-side before the shuffle: a movie that holds a third of all lines sends one
partial row per map task, not a third of the data.  The two joins of the fact
table are plain equi-joins with stored sides: small sides are broadcast, and
adaptive execution splits the partition of a hot key when they are large.  No
dimension is forced to broadcast, because dimension tables grow with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.functions.columns import clean_number, gender_code, liked_flag, ratio_or, set_flag
from reelscore.operators.layout import spread
from reelscore.operators.upsert import latest_per_key
from reelscore.schema import FEATURES, GENRES, NUMERIC_FEATURES
from reelscore.storage import new_work_dir, save_table

RATING_LINE = ["line_no", "user_id", "item_id", "rating", "timestamp"]


def label_liked(ratings: DataFrame, rating: str = "rating", threshold: int = 4) -> DataFrame:
    """``line_no``, the rating and ``liked`` (1 when rating >= threshold, else 0)."""
    return ratings.select("line_no", rating, liked_flag(rating, threshold).alias("liked"))


def encode_gender(viewers: DataFrame) -> DataFrame:
    """Every viewers row with ``gender_encoded``: 1 for 'M', 0 for 'F', else null."""
    return viewers.select("user_id", "gender", gender_code("gender").alias("gender_encoded"))


def rating_profile(ratings: DataFrame, key: str, prefix: str) -> DataFrame:
    """Mean, sample std (0 below two values) and count of non-null ratings per key.

    Every non-null key with at least one line gets a row, even when all its
    ratings are null (mean null, std 0, count 0).
    """
    return (
        ratings.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.avg("rating").alias(f"{prefix}_avg_rating"),
            F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).alias(f"{prefix}_rating_std"),
            F.count("rating").alias(f"{prefix}_num_ratings"),
        )
    )


def user_profile(ratings: DataFrame) -> DataFrame:
    return rating_profile(ratings, "user_id", "user")


def movie_profile(ratings: DataFrame) -> DataFrame:
    return rating_profile(ratings, "item_id", "movie")


def ratings_with_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join of rating lines and movies rows on ``item_id``.

    A repeated movies row yields one output row each; a null id matches
    nothing.
    """
    return ratings.select(*RATING_LINE).join(movies, "item_id").select(
        *RATING_LINE, *[c for c in movies.columns if c != "item_id"]
    )


def enriched_ratings(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Star join of rating lines with movie and viewer rows, plus ``liked``."""
    rm = ratings_with_movies(ratings, movies)
    v = viewers.select("user_id", "age", "gender", "occupation", "zip_code")
    return rm.join(v, "user_id").select(
        *RATING_LINE,
        *[c for c in movies.columns if c != "item_id"],
        "age", "gender", "occupation", "zip_code",
        liked_flag("rating").alias("liked"),
    )


def packed_genres(movies: DataFrame, genres: list[str] = GENRES) -> DataFrame:
    """``item_id`` and its genres as the bits of one number, which take far less
    room on the way of a rating line than a column each.  Flags other than 0
    and 1 are kept in ``other_flags``, which is null for most movies."""
    bits = reduce(lambda a, b: a + b, [set_flag(g) * (1 << i) for i, g in enumerate(genres)])
    plain = reduce(lambda a, b: a & b, [F.coalesce(F.col(g).isin(0, 1), F.lit(False)) for g in genres])
    return movies.select("item_id", bits.alias("genre_bits"), F.when(~plain, F.array(*genres)).alias("other_flags"))


def has_genre(i: int) -> Column:
    """1 if the flag number ``i`` of a row with packed genres is set, else 0."""
    return F.shiftright("genre_bits", i).bitwiseAND(F.lit(1))


def unpacked_genres(genres: list[str] = GENRES) -> list[Column]:
    """The flags as ``packed_genres`` found them, one column each."""
    return [F.when(F.col("other_flags").isNull(), has_genre(i)).otherwise(F.get("other_flags", i)).alias(g) for i, g in enumerate(genres)]


def _with_flags(rows: DataFrame, genres: list[str]) -> DataFrame:
    return rows.select(*[c for c in rows.columns if c not in ("genre_bits", "other_flags")], *unpacked_genres(genres))


def _genre_share_columns(den: str, genres: list[str]) -> list:
    return [
        F.when(F.col(den) > 0, F.col(f"_n_{g}") * F.lit(100.0) / F.col(den))
        .otherwise(F.lit(0.0))
        .alias(f"pct_{g}")
        for g in genres
    ]


def movie_genre_counts(movies: DataFrame, genres: list[str] = GENRES) -> DataFrame:
    """Per ``item_id``: how many movies rows it has and how many set each flag.

    Collapsing repeated movies rows first keeps the later join many-to-one.
    """
    return movies.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.sum(set_flag(g)).alias(f"_n_{g}") for g in genres],
    )


def genre_preferences(ratings: DataFrame, movies: DataFrame, genres: list[str] = GENRES) -> DataFrame:
    """Per user, the percent of their rating-movie rows that carry each genre.

    The denominator counts the user's lines joined to movies rows (a repeated
    movies row counts twice; lines on unknown movies are left out); a user
    with no such row gets 0 for every genre.  The rating value plays no part,
    and one user's shares can add up to more than 100.
    """
    per_item = movie_genre_counts(movies, genres)
    lines = ratings.where(F.col("user_id").isNotNull()).select("line_no", "user_id", "item_id")
    joined = lines.join(per_item, "item_id", "left")
    agg = joined.groupBy("user_id").agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("_den"),
        *[F.coalesce(F.sum(f"_n_{g}"), F.lit(0)).alias(f"_n_{g}") for g in genres],
    )
    return agg.select("user_id", *_genre_share_columns("_den", genres))


def genre_share_drift(
    ratings: DataFrame, movies: DataFrame, initial: Column, genres: list[str] = GENRES
) -> DataFrame:
    """Per user and genre: the share among the initial lines, among all lines,
    and the change between them.

    ``initial`` marks the lines of the initial load (a null counts as not
    initial).  Shares follow ``genre_preferences``; ``initial_pct`` and
    ``change`` are null for a user with no initial line.  Both shares come
    from one join and one grouped aggregate with conditional sums, so the
    lines are shuffled once; the long result has one row per user and genre.
    """
    per_item = movie_genre_counts(movies, genres)
    lines = ratings.where(F.col("user_id").isNotNull()).select(
        "line_no", "user_id", "item_id", F.coalesce(initial, F.lit(False)).alias("_init")
    )
    joined = lines.join(per_item, "item_id", "left")
    init = F.col("_init")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0))

    agg = joined.groupBy("user_id").agg(
        F.count_if(init).alias("_lines0"),
        total(F.when(init, F.col("_copies"))).alias("_den0"),
        total("_copies").alias("_den1"),
        *[total(F.when(init, F.col(f"_n_{g}"))).alias(f"_a_{g}") for g in genres],
        *[total(f"_n_{g}").alias(f"_b_{g}") for g in genres],
    )

    def share(n, den):
        return F.when(F.col(den) > 0, F.col(n) * F.lit(100.0) / F.col(den)).otherwise(F.lit(0.0))

    long = agg.select("user_id", F.inline(F.array(*[
        F.struct(
            F.lit(g).alias("genre"),
            F.when(F.col("_lines0") > 0, share(f"_a_{g}", "_den0")).alias("initial_pct"),
            share(f"_b_{g}", "_den1").alias("refreshed_pct"),
        )
        for g in genres
    ])))
    return long.withColumn("change", F.col("refreshed_pct") - F.col("initial_pct"))


def genre_match_expr(genres: list[str] = GENRES):
    """Sum over genres of ``pct_g * flag_g``; a null flag adds 0."""
    terms = [F.col(f"pct_{g}") * set_flag(g) for g in genres]
    return reduce(lambda a, b: a + b, terms).cast("double")


def rating_gap(ratings: DataFrame) -> DataFrame:
    """|user mean - movie mean| per line with non-null user and item ids."""
    lines = ratings.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    users = user_profile(ratings).select("user_id", "user_avg_rating")
    movies = movie_profile(ratings).select("item_id", "movie_avg_rating")
    return (
        lines.select("line_no", "user_id", "item_id").join(users, "user_id").join(movies, "item_id")
        .select(
            "line_no", "user_id", "item_id",
            F.abs(F.col("user_avg_rating") - F.col("movie_avg_rating")).alias("rating_diff"),
        )
    )


def genre_match_scores(ratings: DataFrame, movies: DataFrame, genres: list[str] = GENRES) -> DataFrame:
    """``genre_match_score`` per rating-movie row with a non-null user."""
    rm = ratings_with_movies(ratings.where(F.col("user_id").isNotNull()), movies)
    prefs = genre_preferences(ratings, movies, genres)
    return rm.join(prefs, "user_id").select(
        "line_no", "user_id", "item_id", genre_match_expr(genres).alias("genre_match_score")
    )


FEATURE_TABLE_COLUMNS = ["line_no", "user_id", "item_id", "liked"] + NUMERIC_FEATURES + GENRES


def _with_scores(rows: DataFrame, genres: list[str], extra: list[str] = ()) -> DataFrame:
    return rows.select(
        "line_no", "user_id", "item_id", *extra,
        liked_flag("rating").alias("liked"),
        "user_avg_rating", "user_rating_std", "user_num_ratings",
        "movie_avg_rating", "movie_rating_std", "movie_num_ratings",
        "age", "gender_encoded",
        genre_match_expr(genres).alias("genre_match_score"),
        F.abs(F.col("user_avg_rating") - F.col("movie_avg_rating")).alias("rating_diff"),
        *genres,
    )


def _viewer_side(viewers: DataFrame) -> DataFrame:
    return viewers.select("user_id", "age", gender_code("gender").alias("gender_encoded"))


def _keyed_lines(ratings: DataFrame, extra: list[str] = ()) -> DataFrame:
    return ratings.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()).select(
        "line_no", "user_id", "item_id", "rating", *extra
    )


def feature_table(
    ratings: DataFrame, movies: DataFrame, viewers: DataFrame, genres: list[str] = GENRES
) -> DataFrame:
    """The model input: one row per (rating line, movies row, viewers row) match.

    Profiles and genre shares come from all rating lines, so a line feeds its
    own features (optimistic scores); ``leak_free_feature_table``
    avoids that.  Nothing is cleaned: nulls stay null.

    The per-movie and per-user tables are stored first, below the checkpoint
    folder; the rating lines are then joined to both in one pass.
    """
    item_stats = movie_profile(ratings)
    user_stats = user_profile(ratings)
    items = packed_genres(movies, genres).join(item_stats, "item_id")
    keyed = spread(_keyed_lines(ratings), "line_no")
    # Stored tables have a known size: small ones are broadcast, and beyond
    # that a join of two plain shuffles can split a hot movie or user.
    work = new_work_dir(ratings.sparkSession, "feature_sides")
    lines_movies = keyed.join(save_table(items, f"{work}/items"), "item_id")
    shares = lines_movies.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_den"), *[F.sum(has_genre(i)).alias(f"_n_{g}") for i, g in enumerate(genres)]
    ).select("user_id", *_genre_share_columns("_den", genres))
    users = _viewer_side(viewers).join(user_stats, "user_id").join(shares, "user_id")
    return _with_scores(_with_flags(lines_movies.join(save_table(users, f"{work}/users"), "user_id"), genres), genres)


def leak_free_feature_table(
    ratings: DataFrame,
    movies: DataFrame,
    viewers: DataFrame,
    history: DataFrame,
    genres: list[str] = GENRES,
    extra: list[str] = (),
) -> DataFrame:
    """``feature_table`` rows with profiles and genre shares from ``history`` only.

    Every line of ``ratings`` still yields its rows; a user or movie with no
    line in ``history`` gets 0 for its averages, std, count and shares.
    ``extra`` names columns of ``ratings`` (such as a fold) to carry along.
    """
    hist_users = user_profile(history).join(genre_preferences(history, movies, genres), "user_id")
    hist_items = movie_profile(history)
    user_cols = ["user_avg_rating", "user_rating_std", "user_num_ratings"] + [f"pct_{g}" for g in genres]
    item_cols = ["movie_avg_rating", "movie_rating_std", "movie_num_ratings"]

    def zero_if_absent(df: DataFrame, marker: str, cols: list[str], types: DataFrame) -> list:
        return [
            F.when(F.col(marker), F.col(c)).otherwise(F.lit(0).cast(types.schema[c].dataType)).alias(c)
            for c in cols
        ]

    users = _viewer_side(viewers).join(hist_users.withColumn("_hu", F.lit(True)), "user_id", "left")
    users = users.select("user_id", "age", "gender_encoded", *zero_if_absent(users, "_hu", user_cols, hist_users))
    items = packed_genres(movies, genres).join(hist_items.withColumn("_hi", F.lit(True)), "item_id", "left")
    items = items.select("item_id", "genre_bits", "other_flags", *zero_if_absent(items, "_hi", item_cols, hist_items))
    keyed = spread(_keyed_lines(ratings, list(extra)), "line_no")
    # Stored for the same reason as in ``feature_table``.
    work = new_work_dir(ratings.sparkSession, "feature_sides")
    rows = keyed.join(save_table(items, f"{work}/items"), "item_id").join(save_table(users, f"{work}/users"), "user_id")
    return _with_scores(_with_flags(rows, genres), genres, list(extra))


def features_from_history(
    lines: DataFrame, movies: DataFrame, viewers: DataFrame, history: DataFrame, extra: list[str] = ()
) -> DataFrame:
    """One feature row per line of ``lines``, from ``history`` only.

    Of repeated movies or viewers rows one serves.  What is not known, such as
    the profile of a viewer without ratings, is 0.
    """
    work = new_work_dir(lines.sparkSession, "history_sides")
    users = user_profile(history).join(genre_preferences(history, movies), "user_id")
    people = latest_per_key(_viewer_side(viewers), "user_id", ["age", "gender_encoded"])
    flags = latest_per_key(movies.select("item_id", *GENRES), "item_id", GENRES)
    users = save_table(people.join(users, "user_id", "full"), f"{work}/users")
    items = save_table(flags.join(movie_profile(history), "item_id", "full"), f"{work}/items")
    rows = lines.select("line_no", "user_id", "item_id", "rating", *extra).join(users, "user_id", "left").join(items, "item_id", "left")
    return _with_scores(rows.fillna(0, [c for c in users.columns + items.columns if c not in ("user_id", "item_id")]), GENRES, list(extra))


def sanitize(features: DataFrame, feature_cols: list[str] = FEATURES) -> DataFrame:
    """Cast the features to double and replace null, NaN and +/-Inf by 0.0."""
    whole = {name for name, kind in features.dtypes if kind in ("int", "bigint")}  # these can only be null
    return features.select(
        *[c for c in features.columns if c not in feature_cols],
        *[(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in whole else clean_number(c)).alias(c) for c in feature_cols],
    )


def feature_matrix(sanitized: DataFrame, feature_cols: list[str] = FEATURES) -> DataFrame:
    """``line_no``, ``liked`` and the features as one ordered array of doubles."""
    return sanitized.select(
        "line_no", "liked", F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features")
    )
