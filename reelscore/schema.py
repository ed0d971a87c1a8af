"""Column names, genre vocabulary, feature order and table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 genre flag columns of the movie catalog, in stored order.  The first
# one, ``unknown``, takes no part in genre analytics.
ALL_GENRES = [
    "unknown", "action", "adventure", "animation", "children", "comedy",
    "crime", "documentary", "drama", "fantasy", "film_noir", "horror",
    "musical", "mystery", "romance", "sci_fi", "thriller", "war", "western",
]
GENRES = ALL_GENRES[1:]

# The ten numeric model features, in model order; the 18 genre flags follow.
NUMERIC_FEATURES = [
    "user_avg_rating", "user_rating_std", "user_num_ratings",
    "movie_avg_rating", "movie_rating_std", "movie_num_ratings",
    "age", "gender_encoded", "genre_match_score", "rating_diff",
]
FEATURES = NUMERIC_FEATURES + GENRES

RATING_COLUMNS = ["user_id", "item_id", "rating", "timestamp"]
MOVIE_ATTRIBUTES = ["title", "release_date", "video_release_date", "imdb_url"]
MOVIE_COLUMNS = ["item_id"] + MOVIE_ATTRIBUTES + ALL_GENRES
VIEWER_COLUMNS = ["user_id", "age", "gender", "occupation", "zip_code"]

RATINGS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

MOVIES_SCHEMA = T.StructType(
    [T.StructField("item_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in MOVIE_ATTRIBUTES]
    + [T.StructField(g, T.IntegerType()) for g in ALL_GENRES]
)

VIEWERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
])

GENRES_SCHEMA = T.StructType([
    T.StructField("genre_id", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("label", T.StringType()),
])

LANDING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "viewers": VIEWERS_SCHEMA,
    "genres": GENRES_SCHEMA,
    "landing_lines": LANDING_SCHEMA,
}
