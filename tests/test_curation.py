"""Curated ratings and the intake of deliveries."""

import datetime

from pyspark.sql import functions as F

from reelscore.operators.features import FEATURE_TABLE_COLUMNS, feature_table
from reelscore.plans import curation
from reelscore.schema import RATINGS_SCHEMA
from reelscore.storage import latest_version
from tests.helpers import assert_same_rows, data_dir


def test_curated_ratings_match_sql_and_account_for_every_line(spark, tmp_path):
    tables = data_dir("sf0.001")
    curated = curation.curated_ratings(spark, tables, str(tmp_path / "out"))
    kept = assert_same_rows(curated, curation.CURATED_RATINGS_SQL, tables)
    rejected = spark.read.parquet(str(tmp_path / "out/rejected"))
    assert kept + rejected.count() == spark.read.parquet(f"{tables}/ratings.parquet").count()
    movies = spark.read.parquet(str(tmp_path / "out/movies"))
    viewers = spark.read.parquet(str(tmp_path / "out/viewers"))
    assert curated.join(movies, "item_id").join(viewers, "user_id").count() == kept


def test_first_reject_reason_applies(spark):
    at = datetime.datetime(2026, 1, 1)
    lines = [(1, None, 9, 7, 0, at), (2, 5, 9, 7, 0, at), (3, 1, 9, 7, 0, at), (4, 1, 1, 6, 0, at), (5, 1, 1, None, 0, at), (6, 1, 1, 5, None, at)]
    ratings = spark.createDataFrame(lines, RATINGS_SCHEMA)
    one = spark.range(1, 2)
    marked = curation.with_reject_reason(ratings, one.select(F.col("id").alias("item_id")), one.select(F.col("id").alias("user_id")))
    reasons = {r["line_no"]: r["reason"] for r in marked.collect()}
    assert reasons == {1: "null_id", 2: "unknown_user", 3: "unknown_movie", 4: "bad_rating", 5: "bad_rating", 6: None}


def test_null_timestamp_is_the_earliest(spark):
    at = datetime.datetime(2026, 1, 1)
    ratings = spark.createDataFrame([(1, 1, 1, 2, 0, at), (2, 1, 1, 3, None, at)], RATINGS_SCHEMA)
    assert [r["line_no"] for r in curation.latest_per_pair(ratings).collect()] == [1]


def test_deliveries_are_taken_in_once(spark, tmp_path):
    tables, store = data_dir("sf0.001"), str(tmp_path / "store")
    rows = curation.apply_deliveries(spark, tables, store).cache()
    new = spark.read.parquet(f"{store}/ratings")
    n_new = new.count()
    assert n_new > 0 and new.select(*curation.COPY_KEYS).distinct().count() == n_new

    # The same rows as the feature table over old and new lines together.
    numbered = new.select((-F.xxhash64("file_path", "line_no")).alias("line_no"), *curation.COPY_KEYS)
    stored = spark.read.parquet(f"{tables}/ratings.parquet").select("line_no", *curation.COPY_KEYS)
    movies, viewers = (spark.read.parquet(latest_version(spark, f"{store}/{t}")) for t in ("movies", "viewers"))
    whole = feature_table(stored.unionByName(numbered), movies, viewers).join(numbered.select("line_no"), "line_no", "left_semi")
    values = [c for c in FEATURE_TABLE_COLUMNS if c != "line_no"]

    def digest(df):
        return sorted(tuple((v is None, round(float(v or 0), 6)) for v in r) for r in df.select(*values).collect())

    assert digest(rows) == digest(whole)

    before = movies.count()
    assert curation.apply_deliveries(spark, tables, store).count() == 0
    assert spark.read.parquet(f"{store}/ratings").count() == n_new
    again = spark.read.parquet(latest_version(spark, f"{store}/movies"))
    assert again.count() == before and again.exceptAll(movies).isEmpty()
