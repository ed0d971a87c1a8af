"""A key holding a third of all rows: results stay exact and joins split it."""

import os

import pytest
from pyspark.sql import functions as F

from reelscore.operators import features as ft
from reelscore.operators import profiling as pr
from reelscore.plans.features import FEATURE_TABLE_SQL, GENRE_PREFERENCES_SQL
from reelscore.sources.tables import read_star
from tests.helpers import assert_same_rows, data_dir

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture()
def hot_tables(spark, tmp_path):
    """The sf0.01 tables with a third of the rating lines moved to one movie."""
    t = read_star(spark, data_dir("sf0.01"))
    hot = t.movies.agg(F.min("item_id")).first()[0]
    ratings = t.ratings.withColumn("item_id", F.when(F.col("line_no") % 3 == 0, F.lit(hot)).otherwise(F.col("item_id")))
    out = str(tmp_path)
    for name, df in (("ratings", ratings), ("movies", t.movies), ("viewers", t.viewers), ("genres", t.genres)):
        df.repartition(8).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_hot_movie_features_are_exact(spark, skew_conf, hot_tables):
    t = read_star(spark, hot_tables)
    rows = ft.feature_table(t.ratings, t.movies, t.viewers)
    assert_same_rows(rows, FEATURE_TABLE_SQL, hot_tables)
    assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(ft.genre_preferences(t.ratings, t.movies).select("user_id", "pct_action", "pct_drama"),
                     "SELECT user_id, pct_action, pct_drama FROM (" + GENRE_PREFERENCES_SQL + ")", hot_tables)


def test_adaptive_split_applies_to_fresh_shuffles(spark, skew_conf, hot_tables):
    t = read_star(spark, hot_tables)
    rows = ft.ratings_with_movies(t.ratings, t.movies)
    rows.collect()
    assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()


def test_approx_quartiles_keep_rank_error_bound(spark):
    t = read_star(spark, data_dir("sf0.01"))
    counts = pr.key_counts(t.ratings, "user_id")
    values = sorted(r.n for r in counts.collect())
    got = pr.approx_quartiles(counts).first()
    for p, v in ((0.25, got.q1), (0.5, got.median), (0.75, got.q3)):
        assert v in values
        share = sum(1 for x in values if x <= v) / len(values)
        lower = sum(1 for x in values if x < v) / len(values)
        assert lower - 0.01 <= p <= share + 0.01
