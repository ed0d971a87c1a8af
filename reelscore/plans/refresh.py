"""Incremental refresh of the stored user profiles.

The profile table stores additive per-user sums (count, sum and sum of
squares of ratings, plus the line count), one partition per delivery.  A
refresh writes the sums of one increment into that increment's own
partition, so it rewrites only the users the increment touches, and
re-running the same increment overwrites the partition with the same rows.
The profile is the per-user total over all partitions, computed with a
grouped aggregate; it equals a full recompute over all lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.operators.features import genre_share_drift
from reelscore.schema import GENRES
from reelscore.sources.tables import read_star
from reelscore.storage import new_work_dir
from reelscore.streaming.jobs import profile_from_sums

SUMS_SCHEMA = "user_id BIGINT, lines BIGINT, n BIGINT, s BIGINT, ss BIGINT"


def part_sums(lines: DataFrame) -> DataFrame:
    r = F.col("rating").cast("long")
    return lines.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("rating").alias("n"),
        F.coalesce(F.sum(r), F.lit(0)).alias("s"),
        F.coalesce(F.sum(r * r), F.lit(0)).alias("ss"),
    )


def write_part(lines: DataFrame, table_dir: str, part: str) -> None:
    """Write (or rewrite) the sums of one delivery as partition ``part``."""
    part_sums(lines).write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/part={part}")


def stored_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    parts = spark.read.schema(SUMS_SCHEMA + ", part STRING").parquet(table_dir)
    totals = parts.groupBy("user_id").agg(*[F.sum(c).cast("long").alias(c) for c in ("lines", "n", "s", "ss")])
    return profile_from_sums(totals.where(F.col("lines") > 0))


CUT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def incremental_profile_refresh(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Profiles from the lines received before 2026-10-01, then the later
    increment merged in; returns the refreshed profile table."""
    work = table_dir or new_work_dir(spark, "user_profiles")
    ratings = read_star(spark, tables_dir).ratings
    initial = initial_load()
    write_part(ratings.where(initial), work, "initial")
    # A line with no arrival time is not part of the initial load.
    write_part(ratings.where(~initial), work, "from-2026-10-01")
    return stored_profiles(spark, work)


def initial_load():
    """True for lines received before the cut; false otherwise, also for a null arrival."""
    return F.coalesce(F.col("received_at") < F.lit(CUT).cast("timestamp"), F.lit(False))


def genre_affinity_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each user's genre shares moved when the increment was merged:
    per user and genre, the share over the initial load, over all lines, and
    the change."""
    t = read_star(spark, tables_dir)
    return genre_share_drift(t.ratings, t.movies, initial_load()).select(
        "user_id", "genre", "initial_pct", "refreshed_pct", "change"
    )


def _drift_sql() -> str:
    def share(g: str, where: str) -> str:
        return (
            f"CASE WHEN count(CASE WHEN {where} THEN m.item_id END) > 0 THEN "
            f"100.0 * sum(CASE WHEN {where} AND m.{g} = 1 THEN 1 ELSE 0 END) "
            f"/ count(CASE WHEN {where} THEN m.item_id END) ELSE 0.0 END"
        )

    init = "coalesce(u.received_at < TIMESTAMPTZ '2026-10-01 00:00:00+00', false)"
    per_user = ",\n       ".join(
        f"CASE WHEN count_if({init}) > 0 THEN {share(g, init)} END AS i_{g}, {share(g, 'true')} AS r_{g}"
        for g in GENRES
    )
    rows = "\nUNION ALL ".join(
        f"SELECT user_id, '{g}' AS genre, i_{g} AS initial_pct, r_{g} AS refreshed_pct, "
        f"r_{g} - i_{g} AS change FROM s"
        for g in GENRES
    )
    return (
        f"WITH s AS (SELECT u.user_id, {per_user}\n"
        "FROM ratings u LEFT JOIN movies m ON u.item_id = m.item_id\n"
        f"WHERE u.user_id IS NOT NULL GROUP BY u.user_id)\n{rows}"
    )


GENRE_AFFINITY_DRIFT_SQL = _drift_sql()


INCREMENTAL_PROFILE_REFRESH_SQL = """
SELECT user_id, avg(rating) AS user_avg_rating, coalesce(stddev_samp(rating), 0) AS user_rating_std,
       count(rating) AS user_num_ratings
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""
