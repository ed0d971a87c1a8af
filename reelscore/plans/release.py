"""A cleaned dataset for others to use, in the formats that deliveries have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.operators.renumber import new_ids
from reelscore.plans.curation import curated_ratings
from reelscore.schema import MOVIE_COLUMNS, VIEWER_COLUMNS
from reelscore.sources.tables import read_table
from reelscore.sources.text_files import write_pipe_lines, write_text
from reelscore.storage import new_work_dir, save_table, scratch_dir

MIN_RATINGS = 20
DETAILS = VIEWER_COLUMNS[1:]


def is_present(column: str, kind: str) -> Column:
    """Whether a detail is known: not null, blank, or a word for missing."""
    known = F.col(column).isNotNull()
    return known & ~F.col(column).rlike(r"^\s*$") & ~F.col(column).isin("N/A", "NA", "null") if kind == "string" else known


def complete_viewers(viewers: DataFrame) -> DataFrame:
    """One row per viewer with all details, the greatest if several are complete."""
    kinds = dict(viewers.dtypes)
    for c in DETAILS:
        viewers = viewers.where(is_present(c, kinds[c]))
    return viewers.groupBy("user_id").agg(F.max(F.struct(*DETAILS)).alias("d")).select("user_id", "d.*")


def dataset_release(spark: SparkSession, tables_dir: str, output_dir: str | None = None, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Ratings of active viewers with complete details, under new ids.

    Keeps viewers with at least ``min_ratings`` curated ratings and a complete
    row.  Below ``files`` it writes what can be passed on, with new ids only:
    ``ratings`` in random order, ``movies``, ``viewers``, the lists ``genres``
    and ``occupations``, and ``counts``.  ``released`` (returned) tells which
    stored rating and ids each released one came from, and stays at home.
    """
    out = output_dir or new_work_dir(spark, "release")
    with scratch_dir(spark, "release_steps") as steps:
        curated = curated_ratings(spark, tables_dir, f"{steps}/curated")
        active = curated.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_ratings)
        people = complete_viewers(read_table(spark, tables_dir, "viewers")).join(active, "user_id", "left_semi")
        people = save_table(people.join(new_ids(people, "user_id", "new_user_id"), "user_id"), f"{steps}/viewers")
        kept = save_table(curated.join(people.select("user_id", "new_user_id"), "user_id"), f"{steps}/ratings")
        items = save_table(new_ids(kept, "item_id", "new_item_id"), f"{steps}/items")
        released = kept.join(items, "item_id").select("line_no", "user_id", "item_id", "rating", "timestamp", "new_user_id", "new_item_id")
        released = save_table(released, f"{out}/released")
        movies = spark.read.parquet(f"{steps}/curated/movies").join(items, "item_id")

        shuffled = released.orderBy(F.xxhash64("line_no", F.lit("release")), "line_no")
        write_text(shuffled.select("new_user_id", "new_item_id", "rating", "timestamp"), f"{out}/files/ratings", "\t")
        write_pipe_lines(movies.select("new_item_id", *MOVIE_COLUMNS[1:]), f"{out}/files/movies", quoted=True)
        write_pipe_lines(people.select("new_user_id", *DETAILS), f"{out}/files/viewers")
        genres = read_table(spark, tables_dir, "genres").orderBy("genre_id")
        write_pipe_lines(genres.select("label", "genre_id"), f"{out}/files/genres")
        write_pipe_lines(people.select("occupation").distinct().orderBy("occupation"), f"{out}/files/occupations")
        tables = {"users": people, "items": items, "ratings": released}
        counts = spark.createDataFrame([(f"{rows.count()} {name}",) for name, rows in tables.items()], "line string")
        write_pipe_lines(counts.coalesce(1), f"{out}/files/counts")
    return released
