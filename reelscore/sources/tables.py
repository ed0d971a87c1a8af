"""Read the star schema from a folder of Parquet tables.

Each table is read with its declared schema, so no inference pass runs and a
projection or filter downstream is pushed into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelscore.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir/<name>.parquet`` with its schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(base_dir, name))
    # Select in declared order and cast, so a file with extra or reordered
    # columns still yields the documented shape.
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Tables:
    """The three tables of the rating star schema, plus the genre names."""

    ratings: DataFrame
    movies: DataFrame
    viewers: DataFrame
    genres: DataFrame


def read_star(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(
        ratings=read_table(spark, base_dir, "ratings"),
        movies=read_table(spark, base_dir, "movies"),
        viewers=read_table(spark, base_dir, "viewers"),
        genres=read_table(spark, base_dir, "genres"),
    )
