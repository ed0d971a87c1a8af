"""Readers for the raw export files: headerless delimited Latin-1 text.

``ratings`` files are tab-separated (user_id, item_id, rating, timestamp);
catalog files are pipe-separated (item_id, 4 attributes, 19 genre flags);
member files are pipe-separated (user_id, age, gender, occupation, zip_code).
Each is read with an explicit schema, so no inference pass runs.  Empty
fields are null, and the tokens in ``null_tokens`` are turned into null in
text columns after the scan (numeric columns that fail to parse are null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscore.schema import MOVIES_SCHEMA, VIEWERS_SCHEMA
from reelscore.sources.split_files import SPLIT_LINE_SCHEMA

NULL_TOKENS = ("N/A", "NA")


def _read(spark: SparkSession, path: str, schema: T.StructType, sep: str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("encoding", "ISO-8859-1")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def _null_tokens(df: DataFrame, tokens: tuple[str, ...]) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and tokens:
            cols.append(F.when(~F.col(f.name).isin(*tokens), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_ratings_text(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated rating lines: user_id, item_id, rating, timestamp."""
    return _read(spark, path, SPLIT_LINE_SCHEMA, "\t")


def read_movies_text(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Pipe-separated catalog lines with 5 attributes and 19 genre flags."""
    return _null_tokens(_read(spark, path, MOVIES_SCHEMA, "|"), null_tokens)


def read_viewers_text(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Pipe-separated member lines; postal codes stay text."""
    return _null_tokens(_read(spark, path, VIEWERS_SCHEMA, "|"), null_tokens)


def write_text(df: DataFrame, path: str, sep: str) -> None:
    """Write rows as headerless delimited Latin-1 text (null as an empty field)."""
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", "false")
        .option("encoding", "ISO-8859-1")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def pipe_field(value: Column, quoted: bool = False) -> Column:
    """Text of one field of a pipe-separated line; null is empty.

    Line breaks and other control characters become a space.  A pipe does too,
    unless the format knows ``quoted`` fields: then a field with a pipe, or
    with a double quote at its start, is wrapped in double quotes and loses its own.
    """
    text = F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), r"[\x00-\x1f\x7f-\x9f]+", " ")
    if not quoted:
        return F.regexp_replace(text, r"\|", " ")
    return F.when(text.rlike(r'\||^"'), F.concat(F.lit('"'), F.regexp_replace(text, '"', ""), F.lit('"'))).otherwise(text)


def write_pipe_lines(df: DataFrame, path: str, quoted: bool = False) -> None:
    """Write rows as headerless pipe-separated Latin-1 lines, as deliveries hold them."""
    line = F.concat_ws("|", *[pipe_field(F.col(c), quoted) for c in df.columns])
    # One column, and neither separator nor quote occur in it: the line is written as it is.
    (
        df.select(line.alias("line")).write.mode("overwrite")
        .option("sep", "\u0001").option("quote", "\u0002").option("escapeQuotes", "false").option("encoding", "ISO-8859-1")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
