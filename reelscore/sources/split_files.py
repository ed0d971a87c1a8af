"""Write and read rating split files: headerless tab-separated text.

Each half of a split is one folder (``split=<name>/half=<base|test>``) whose
part files, in name order, hold the lines sorted numerically by user, then
item.  Null values are written as empty fields and read back as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_LINE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
])

SORT_KEY = ["user_id", "item_id", "rating", "timestamp", "line_no"]


def write_split_halves(lines: DataFrame, halves: dict[str, Column], out_dir: str) -> None:
    """Write ``lines`` once per split as sorted TSV folders.

    ``halves`` tells per split the half ('base' or 'test') of a line.  Lines are
    dealt into ranges of user, item, ... once; only then, within its task, is a
    line repeated for every split.  So what moves does not grow with the number
    of splits, and every folder's part files come out in order.
    """
    key = [F.col(c).asc_nulls_first() for c in SORT_KEY]
    ranges = lines.select(*SORT_KEY, F.array(*halves.values()).alias("_halves")).repartitionByRange(*key)
    tagged = ranges.select(*SORT_KEY, F.inline(F.arrays_zip(F.array(*map(F.lit, halves)).alias("split"), F.col("_halves").alias("half"))))
    (
        tagged.sortWithinPartitions("split", "half", *key)
        .select("user_id", "item_id", "rating", "timestamp", "split", "half")
        .write.mode("overwrite")
        .partitionBy("split", "half")
        .option("sep", "\t")
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(out_dir)
    )


def read_split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read split text back with the explicit line schema (no inference)."""
    return spark.read.schema(SPLIT_LINE_SCHEMA).option("sep", "\t").option("header", "false").csv(path)


def split_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows and distinct non-null users per (split, half), read from the written files."""
    schema = T.StructType(SPLIT_LINE_SCHEMA.fields + [
        T.StructField("split", T.StringType()), T.StructField("half", T.StringType())
    ])
    written = spark.read.schema(schema).option("sep", "\t").csv(out_dir)
    return written.groupBy("split", "half").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )
