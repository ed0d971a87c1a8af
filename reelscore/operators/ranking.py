"""Exact row numbers at scale, without a task that holds a large group.

``rank_within`` numbers the rows of each group with a window.  A group of more
than about a million rows is cut into slices of its order column first, which
are numbered apart; a small table tells how many rows come before each slice.
Where no group is that large, nothing but the window runs.

``positions`` numbers rows by a composite key (where the leading column may
have a heavy value): a range-partitioned sort is stored with ``checkpoint``
so partition contents are fixed, then each row's index within its partition
is offset by the sizes of the partitions before it.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.storage import new_work_dir, save_table

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 65536
MIN_BUCKETS = 8


def bucket_count(df: DataFrame) -> int:
    """Buckets for about ``ROWS_PER_BUCKET`` rows each, within fixed bounds."""
    n = df.count()
    return int(min(MAX_BUCKETS, max(MIN_BUCKETS, -(-n // ROWS_PER_BUCKET))))


def quantile_splits(df: DataFrame, col: str, buckets: int | None = None) -> list[float]:
    """Bucket boundaries from approximate quantiles of ``col``.

    Returns at most ``buckets + 1`` boundaries, starting at -inf and ending
    at +inf: a list bounded by ``MAX_BUCKETS``, brought to the driver once.
    The sketch's rank error (1 / accuracy) is a tenth of a bucket.
    """
    buckets = buckets or bucket_count(df)
    probs = [i / buckets for i in range(1, buckets)]
    accuracy = max(1000, 10 * buckets)
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("q")).first()
    inner = sorted({float(v) for v in (row["q"] or []) if v is not None})
    return [float("-inf")] + inner + [float("inf")]


def add_bucket(df: DataFrame, col: str, splits: list[float], out: str = "_bkt") -> DataFrame:
    """Add ``out``, the index of the range of ``splits`` holding ``col``."""
    tmp = f"{out}_x"
    b = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep")
    return b.transform(df.withColumn(tmp, F.col(col).cast("double"))).drop(tmp).withColumn(
        out, F.col(out).cast("int")
    )


def rank_within(
    df: DataFrame, order_col: str, group_col: str, tiebreak: list[str] | tuple = (), out: str = "rank", slice_rows: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``out``: 1-based row number by (``order_col``, ``tiebreak``) within ``group_col``.

    ``order_col`` is numeric, never null, and spreads evenly enough to be cut
    into equal ranges, as line numbers do.
    """
    spark = df.sparkSession
    extent = F.count("*").alias("_n"), F.min(order_col).alias("_low"), F.max(order_col).alias("_high")
    large = df.groupBy(F.col(group_col).alias("_large")).agg(*extent).where(F.col("_n") > slice_rows)
    large = save_table(large, new_work_dir(spark, "large_groups"))
    n_large = large.count()
    if not n_large:
        order = Window.partitionBy(group_col).orderBy(order_col, *tiebreak)
        return df.withColumn(out, F.row_number().over(order).cast("long"))

    def small(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if n_large <= MAX_BUCKETS else table

    slices = F.ceil(F.col("_n") / slice_rows)
    part = F.width_bucket(F.col(order_col).cast("double"), F.col("_low").cast("double"), F.col("_high").cast("double"), slices)
    sliced = df.join(small(large), F.col(group_col) == F.col("_large"), "left").withColumn("_slice", F.coalesce(part, F.lit(0)))
    counts = sliced.where("_large IS NOT NULL").groupBy("_large", "_slice").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("_large").orderBy("_slice")) - F.col("_rows")
    offsets = counts.select(F.col("_large").alias("_of"), F.col("_slice").alias("_at"), before.alias("_before"))
    own = F.row_number().over(Window.partitionBy(group_col, "_slice").orderBy(order_col, *tiebreak))
    numbered = sliced.withColumn("_own", own)
    joined = numbered.join(small(offsets), (F.col("_large") == F.col("_of")) & (F.col("_slice") == F.col("_at")), "left")
    return joined.select(*df.columns, (F.col("_own") + F.coalesce("_before", F.lit(0))).cast("long").alias(out))


def positions(df: DataFrame, order_cols: list[Column | str], out: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in the total order ``order_cols``.

    The order must be total (end with a unique column) for the positions to
    be reproducible.  The sorted rows are stored with a reliable
    ``checkpoint`` in the cluster's checkpoint folder.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    stored = ordered.checkpoint(eager=True)
    tagged = stored.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_pid", (F.sum("_n").over(before) - F.col("_n")).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_off") + F.col("_idx") + 1).cast("long"))
        .drop("_pid", "_idx", "_off")
    )
