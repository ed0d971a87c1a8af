"""New ids from 1 without gaps, numbered in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDS_PER_SLICE = 100_000


def new_ids(rows: DataFrame, key: str, out: str, slice_ids: int = IDS_PER_SLICE) -> DataFrame:
    """Each distinct non-null ``key`` with its number ``out``.

    Ids are dealt into slices by a hash and numbered within them; a small table
    tells how many ids lie in the slices before.  The same ids always get the
    same numbers, and the numbers do not follow the order of the ids.
    """
    ids = rows.where(F.col(key).isNotNull()).select(key).distinct()
    slices = ids.count() // slice_ids + 1
    sliced = ids.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(slices)))
    before = F.sum("_n").over(Window.orderBy("_slice")) - F.col("_n")
    offsets = sliced.groupBy("_slice").agg(F.count("*").alias("_n")).select("_slice", before.alias("_before"))
    own = F.row_number().over(Window.partitionBy("_slice").orderBy(F.xxhash64(key, F.lit("order")), key))
    return sliced.withColumn("_own", own).join(offsets, "_slice").select(key, (F.col("_before") + F.col("_own")).alias(out))
