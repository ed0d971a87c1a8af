"""How far two sets of rows differ, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.storage import new_work_dir, save_table

SLICES = 4096


def _cells(rows: DataFrame, columns: list[str], flags: list[str], side: int) -> DataFrame:
    """(position, x, side sums): rows per value of each column.

    The ``flags`` of a row are counted as one number with a bit each, and told
    apart once rows are counted: they have few combinations.  Rows with another
    value than 0 and 1 among them are counted column by column.
    """
    def cell(position: int, value: Column) -> Column:
        return F.struct(F.lit(position).alias("position"), value.cast("double").alias("v"))

    single = {c: cell(i + 1, F.col(c)) for i, c in enumerate(columns)}
    cells = F.array(*single.values())
    if flags:
        plain = reduce(lambda a, b: a & b, [F.col(c).isin(0, 1) for c in flags])
        bits = reduce(lambda a, b: a + b, [F.col(c).cast("bigint") * (1 << i) for i, c in enumerate(flags)])
        cells = F.when(plain, F.array(*[single[c] for c in columns if c not in flags], cell(0, bits))).otherwise(cells)
    # Rounding takes long and does nothing to whole numbers.
    x = F.when(F.col("v") == F.rint("v"), F.col("v")).otherwise(F.round("v", 6))
    counted = rows.select(F.inline(cells)).groupBy("position", x.alias("x")).agg(F.count("*").alias("n"), F.sum("v").alias("total"))
    if flags:
        def flag(position: Column, i: Column) -> Column:
            bit = F.getbit(F.col("x").cast("bigint"), i).cast("double")
            return F.struct(position.alias("position"), bit.alias("x"), F.col("n"), (bit * F.col("n")).alias("total"))

        each = F.transform(F.array(*[F.lit(columns.index(c) + 1) for c in flags]), flag)
        own = F.array(F.struct("position", "x", "n", "total"))
        counted = counted.select(F.inline(F.when(F.col("position") == 0, each).otherwise(own)))
    sums = [F.col("n"), F.col("total"), F.lit(0).cast("bigint"), F.lit(0.0)]
    names = ["n_stored", "sum_stored", "n_delivered", "sum_delivered"]
    order = sums if side == 0 else sums[2:] + sums[:2]
    return counted.select("position", "x", *[c.alias(n) for c, n in zip(order, names)])


def drift_report(stored: DataFrame, delivered: DataFrame, columns: list[str], flags: list[str] = ()) -> DataFrame:
    """Per column: rows and mean of both sides, and the distance of their distributions.

    The distance is the greatest difference, over all numbers x, between the
    shares of rows up to x (Kolmogorov-Smirnov), with values rounded to six
    decimals.  Columns hold no nulls.  A side without rows has no mean, and
    then there is no distance.  ``flags`` names those of the columns, up to 50,
    that mostly hold 0 and 1; they are counted together, which is faster.

    Rows are first counted per value.  Each column's values are cut into equal
    ranges: running totals over the ranges are small, and inside a range they
    are a window of its own, so no task orders all values of a column.
    """
    spark = stored.sparkSession
    counts = ["n_stored", "n_delivered"]
    both = _cells(stored, columns, flags, 0).unionByName(_cells(delivered, columns, flags, 1))
    values = both.groupBy("position", "x").agg(*[F.sum(c).alias(c) for c in (*counts, "sum_stored", "sum_delivered")])
    values = save_table(values, new_work_dir(spark, "column_values"))
    totals = values.groupBy("position").agg(
        F.min("x").alias("low"), F.max("x").alias("high"), *[F.sum(c).alias(f"total_{c}") for c in (*counts, "sum_stored", "sum_delivered")]
    )
    part = F.coalesce(F.width_bucket("x", "low", "high", F.lit(SLICES)), F.lit(0))
    sliced = values.join(F.broadcast(totals), "position").withColumn("part", part)  # one row per column

    def before(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("position").orderBy("part")) - F.col(name)

    parts = sliced.groupBy("position", "part").agg(*[F.sum(c).alias(c) for c in counts])
    parts = parts.select("position", "part", *[before(c).alias(f"before_{c}") for c in counts])
    inside = Window.partitionBy("position", "part").orderBy("x")
    share = {c: F.try_divide(F.col(f"before_{c}") + F.sum(c).over(inside), f"total_{c}") for c in counts}
    gaps = sliced.join(parts, ["position", "part"]).select("position", F.abs(share["n_stored"] - share["n_delivered"]).alias("gap"))
    distance = gaps.groupBy("position").agg(F.max("gap").alias("distance"))
    names = spark.createDataFrame([(i + 1, c) for i, c in enumerate(columns)], "position int, feature string")
    found = names.join(totals, "position", "left").join(distance, "position", "left")
    return found.select(
        "position", "feature", *[F.coalesce(f"total_{c}", F.lit(0)).alias(c) for c in counts],
        F.try_divide("total_sum_stored", "total_n_stored").alias("stored_mean"),
        F.try_divide("total_sum_delivered", "total_n_delivered").alias("delivered_mean"), "distance",
    )
