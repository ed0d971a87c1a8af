"""Profiling: distributions, summaries, quartiles, outliers and histograms.

One-row statistics (quartiles, fences, histogram ranges) are attached to the
rows they describe as scalar subqueries (``DataFrame.scalar``): Spark runs the
aggregate once and inlines the value, so no join and no driver round trip is
needed.

Exact quartiles use ``percentile``, whose buffer holds one entry per distinct
value.  That is bounded for the inputs used here: ages, and lines per key,
whose distinct values number at most about sqrt(2 * lines).  For unbounded
inputs use the ``approx_*`` variants, whose buffer has a fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscore.functions.columns import floor_div, set_flag
from reelscore.operators.quality import single_row
from reelscore.schema import GENRES

QUARTILES = [0.25, 0.5, 0.75]


def value_counts(df: DataFrame, col: str, count_name: str = "lines") -> DataFrame:
    """Rows per non-null value of ``col``, ordered by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(col)
    )


def numeric_summary(df: DataFrame, col: str) -> DataFrame:
    """n, mean, sample std (null below two values), min and max of non-null values."""
    return df.agg(
        F.count(col).alias("n"),
        F.avg(col).alias("mean"),
        F.stddev_samp(col).alias("std"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
    )


def quartiles(df: DataFrame, col: str) -> DataFrame:
    """n and exact Q1, median, Q3 with linear interpolation between neighbours.

    Spark's exact percentile keeps a value-to-frequency map, so its memory
    follows the number of distinct values, not rows.  That suits ages and
    per-key line counts (k distinct counts need at least 1 + 2 + ... + k
    lines, so there are at most about sqrt(2 * lines) of them); columns with
    many distinct values belong to ``approx_quartiles``.
    """
    q = F.percentile(F.col(col), F.array(*[F.lit(p) for p in QUARTILES]))
    return df.where(F.col(col).isNotNull()).agg(F.count(col).alias("n"), q.alias("_q")).select(
        "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def key_counts(ratings: DataFrame, key: str) -> DataFrame:
    """Lines per non-null ``key`` (combined map-side before the shuffle)."""
    return ratings.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def counts_by_each(df: DataFrame, keys: list[str]) -> DataFrame:
    """(key, value, n): rows per distinct value of every one of ``keys``, from one scan.

    ``key`` is the column's name; nulls form a group.  ``keys`` are integral.
    """
    grouped = df.groupingSets([[F.col(k)] for k in keys], *keys).agg(
        F.count("*").alias("n"), *[F.grouping(k).alias(f"_{k}") for k in keys]
    )
    name = F.coalesce(*[F.when(F.col(f"_{k}") == 0, F.lit(k)) for k in keys])
    return grouped.select(name.alias("key"), F.coalesce(*[F.col(k).cast("bigint") for k in keys]).alias("value"), "n")


def counted_summary(counts: DataFrame) -> DataFrame:
    """``numeric_summary`` of a column of integers from its distinct values and their counts (value, n)."""
    known, value = counts.where("value IS NOT NULL"), F.col("value").cast("double")
    sums = known.agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * value).alias("s"), F.sum(F.col("n") * value * value).alias("q"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    mean = F.try_divide("s", "n")
    return sums.select("n", mean.alias("mean"), F.sqrt(F.try_divide(F.col("q") - F.col("s") * mean, F.col("n") - 1)).alias("std"), "min", "max")


def iqr_outliers(counts: DataFrame, col: str = "n", k: float = 1.5) -> DataFrame:
    """Quartiles of ``col``, the k*IQR fences and how many values lie strictly outside."""
    stats = quartiles(counts, col).select(
        F.col("n").alias("n_keys"), "q1", "median", "q3",
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper"),
    )
    lower = stats.select("lower").scalar()
    upper = stats.select("upper").scalar()
    outside = counts.agg(
        F.count_if((F.col(col) < lower) | (F.col(col) > upper)).cast("long").alias("outliers")
    )
    return stats.select(
        "n_keys", "q1", "median", "q3", "lower", "upper",
        outside.scalar().alias("outliers"),
    ).withColumn("outlier_pct", F.try_divide(F.col("outliers") * 100.0, F.col("n_keys")))


def approx_quartiles(counts: DataFrame, col: str = "n", accuracy: int = 10000, k: float = 1.5) -> DataFrame:
    """Quartiles from a fixed-size sketch (rank error at most 1 / accuracy).

    Each returned value is one of the inputs.  Also returns the k*IQR fences.
    """
    q = F.percentile_approx(F.col(col), [0.25, 0.5, 0.75], accuracy)
    return counts.where(F.col(col).isNotNull()).agg(F.count(col).alias("n_keys"), q.alias("_q")).select(
        "n_keys",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    ).withColumns({
        "lower": F.col("q1") - k * (F.col("q3") - F.col("q1")),
        "upper": F.col("q3") + k * (F.col("q3") - F.col("q1")),
    })


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram of non-null ``col`` over [min, max], empty bins included.

    Value x goes to bin floor((x - lo) * bins / (hi - lo)) + 1, computed in
    exact integer arithmetic for integral columns, and x = hi goes to the last
    bin.  When lo = hi the range is widened to [lo - 0.5, hi + 0.5].  Each row
    also carries the mean of all values.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).alias("x"))
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("mean"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    integral = isinstance(df.schema[col].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    if integral:
        # (x - lo) * bins and hi - lo are non-negative integers, so the bin
        # is their exact integer floor quotient.
        a = (F.col("x").cast("long") - lo.cast("long")) * F.lit(bins)
        raw = F.when(hi > lo, floor_div(a, hi.cast("long") - lo.cast("long")) + 1)
    else:
        raw = F.when(
            hi > lo,
            F.floor(F.try_divide((F.col("x").cast("double") - lo.cast("double")) * bins, hi.cast("double") - lo.cast("double"))) + 1,
        )
    centre_bin = int(0.5 * bins) + 1
    bin_of = F.least(F.coalesce(raw, F.lit(centre_bin)).cast("int"), F.lit(bins))
    counts = vals.select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    lo_d = lo.cast("double")
    hi_d = hi.cast("double")
    width = F.when(hi_d > lo_d, (hi_d - lo_d) / bins).otherwise(F.lit(1.0 / bins))
    start = F.when(hi_d > lo_d, lo_d).otherwise(lo_d - 0.5)
    all_bins = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            (start + (F.col("bin") - 1) * width).alias("lower"),
            (start + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            stats.select("mean").scalar().alias("mean"),
        )
        .orderBy("bin")
    )


def genre_counts(movies: DataFrame, genres: DataFrame, genre_cols: list[str] = GENRES) -> DataFrame:
    """Movies rows per genre flag (null counts as 0), ranked largest first.

    The 18 sums come from one scan; the ranking runs over the 18 result rows.
    """
    sums = movies.agg(*[F.sum(set_flag(g)).cast("long").alias(g) for g in genre_cols])
    long = sums.select(
        F.inline(F.array(*[F.struct(F.lit(g).alias("genre"), F.col(g).alias("movies")) for g in genre_cols]))
    )
    named = long.join(F.broadcast(genres.select("genre", "genre_id", "label")), "genre")
    rank = Window.orderBy(F.col("movies").desc(), F.col("genre_id"))
    return named.select("genre", "label", "movies", F.row_number().over(rank).cast("int").alias("rank"))


def category_shares(df: DataFrame, col: str) -> DataFrame:
    """Count and percent per non-null value, exactly as stored, largest first.

    The ranking window runs over the distinct values only (a handful of
    codes for gender).
    """
    present = df.where(F.col(col).isNotNull())
    total = present.agg(F.count(F.lit(1)).alias("t"))
    counts = present.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    rank = Window.orderBy(F.col("n").desc(), F.col(col))
    return counts.select(
        col, "n",
        F.try_divide(F.col("n") * 100.0, total.scalar()).alias("pct"),
        F.row_number().over(rank).cast("int").alias("rank"),
    )


def distinct_counts(ratings: DataFrame) -> DataFrame:
    """Exact distinct non-null user ids and item ids."""
    return single_row(
        ratings,
        users=ratings.agg(F.count_distinct("user_id")),
        movies=ratings.agg(F.count_distinct("item_id")),
    )


def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct user and item ids from HyperLogLog++ sketches (relative std ``rsd``)."""
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users"),
        F.approx_count_distinct("item_id", rsd).cast("long").alias("movies"),
    )


def sparsity(sizes: DataFrame) -> DataFrame:
    """Add ``sparsity`` = 1 - lines / (users * movies) to one row of sizes; null if the matrix is empty."""
    cells = F.col("users").cast("double") * F.col("movies").cast("double")
    return sizes.withColumn("sparsity", F.when(cells > 0, 1.0 - F.col("lines").cast("double") / cells))


def matrix_sparsity(ratings: DataFrame) -> DataFrame:
    """Share of empty cells of the user-by-movie matrix, over ids seen in ratings."""
    lines = ratings.agg(F.count(F.lit(1)))
    return sparsity(distinct_counts(ratings).select(lines.scalar().alias("lines"), "users", "movies"))
