"""Split queries: folds, holdouts, the stratified split, scaling, split files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.operators import features as ft
from reelscore.operators import scaling as sc
from reelscore.operators import splits as sp
from reelscore.schema import FEATURES
from reelscore.sources.split_files import split_counts, write_split_halves
from reelscore.sources.tables import read_star
from reelscore.storage import new_work_dir, save_table

RATING_LINE = ["line_no", "user_id", "item_id", "rating", "timestamp"]


def positional_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five contiguous folds of the rating lines in file (line_no) order."""
    lines = read_star(spark, tables_dir).ratings.select("line_no")
    return sp.positional_folds(lines, 5).select("line_no", "fold")


POSITIONAL_FOLDS_SQL = """
SELECT line_no, CAST(floor((row_number() OVER (ORDER BY line_no) - 1) * 5 / count(*) OVER ()) + 1 AS INTEGER) AS fold
FROM ratings
"""


def per_user_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first ten lines (file order) as test, capped at 100,000 lines."""
    lines = read_star(spark, tables_dir).ratings.select("line_no", "user_id")
    # The numbering is stored once: ranking the candidates makes a few passes.
    numbered = save_table(sp.number_by_user(lines), new_work_dir(spark, "user_numbering"))
    return sp.holdout_side(numbered, 1, 10, 100000).select("line_no", "user_id", "n", "side")


def _holdout_sql(start: int, stop: int, cap: int) -> str:
    return f"""
WITH numbered AS (
  SELECT line_no, user_id,
         CASE WHEN user_id IS NOT NULL THEN row_number() OVER (PARTITION BY user_id ORDER BY line_no) END AS n
  FROM ratings),
cands AS (SELECT line_no, row_number() OVER (ORDER BY line_no) AS c FROM numbered WHERE n BETWEEN {start} AND {stop})
SELECT numbered.line_no, user_id, n,
       CASE WHEN cands.c IS NOT NULL AND cands.c <= {cap} THEN 'test' ELSE 'base' END AS side
FROM numbered LEFT JOIN cands ON numbered.line_no = cands.line_no
"""


PER_USER_HOLDOUT_SQL = _holdout_sql(1, 10, 100000)


def sorted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating line with its position in user, item order (nulls first)."""
    lines = read_star(spark, tables_dir).ratings.select(*RATING_LINE)
    ranked = sp.sorted_positions(lines, ["user_id", "item_id", "rating", "timestamp", "line_no"])
    return ranked.select("pos", *RATING_LINE)


SORTED_RATINGS_SQL = """
SELECT row_number() OVER (ORDER BY user_id NULLS FIRST, item_id NULLS FIRST, rating NULLS FIRST,
                          timestamp NULLS FIRST, line_no) AS pos,
       line_no, user_id, item_id, rating, timestamp
FROM ratings
"""


def write_fold_splits(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write five positional fold pairs as sorted TSV and return their row counts."""
    out = output_dir or new_work_dir(spark, "fold_splits")
    lines = read_star(spark, tables_dir).ratings.select(*RATING_LINE)
    folds = sp.positional_folds(lines, 5)
    write_split_halves(folds, {f"u{i}": F.when(F.col("fold") == i, "test").otherwise("base") for i in range(1, 6)}, out)
    return split_counts(spark, out).select("split", "half", "rows")


WRITE_FOLD_SPLITS_SQL = """
WITH f AS (SELECT floor((row_number() OVER (ORDER BY line_no) - 1) * 5 / count(*) OVER ()) + 1 AS fold FROM ratings),
s AS (SELECT i FROM range(1, 6) t(i))
SELECT 'u' || CAST(s.i AS VARCHAR) AS split, CASE WHEN f.fold = s.i THEN 'test' ELSE 'base' END AS half,
       count(*) AS rows
FROM f CROSS JOIN s GROUP BY ALL
"""


def write_holdout_splits(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the per-user holdouts ua (lines 1-10) and ub (11-20) as sorted TSV; return counts."""
    out = output_dir or new_work_dir(spark, "holdout_splits")
    lines = read_star(spark, tables_dir).ratings.select(*RATING_LINE)
    sides = sp.holdout_sides(lines, {"ua": (1, 10), "ub": (11, 20)}, 100000)
    write_split_halves(sides, {name: F.col(name) for name in ("ua", "ub")}, out)
    return split_counts(spark, out).select("split", "half", "rows", "users")


WRITE_HOLDOUT_SPLITS_SQL = (
    "WITH a AS (" + _holdout_sql(1, 10, 100000) + "), b AS (" + _holdout_sql(11, 20, 100000) + """),
t AS (SELECT 'ua' AS split, a.side AS half, a.user_id FROM a UNION ALL SELECT 'ub', b.side, b.user_id FROM b)
SELECT split, half, count(*) AS rows, count(DISTINCT user_id) AS users FROM t GROUP BY split, half
"""
)


def line_units(features: DataFrame, work_dir: str | None = None) -> DataFrame:
    """The distinct lines of a feature table with their label, stored: a split
    makes a few passes over them, and each would otherwise rebuild the features."""
    units = features.groupBy("line_no").agg(F.max("liked").alias("liked"))
    return save_table(units, work_dir or new_work_dir(features.sparkSession, "split_units"))


def split_units(features: DataFrame, seed: int = 42, work_dir: str | None = None) -> DataFrame:
    """Stratified 80/20 split of the distinct lines of a feature table."""
    return sp.stratified_split(line_units(features, work_dir), test_size=0.2, seed=seed).select("line_no", "liked", "side")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded exact-size 80/20 split of the feature lines keeping class shares."""
    t = read_star(spark, tables_dir)
    return split_units(ft.feature_table(t.ratings, t.movies, t.viewers))


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five class-balanced cross-validation folds of the training lines."""
    t = read_star(spark, tables_dir)
    split = split_units(ft.feature_table(t.ratings, t.movies, t.viewers))
    train = save_table(split.where(F.col("side") == "train").select("line_no", "liked"), new_work_dir(spark, "train_units"))
    return sp.stratified_folds(train, 5).select("line_no", "liked", "fold")


def scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feature mean and population std over the training rows."""
    t = read_star(spark, tables_dir)
    features = ft.feature_table(t.ratings, t.movies, t.viewers)
    stored = save_table(features, new_work_dir(spark, "features"))
    rows = sp.stratified_sides(line_units(stored))(ft.sanitize(stored))
    return sc.scaler_stats(rows.where(F.col("side") == "train").select(*FEATURES))


def scale_with_split(sanitized: DataFrame, split: DataFrame | None = None) -> DataFrame:
    """Scale sanitized rows with statistics of their training side.

    Stored rows that carry their ``side`` need no ``split``.  Others are joined
    to it and stored, so both passes read them without the join.
    """
    rows = sanitized
    if split is not None:
        rows = rows.join(split.select("line_no", "side"), "line_no").select("line_no", "liked", "side", *FEATURES)
        rows = save_table(rows, new_work_dir(rows.sparkSession, "split_rows"))
    stats = sc.scaler_stats(rows.where(F.col("side") == "train"))
    return sc.apply_scaler(rows, stats).select("line_no", "liked", "side", *FEATURES)


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard-scaled features of train and test rows, fitted on train only."""
    t = read_star(spark, tables_dir)
    stored = save_table(ft.feature_table(t.ratings, t.movies, t.viewers), new_work_dir(spark, "features"))
    return scale_with_split(sp.stratified_sides(line_units(stored))(ft.sanitize(stored)))
