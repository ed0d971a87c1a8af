"""Reproducible train/test splits and folds.

All splits are exact in size and independent of partitioning.  A side or fold
is a comparison with a few cut rows (``reelscore.operators.cuts``), so no row
needs a rank unless the result asks for it.  Random choices use a
seeded 64-bit hash of the row's unique key instead of a random generator, so
a rerun (or a recomputed partition after a lost executor) picks the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscore.operators.cuts import rows_at, up_to
from reelscore.operators.ranking import positions, rank_within
from reelscore.storage import new_work_dir, save_table


def positional_folds(lines: DataFrame, k: int = 5, order_col: str = "line_no") -> DataFrame:
    """``fold`` = floor((rank - 1) * k / n) + 1 by file order; rank 1..n by ``order_col``.

    Fold sizes differ by at most one and follow file order.
    """
    n = lines.count()
    last_places = [-(-f * n // k) for f in range(1, k)] if n else []
    cuts = rows_at(lines, [order_col], last_places)
    fold = F.lit(1)
    for place in last_places:
        fold = fold + F.when(up_to([order_col], cuts[place]), 0).otherwise(1)
    return lines.withColumn("fold", fold.cast("int"))


def number_by_user(lines: DataFrame, user_col: str = "user_id", order_col: str = "line_no") -> DataFrame:
    """Add ``n``: each line's number 1, 2, ... within its user by file order
    (null for a null user)."""
    keyed = rank_within(lines.where(F.col(user_col).isNotNull()), order_col, user_col, out="n")
    no_user = lines.where(F.col(user_col).isNull()).withColumn("n", F.lit(None).cast("long"))
    return keyed.unionByName(no_user)


def holdout_side(
    numbered: DataFrame, start: int, stop: int, max_test: int, order_col: str = "line_no", out: str = "side"
) -> DataFrame:
    """Add ``out``: 'test' for the first ``max_test`` lines (file order) whose
    number ``n`` lies in [start, stop], else 'base'; no cap when ``max_test <= 0``."""
    test = F.coalesce(F.col("n").between(start, stop), F.lit(False))
    if max_test > 0:
        candidates = numbered.where(test).select(order_col)
        if candidates.count() > max_test:
            test = test & up_to([order_col], rows_at(candidates, [order_col], [max_test])[max_test])
    return numbered.withColumn(out, F.when(test, "test").otherwise("base"))


def holdout_sides(
    lines: DataFrame, ranges: dict[str, tuple[int, int]], max_test: int, user_col: str = "user_id", order_col: str = "line_no"
) -> DataFrame:
    """Add one column per named range (start, stop) of line numbers within users:
    the side that ``holdout_side`` gives, without numbering all lines.

    Only the first lines of each user are ranked, and every task drops the
    others before the shuffle.  A line's side follows from a comparison with
    its user's first and last line of the range.
    """
    last = max(stop for _, stop in ranges.values())
    number = F.row_number().over(Window.partitionBy(user_col).orderBy(order_col))
    first = lines.where(F.col(user_col).isNotNull()).select(user_col, order_col).withColumn("n", number).where(F.col("n") <= last)
    first = save_table(first, new_work_dir(lines.sparkSession, "first_lines"))
    place, ends, sides = F.col(order_col), [], {}
    for name, (start, stop) in ranges.items():
        within = F.col("n").between(start, stop)
        ends += [F.min(F.when(within, place)).alias(f"_{name}_from"), F.max(F.when(within, place)).alias(f"_{name}_to")]
        test = F.coalesce(place.between(F.col(f"_{name}_from"), F.col(f"_{name}_to")), F.lit(False))
        candidates = first.where(within).select(order_col)
        if 0 < max_test < candidates.count():
            test = test & up_to([order_col], rows_at(candidates, [order_col], [max_test])[max_test])
        sides[name] = F.when(test, "test").otherwise("base")
    users = first.groupBy(F.col(user_col).alias("_user")).agg(*ends)
    return lines.join(users, F.col(user_col) == F.col("_user"), "left").select(*lines.columns, *[side.alias(name) for name, side in sides.items()])


def per_user_holdout(
    lines: DataFrame,
    start: int = 1,
    stop: int = 10,
    max_test: int = 100000,
    user_col: str = "user_id",
    order_col: str = "line_no",
) -> DataFrame:
    """Hold out each user's lines number ``start`` to ``stop`` (1-based, by file order).

    Candidates are taken in file order across all users until ``max_test``
    lines are test (no cap when ``max_test <= 0``); every other line,
    including lines with a null user, is base.  Adds ``n`` (the line's number
    within its user, null for a null user) and ``side``.
    """
    return holdout_side(number_by_user(lines, user_col, order_col), start, stop, max_test, order_col)


def sorted_positions(lines: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add ``pos``, the 1-based position in ascending order of ``order_cols``
    (nulls first); the last column must be unique."""
    return positions(lines, [F.col(c).asc_nulls_first() for c in order_cols], out="pos")


def _seeded_hash(seed: int, key: str, salt: str = "") -> F.Column:
    return F.xxhash64(F.lit(f"{seed}{salt}"), F.col(key))


def _class_cuts(hashed: DataFrame, label: str, key: str, sizes: dict, wanted: dict[object, list[int]]) -> dict[tuple, tuple]:
    """(class, position) -> values of (``_h``, ``key``) in the row at that position of the class.

    Classes follow one another in one order, so a single search finds the
    rows of all.  Positions below 1 have no row.
    """
    number = F.coalesce(*[F.when(F.col(label) == c, i) for i, c in enumerate(sizes)], F.lit(len(sizes)))
    places, before = {}, 0
    for c, n in sizes.items():
        places |= {(c, p): before + p for p in wanted[c] if p > 0}
        before += n
    found = rows_at(hashed.select(number.alias("_class"), "_h", key), ["_class", "_h", key], sorted(set(places.values())))
    return {place: found[p][1:] for place, p in places.items()}


def training_quotas(class_sizes: dict, test_size: float = 0.2) -> dict:
    """Training units per class of an exact split.

    n_test = ceil(test_size * n); class c gets floor(n_train * n_c / n) units,
    and the classes with the largest remainders one more each, until the
    training side holds n_train.  Equal remainders go by class.
    """
    n = sum(class_sizes.values())
    n_train = n - math.ceil(Fraction(str(test_size)) * n)
    quotas = {c: n_train * size // n for c, size in class_sizes.items()}
    by_remainder = sorted(class_sizes, key=lambda c: (-(n_train * class_sizes[c] % n), c))
    for c in by_remainder[: n_train - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


def _class_sizes(units: DataFrame, label: str) -> dict:
    return {r[label]: r["count"] for r in units.groupBy(label).count().orderBy(label).collect()}


def stratified_sides(
    units: DataFrame,
    label: str = "liked",
    key: str = "line_no",
    test_size: float = 0.2,
    seed: int = 42,
) -> Callable[[DataFrame], DataFrame]:
    """Seeded, exact-size split keeping class proportions: a function that adds ``side``.

    ``units`` holds one row per unit (unique ``key``) and few, non-null
    classes.  Within a class, the units with the smallest seeded hash of
    ``key`` are training units, as many as ``training_quotas`` says.  The
    function marks any rows that have the label and key of their unit, without a join.
    """
    hashed = units.withColumn("_h", _seeded_hash(seed, key))
    sizes = _class_sizes(units, label)
    cuts = _class_cuts(hashed, label, key, sizes, {c: [quota] for c, quota in training_quotas(sizes, test_size).items()})
    train = F.lit(False)
    for (c, _), cut in cuts.items():
        train = train | ((F.col(label) == c) & up_to(["_h", key], cut))
    side = F.when(train, "train").otherwise("test")
    return lambda rows: rows.withColumn("_h", _seeded_hash(seed, key)).withColumn("side", side).drop("_h")


def stratified_split(
    units: DataFrame, label: str = "liked", key: str = "line_no", test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """``units`` with the ``side`` that ``stratified_sides`` gives them."""
    return stratified_sides(units, label, key, test_size, seed)(units)


def fold_sizes(class_sizes: dict, k: int) -> dict:
    """Units of each class in each fold when all are dealt round-robin, class after class."""
    sizes, dealt = {}, 0
    for c, n in class_sizes.items():
        sizes[c] = [(n - (f - dealt) % k + k - 1) // k for f in range(k)]
        dealt += n
    return sizes


def class_balanced_folds(
    units: DataFrame, k: int = 5, label: str = "liked", key: str = "line_no", seed: int = 42
) -> Callable[[DataFrame], DataFrame]:
    """Put units in ``k`` class-balanced folds: a function that adds ``fold``.

    Each class puts floor or ceil of n_c / k units in every fold and fold
    totals differ by at most one.  Within a class, folds are consecutive runs
    by a seeded hash of ``key``.  The function marks any rows that have the
    label and key of their unit, without a join.
    """
    hashed = units.withColumn("_h", _seeded_hash(seed, key, ":fold"))
    sizes = _class_sizes(units, label)
    ends = {c: list(accumulate(per_fold[:-1])) for c, per_fold in fold_sizes(sizes, k).items()}
    cuts = _class_cuts(hashed, label, key, sizes, ends)
    fold = F.lit(1)
    for c, places in ends.items():
        for place in places:
            before = up_to(["_h", key], cuts[c, place]) if place else F.lit(False)
            fold = fold + F.when((F.col(label) == c) & ~before, 1).otherwise(0)
    return lambda rows: rows.withColumn("_h", _seeded_hash(seed, key, ":fold")).withColumn("fold", fold.cast("int")).drop("_h")


def stratified_folds(
    units: DataFrame, k: int = 5, label: str = "liked", key: str = "line_no", seed: int = 42
) -> DataFrame:
    """``units`` with the ``fold`` that ``class_balanced_folds`` gives them."""
    return class_balanced_folds(units, k, label, key, seed)(units)
