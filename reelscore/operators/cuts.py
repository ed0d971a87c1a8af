"""Exact order statistics of large tables, without ranking their rows.

A split at given positions needs a few values: those of the rows there.  One
pass counts the rows per slice of the leading order column, for all positions
at once.  Only slices that hold a position are looked at again: large ones are
counted in finer slices, small ones are sorted.  The number of passes follows
the size of the table, not the number of positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

SLICES = 4096
SORTED_ROWS = 100_000


@dataclass
class _Slice:
    """Consecutive rows, their extent, and which of them are wanted (1-based within the slice)."""

    rows: Column
    extent: Row
    wanted: dict[int, int]

    def finer_by(self, order: list[str]) -> str | None:
        """The first order column that tells the rows of the slice apart."""
        return next((c for c in order if float(self.extent[f"low_{c}"]) < float(self.extent[f"high_{c}"])), None)


def _extent(order: list[str]) -> list[Column]:
    return [F.count("*").alias("n"), *[f(c).alias(f"{name}_{c}") for c in order for name, f in (("low", F.min), ("high", F.max))]]


def _number_of(slices: list[_Slice]) -> Column:
    """Which of the slices a row belongs to, null outside all."""
    return F.coalesce(*[F.when(s.rows, i) for i, s in enumerate(slices)])


def _refined(rows: DataFrame, order: list[str], slices: list[_Slice]) -> list[_Slice]:
    """Count all slices in finer ones and keep those that hold a wanted row."""
    leads = [s.finer_by(order) for s in slices]
    parts = [
        F.width_bucket(F.col(c).cast("double"), F.lit(float(s.extent[f"low_{c}"])), F.lit(float(s.extent[f"high_{c}"])), F.lit(SLICES))
        for s, c in zip(slices, leads)
    ]
    part = F.coalesce(*[F.when(F.col("_slice") == i, p) for i, p in enumerate(parts)])
    tagged = rows.select(*order, _number_of(slices).alias("_slice")).where("_slice IS NOT NULL")
    counted = tagged.groupBy("_slice", part.alias("_part")).agg(*_extent(order)).collect()
    found, before = [], [0] * len(slices)
    for extent in sorted(counted, key=lambda r: (r["_slice"], r["_part"])):
        i = extent["_slice"]
        wanted = {place - before[i]: p for place, p in slices[i].wanted.items() if before[i] < place <= before[i] + extent["n"]}
        before[i] += extent["n"]
        if wanted:
            inside = F.col(leads[i]).between(extent[f"low_{leads[i]}"], extent[f"high_{leads[i]}"])
            found.append(_Slice(slices[i].rows & inside, extent, wanted))
    return found


def rows_at(rows: DataFrame, order: list[str], positions: list[int], sorted_rows: int = SORTED_ROWS) -> dict[int, tuple]:
    """Values of ``order`` in the rows at the given 1-based positions.

    ``order`` names numeric columns without nulls and is unique as a whole.
    Positions must lie within the table; without any, the table is not read.
    """
    if not positions:
        return {}
    small, large = [], [_Slice(F.lit(True), rows.agg(*_extent(order)).first(), {p: p for p in positions})]
    while large:
        small += [s for s in large if s.extent["n"] <= sorted_rows or s.finer_by(order) is None]
        large = [s for s in large if s.extent["n"] > sorted_rows and s.finer_by(order) is not None]
        large = _refined(rows, order, large) if large else []
    place = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    numbered = rows.select(*order, _number_of(small).alias("_slice")).where("_slice IS NOT NULL").withColumn("_place", place)
    wanted = F.coalesce(*[F.when(F.col("_slice") == i, F.col("_place").isin(list(s.wanted))) for i, s in enumerate(small)])
    return {small[r["_slice"]].wanted[r["_place"]]: tuple(r[c] for c in order) for r in numbered.where(wanted).collect()}


def up_to(order: list[str], last: tuple) -> Column:
    """Whether a row comes before, or is, the row with the values ``last``."""
    within = F.col(order[-1]) <= last[-1]
    for c, v in list(zip(order, last))[-2::-1]:
        within = (F.col(c) < v) | ((F.col(c) == v) & within)
    return within
