"""Overlap joins of time intervals without comparing every pair in a group.

Grids of cells of growing width cover the time axis. An interval's own grid is the finest whose
cells are at least as wide as it is long, so it touches two of its cells at most, however long
it is. A pair is looked for on the coarser of its two grids. Two intervals overlap exactly when
they share the point max(starts), which lies in one cell, so each pair is found once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How much wider the cells of each grid are than those of the one before.
GROWTH = 8


def _cells(df: DataFrame, start: str, end: str, widths: list[int], first_grid: Column, last_grid: Column) -> DataFrame:
    """Adds ``_grid`` and ``_cell``: the cells that [start, end] touches on the given grids."""
    grids = df.withColumn("_grid", F.explode(F.when(first_grid <= last_grid, F.sequence(first_grid, last_grid))))
    width = F.element_at(F.array(*map(_long, widths)), F.col("_grid") + 1)
    floor = lambda c: F.floor(F.col(c) / width)
    return grids.withColumn("_cell", F.explode(F.sequence(floor(start), floor(end))))


def _long(n: int) -> Column:
    return F.lit(n).cast("long")


def overlapping_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], start: str, end: str, width: int) -> DataFrame:
    """Pairs (l, r) with equal ``keys`` whose [start, end] intervals share a point.

    Columns of ``left`` come back prefixed ``l_``, those of ``right`` ``r_``. ``width``, that of the
    finest cells, should be near the typical length. Intervals that end before they start pair with nothing.
    """
    widths = [width]
    while widths[-1] < 1 << 59:
        widths.append(widths[-1] * GROWTH)
    own = F.size(F.filter(F.array(*map(_long, widths)), lambda w: w < F.col(end) - F.col(start)))
    own = F.least(own, F.lit(len(widths) - 1))
    last = F.lit(len(widths) - 1)

    def pairs(l_grids: tuple[Column, Column], r_grids: tuple[Column, Column]) -> DataFrame:
        l, r = (
            _cells(df.where(F.col(start) <= F.col(end)), start, end, widths, *grids).select([F.col(c).alias(f"{side}_{c}") for c in (*df.columns, "_grid", "_cell")])
            for df, side, grids in ((left, "l", l_grids), (right, "r", r_grids))
        )
        same = [F.col(f"l_{c}") == F.col(f"r_{c}") for c in (*keys, "_grid", "_cell")]
        latest = F.greatest(f"l_{start}", f"r_{start}")
        cell = F.floor(latest / F.element_at(F.array(*map(_long, widths)), F.col("l__grid") + 1))
        found = l.join(r, same).where((latest <= F.least(f"l_{end}", f"r_{end}")) & (cell == F.col("l__cell")))
        return found.select(*(f"l_{c}" for c in left.columns), *(f"r_{c}" for c in right.columns))

    return pairs((own, own), (own, last)).unionByName(pairs((own + 1, last), (own, own)))
