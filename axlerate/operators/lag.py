"""Previous-row values within a series, without one task per series.

A plain ``lag`` over ``Window.partitionBy(series)`` sends each series to a single
task, and the fleet has few series: one event type can hold a large share of all
rows. Here each series is cut into fixed time chunks and the window runs per
(series, chunk), so work spreads over many tasks however the rows are skewed.
A chunk's first row still needs the last row of the series' previous non-empty
chunk: a cheap aggregate finds every chunk's last row, a lag over that small
table (one row per chunk) shifts it forward, and a join on (series, chunk) fills
it in. The join reuses the window's partitioning, so the big side is not
shuffled again. The first row of a chunk is filled by position, never with
``coalesce``: a NULL value on the previous row is meaningful.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_series(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_cols: Sequence[str],
    lag_cols: Sequence[str],
    chunk: int,
    prefix: str = "prev_",
    time_range: tuple[int, int] | None = None,
    unique_time: bool = False,
) -> DataFrame:
    """Adds ``{prefix}{c}`` for each ``c`` in ``lag_cols``: its value on the previous row.

    Rows are ordered within a series (``keys``) by ``time_col`` then ``order_cols``,
    all ascending with NULLs first; ``time_col`` must be a non-NULL number. ``chunk``
    is the chunk width in ``time_col`` units. With ``time_range=(lo, hi)`` only rows
    with ``lo <= time_col <= hi`` are returned, but their predecessors still come
    from the whole series. ``unique_time`` promises one row per time in a series
    (buckets, distinct timestamps): each chunk's last row is then found with
    ``max_by`` on fixed-width values, which Spark runs as a hash aggregate.
    """
    series = F.struct(*[F.col(k) for k in keys])
    t = F.col(time_col)
    chunk_of = F.floor(t / F.lit(chunk))
    base = df.withColumn("_series", series).withColumn("_chunk", chunk_of)
    # Later rows never precede a row in the range; the bound reaches the scan.
    tail_source = base.where(t <= F.lit(time_range[1])) if time_range is not None else base

    # Last row of every (series, chunk): the greatest row in the window's order.
    if unique_time and not order_cols:
        tails = tail_source.groupBy("_series", "_chunk").agg(
            *[F.max_by(F.col(c), t).alias(f"_tail_{c}") for c in lag_cols]
        )
        tail_of = {c: F.col(f"_tail_{c}") for c in lag_cols}
    else:
        order_and_lag = list(dict.fromkeys([time_col, *order_cols, *lag_cols]))
        tails = tail_source.groupBy("_series", "_chunk").agg(
            F.max(F.struct(*[F.col(c) for c in order_and_lag])).alias("_tail")
        )
        tail_of = {c: F.col("_tail")[c] for c in lag_cols}
    by_chunk = Window.partitionBy("_series").orderBy("_chunk")
    heads = tails.select(
        "_series",
        "_chunk",
        *[F.lag(tail_of[c]).over(by_chunk).alias(f"_head_{c}") for c in lag_cols],
    )

    rows = base
    if time_range is not None:
        lo, hi = time_range
        first, last = F.floor(F.lit(lo) / F.lit(chunk)), F.floor(F.lit(hi) / F.lit(chunk))
        # Whole chunks go through the window, so a predecessor earlier in the first
        # chunk is still there; the widened time bounds only let the scan skip data.
        rows = rows.where(
            (t >= F.lit((lo // chunk - 1) * chunk))
            & (t < F.lit((hi // chunk + 2) * chunk))
            & F.col("_chunk").between(first, last)
        )
        heads = heads.where(F.col("_chunk").between(first, last))

    ordering = [F.col(c).asc_nulls_first() for c in [time_col, *order_cols]]
    within = Window.partitionBy("_series", "_chunk").orderBy(*ordering)
    lagged = rows.withColumns(
        {"_rn": F.row_number().over(within)}
        | {f"_in_{c}": F.lag(F.col(c)).over(within) for c in lag_cols}
    )
    joined = lagged.join(heads, ["_series", "_chunk"], "left")
    is_first = F.col("_rn") == 1
    out = joined.withColumns(
        {f"{prefix}{c}": F.when(is_first, F.col(f"_head_{c}")).otherwise(F.col(f"_in_{c}")) for c in lag_cols}
    )
    if time_range is not None:
        out = out.where((t >= F.lit(time_range[0])) & (t <= F.lit(time_range[1])))
    return out.select(*df.columns, *[f"{prefix}{c}" for c in lag_cols])
