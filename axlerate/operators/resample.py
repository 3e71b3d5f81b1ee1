"""Tumbling-window channel means per series (one second by default)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlerate.functions.time import bucket_start
from axlerate.schema import CHANNELS, SERIES


def resample(
    samples: DataFrame,
    keys: Sequence[str] = SERIES,
    width_seconds: int = 1,
    time_name: str = "date_timestamp",
    with_count: bool = False,
) -> DataFrame:
    """Channel means per series and window of ``width_seconds`` whole seconds.

    The window start is the epoch second floor(timestamp / 1e6) rounded down to a
    multiple of the width, as a UTC timestamp. Empty windows give no row; means skip
    NULLs (NULL if none); repeated samples count. The aggregate is partial before
    the shuffle, so each task sends one row per window and series it saw.
    """
    counted = [F.count(F.lit(1)).alias("samples")] if with_count else []
    return (
        samples.groupBy(bucket_start(F.col("timestamp"), width_seconds).alias(time_name), *keys)
        .agg(*counted, *[F.avg(c).cast("double").alias(c) for c in CHANNELS])
    )


def resample_seconds(samples: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One-second means of the six channels per series: the bucket table."""
    return resample(samples, keys=keys, width_seconds=1)
