"""High-frequency noise filter: a centred moving average over a short time window.

Each channel is replaced by its mean over the series' samples within
``half_width_us`` either side (both ends inclusive). The window runs per (series,
time chunk) like the series lag; samples within ``half_width_us`` of a chunk
edge are copied into the neighbouring chunk as context, so a chunk sees every
neighbour it needs and the result equals one window over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axlerate.schema import CHANNELS, SERIES

SMOOTH_CHUNK_US = 600 * 1_000_000


def smooth_samples(
    samples: DataFrame,
    half_width_us: int = 100_000,
    keys: Sequence[str] = SERIES,
    chunk_us: int = SMOOTH_CHUNK_US,
) -> DataFrame:
    """Samples with each channel averaged over [t - half_width, t + half_width] in its series."""
    if not 0 < half_width_us < chunk_us:
        raise ValueError("half_width_us must be positive and below chunk_us")
    t = F.col("timestamp")
    own = F.floor(t / F.lit(chunk_us))
    before = F.floor((t - F.lit(half_width_us)) / F.lit(chunk_us))
    after = F.floor((t + F.lit(half_width_us)) / F.lit(chunk_us))
    # Each sample belongs to its own chunk and is context for a neighbour it is close to.
    homes = F.array_distinct(F.array(own, before, after))
    placed = samples.withColumn("_own", own).withColumn("_chunk", F.explode(homes))
    w = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy("timestamp")
        .rangeBetween(-half_width_us, half_width_us)
    )
    smoothed = placed.withColumns({c: F.avg(c).over(w) for c in CHANNELS})
    return smoothed.where(F.col("_chunk") == F.col("_own")).select(*samples.columns)
