"""Per-sample jerk: the rate of change of acceleration between consecutive samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlerate.functions.rates import guarded_rate
from axlerate.operators.lag import previous_in_series
from axlerate.schema import ACCEL, CHANNELS, SERIES

# Chunk width of the per-sample lag: one minute of a series per window task, so even a
# series holding a large share of the fleet sorts a bounded slice at a time.
SAMPLE_CHUNK_US = 60 * 1_000_000


def previous_sample(samples: DataFrame, keys: Sequence[str] = SERIES, chunk_us: int = SAMPLE_CHUNK_US) -> DataFrame:
    """Each sample with ``last_timestamp`` and ``last_accel_*`` from its series' previous sample."""
    return previous_in_series(
        samples, keys, "timestamp", CHANNELS, ("timestamp", *ACCEL), chunk_us, prefix="last_"
    )


def sample_jerk(
    samples: DataFrame,
    keys: Sequence[str] = SERIES,
    chunk_us: int = SAMPLE_CHUNK_US,
    time_range: tuple[int, int] | None = None,
    per_us: int = 1,
) -> DataFrame:
    """Each sample with its series' previous sample and the jerk per microsecond.

    ``per_us`` sets the time unit of the rate: 1 (the default) gives change per
    microsecond, 1_000_000 change per second, as the per-second table uses.

    Samples are ordered by timestamp, then the six channels ascending with NULL
    first, so equal timestamps still have one defined order. ``last_accel_*`` and
    ``last_timestamp`` are NULL on a series' first sample; ``jerk_a`` is 0 there,
    and NULL when ``accel_a`` is NULL or the two timestamps are equal. Series never
    mix, even when files of one event type overlap in time.
    """
    lagged = previous_in_series(
        samples,
        keys=keys,
        time_col="timestamp",
        order_cols=CHANNELS,
        lag_cols=("timestamp", *ACCEL),
        chunk=chunk_us,
        prefix="last_",
        time_range=time_range,
    )
    jerks = {
        f"jerk_{a[-1]}": guarded_rate(
            F.col(a), F.col(f"last_{a}"), F.col("timestamp"), F.col("last_timestamp")
        )
        for a in ACCEL
    }
    if per_us != 1:
        jerks = {k: v * F.lit(float(per_us)) for k, v in jerks.items()}
    return lagged.withColumns(jerks).select(
        *keys,
        *[c for c in samples.columns if c not in keys],
        *[f"last_{a}" for a in ACCEL],
        "last_timestamp",
        *jerks,
    )
