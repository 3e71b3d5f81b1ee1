"""Per-second jerk and gaps over the one-second bucket table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlerate.functions.rates import guarded_rate
from axlerate.operators.lag import previous_in_series
from axlerate.schema import ACCEL, SERIES

# Chunk width of the per-bucket lag: one day of seconds per task and series.
BUCKET_CHUNK_S = 86_400


def previous_bucket(
    buckets: DataFrame, keys: Sequence[str] = SERIES, chunk_s: int = BUCKET_CHUNK_S
) -> DataFrame:
    """Adds ``_sec`` (the bucket's epoch second), ``_prev_sec`` and ``last_accel_*``."""
    with_sec = buckets.withColumn("_sec", F.unix_seconds(F.col("date_timestamp")))
    lagged = previous_in_series(
        with_sec,
        keys=keys,
        time_col="_sec",
        order_cols=(),
        lag_cols=("_sec", *ACCEL),
        chunk=chunk_s,
        prefix="_prev",
        unique_time=True,
    )
    return lagged.withColumnsRenamed({f"_prev{a}": f"last_{a}" for a in ACCEL})


def bucket_jerk(
    buckets: DataFrame, keys: Sequence[str] = SERIES, chunk_s: int = BUCKET_CHUNK_S
) -> DataFrame:
    """Each bucket with its series' previous bucket and the jerk per second.

    ``last_timestamp`` is the previous bucket's start in epoch seconds, 0 on a
    series' first bucket; ``last_accel_*`` are its means, NULL on the first. Gaps
    are divided by their true length. ``jerk_a`` is 0 when ``last_accel_a`` is NULL
    and NULL when ``accel_a`` is NULL.
    """
    lagged = previous_bucket(buckets, keys, chunk_s)
    jerks = {
        f"jerk_{a[-1]}": guarded_rate(F.col(a), F.col(f"last_{a}"), F.col("_sec"), F.col("_prev_sec"))
        for a in ACCEL
    }
    return lagged.withColumns(
        {"last_timestamp": F.coalesce(F.col("_prev_sec"), F.lit(0).cast("long"))} | jerks
    ).drop("_sec", "_prev_sec")


def sampling_gaps(
    buckets: DataFrame, keys: Sequence[str] = SERIES, chunk_s: int = BUCKET_CHUNK_S
) -> DataFrame:
    """Buckets whose series' previous bucket starts more than one second earlier.

    One row per such bucket with ``previous_bucket`` (its predecessor's start) and
    ``gap_seconds`` (2 or more). A series' first bucket gives no row.
    """
    keyed = buckets.select("date_timestamp", *keys).withColumn(
        "_sec", F.unix_seconds(F.col("date_timestamp"))
    )
    lagged = previous_in_series(keyed, keys, "_sec", (), ("_sec",), chunk_s, prefix="_prev", unique_time=True)
    return lagged.where(F.col("_prev_sec").isNotNull() & (F.col("_sec") - F.col("_prev_sec") > 1)).select(
        "date_timestamp",
        *keys,
        F.timestamp_seconds(F.col("_prev_sec")).alias("previous_bucket"),
        (F.col("_sec") - F.col("_prev_sec")).cast("long").alias("gap_seconds"),
    )
