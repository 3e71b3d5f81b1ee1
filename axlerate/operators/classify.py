"""Manoeuvre classification of one-second buckets: the 20-column result table.

Flags follow the sign of per-second jerk and the size of the mean yaw rate:

* ``is_accelerating`` when ``jerk_x > 0``; ``is_breaking`` when ``jerk_x < 0``;
* ``is_turning_left`` when ``gyro_yaw <= -sigma``; ``is_turning_right`` when
  ``gyro_yaw >= sigma``, both inclusive and centred on zero.

NULL inputs give 0. ``sigma`` is the sample standard deviation of every bucket's
mean yaw over all series together (0.0 when undefined), so a late sample can move
every turn flag; pass a fixed ``threshold`` to keep old flags stable instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlerate.operators.buckets import BUCKET_CHUNK_S, bucket_jerk
from axlerate.operators.resample import resample_seconds
from axlerate.schema import CLASSIFIED_COLUMNS, SERIES


def yaw_threshold(buckets: DataFrame) -> DataFrame:
    """One row: ``sigma`` (sample stddev of the non-NULL yaw means, 0.0 below two) and ``buckets``."""
    return buckets.agg(
        F.coalesce(F.stddev_samp("gyro_yaw"), F.lit(0.0)).alias("sigma"),
        F.count("gyro_yaw").alias("buckets"),
    )


def sigma_of(buckets: DataFrame) -> Column:
    """The turn threshold as a scalar subquery, planned lazily with the main query."""
    return yaw_threshold(buckets).select("sigma").scalar()


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def flag_longitudinal(df: DataFrame) -> DataFrame:
    """``is_accelerating`` / ``is_breaking`` from the sign of ``jerk_x``; zero or NULL gives 0."""
    return df.withColumns(
        {
            "is_accelerating": _flag(F.col("jerk_x") > 0),
            "is_breaking": _flag(F.col("jerk_x") < 0),
        }
    )


def flag_turns(df: DataFrame, threshold: Column | float) -> DataFrame:
    """Inclusive turn flags against ``threshold``; a yaw of exactly 0 with threshold 0 sets both."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return df.withColumns(
        {
            "is_turning_left": _flag(F.col("gyro_yaw") <= -t),
            "is_turning_right": _flag(F.col("gyro_yaw") >= t),
        }
    )


def project_classified(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """The result table's columns in their stored order (extra series keys first)."""
    extra = [k for k in keys if k not in SERIES]
    return df.select(*extra, *CLASSIFIED_COLUMNS)


def classify_buckets(
    buckets: DataFrame,
    keys: Sequence[str] = SERIES,
    threshold: float | None = None,
    chunk_s: int = BUCKET_CHUNK_S,
) -> DataFrame:
    """Bucket table -> classified table: lags, per-second jerk and the four flags."""
    jerked = bucket_jerk(buckets, keys, chunk_s)
    t = sigma_of(buckets) if threshold is None else threshold
    return project_classified(flag_turns(flag_longitudinal(jerked), t), keys)


def classify_manoeuvres(
    samples: DataFrame,
    keys: Sequence[str] = SERIES,
    threshold: float | None = None,
    chunk_s: int = BUCKET_CHUNK_S,
    materialize: bool = False,
) -> DataFrame:
    """Samples -> one-second means -> the 20-column classified table (one row per bucket).

    The bucket table is read three times (the rows, each chunk's last bucket, and
    sigma). With ``materialize`` it is written once as Parquet to the session's
    shared checkpoint folder, so the samples are scanned once instead of three
    times; the bucket table is about a twentieth of the samples at 20 Hz.
    """
    buckets = resample_seconds(samples, keys)
    if materialize:
        from axlerate.sinks.files import stage_table

        buckets = stage_table(buckets, "buckets")
    return classify_buckets(buckets, keys, threshold, chunk_s)


def turn_flags_fixed_threshold(buckets: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Turn flags per bucket against a fixed yaw threshold, so old flags never move."""
    return flag_turns(buckets, threshold).select(
        "date_timestamp", "event_type", "label", "gyro_yaw", "is_turning_left", "is_turning_right"
    )

