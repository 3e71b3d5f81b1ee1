"""Report jobs over the sample table of a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlerate.functions.time import wall_clock_to_micros
from axlerate.operators import reports as R
from axlerate.operators.classify import turn_flags_fixed_threshold as _fixed_turns
from axlerate.operators.classify import yaw_threshold as _yaw_threshold
from axlerate.operators.jerk import sample_jerk as _sample_jerk
from axlerate.operators.resample import resample, resample_seconds as _resample_seconds
from axlerate.operators.buckets import bucket_jerk as _bucket_jerk
from axlerate.operators.buckets import sampling_gaps as _sampling_gaps
from axlerate.plans.common import raw_lines, samples, table, tagged_lines


def mean_acceleration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean longitudinal, lateral and vertical acceleration per series."""
    return R.mean_acceleration(samples(spark, folder))


def sample_jerk(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample with its previous sample and jerk per microsecond."""
    return _sample_jerk(samples(spark, folder))


def max_jerk_x(spark: SparkSession, folder: str) -> DataFrame:
    """When was the largest longitudinal jerk?"""
    return R.max_jerk(_sample_jerk(samples(spark, folder)), "x")


def max_jerk_y(spark: SparkSession, folder: str) -> DataFrame:
    """When was the largest lateral jerk?"""
    return R.max_jerk(_sample_jerk(samples(spark, folder)), "y")


def max_jerk_z(spark: SparkSession, folder: str) -> DataFrame:
    """When was the largest vertical jerk?"""
    return R.max_jerk(_sample_jerk(samples(spark, folder)), "z")


def max_jerk_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Peak jerk on each axis within each series and when it happened."""
    return R.max_jerk_per_series(_sample_jerk(samples(spark, folder)))


def top_jerk_samples(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k harshest longitudinal moments, ranked."""
    return R.top_jerk_samples(_sample_jerk(samples(spark, folder)), k)


def describe_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of every sample-table column."""
    return R.describe_samples(tagged_lines(spark, folder))


def describe_jerk(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of per-sample jerk on each axis."""
    return R.describe_jerk(_sample_jerk(samples(spark, folder)))


def describe_gyro_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per event type, statistics of the one-second mean gyro channels."""
    return R.describe_gyro_by_type(_resample_seconds(samples(spark, folder)))


def activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest sample time."""
    return R.activity_span(raw_lines(spark, folder).where(F.col("timestamp").isNotNull()))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw lines, the usable samples and the stored result table."""
    raw = raw_lines(spark, folder)
    lines = raw.agg(
        F.count(F.lit(1)).alias("all"),
        F.count(F.when(F.col("timestamp").isNotNull() & F.col("label").isNotNull(), 1)).alias("ok"),
    )
    stored = table(spark, folder, "bucket_history").agg(F.count(F.lit(1)).alias("n"))
    return lines.select(
        F.inline(
            F.array(
                F.struct(F.lit("sensor_samples").alias("table_name"), F.col("all").alias("rows")),
                F.struct(F.lit("samples").alias("table_name"), F.col("ok").alias("rows")),
            )
        )
    ).unionByName(stored.select(F.lit("bucket_history").alias("table_name"), F.col("n").alias("rows")))


def preview_samples(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first n samples in a stable order."""
    return R.preview_samples(samples(spark, folder), n)


def jerk_time_slice(
    spark: SparkSession,
    folder: str,
    start: str = "2026-03-10 08:00:00",
    end: str = "2026-03-10 09:00:00",
) -> DataFrame:
    """Per-sample jerks inside a UTC wall-clock window, both ends inclusive.

    Jerks are taken over all samples first; only the chunks overlapping the window
    are windowed, each chunk's predecessor coming from the whole series.
    """
    lo, hi = wall_clock_to_micros(start), wall_clock_to_micros(end)
    return R.jerk_time_slice(_sample_jerk(samples(spark, folder), time_range=(lo, hi)))


def filter_event_type(
    spark: SparkSession, folder: str, event_types: Sequence[str] = ("highway_cruise",)
) -> DataFrame:
    """Only the lines of the chosen event types."""
    return R.filter_event_type(tagged_lines(spark, folder), event_types)


def jerk_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p95 and p99 of longitudinal jerk per series."""
    return R.jerk_percentiles_approx(_sample_jerk(samples(spark, folder)))


def approx_active_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct seconds with data per event type."""
    return R.approx_active_seconds(samples(spark, folder))


def resample_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """One-second means of the six channels per series."""
    return _resample_seconds(samples(spark, folder))


def resample_window_width(spark: SparkSession, folder: str, w: int = 10) -> DataFrame:
    """Channel means per series over tumbling windows of w seconds."""
    return resample(samples(spark, folder), width_seconds=w, time_name="window_start", with_count=True)


def bucket_jerk(spark: SparkSession, folder: str) -> DataFrame:
    """Each one-second bucket with its previous bucket and the jerk per second."""
    out = _bucket_jerk(_resample_seconds(samples(spark, folder)))
    return out.select(
        "date_timestamp", "event_type", "label", "accel_x", "accel_y", "accel_z",
        "last_timestamp", "last_accel_x", "last_accel_y", "last_accel_z", "jerk_x", "jerk_y", "jerk_z",
    )


def yaw_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The turn threshold sigma and how many bucket means it used."""
    return _yaw_threshold(_resample_seconds(samples(spark, folder)))


def turn_flags_fixed_threshold(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    """Turn flags per second against a fixed yaw threshold."""
    return _fixed_turns(_resample_seconds(samples(spark, folder)), threshold)


def sampling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds whose series had no data in the second before."""
    return _sampling_gaps(_resample_seconds(samples(spark, folder)))


def smooth_high_frequency_noise(spark: SparkSession, folder: str, half_width_us: int = 100_000) -> DataFrame:
    """The classified table computed from samples smoothed by a centred moving average."""
    from axlerate.operators.classify import classify_manoeuvres
    from axlerate.operators.smoothing import smooth_samples

    from axlerate.session import shared_dir

    shared_dir(spark)
    return classify_manoeuvres(smooth_samples(samples(spark, folder), half_width_us), materialize=True)


def project_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The typed nine-column sample table: event type, label, timestamp, six channels."""
    from axlerate.sources.samples import project_samples as _project

    return _project(samples(spark, folder))


def jerk_per_recording(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sample jerk within each recording: the file joins the series key.

    Files of one event type overlap in time, so a series-wide lag mixes vehicles;
    here each sample's predecessor comes from its own recording.
    """
    keys = ("source_file", "event_type", "label")
    return _sample_jerk(samples(spark, folder, keep=("source_file",)), keys=keys)


def vibration_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each event type shakes the truck at 1 to 10 Hz on every axis."""
    from axlerate.operators.spectrum import vibration_spectrum as _spectrum
    from axlerate.plans.common import raw_lines

    return _spectrum(raw_lines(spark, folder))
