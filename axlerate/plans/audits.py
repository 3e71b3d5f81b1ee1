"""Audit jobs: the listing, the raw lines, the manual type map and stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axlerate.operators import compare, fleet, listing, quality
from axlerate.plans.common import classified, raw_lines, samples, table
from axlerate.schema import CLASSIFIED_COLUMNS
from axlerate.session import job_dir, shared_dir
from axlerate.sinks.files import write_parquet


def event_type_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed file's event type from its name."""
    return listing.event_type_from_listing(table(spark, folder, "recordings"))


def validate_recording_files(spark: SparkSession, folder: str) -> DataFrame:
    """Which listed files load, which are skipped, and why."""
    return listing.validate_recording_files(table(spark, folder, "recordings"), raw_lines(spark, folder))


def detect_duplicate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Recordings uploaded more than once, with their first upload."""
    return listing.detect_duplicate_uploads(table(spark, folder, "recordings"))


def dedupe_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without repeat uploads or verbatim repeats."""
    return listing.dedupe_samples(raw_lines(spark, folder), table(spark, folder, "recordings"))


def header_layout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Listed recordings grouped by header layout."""
    return listing.header_layout_report(table(spark, folder, "recordings"), raw_lines(spark, folder))


def apply_type_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded file's event type after manual overrides."""
    return listing.apply_type_overrides(raw_lines(spark, folder), table(spark, folder, "type_overrides"))


def type_override_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Review of the manual event-type map."""
    return listing.type_override_conflicts(table(spark, folder, "type_overrides"), table(spark, folder, "recordings"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Upload delay per file and whether it revises published seconds."""
    return listing.late_arrival_report(table(spark, folder, "recordings"), raw_lines(spark, folder))


def late_file_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets each arriving file revises versus fills anew."""
    return listing.late_file_impact(table(spark, folder, "recordings"), samples(spark, folder, keep=("source_file",)))


def quarantine_bad_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Lines breaking the input rules, written beside the clean sample table.

    Writes ``samples`` and ``rejects`` under a new folder in the shared checkpoint
    folder and returns the rejects read back.
    """
    out = job_dir(spark, "quarantine")
    write_parquet(samples(spark, folder), f"{out}/samples")
    write_parquet(quality.quarantine_bad_samples(raw_lines(spark, folder)), f"{out}/rejects")
    return spark.read.parquet(f"{out}/rejects")


def label_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Label texts that would split a series or break the stored table."""
    return quality.label_text_report(raw_lines(spark, folder))


def per_recording_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per recording with counts, range and dirt."""
    return quality.per_recording_summary(raw_lines(spark, folder))


def sample_rate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling interval and irregular steps per recording."""
    shared_dir(spark)
    return quality.sample_rate_profile(samples(spark, folder, keep=("source_file",)), materialize=True)


def check_result_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the keyed result database would refuse: stored plus freshly classified."""
    stored = table(spark, folder, "bucket_history").select(*CLASSIFIED_COLUMNS)
    fresh = classified(spark, folder)
    return quality.check_result_contract(stored.unionByName(fresh))


def compare_stored_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Stored result table versus a fresh classification, key by key."""
    return compare.compare_stored_buckets(table(spark, folder, "bucket_history"), classified(spark, folder))


def vehicle_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle folder: recordings, samples, event types and time covered."""
    return fleet.vehicle_activity(samples(spark, folder, keep=("source_file",)))


def event_type_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every event type with its files, samples, labels and time range."""
    return fleet.event_type_catalog(samples(spark, folder, keep=("source_file",)))


def series_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Recordings of one event type that overlap in time."""
    return fleet.series_overlap_report(samples(spark, folder, keep=("source_file",)))


def tag_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its event type, a manual override by exact file name taking precedence."""
    from pyspark.sql import functions as F

    from axlerate.sources.samples import tag_event_type_with_overrides

    lines = tag_event_type_with_overrides(raw_lines(spark, folder), table(spark, folder, "type_overrides"))
    return lines.select(
        "source_file", F.col("row_index").cast("long"), "event_type", "label", "timestamp",
        "accel_x", "accel_y", "accel_z", "gyro_roll", "gyro_pitch", "gyro_yaw",
    )


def sensor_mounting_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle, where gravity points and whether yaw agrees with sideways acceleration."""
    from axlerate.functions.paths import vehicle_from_path
    from axlerate.operators.fleet import sensor_mounting
    from axlerate.operators.resample import resample_seconds
    from axlerate.plans.common import samples

    rows = samples(spark, folder, keep=("source_file",)).withColumn("vehicle", vehicle_from_path("source_file"))
    return sensor_mounting(resample_seconds(rows, ("vehicle", "event_type", "label")))
