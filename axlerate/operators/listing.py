"""Audits of the landing folder's listing (``recordings``) against the loaded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlerate.functions.paths import event_type_from_name, event_type_from_path, file_name
from axlerate.schema import STANDARD_HEADER


def event_type_from_listing(recordings: DataFrame) -> DataFrame:
    """Each listed file's event type by the naming convention."""
    return recordings.select("file_path", event_type_from_path(F.col("file_path")).alias("event_type"))


def first_uploads(recordings: DataFrame) -> DataFrame:
    """Per checksum: the earliest file (by arrival, ties by path) and the number of copies.

    A partial aggregate, so a checksum with very many copies costs one row per task.
    """
    return recordings.groupBy("checksum").agg(
        F.min(F.struct("arrived_at", "file_path")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    ).select("checksum", F.col("_first.file_path").alias("original_path"), "copies")


def detect_duplicate_uploads(recordings: DataFrame) -> DataFrame:
    """Files uploaded again byte for byte, each with its first upload and the group size."""
    firsts = first_uploads(recordings).where(F.col("copies") >= 2)
    return (
        recordings.join(firsts, "checksum")
        .where(F.col("file_path") != F.col("original_path"))
        .select("file_path", "original_path", F.col("copies").cast("long"))
    )


def rows_per_file(raw: DataFrame) -> DataFrame:
    """``source_file, rows``: loaded lines per file, repeats included."""
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def validate_recording_files(recordings: DataFrame, raw: DataFrame) -> DataFrame:
    """Which listed files load, which are skipped, and why.

    status, first that applies: 'not_csv', 'empty', 'repeat_upload',
    'header_by_name_only' (loads only when columns bind by header name), 'ok'.
    """
    counts = rows_per_file(raw)
    firsts = first_uploads(recordings)
    j = (
        recordings.join(counts, recordings["file_path"] == counts["source_file"], "left")
        .join(firsts, "checksum", "left")
    )
    status = (
        F.when(~file_name(F.col("file_path")).endswith(".csv"), F.lit("not_csv"))
        .when(F.col("rows").isNull(), F.lit("empty"))
        .when(F.col("original_path") != F.col("file_path"), F.lit("repeat_upload"))
        .when(F.col("header_line") != F.lit(STANDARD_HEADER), F.lit("header_by_name_only"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "file_path",
        status.alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        event_type_from_path(F.col("file_path")).alias("event_type"),
    )


def header_layout_report(recordings: DataFrame, raw: DataFrame) -> DataFrame:
    """Listed files grouped by header line: files, their rows, standard or not, column count."""
    counts = rows_per_file(raw)
    j = recordings.join(counts, recordings["file_path"] == counts["source_file"], "left")
    return j.groupBy("header_line").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
    ).select(
        "header_line",
        "files",
        "rows",
        (F.col("header_line") == F.lit(STANDARD_HEADER)).alias("standard"),
        F.size(F.split(F.col("header_line"), ",", -1)).alias("column_count"),
    )


def dedupe_samples(raw: DataFrame, recordings: DataFrame) -> DataFrame:
    """Lines without repeat uploads, each distinct line (all ten columns, NULLs equal) once.

    A file is a repeat when an earlier-arrived file has its checksum. ``distinct``
    is a partial aggregate, so a line repeated very often collapses in its task.
    """
    repeats = detect_duplicate_uploads(recordings).select(F.col("file_path").alias("source_file"))
    return raw.join(repeats, "source_file", "left_anti").distinct().select(
        "source_file",
        F.col("row_index").cast("long").alias("row_index"),
        "timestamp",
        "label",
        "accel_x",
        "accel_y",
        "accel_z",
        "gyro_roll",
        "gyro_pitch",
        "gyro_yaw",
    )


def apply_type_overrides(raw: DataFrame, overrides: DataFrame) -> DataFrame:
    """Each loaded file's event type: a manual override by exact file name, else its name's type."""
    files = rows_per_file(raw).withColumn("file_name", file_name(F.col("source_file")))
    o = overrides.select("file_name", F.col("event_type").alias("_override"))
    return files.join(o, "file_name", "left").select(
        "source_file",
        "file_name",
        event_type_from_name(F.col("file_name")).alias("name_type"),
        F.coalesce(F.col("_override"), event_type_from_name(F.col("file_name"))).alias("event_type"),
        F.col("_override").isNotNull().alias("overridden"),
        F.col("rows").cast("long"),
    )


def type_override_conflicts(overrides: DataFrame, recordings: DataFrame) -> DataFrame:
    """Review of the manual map: entries that change a type, match nothing, or restate it."""
    names = (
        recordings.where(F.col("file_path").contains("/"))
        .groupBy(file_name(F.col("file_path")).alias("file_name"))
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    j = overrides.join(names, "file_name", "left")
    name_type = event_type_from_name(F.col("file_name"))
    status = (
        F.when(F.col("matches").isNull(), F.lit("unmatched"))
        .when(F.col("event_type") == name_type, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return j.select(
        "file_name",
        name_type.alias("name_type"),
        "event_type",
        status.alias("status"),
        F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"),
    )


def late_arrival_report(recordings: DataFrame, raw: DataFrame, late_after_s: float = 86_400.0) -> DataFrame:
    """How long after its last sample each file landed; ``late`` when over a day."""
    last = raw.where(F.col("timestamp").isNotNull()).groupBy("source_file").agg(
        F.max("timestamp").alias("last_sample")
    )
    j = recordings.join(last, recordings["file_path"] == last["source_file"])
    delay = (F.unix_micros(F.col("arrived_at")) - F.col("last_sample")) / F.lit(1e6)
    return j.select(
        "file_path",
        "arrived_at",
        "last_sample",
        delay.alias("delay_s"),
        (delay > F.lit(late_after_s)).alias("late"),
    )


def late_file_impact(recordings: DataFrame, samples_with_file: DataFrame) -> DataFrame:
    """Per arriving file: buckets it revises that earlier arrivals filled, and its new buckets.

    A bucket is revised by every file but the first to arrive with samples in it.
    The first arrival comes from one window per bucket over its distinct files, so
    the (file, bucket) pairs are computed and shuffled once.
    """
    from pyspark.sql import Window

    sec = F.unix_seconds(F.timestamp_micros(F.col("timestamp")))
    pairs = samples_with_file.select("source_file", "event_type", "label", sec.alias("_sec")).distinct()
    order = recordings.select(
        F.col("file_path").alias("source_file"), F.struct("arrived_at", "file_path").alias("_arrival")
    )
    bucket = Window.partitionBy("event_type", "label", "_sec")
    marked = pairs.join(order, "source_file").withColumn(
        "_revised", (F.col("_arrival") != F.min("_arrival").over(bucket)).cast("long")
    )
    per_file = marked.groupBy("source_file").agg(
        F.sum("_revised").alias("revised_buckets"), F.count(F.lit(1)).alias("_all")
    )
    return per_file.join(recordings, per_file["source_file"] == recordings["file_path"]).select(
        "file_path",
        "arrived_at",
        F.col("revised_buckets").cast("long"),
        (F.col("_all") - F.col("revised_buckets")).cast("long").alias("new_buckets"),
    )
