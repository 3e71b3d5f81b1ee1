"""Stored tables: upserts, resets, day partitions and the CSV export round trip."""

from __future__ import annotations

import datetime as dt
import os
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from axlerate.operators.classify import classify_manoeuvres
from axlerate.schema import CHANNELS, CLASSIFIED_SCHEMA
from axlerate.sinks import csv_export


def _rows(spark, values):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = []
    for sec, et, label, ax in values:
        data.append(
            (base + dt.timedelta(seconds=sec), et, label, ax, 0.0, 0.0, 0.0, 0.0, 0.0, 0, None, None, None,
             0.0, 0.0, 0.0, 0, 0, 0, 0)
        )
    return spark.createDataFrame(data, CLASSIFIED_SCHEMA)


def _content(df):
    return sorted((r.date_timestamp, r.event_type, r.label, r.accel_x) for r in df.collect())


def test_unified_csv_round_trip_is_exact(spark):
    # Made-up lines with the awkward values a real export must survive.
    rows = [
        (1, "a b", None, 5, 0.1 + 0.2, None, 1e-300, -0.0, 1.7976931348623157e308, 5e-324),
        (None, 'é"x,y', " 1", None, None, 2.5, 3.0, 4.0, 5.0, 6.0),
        (3, "", "note, with comma", 7, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0),
    ]
    ddl = (
        "row_index long, event_type string, label string, timestamp long, accel_x double, accel_y double, "
        "accel_z double, gyro_roll double, gyro_pitch double, gyro_yaw double"
    )
    df = spark.createDataFrame(rows, ddl)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    csv_export.export_unified_csv(df, path)
    back = csv_export.read_unified_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert spark.sql("SELECT count(*) AS n FROM unified_samples").first().n == 3


def test_a_label_that_looks_like_a_null_marker_survives_the_export(spark, tmp_path):
    rows = spark.createDataFrame([(1, "turn", "\\N", 5), (2, "turn", None, 6), (3, "turn", "", 7)], "row_index long, event_type string, label string, timestamp long")
    rows = rows.withColumns({c: F.lit(0.5) for c in CHANNELS})
    csv_export.export_unified_csv(rows, f"{tmp_path}/export")
    back = csv_export.read_unified_csv(spark, f"{tmp_path}/export", view=None)
    assert {r.c0: r.label for r in back.collect()} == {1: "\\N", 2: None, 3: ""}


def test_one_task_exports_files_of_bounded_length(spark, tmp_path):
    n = csv_export.LINES_PER_FILE + 1
    rows = spark.range(0, n, 1, 1).select(F.col("id").alias("row_index"), F.lit("turn").alias("event_type"), F.lit("0").alias("label"), F.col("id").alias("timestamp"))
    csv_export.export_unified_csv(rows.withColumns({c: F.lit(0.5) for c in CHANNELS}), f"{tmp_path}/export")
    files = list((tmp_path / "export").glob("*.csv"))
    assert sorted(sum(1 for _ in f.open()) - 1 for f in files) == [1, n - 1]
    assert csv_export.read_unified_csv(spark, f"{tmp_path}/export", view=None).count() == n
