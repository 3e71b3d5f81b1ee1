"""Column names, schemas and limits shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The six sensor channels, in recording order.
ACCEL = ("accel_x", "accel_y", "accel_z")
GYRO = ("gyro_roll", "gyro_pitch", "gyro_yaw")
CHANNELS = ACCEL + GYRO

# A series is one (event type, label) pair; a bucket is one series in one second.
SERIES = ("event_type", "label")
BUCKET_KEY = ("date_timestamp", "event_type", "label")

# The header a recording carries when it follows the naming convention exactly.
STANDARD_HEADER = ",timestamp,accel_x,accel_y,accel_z,gyro_roll,gyro_pitch,gyro_yaw,label"

# Text limits of the keyed result table: VARCHAR(255) event type, VARCHAR(50) label.
MAX_EVENT_TYPE_CHARS = 255
MAX_LABEL_CHARS = 50

# Manoeuvre classes used by annotations and the learned classifier.
MANOEUVRES = ("steady", "accelerating", "braking", "left_turn", "right_turn")

# One line of a recording in the standard layout. The index column has an empty
# name in the files; Spark needs the field to be called "" to check headers.
RECORDING_SCHEMA = T.StructType(
    [T.StructField("", T.LongType()), T.StructField("timestamp", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in CHANNELS]
    + [T.StructField("label", T.StringType())]
)

# The typed sample table.
SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in CHANNELS]
)

# The unified export: per-file row index as c0, then the sample table.
UNIFIED_SCHEMA = T.StructType([T.StructField("c0", T.LongType())] + SAMPLE_SCHEMA.fields)

# One-second channel means.
BUCKET_SCHEMA = T.StructType(
    [
        T.StructField("date_timestamp", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in CHANNELS]
)

# The 20-column classified result table, keyed on BUCKET_KEY.
CLASSIFIED_SCHEMA = T.StructType(
    [
        T.StructField("date_timestamp", T.TimestampType(), False),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("label", T.StringType(), False),
    ]
    + [T.StructField(c, T.DoubleType()) for c in CHANNELS]
    + [T.StructField("last_timestamp", T.LongType())]
    + [T.StructField(f"last_{c}", T.DoubleType()) for c in ACCEL]
    + [T.StructField(f"jerk_{c[-1]}", T.DoubleType()) for c in ACCEL]
    + [
        T.StructField(f, T.IntegerType())
        for f in ("is_accelerating", "is_breaking", "is_turning_left", "is_turning_right")
    ]
)
CLASSIFIED_COLUMNS = tuple(f.name for f in CLASSIFIED_SCHEMA.fields)
FLAG_COLUMNS = ("is_accelerating", "is_breaking", "is_turning_left", "is_turning_right")
