"""Small hand-built recordings for golden and edge-case tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_DDL = (
    "source_file string, row_index long, timestamp long, accel_x double, accel_y double, "
    "accel_z double, gyro_roll double, gyro_pitch double, gyro_yaw double, label string"
)


def raw(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Lines given as (source_file, timestamp, label, accel_x, gyro_yaw[, accel_y, accel_z]).

    Channels not given are 0.0; row_index counts lines per file.
    """
    seen: dict[str, int] = {}
    out = []
    for r in rows:
        f, ts, label, ax, yaw, *rest = r
        ay, az = (rest + [0.0, 0.0])[:2]
        idx = seen.get(f, 0)
        seen[f] = idx + 1
        out.append((f, idx, ts, ax, ay, az, 0.0, 0.0, yaw, label))
    return spark.createDataFrame(out, RAW_DDL)
