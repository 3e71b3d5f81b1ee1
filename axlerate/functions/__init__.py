"""Scalar column functions: names from paths, times, guarded rates."""

from axlerate.functions.paths import (
    decode_file_uri,
    event_type_from_name,
    event_type_from_path,
    file_name,
    source_file_name,
    vehicle_from_path,
)
from axlerate.functions.rates import guarded_rate
from axlerate.functions.time import (
    bucket_start,
    epoch_second,
    epoch_seconds,
    format_sample_time,
    format_second,
    micros_to_second,
    wall_clock_to_micros,
)

__all__ = [
    "bucket_start",
    "decode_file_uri",
    "epoch_second",
    "epoch_seconds",
    "event_type_from_name",
    "event_type_from_path",
    "file_name",
    "format_sample_time",
    "format_second",
    "guarded_rate",
    "micros_to_second",
    "source_file_name",
    "vehicle_from_path",
    "wall_clock_to_micros",
]
