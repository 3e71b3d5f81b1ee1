"""Time conversions. Sample times are epoch microseconds; buckets are whole UTC seconds."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_second(micros: Column | str) -> Column:
    """floor(micros / 1e6) as a long, computed exactly."""
    return F.unix_seconds(F.timestamp_micros(_col(micros)))


def micros_to_second(micros: Column | str) -> Column:
    """The UTC second a sample falls in, as a timestamp (microseconds truncated)."""
    return F.timestamp_seconds(epoch_second(micros))


def bucket_start(micros: Column | str, width_seconds: int = 1) -> Column:
    """Start of the tumbling window of ``width_seconds`` holding a sample, as a timestamp."""
    sec = epoch_second(micros)
    if width_seconds != 1:
        sec = sec - F.pmod(sec, F.lit(int(width_seconds)))
    return F.timestamp_seconds(sec)


def format_second(ts: Column | str) -> Column:
    """A timestamp shown as 'yyyy-MM-dd HH:mm:ss.SSS' in the session zone (UTC)."""
    return F.date_format(_col(ts), DISPLAY_FORMAT)


def format_sample_time(micros: Column | str, true_millis: bool = False) -> Column:
    """A sample time shown as its second: the fraction is always '.000'.

    With ``true_millis`` the fraction shows the sample's milliseconds instead.
    """
    if true_millis:
        return format_second(F.timestamp_micros(_col(micros)))
    return format_second(micros_to_second(micros))


def wall_clock_to_micros(text: str) -> int:
    """'yyyy-MM-dd HH:mm:ss' read as UTC, in epoch microseconds (for query bounds)."""
    moment = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) * 1_000_000


def epoch_seconds(ts: Column | str) -> Column:
    """A timestamp as whole epoch seconds (a bucket start as ``last_timestamp`` stores it)."""
    return F.unix_seconds(_col(ts))
