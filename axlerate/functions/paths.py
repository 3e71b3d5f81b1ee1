"""Event type, file name and vehicle from a recording's path.

Recordings are named ``{event_type}_{first timestamp}.csv``; the event type is
the file name up to its last underscore, or '' when it has none. Directories
never count, whatever the scheme (s3a://, hdfs://, file:// or a plain path), and
the name is used exactly as stored: no trimming, case change or decoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The text after the path's last '/' (the whole path when it has none)."""
    return F.substring_index(_col(path), "/", -1)


def event_type_from_name(name: Column | str) -> Column:
    """A file name up to (not including) its last '_'; '' when there is none.

    Plain string functions rather than a regular expression: this runs on every
    line, and a suffix search is linear in the name's length.
    """
    n = _col(name)
    suffix = F.substring_index(n, "_", -1)
    return F.when(F.instr(n, "_") > 0, F.left(n, F.length(n) - F.length(suffix) - 1)).otherwise(F.lit(""))


def event_type_from_path(path: Column | str) -> Column:
    """The event type a recording's path carries in its file name."""
    return event_type_from_name(file_name(path))


def vehicle_from_path(path: Column | str) -> Column:
    """The first '/'-separated segment starting with 'veh-', NULL if there is none."""
    p = _col(path)
    after_first = F.substr(p, F.instr(p, "/veh-") + F.lit(1))
    return F.when(p.startswith("veh-"), F.substring_index(p, "/", 1)).when(
        F.instr(p, "/veh-") > 0, F.substring_index(after_first, "/", 1)
    )


def strip_white_space(text: Column | str) -> Column:
    """Text without leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def decode_file_uri(uri: Column | str) -> Column:
    """Spark's ``_metadata.file_path`` is percent-encoded; this gives the path as named.

    '+' is protected first, because URL decoding would turn it into a space.
    """
    return F.url_decode(F.replace(_col(uri), F.lit("+"), F.lit("%2B")))


def source_file_name() -> Column:
    """The path of the file a scanned line came from, as named (Spark's file metadata, decoded)."""
    return decode_file_uri(F.col("_metadata.file_path"))
