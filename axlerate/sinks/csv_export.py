"""The unified CSV export: every line with its event type and per-file row index."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlerate.schema import CHANNELS, UNIFIED_SCHEMA

# Writer options that keep every value exact: spaces are never trimmed, fields with
# commas, quotes or line breaks are quoted, empty text is written as "" and NULL
# as an empty unquoted field, so the two stay apart.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# A quoted field may hold line breaks, so a file can't be split and one task reads all of it.
# Some 40 MB a file keep that small, however much one task writes.
LINES_PER_FILE = 250_000
# Reading: an empty unquoted field is NULL and "" is empty text. Spark maps both to
# its nullValue when that is '', so NULL is matched through a marker, new for each
# read, which the parser substitutes for empty unquoted fields.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "multiLine": "true",
}


def unified_rows(tagged: DataFrame) -> DataFrame:
    """Lines in export order: ``c0`` (row index), event type, label, timestamp, channels."""
    return tagged.select(
        F.col("row_index").cast("long").alias("c0"), "event_type", "label", "timestamp", *CHANNELS
    )


def export_unified_csv(tagged: DataFrame, path: str) -> None:
    """Writes one CSV folder (many part files) with a header line."""
    unified_rows(tagged).write.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=LINES_PER_FILE).mode("errorifexists").csv(path)


def read_unified_csv(spark: SparkSession, path: str, view: str | None = "unified_samples") -> DataFrame:
    """Reads an export back with its fixed ten-column schema; registers it as a view for SQL.

    Empty fields are NULL; a field that does not parse as its type is NULL and the
    row is kept.
    """
    df = spark.read.schema(UNIFIED_SCHEMA).options(**CSV_READ_OPTIONS, nullValue=uuid.uuid4().hex).csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df
