"""The typed sample table: raw recording lines tagged with their event type.

Raw lines carry ``source_file``, ``row_index``, ``timestamp``, the six channels and
``label``. A *sample* is a line whose timestamp and label are both present; lines
without them are rejects (see ``operators.quality.quarantine_bad_samples``).
Lines with only NULL channels stay samples, and averages skip their NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlerate.functions.paths import event_type_from_path, file_name
from axlerate.schema import CHANNELS


def tag_event_type(raw: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Adds ``event_type`` taken from each line's file name."""
    return raw.withColumn("event_type", event_type_from_path(F.col(path_col)))


def tag_event_type_with_overrides(
    raw: DataFrame, overrides: DataFrame, path_col: str = "source_file"
) -> DataFrame:
    """Adds ``event_type``: a manual override for the exact file name, else the name's type.

    ``overrides`` has ``file_name`` (unique) and ``event_type``. Overrides naming no
    loaded file have no effect.
    """
    o = overrides.select(
        F.col("file_name").alias("_override_name"), F.col("event_type").alias("_override_type")
    )
    tagged = raw.withColumn("_file_name", file_name(F.col(path_col)))
    joined = tagged.join(o, tagged["_file_name"] == o["_override_name"], "left")
    return joined.withColumn(
        "event_type",
        F.coalesce(F.col("_override_type"), event_type_from_path(F.col(path_col))),
    ).drop("_file_name", "_override_name", "_override_type")


def is_sample() -> Column:
    """A line is a sample when its timestamp and label are present."""
    return F.col("timestamp").isNotNull() & F.col("label").isNotNull()


def usable_samples(raw: DataFrame, path_col: str = "source_file", keep: tuple[str, ...] = ()) -> DataFrame:
    """Event-type-tagged samples: ``event_type, label, timestamp`` and the six channels.

    ``keep`` names extra raw columns to carry along (for example ``source_file``).
    Repeated lines are kept: every upload and every repeat counts.
    """
    tagged = tag_event_type(raw, path_col) if "event_type" not in raw.columns else raw
    return tagged.where(is_sample()).select(
        *keep, "event_type", "label", "timestamp", *CHANNELS
    )


def union_recordings(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of sample tables by column name; duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def project_samples(tagged: DataFrame) -> DataFrame:
    """The sample table's nine columns in their fixed order, with their fixed types."""
    return tagged.select(
        F.col("event_type").cast("string"),
        F.col("label").cast("string"),
        F.col("timestamp").cast("long"),
        *[F.col(c).cast("double") for c in CHANNELS],
    )
