"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axlerate.session import use_utc
from axlerate.sources.samples import tag_event_type, usable_samples
from axlerate.sources.tables import read_table


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``sensor_samples``: every recorded line, NULLs and repeats included."""
    use_utc(spark)
    return read_table(spark, folder, "sensor_samples")


def tagged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded line with its event type."""
    return tag_event_type(raw_lines(spark, folder))


def samples(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable samples (timestamp and label present) with their event type."""
    return usable_samples(raw_lines(spark, folder), keep=keep)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def classified(spark: SparkSession, folder: str, with_vehicle: bool = False) -> DataFrame:
    """The classified per-second table of a folder, its bucket table checkpointed once.

    With ``with_vehicle`` the vehicle folder joins the series key.
    """
    from pyspark.sql import functions as F

    from axlerate.functions.paths import vehicle_from_path
    from axlerate.operators.classify import classify_manoeuvres
    from axlerate.session import shared_dir

    shared_dir(spark)
    if not with_vehicle:
        return classify_manoeuvres(samples(spark, folder), materialize=True)
    s = samples(spark, folder, keep=("source_file",)).withColumn("vehicle", vehicle_from_path(F.col("source_file")))
    return classify_manoeuvres(s.drop("source_file"), keys=("vehicle", "event_type", "label"), materialize=True)
