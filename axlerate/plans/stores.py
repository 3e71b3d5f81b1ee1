"""Jobs that write the classified table: upserts, day partitions, resets, CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from axlerate.plans.common import classified, tagged_lines
from axlerate.schema import CLASSIFIED_SCHEMA
from axlerate.session import job_dir, use_utc
from axlerate.sinks import csv_export, store

BY_DAY_SCHEMA = T.StructType(CLASSIFIED_SCHEMA.fields + [T.StructField("day", T.DateType())])


def upsert_classified_into(spark: SparkSession, folder: str, store_root: str) -> DataFrame:
    """Classifies the folder's samples and merges the rows into the stored table at ``store_root``."""
    return store.upsert(spark, store_root, classified(spark, folder))


def write_classified_by_day(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Stores the classified table partitioned by UTC day and returns it read back.

    Rerunning into the same ``path`` replaces its content. A filter on ``day``
    prunes to the matching partition folders.
    """
    target = path or job_dir(spark, "classified_by_day")
    store.write_by_day(classified(spark, folder), target)
    return spark.read.schema(BY_DAY_SCHEMA).parquet(target)


def reset_result_table(spark: SparkSession, store_root: str, view: str = "jerked_truck_events") -> DataFrame:
    """Empties the stored result table, re-registers its view, returns it read back (zero rows)."""
    use_utc(spark)
    return store.reset(spark, store_root, view=view)


def export_unified_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Writes every line as one CSV dataset and returns the folder read back with its schema."""
    target = path or job_dir(spark, "unified_csv")
    csv_export.export_unified_csv(tagged_lines(spark, folder), target)
    return csv_export.read_unified_csv(spark, target, view=None)


def read_unified_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a unified export back, typed, and registers it as the view ``unified_samples``."""
    use_utc(spark)
    return csv_export.read_unified_csv(spark, path)
