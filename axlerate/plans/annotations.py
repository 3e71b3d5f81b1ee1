"""Jobs joining annotator labels with the per-second buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axlerate.operators import annotations as A
from axlerate.operators.resample import resample_seconds
from axlerate.plans.common import classified, samples, table


def annotate_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Annotations attached to the one-second buckets they cover."""
    buckets = resample_seconds(samples(spark, folder))
    return A.annotate_buckets(buckets, table(spark, folder, "annotations"))


def annotation_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping annotations of one recording that disagree."""
    return A.annotation_conflicts(table(spark, folder, "annotations"))


def rule_vs_annotation_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the rule flags against annotator labels."""
    from axlerate.sinks.files import stage_table

    rows = stage_table(classified(spark, folder), "classified")
    pairs = A.annotate_buckets(rows, table(spark, folder, "annotations"))
    return A.rule_vs_annotation_agreement(rows, pairs)
