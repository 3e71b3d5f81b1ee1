"""SQL access: the sample and per-sample jerk tables as named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axlerate.operators.jerk import sample_jerk
from axlerate.plans.common import samples

SAMPLES_VIEW = "truck_events"
JERK_VIEW = "jerked_truck_events"

# An analyst's query over the views: samples and peak longitudinal jerk per series.
SERIES_OVERVIEW = f"""
SELECT j.event_type, j.label, count(*) AS samples, max(j.jerk_x) AS max_jerk_x,
       min(j.jerk_x) AS min_jerk_x, avg(s.accel_x) AS avg_accel_x
FROM {JERK_VIEW} j
JOIN (SELECT event_type, label, avg(accel_x) AS accel_x FROM {SAMPLES_VIEW} GROUP BY 1, 2) s
  ON s.event_type = j.event_type AND s.label = j.label
GROUP BY j.event_type, j.label
"""


def register_views(spark: SparkSession, folder: str) -> None:
    """Registers ``truck_events`` (samples) and ``jerked_truck_events`` (per-sample jerk)."""
    s = samples(spark, folder)
    s.createOrReplaceTempView(SAMPLES_VIEW)
    sample_jerk(s).createOrReplaceTempView(JERK_VIEW)


def sql_over_views(spark: SparkSession, folder: str, query: str = SERIES_OVERVIEW) -> DataFrame:
    """Registers the views and runs ``query`` over them."""
    register_views(spark, folder)
    return spark.sql(query)
