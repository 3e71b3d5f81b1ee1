"""Trips: runs of a vehicle's recorded seconds without long gaps, and how each was driven."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axlerate.operators.buckets import BUCKET_CHUNK_S
from axlerate.operators.lag import previous_in_series

#: The trips' names of the classified table's flags.
FLAGS = {"accelerating": "is_accelerating", "braking": "is_breaking", "turning_left": "is_turning_left", "turning_right": "is_turning_right"}


def _with_trip(seconds: DataFrame, gap: int, chunk_s: int) -> DataFrame:
    """Adds ``trip``, the first second of the trip that a second belongs to.

    Time is cut into chunks, so that a busy vehicle's history isn't one task's work. A second takes the
    last trip start before it in its chunk, or else that of the chunks before, of which one row each is enough.
    """
    lagged = previous_in_series(seconds, ("vehicle",), "second", (), ("second",), chunk_s, prefix="previous_", unique_time=True)
    starts = F.when(F.col("previous_second").isNull() | (F.col("second") - F.col("previous_second") > gap), F.col("second"))
    marked = lagged.withColumns({"series": F.struct("vehicle"), "chunk": F.floor(F.col("second") / chunk_s), "start": starts})
    chunks = marked.groupBy("series", "chunk").agg(F.max("start").alias("start"))
    before = Window.partitionBy("series").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("series", "chunk", F.max("start").over(before).alias("carried"))
    within = Window.partitionBy("series", "chunk").orderBy("second")
    marked = marked.withColumn("start", F.max("start").over(within)).join(chunks, ["series", "chunk"])
    return marked.select(*seconds.columns, F.coalesce("start", "carried").alias("trip"))


def vehicle_trips(classified: DataFrame, samples: DataFrame, gap: int = 600, chunk_s: int = BUCKET_CHUNK_S) -> DataFrame:
    """One row for each longest run of a vehicle's active seconds with at most ``gap`` seconds from one to the next.

    ``classified`` is the per-second table with the vehicle in its key, ``samples`` has vehicle, source_file and
    timestamp. A second counts once, however many series it has. Recordings without a vehicle form one group.
    Columns: vehicle, trip_start, trip_end (its last second's end), active_seconds, recordings,
    seconds with each manoeuvre, and the largest and smallest jerk_x.
    """
    keyed = classified.withColumn("second", F.unix_seconds("date_timestamp"))
    flags = [F.max(flag).alias(name) for name, flag in FLAGS.items()]
    seconds = keyed.groupBy("vehicle", "second").agg(*flags, F.max("jerk_x").alias("max_jerk_x"), F.min("jerk_x").alias("min_jerk_x"))
    seconds = _with_trip(seconds, gap, chunk_s).withColumn("series", F.struct("vehicle"))
    files = samples.select(F.struct("vehicle").alias("series"), F.floor(F.col("timestamp") / 1_000_000).alias("second"), "source_file").distinct()
    recordings = files.join(seconds.select("series", "second", "trip"), ["series", "second"]).groupBy("series", "trip").agg(F.count_distinct("source_file").alias("recordings"))
    driven = [F.sum(name).alias(name) for name in FLAGS]
    trips = seconds.groupBy("series", "trip").agg(
        F.max("second").alias("last"), F.count("*").alias("active_seconds"), *driven, F.max("max_jerk_x").alias("max_jerk_x"), F.min("min_jerk_x").alias("min_jerk_x")
    )
    return trips.join(recordings, ["series", "trip"]).select(
        "series.vehicle",
        F.timestamp_seconds("trip").alias("trip_start"),
        F.timestamp_seconds(F.col("last") + 1).alias("trip_end"),
        "active_seconds",
        "recordings",
        *FLAGS,
        "max_jerk_x",
        "min_jerk_x",
    )
