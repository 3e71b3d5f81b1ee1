"""Rollups of the classified table: hourly counts, flag shares, manoeuvre episodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axlerate.operators.buckets import BUCKET_CHUNK_S
from axlerate.operators.lag import previous_in_series
from axlerate.schema import SERIES
from axlerate.sinks.files import stage_table

# Episode kinds and the flag each one follows.
KINDS = (
    ("accelerating", "is_accelerating"),
    ("braking", "is_breaking"),
    ("turning_left", "is_turning_left"),
    ("turning_right", "is_turning_right"),
)


def hourly_manoeuvre_counts(classified: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series and UTC hour with data: buckets and the number flagged per manoeuvre."""
    return classified.groupBy(F.date_trunc("hour", F.col("date_timestamp")).alias("hour"), *keys).agg(
        F.count(F.lit(1)).alias("buckets"),
        *[F.sum(flag).cast("long").alias(kind) for kind, flag in KINDS],
    )


def flag_share_per_series(classified: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series: bucket count and the mean of each 0/1 flag."""
    names = ("share_accelerating", "share_braking", "share_left", "share_right")
    return classified.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("buckets"),
        *[F.avg(flag).alias(name) for name, (_, flag) in zip(names, KINDS)],
    )


def manoeuvre_episodes(
    classified: DataFrame, keys: Sequence[str] = SERIES, chunk_s: int = BUCKET_CHUNK_S, materialize: bool = False
) -> DataFrame:
    """Maximal runs of flagged buckets whose starts are exactly one second apart.

    One row per series, kind and run: ``start`` (first bucket), ``end`` (last bucket
    plus one second) and ``buckets``. A run starts where the previous bucket is
    missing, more than a second back, or unflagged. Runs are numbered without a
    window over whole series: starts are counted per (series, kind, day chunk),
    a running sum over the small per-chunk table gives each chunk's offset, and
    a run's rows then share ``offset + starts so far``. The flagged rows feed both
    the running count and the per-chunk totals; with ``materialize`` they are
    written once to the shared checkpoint folder instead of being computed twice.
    """
    kinds = F.explode(
        F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f).alias("flag")) for k, f in KINDS])
    )
    long = classified.select(
        *keys, F.unix_seconds(F.col("date_timestamp")).alias("_sec"), kinds.alias("_k")
    ).select(*keys, "_sec", F.col("_k.kind").alias("kind"), F.col("_k.flag").alias("flag"))
    run_keys = [*keys, "kind"]
    lagged = previous_in_series(long, run_keys, "_sec", (), ("_sec", "flag"), chunk_s, prefix="_p", unique_time=True)
    starts = lagged.where(F.col("flag") == 1).withColumns(
        {
            "_start": F.when(
                (F.col("_p_sec") == F.col("_sec") - 1) & (F.col("_pflag") == 1), F.lit(0)
            ).otherwise(F.lit(1)),
            "_chunk": F.floor(F.col("_sec") / F.lit(chunk_s)),
        }
    )
    series = F.struct(*[F.col(k) for k in run_keys]).alias("_series")
    starts = starts.withColumn("_series", series).select(*run_keys, "_sec", "_start", "_chunk", "_series")
    if materialize:
        starts = stage_table(starts, "episode_starts")
    in_chunk = Window.partitionBy("_series", "_chunk").orderBy("_sec").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = starts.withColumn("_c", F.sum("_start").over(in_chunk))
    per_chunk = starts.groupBy("_series", "_chunk").agg(F.sum("_start").alias("_n"))
    before = Window.partitionBy("_series").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        "_series", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    runs = counted.join(offsets, ["_series", "_chunk"], "left").withColumn(
        "_run", F.col("_offset") + F.col("_c")
    )
    return runs.groupBy(*run_keys, "_run").agg(
        F.min("_sec").alias("_lo"), F.max("_sec").alias("_hi"), F.count(F.lit(1)).alias("buckets")
    ).select(
        *run_keys,
        F.timestamp_seconds(F.col("_lo")).alias("start"),
        F.timestamp_seconds(F.col("_hi") + 1).alias("end"),
        "buckets",
    )
