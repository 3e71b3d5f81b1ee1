"""Reports over the sample and jerk tables: means, peaks, profiles, slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axlerate.functions.time import epoch_second, format_sample_time
from axlerate.schema import ACCEL, CHANNELS, SERIES

AXES = ("x", "y", "z")


def mean_acceleration(samples: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean of each acceleration axis per series over the raw samples, ordered by series.

    Strings order by code point (Spark compares UTF-8 bytes, which agrees).
    """
    return (
        samples.groupBy(*keys)
        .agg(*[F.avg(a).alias(f"avg_{a}") for a in ACCEL])
        .orderBy(*keys)
    )


def _best(jerk: Column, *tie_break: Column) -> Column:
    """The row with the greatest non-NULL jerk, ties to the smallest ``tie_break``.

    ``min`` over structs compares field by field, so negating the jerk turns
    "largest jerk, then smallest tie-break" into one partial aggregate: each task
    keeps a single candidate, with no global sort.
    """
    return F.min(F.when(jerk.isNotNull(), F.struct(-jerk, *tie_break, jerk.alias("jerk"))))


def max_jerk(jerked: DataFrame, axis: str = "x") -> DataFrame:
    """The one sample with the largest signed jerk on ``axis`` over the whole table.

    NULL jerks never win; the first rows' zeros compete. Ties go to the lower
    event type, then label, then the earlier timestamp. No row without samples.
    """
    j = f"jerk_{axis}"
    best = jerked.agg(
        _best(F.col(j), F.col("event_type"), F.col("label"), F.col("timestamp")).alias("_b")
    ).where(F.col("_b").isNotNull())
    return best.select(
        F.col("_b.event_type").alias("event_type"),
        F.col("_b.label").alias("label"),
        format_sample_time(F.col("_b.timestamp")).alias("timestamp"),
        F.col("_b.jerk").alias(j),
    )


def max_jerk_all_axes(jerked: DataFrame) -> DataFrame:
    """The three global peaks in one pass: ``metric, event_type, label, timestamp, value``."""
    best = jerked.agg(
        *[
            _best(F.col(f"jerk_{a}"), F.col("event_type"), F.col("label"), F.col("timestamp")).alias(a)
            for a in AXES
        ]
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(f"max_jerk_{a}").alias("metric"), F.col(a).alias("b")) for a in AXES])
    )
    return (
        best.select(rows.alias("r"))
        .where(F.col("r.b").isNotNull())
        .select(
            F.col("r.metric").alias("metric"),
            F.col("r.b.event_type").alias("event_type"),
            F.col("r.b.label").alias("label"),
            format_sample_time(F.col("r.b.timestamp")).alias("timestamp"),
            F.col("r.b.jerk").alias("value"),
        )
    )


def max_jerk_per_series(jerked: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Peak jerk on each axis within each series, ties to the earlier timestamp.

    One row per series and axis with ``peak_time`` (epoch microseconds) and
    ``peak_jerk``; NULL for both when the axis has no non-NULL jerk.
    """
    best = jerked.groupBy(*keys).agg(
        *[_best(F.col(f"jerk_{a}"), F.col("timestamp")).alias(a) for a in AXES]
    )
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("b")) for a in AXES]))
    return best.select(*keys, rows.alias("r")).select(
        *keys,
        F.col("r.axis").alias("axis"),
        F.col("r.b.timestamp").alias("peak_time"),
        F.col("r.b.jerk").alias("peak_jerk"),
    )


def top_jerk_samples(jerked: DataFrame, k: int = 100, axis: str = "x") -> DataFrame:
    """The ``k`` samples with the largest jerk on ``axis``, ranked 1..k.

    Order: jerk descending, then event type, label, timestamp ascending. Spark
    plans ``orderBy().limit(k)`` as a per-task top-k and a merge of k rows per task.
    """
    j = f"jerk_{axis}"
    order = [F.col(j).desc(), F.col("event_type"), F.col("label"), F.col("timestamp")]
    top = jerked.where(F.col(j).isNotNull()).select("event_type", "label", "timestamp", j).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "event_type", "label", "timestamp", j
    )


def _stats_row(name: str, c: Column, numeric: bool) -> list[Column]:
    if numeric:
        x = c.cast("double")
        return [
            F.count(c).alias(f"{name}__count"),
            F.avg(x).alias(f"{name}__mean"),
            F.stddev_samp(x).alias(f"{name}__stddev"),
            F.min(x).alias(f"{name}__min"),
            F.max(x).alias(f"{name}__max"),
        ]
    return [
        F.count(c).alias(f"{name}__count"),
        F.min(c).alias(f"{name}__min"),
        F.max(c).alias(f"{name}__max"),
    ]


def describe_columns(
    df: DataFrame, numeric: Sequence[str], text: Sequence[str] = (), keys: Sequence[str] = ()
) -> DataFrame:
    """Count, mean, sample stddev, min and max of every column, typed, in one pass.

    Long form: ``*keys, column_name, statistic, value, text_value``. Text columns get
    NULL mean and stddev and their min/max as ``text_value``. ``df.describe()``
    returns strings; this keeps doubles.
    """
    aggs: list[Column] = []
    for c in text:
        aggs += _stats_row(c, F.col(c), numeric=False)
    for c in numeric:
        aggs += _stats_row(c, F.col(c), numeric=True)
    wide = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    entries = []
    for c in [*text, *numeric]:
        is_text = c in text
        for stat in ("count", "mean", "stddev", "min", "max"):
            if stat == "count":
                value, tv = F.col(f"{c}__count").cast("double"), F.lit(None).cast("string")
            elif is_text and stat in ("mean", "stddev"):
                value, tv = F.lit(None).cast("double"), F.lit(None).cast("string")
            elif is_text:
                value, tv = F.lit(None).cast("double"), F.col(f"{c}__{stat}")
            else:
                value, tv = F.col(f"{c}__{stat}"), F.lit(None).cast("string")
            entries.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(stat).alias("statistic"),
                    value.alias("value"),
                    tv.alias("text_value"),
                )
            )
    return wide.select(*keys, F.inline(F.array(*entries)))


def describe_samples(tagged: DataFrame) -> DataFrame:
    """Profile of every sample-table column over all lines, NULLs and repeats included."""
    return describe_columns(tagged, numeric=("timestamp", *CHANNELS), text=("event_type", "label"))


def _wide_stats(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``*keys, column_name, count, mean, stddev, min, max`` per numeric column, in one aggregate."""
    aggs: list[Column] = []
    for c in columns:
        aggs += _stats_row(c, F.col(c), numeric=True)
    wide = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__count").cast("long").alias("count"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__stddev").alias("stddev"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(*keys, rows)


def describe_jerk(jerked: DataFrame) -> DataFrame:
    """Statistics of per-sample jerk on each axis, first-row zeros included."""
    return _wide_stats(jerked, [f"jerk_{a}" for a in AXES])


def describe_gyro_by_type(buckets: DataFrame) -> DataFrame:
    """Per event type, statistics of the one-second mean roll, pitch and yaw."""
    return _wide_stats(buckets, ["gyro_roll", "gyro_pitch", "gyro_yaw"], keys=("event_type",))


def activity_span(samples: DataFrame) -> DataFrame:
    """Earliest and latest sample time as display strings; one row of NULLs when empty."""
    span = samples.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    return span.select(
        format_sample_time(F.col("lo")).alias("min_timestamp"),
        format_sample_time(F.col("hi")).alias("max_timestamp"),
    )


def preview_samples(samples: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` samples in a total order, without collecting the table."""
    cols = ["event_type", "label", "timestamp", *CHANNELS]
    return samples.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def filter_event_type(tagged: DataFrame, event_types: Sequence[str] = ("highway_cruise",)) -> DataFrame:
    """Lines whose event type equals one of ``event_types`` exactly; an empty list gives none."""
    return tagged.where(F.col("event_type").isin(list(event_types))).select(
        "event_type", "label", "timestamp", *CHANNELS, "row_index"
    )


def jerk_time_slice(jerked_slice: DataFrame) -> DataFrame:
    """Display rows of a time slice of the jerk table, ordered by time then series."""
    return jerked_slice.orderBy("timestamp", "event_type", "label").select(
        format_sample_time(F.col("timestamp")).alias("timestamp"),
        "event_type",
        "label",
        "jerk_x",
        "jerk_y",
        "jerk_z",
    )


def jerk_percentiles_approx(
    jerked: DataFrame, axis: str = "x", accuracy: int = 10_000, keys: Sequence[str] = SERIES
) -> DataFrame:
    """Approximate median, 95th and 99th percentile of jerk per series.

    ``percentile_approx`` keeps a mergeable sketch per task (relative rank error
    1/accuracy), so no series is ever sorted whole. ``n`` is exact.
    """
    j = F.col(f"jerk_{axis}")
    q = F.percentile_approx(j, [0.5, 0.95, 0.99], accuracy)
    return (
        jerked.groupBy(*keys)
        .agg(F.count(j).alias("n"), q.alias("_q"))
        .select(
            *keys,
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_active_seconds(samples: DataFrame) -> DataFrame:
    """Distinct seconds with data per event type, and its sample count.

    Seconds are bits of fixed-size bitmaps, built on the map side, so the count is exact and
    what is shuffled follows the time covered, not the samples.
    """
    sec = epoch_second(F.col("timestamp"))
    bitmaps = samples.groupBy("event_type", F.bitmap_bucket_number(sec).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(sec)).alias("_bits"), F.count(F.lit(1)).alias("samples")
    )
    return bitmaps.groupBy("event_type").agg(
        F.sum(F.bitmap_count("_bits")).alias("active_seconds"), F.sum("samples").alias("samples")
    )
