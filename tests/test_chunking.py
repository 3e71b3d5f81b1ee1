"""Chunk widths change how work is split, never the result."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from axlerate.operators.classify import classify_manoeuvres
from axlerate.operators.jerk import sample_jerk
from axlerate.operators.rollups import manoeuvre_episodes
from axlerate.operators.smoothing import smooth_samples
from axlerate.plans.common import samples
from tests.conftest import folder


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sample_jerk_with_tiny_chunks(spark):
    s = samples(spark, folder("odd"))
    assert _sorted(sample_jerk(s, chunk_us=3_000_000)) == _sorted(sample_jerk(s))


def test_episodes_with_tiny_chunks(spark):
    c = classify_manoeuvres(samples(spark, folder("sf0.001")))
    assert _sorted(manoeuvre_episodes(c, chunk_s=7)) == _sorted(manoeuvre_episodes(c))


def test_classification_with_tiny_chunks(spark):
    s = samples(spark, folder("odd"))
    assert _sorted(classify_manoeuvres(s, chunk_s=5)) == _sorted(classify_manoeuvres(s))


def test_smoothing_equals_one_window_per_series(spark):
    rng = random.Random(5)
    rows = [("e", "0", rng.randrange(0, 20_000_000), float(rng.randrange(100)), 0.0, 0.0, 0.0, 0.0, 0.0) for _ in range(2000)]
    df = spark.createDataFrame(
        rows, "event_type string, label string, timestamp long, accel_x double, accel_y double, accel_z double, "
        "gyro_roll double, gyro_pitch double, gyro_yaw double"
    )
    chunked = smooth_samples(df, half_width_us=300_000, chunk_us=1_000_000)
    w = Window.partitionBy("event_type", "label").orderBy("timestamp").rangeBetween(-300_000, 300_000)
    plain = df.withColumn("accel_x", F.avg("accel_x").over(w))
    a = sorted((r.timestamp, r.accel_x) for r in chunked.collect())
    b = sorted((r.timestamp, r.accel_x) for r in plain.collect())
    assert len(a) == len(b) and all(x[0] == y[0] and abs(x[1] - y[1]) < 1e-9 for x, y in zip(a, b))


def test_time_slice_keeps_predecessors_from_before_the_slice(spark):
    s = samples(spark, folder("odd"))
    t = sorted(r.timestamp for r in s.select("timestamp").collect())
    lo, hi = t[len(t) // 3], t[(2 * len(t)) // 3]
    sliced = sample_jerk(s, chunk_us=7_000_000, time_range=(lo, hi))
    full = sample_jerk(s).where(F.col("timestamp").between(lo, hi))
    assert _sorted(sliced) == _sorted(full)
