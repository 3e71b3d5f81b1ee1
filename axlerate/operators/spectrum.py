"""How strongly recordings vibrate at given frequencies, from samples at any times."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from axlerate.functions.paths import event_type_from_path
from axlerate.schema import ACCEL

FREQUENCIES = range(1, 11)


def vibration_spectrum(lines: DataFrame) -> DataFrame:
    """Mean power of each axis per event type and whole frequency from 1 to 10 Hz.

    A window is one recording's samples in one UTC second. Its power at f is the squared length of the
    Fourier sum of the acceleration without its mean, over the squared number of samples, taken at the
    samples' own times, so neither jitter nor the sampling rate matters. Windows with fewer than 2f samples can't tell f
    and are left out. Lines without a time or an acceleration don't count. Columns: event_type,
    frequency_hz, windows, power_x, power_y, power_z.
    """
    lines = lines.where(" and ".join(f"{c} is not null" for c in ("timestamp", *ACCEL)))
    within = F.pmod("timestamp", F.lit(1_000_000))
    window = lines.select("source_file", (F.col("timestamp") - within).alias("start"), (within / 1e6).alias("s"), *ACCEL)
    mean = Window.partitionBy("source_file", "start")
    window = window.select("source_file", "start", "s", *((F.col(a) - F.avg(a).over(mean)).alias(a) for a in ACCEL))

    def power(axis: str, f: int):
        turn = F.col("s") * (2 * math.pi * f)
        return F.pow(F.sum(F.col(axis) * F.cos(turn)), 2) + F.pow(F.sum(F.col(axis) * F.sin(turn)), 2)

    # The groups are the partitions above, so nothing is shuffled again.
    rows = [F.struct(F.lit(f).alias("frequency_hz"), *(power(a, f).alias(f"power_{a[-1]}") for a in ACCEL)) for f in FREQUENCIES]
    sums = window.groupBy("source_file", "start").agg(F.count("*").alias("n"), F.array(*rows).alias("rows"))
    powers = sums.select(event_type_from_path("source_file").alias("event_type"), "n", F.inline("rows")).where("n >= 2 * frequency_hz")
    means = [F.avg(F.col(f"power_{a[-1]}") / (F.col("n") * F.col("n"))).alias(f"power_{a[-1]}") for a in ACCEL]
    return powers.groupBy("event_type", "frequency_hz").agg(F.count("*").alias("windows"), *means)
