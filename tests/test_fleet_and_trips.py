"""Trips, vibration spectrum, sensor mounting and the live fleet view on small made-up recordings."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from axlerate.operators.classify import classify_manoeuvres
from axlerate.operators.spectrum import vibration_spectrum
from axlerate.operators.trips import vehicle_trips
from axlerate.schema import CHANNELS

T0 = 1_772_400_000
UTC = dt.timezone.utc


def test_a_trip_may_span_time_chunks(spark):
    """Chunks of 100 s: a trip over three of them, a gap of exactly the limit, one beyond it, and a vehicle without a name."""
    seconds = {"veh-1": [10, 11, 95, 150, 210, 311], "veh-2": [50, 110, 171, 400], None: [0, 500]}
    rows = []
    for vehicle, active in seconds.items():
        rows += [("turn", "0", (T0 + s) * 1_000_000 + k, float(s % 7), *[0.0] * 5, vehicle, f"{vehicle}/{s // 100}") for s in active for k in range(2)]
    samples = spark.createDataFrame(rows, "event_type string, label string, timestamp long, " + ", ".join(f"{c} double" for c in CHANNELS) + ", vehicle string, source_file string")
    classified = classify_manoeuvres(samples, keys=("vehicle", "event_type", "label"))
    got = vehicle_trips(classified, samples, gap=100, chunk_s=100).collect()
    trips = {(r.vehicle, r.active_seconds, r.recordings) for r in got}
    assert trips == {("veh-1", 5, 3), ("veh-1", 1, 1), ("veh-2", 3, 2), ("veh-2", 1, 1), (None, 1, 1)}
    assert len(got) == 6 and sum(r.active_seconds for r in got) == 12
