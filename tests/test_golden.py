"""Hand-computed example: six samples in two recordings, checked value by value."""

from __future__ import annotations

import datetime as dt

import pytest

from axlerate.operators import reports
from axlerate.operators.classify import classify_manoeuvres, yaw_threshold
from axlerate.operators.jerk import sample_jerk
from axlerate.operators.resample import resample_seconds
from axlerate.sources.samples import usable_samples
from tests.rows import raw

B = 1_700_000_000_000_000  # 2023-11-14 22:13:20 UTC
TURN = "s3a://bucket/raw/hard_turn_1700000000000000.csv"
CRUISE = "/data/cruise_1700000000000000.csv"


@pytest.fixture()
def golden(spark):
    lines = raw(
        spark,
        [
            (TURN, B, "0", 1.0, -3.0),
            (TURN, B + 500_000, "0", 3.0, -1.0),
            (TURN, B + 1_000_000, "0", 5.0, 0.0),
            (TURN, B + 3_000_000, "0", 1.0, 2.0),
            (CRUISE, B, "0", 4.0, 2.0),
            (CRUISE, B + 1_000_000, "1", 4.0, -2.0),
        ],
    )
    return usable_samples(lines)


def test_sample_jerk(golden):
    rows = sample_jerk(golden).orderBy("event_type", "label", "timestamp").collect()
    got = [(r.event_type, r.label, r.timestamp - B, r.jerk_x) for r in rows]
    assert got == [
        ("cruise", "0", 0, 0.0),
        ("cruise", "1", 1_000_000, 0.0),
        ("hard_turn", "0", 0, 0.0),
        ("hard_turn", "0", 500_000, pytest.approx(4e-6)),
        ("hard_turn", "0", 1_000_000, pytest.approx(4e-6)),
        ("hard_turn", "0", 3_000_000, pytest.approx(-2e-6)),
    ]
    assert rows[0].last_timestamp is None and rows[3].last_timestamp == B


def test_mean_acceleration(golden):
    got = [tuple(r) for r in reports.mean_acceleration(golden).collect()]
    assert got == [("cruise", "0", 4.0, 0.0, 0.0), ("cruise", "1", 4.0, 0.0, 0.0), ("hard_turn", "0", 2.5, 0.0, 0.0)]


def test_peak_goes_to_the_earlier_sample(golden):
    (row,) = reports.max_jerk(sample_jerk(golden), "x").collect()
    assert (row.event_type, row.label, row.timestamp) == ("hard_turn", "0", "2023-11-14 22:13:20.000")
    assert row.jerk_x == pytest.approx(4e-6)


def test_activity_span(golden):
    (row,) = reports.activity_span(golden).collect()
    assert (row.min_timestamp, row.max_timestamp) == ("2023-11-14 22:13:20.000", "2023-11-14 22:13:23.000")


def test_sigma(golden):
    (row,) = yaw_threshold(resample_seconds(golden)).collect()
    assert row.sigma == pytest.approx(2.0) and row.buckets == 5


def test_classified_table(golden):
    rows = classify_manoeuvres(golden).orderBy("event_type", "label", "date_timestamp").collect()
    start = dt.datetime(2023, 11, 14, 22, 13, 20)
    got = [
        (
            r.event_type,
            r.label,
            int((r.date_timestamp - start).total_seconds()),
            r.accel_x,
            r.gyro_yaw,
            r.last_timestamp,
            r.last_accel_x,
            r.jerk_x,
            r.is_accelerating,
            r.is_breaking,
            r.is_turning_left,
            r.is_turning_right,
        )
        for r in rows
    ]
    assert got == [
        ("cruise", "0", 0, 4.0, 2.0, 0, None, 0.0, 0, 0, 0, 1),
        ("cruise", "1", 1, 4.0, -2.0, 0, None, 0.0, 0, 0, 1, 0),
        ("hard_turn", "0", 0, 2.0, -2.0, 0, None, 0.0, 0, 0, 1, 0),
        ("hard_turn", "0", 1, 5.0, 0.0, 1_700_000_000, 2.0, 3.0, 1, 0, 0, 0),
        ("hard_turn", "0", 3, 1.0, 2.0, 1_700_000_001, 5.0, -2.0, 0, 1, 0, 1),
    ]
