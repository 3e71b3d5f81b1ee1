"""Edge cases of names, times, NULLs and thresholds, on rows built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from axlerate.functions.paths import decode_file_uri, event_type_from_path, vehicle_from_path
from axlerate.operators.classify import classify_manoeuvres
from axlerate.operators.jerk import sample_jerk
from axlerate.operators.lag import previous_in_series
from axlerate.operators.resample import resample_seconds
from axlerate.sources.samples import usable_samples
from tests.rows import raw


@pytest.mark.parametrize(
    "path, expected",
    [
        ("aggressive_longitudinal_acceleration_1549653321089461", "aggressive_longitudinal_acceleration"),
        ("s3n:///bucket/raw/aggressive_longitudinal_acceleration_1549653321089461", "aggressive_longitudinal_acceleration"),
        ("plain.csv", ""),
        ("/d_1/plain.csv", ""),
        ("_1.csv", ""),
        ("a b+c_1.csv", "a b+c"),
        ("hdfs://nn:8020/x/y_z/hard_left_1772.csv", "hard_left"),
        ("file:///data/Café 'X'_17.csv", "Café 'X'"),
    ],
)
def test_event_type_from_path(spark, path, expected):
    (row,) = spark.createDataFrame([(path,)], "p string").select(event_type_from_path("p").alias("e")).collect()
    assert row.e == expected


def test_vehicle_and_uri_decoding(spark):
    df = spark.createDataFrame(
        [("s3a://b/raw/veh-00001/x_1.csv",), ("/mnt/u/2026/x_1.csv",), ("file:/t/a%20b+c_1.csv",)], "p string"
    )
    got = df.select(vehicle_from_path("p").alias("v"), decode_file_uri("p").alias("d")).collect()
    assert [r.v for r in got] == ["veh-00001", None, None]
    assert got[2].d == "file:/t/a b+c_1.csv"


def test_equal_timestamps_and_null_acceleration(spark):
    f = "x/t_1.csv"
    lines = raw(
        spark,
        [(f, 10, "0", 1.0, 0.0), (f, 10, "0", 2.0, 0.0), (f, 20, "0", None, 0.0), (f, 30, "0", 5.0, 0.0)],
    )
    got = [r.jerk_x for r in sample_jerk(usable_samples(lines)).orderBy("timestamp", "accel_x").collect()]
    # The second sample at t=10 has no defined rate; a NULL value gives NULL, its successor 0.
    assert got == [0.0, None, None, 0.0]


def test_second_boundaries_make_separate_buckets(spark):
    f = "x/t_1.csv"
    lines = raw(spark, [(f, 1_999_999, "0", 1.0, 0.0), (f, 2_000_000, "0", 3.0, 0.0)])
    assert resample_seconds(usable_samples(lines)).count() == 2


def test_single_bucket_with_zero_yaw_sets_both_turn_flags(spark):
    lines = raw(spark, [("x/t_1.csv", 5_000_000, "0", 1.0, 0.0)])
    (row,) = classify_manoeuvres(usable_samples(lines)).collect()
    assert (row.is_turning_left, row.is_turning_right) == (1, 1)


def test_null_time_or_label_lines_are_not_samples(spark):
    lines = raw(spark, [("x/t_1.csv", None, "0", 1.0, 0.0), ("x/t_1.csv", 1, None, 1.0, 0.0), ("x/t_1.csv", 2, "0", None, 0.0)])
    assert usable_samples(lines).count() == 1


def test_chunked_lag_equals_plain_lag(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = rng.choice(["a", "b", "c"])
        t = rng.randrange(0, 5000)
        v = None if rng.random() < 0.1 else float(rng.randrange(100))
        rows.append((key, None if rng.random() < 0.05 else "k", t, v, i))
    df = spark.createDataFrame(rows, "k1 string, k2 string, t long, v double, tie long")
    chunked = previous_in_series(df, ["k1", "k2"], "t", ["tie"], ["t", "v"], chunk=97).select("tie", "prev_t", "prev_v")
    w = Window.partitionBy("k1", "k2").orderBy("t", "tie")
    plain = df.select("tie", F.lag("t").over(w).alias("prev_t"), F.lag("v").over(w).alias("prev_v"))
    a = sorted(tuple(r) for r in chunked.collect())
    b = sorted(tuple(r) for r in plain.collect())
    assert a == b


def test_results_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (f"v/{rng.choice(['turn', 'stop'])}_1.csv", rng.randrange(0, 200_000_000), str(rng.randrange(2)),
         rng.randrange(64) / 8.0, rng.randrange(-32, 32) / 16.0)
        for _ in range(2000)
    ]
    lines = raw(spark, rows)
    one = sorted(tuple(r) for r in classify_manoeuvres(usable_samples(lines.coalesce(1))).collect())
    many = sorted(tuple(r) for r in classify_manoeuvres(usable_samples(lines.repartition(13))).collect())
    assert one == many


def test_interval_pairs_with_a_very_long_interval(spark):
    from axlerate.operators.intervals import overlapping_pairs

    # Made-up intervals: one spans ten thousand cells, as a broken clock would.
    rows = [("f", 1, 0, 5), ("f", 2, 3, 9), ("f", 3, 100, 120), ("f", 4, -50, 1_000_000), ("f", 5, 2_000_000, 2_000_001),
            ("g", 6, 0, 10)]
    df = spark.createDataFrame(rows, "k string, id long, s long, e long")
    got = sorted(
        (r.l_id, r.r_id)
        for r in overlapping_pairs(df, df, ["k"], "s", "e", width=10).collect()
        if r.l_id < r.r_id
    )
    brute = sorted(
        (a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[1] < b[1] and max(a[2], b[2]) <= min(a[3], b[3])
    )
    assert got == brute == [(1, 2), (1, 4), (2, 4), (3, 4)]


def test_jerk_unit_and_true_millisecond_display(spark):
    from axlerate.functions.time import format_sample_time

    f = "x/t_1.csv"
    lines = raw(spark, [(f, 1_700_000_000_000_000, "0", 1.0, 0.0), (f, 1_700_000_000_250_000, "0", 2.0, 0.0)])
    s = usable_samples(lines)
    per_second = [r.jerk_x for r in sample_jerk(s, per_us=1_000_000).orderBy("timestamp").collect()]
    assert per_second == [0.0, pytest.approx(4.0)]
    shown = s.select(format_sample_time("timestamp").alias("a"), format_sample_time("timestamp", true_millis=True).alias("b"))
    assert sorted(tuple(r) for r in shown.collect()) == [
        ("2023-11-14 22:13:20.000", "2023-11-14 22:13:20.000"),
        ("2023-11-14 22:13:20.000", "2023-11-14 22:13:20.250"),
    ]


def test_white_space_rule_covers_unicode_spaces(spark):
    from axlerate.functions.paths import strip_white_space

    # Made-up labels with a no-break space, an em space and a tab around the text.
    df = spark.createDataFrame([("\u00a01",), ("0\u2003",), ("\t2 ",), ("3",)], "t string")
    assert [r.s for r in df.select(strip_white_space("t").alias("s")).collect()] == ["1", "0", "2", "3"]


def test_an_end_in_nanoseconds_pairs_like_any_other(spark):
    from axlerate.operators.intervals import overlapping_pairs

    now = 1_772_400_000_000_000
    rows = [("a", now, now + 5), ("b", now + 3, now * 1000), ("c", now + 10**9, now + 10**9 + 70), ("d", now - 50, now - 1), ("e", now + 9, now + 8)]
    df = spark.createDataFrame(rows, "id string, s long, e long").selectExpr("*", "1 AS k")
    pairs = {(r.l_id, r.r_id) for r in overlapping_pairs(df, df, ["k"], "s", "e", width=10).collect()}
    assert pairs == {(x, x) for x in "abcd"} | {("a", "b"), ("b", "a"), ("b", "c"), ("c", "b")}


def test_an_annotation_of_ten_years_meets_only_recorded_seconds(spark):
    from axlerate.operators.annotations import annotate_buckets

    at = 1_772_400_000
    buckets = spark.sql(f"SELECT timestamp_seconds({at} + id * 157680000) AS date_timestamp, 'turn' AS event_type, '0' AS label FROM range(3)")
    ddl = "annotation_id long, file_path string, start_us long, end_us long, manoeuvre string"
    annotation = spark.createDataFrame([(1, "x/turn_1.csv", at * 10**6, (at + 315_360_000) * 10**6, "steady")], ddl)
    assert annotate_buckets(buckets, annotation).count() == 3
