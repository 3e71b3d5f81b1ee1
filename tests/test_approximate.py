"""Approximate queries checked against exact brute force."""

from __future__ import annotations

from axlerate.operators import reports
from axlerate.operators.jerk import sample_jerk
from axlerate.plans.common import samples
from tests.conftest import folder


def test_jerk_percentiles_are_values_of_the_right_rank(spark):
    s = sample_jerk(samples(spark, folder("sf0.01")))
    got = reports.jerk_percentiles_approx(s).toPandas().set_index(["event_type", "label"])
    jerks = s.select("event_type", "label", "jerk_x").toPandas()
    for (et, label), g in jerks.groupby(["event_type", "label"]):
        values = g["jerk_x"].dropna().sort_values().to_numpy()
        row = got.loc[(et, label)]
        assert row["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = row[col]
            lo, hi = (values < v).sum(), (values <= v).sum()
            assert hi > lo, "the percentile must be a value that occurs"
            assert lo - 0.01 * len(values) <= q * len(values) <= hi + 0.01 * len(values)


def test_active_seconds_are_exact(spark):
    small = reports.approx_active_seconds(samples(spark, folder("sf0.01"))).toPandas()
    exact = samples(spark, folder("sf0.01")).toPandas()
    exact["sec"] = exact["timestamp"] // 1_000_000
    truth = exact.groupby("event_type")["sec"].nunique()
    for r in small.itertuples():
        assert r.active_seconds == truth[r.event_type]
    big = spark.range(0, 50_000).selectExpr(
        "'cruise' AS event_type", "'0' AS label", "id * 1000000 + 1700000000000000 AS timestamp"
    )
    (row,) = reports.approx_active_seconds(big).collect()
    assert row.active_seconds == 50_000 and row.samples == 50_000
