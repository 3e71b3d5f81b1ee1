"""Physical plans: native expressions only, one scan per CSV layout, pushed-down filters."""

from __future__ import annotations

import tempfile

from axlerate.operators.jerk import sample_jerk
from axlerate.plans import reports
from axlerate.sources.samples import usable_samples
from tests.conftest import folder
from tests.rows import raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_parquet_scan(spark):
    plan = _plan(reports.mean_acceleration(spark, folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(timestamp), IsNotNull(label)]" in plan
    assert "row_index" not in plan and "gyro_yaw" not in plan


def test_a_linear_ramp_has_constant_jerk(spark):
    rows = [("x/ramp_1.csv", 1_000_000 + k * 50_000, "0", 0.5 + k * 0.25, 0.0) for k in range(200)]
    jerks = [r.jerk_x for r in sample_jerk(usable_samples(raw(spark, rows))).orderBy("timestamp").collect()]
    assert jerks[0] == 0.0
    assert all(abs(j - 0.25 / 50_000) < 1e-18 for j in jerks[1:])
