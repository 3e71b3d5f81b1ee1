"""Every query with specification SQL returns what the SQL states, on two data folders."""

import pytest

from axlerate.plans import  reports, sql
from tests.compare import assert_same_rows
from tests.conftest import duck, folder
# Queries whose specification SQL fixes the row order as well.
ORDERED = {"mean_acceleration", "top_jerk_samples"}


def test_time_slice_with_data_matches_its_sql(spark):
    from datetime import datetime, timezone

    path = folder("odd")
    con = duck(path)
    lo_us, hi_us = con.execute(
        'SELECT quantile_disc("timestamp", 0.3), quantile_disc("timestamp", 0.6) FROM sensor_samples'
    ).fetchone()

    def text(us: int) -> str:
        return datetime.fromtimestamp(us // 1_000_000, timezone.utc).strftime("%Y-%m-%d %H:%M:%S")

    start, end = text(lo_us), text(hi_us)
    lo, hi = (int(datetime.strptime(t, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp()) * 1_000_000 for t in (start, end))
    statement = sql.JERK_TIME_SLICE.replace(str(sql._SLICE_LO), str(lo)).replace(str(sql._SLICE_HI), str(hi))
    actual = reports.jerk_time_slice(spark, path, start=start, end=end).toPandas()
    expected = con.execute(statement).df()
    assert len(expected) > 0
    assert_same_rows(actual, expected)
