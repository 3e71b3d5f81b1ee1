"""The guarded difference quotient behind every jerk column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_rate(value: Column, previous: Column, time: Column, previous_time: Column) -> Column:
    """(value - previous) / (time - previous_time).

    0.0 when there is no previous value or time; NULL when the value is NULL or the
    two times are equal (``try_divide`` gives NULL instead of failing under ANSI mode).
    """
    return F.when(previous.isNull() | previous_time.isNull(), F.lit(0.0)).otherwise(
        F.try_divide(value - previous, time - previous_time)
    )
