"""Reconcile a stored result table with a fresh classification, key by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlerate.schema import BUCKET_KEY, CLASSIFIED_SCHEMA


def _differs(a: Column, b: Column, is_double: bool, rel: float) -> Column:
    if not is_double:
        return ~a.eqNullSafe(b)
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return F.when(a.isNull() & b.isNull(), False).when(a.isNull() | b.isNull(), True).otherwise(~close)


def compare_stored_buckets(
    stored: DataFrame, fresh: DataFrame, key: Sequence[str] = BUCKET_KEY, rel: float = 1e-9
) -> DataFrame:
    """Per key in either table: 'only_stored', 'only_fresh', 'same' or 'differs'.

    ``differing_columns`` counts the non-key columns that differ (doubles when their
    relative difference exceeds ``rel``; NULL equals NULL); NULL unless in both.
    """
    values = [f for f in CLASSIFIED_SCHEMA.fields if f.name not in key]
    s = stored.select(*key, *[F.col(f.name).alias(f"s_{f.name}") for f in values]).withColumn("_s", F.lit(True))
    n = fresh.select(*key, *[F.col(f.name).alias(f"n_{f.name}") for f in values]).withColumn("_n", F.lit(True))
    j = s.join(n, list(key), "full_outer")
    count = sum(
        (
            _differs(F.col(f"s_{f.name}"), F.col(f"n_{f.name}"), f.dataType.typeName() == "double", rel).cast("int")
            for f in values
        ),
        F.lit(0),
    )
    both = F.col("_s").isNotNull() & F.col("_n").isNotNull()
    status = (
        F.when(F.col("_n").isNull(), F.lit("only_stored"))
        .when(F.col("_s").isNull(), F.lit("only_fresh"))
        .when(count == 0, F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return j.select(*key, status.alias("status"), F.when(both, count).alias("differing_columns"))
