"""Plain Parquet writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Writes ``df`` as Parquet; by default refuses to touch an existing folder."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet under the shared checkpoint folder and reads it back.

    This cuts the lineage of an intermediate read several times: the plan runs once,
    the copy is columnar and compressed, and losing an executor later costs a
    re-read of the files, not a recomputation. (``DataFrame.checkpoint`` would run
    an unpersisted plan twice, once to count and once to save.)
    """
    from axlerate.session import job_dir

    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
