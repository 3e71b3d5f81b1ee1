"""All-or-nothing appends of classified rows to a keyed database table over JDBC.

The table is created with its primary key when absent. Before anything is
written, the new rows are checked against the limits of the key columns and
against the keys already stored; any problem fails the job with its reason and
writes nothing. The rows then go to a staging table, and one INSERT ... SELECT
moves them in a single transaction, so a failure midway leaves the target as it
was. URL, table, driver and credentials are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlerate.operators.quality import check_result_contract
from axlerate.schema import BUCKET_KEY, CLASSIFIED_COLUMNS, MAX_EVENT_TYPE_CHARS, MAX_LABEL_CHARS

_SQL_TYPES = {
    "date_timestamp": "TIMESTAMP NOT NULL",
    "event_type": f"VARCHAR({MAX_EVENT_TYPE_CHARS}) NOT NULL",
    "label": f"VARCHAR({MAX_LABEL_CHARS}) NOT NULL",
    "last_timestamp": "BIGINT",
    "is_accelerating": "INTEGER",
    "is_breaking": "INTEGER",
    "is_turning_left": "INTEGER",
    "is_turning_right": "INTEGER",
}


class ResultTableRefused(RuntimeError):
    """The rows break the table's key or length rules; nothing was written."""


def create_table_sql(table: str) -> str:
    cols = ", ".join(f'"{c}" {_SQL_TYPES.get(c, "DOUBLE PRECISION")}' for c in CLASSIFIED_COLUMNS)
    key = ", ".join(f'"{k}"' for k in BUCKET_KEY)
    return f"CREATE TABLE {table} ({cols}, PRIMARY KEY ({key}))"


def _execute(spark: SparkSession, url: str, properties: dict, statements: list[str], ignore_errors: bool = False) -> None:
    """Runs DDL/DML statements on the driver in one transaction through the JVM's DriverManager."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            try:
                stmt.execute(s)
            except Exception:
                if not ignore_errors:
                    raise
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def append_classified_jdbc(
    spark: SparkSession, rows: DataFrame, url: str, table: str, properties: dict
) -> DataFrame:
    """Appends ``rows`` (the 20 result columns) to ``table``; returns the table read back."""
    _execute(spark, url, properties, [create_table_sql(table)], ignore_errors=True)
    reader = spark.read.jdbc(url, table, properties=properties)
    stored = reader.select(*CLASSIFIED_COLUMNS)
    new = rows.select(*CLASSIFIED_COLUMNS)
    problems = check_result_contract(stored.unionByName(new)).groupBy("problem").agg(F.count(F.lit(1)).alias("n"))
    found = {r.problem: r.n for r in problems.collect()}
    if found:
        raise ResultTableRefused(f"refused, nothing written: {found}")
    staging = f"{table}_staging"
    new.write.jdbc(url, staging, mode="overwrite", properties=properties)
    cols = ", ".join(f'"{c}"' for c in CLASSIFIED_COLUMNS)
    _execute(spark, url, properties, [f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}"])
    return spark.read.jdbc(url, table, properties=properties).select(*CLASSIFIED_COLUMNS)
