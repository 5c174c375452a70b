"""Tick tables in a relational database over JDBC.

Writes replace the target table; reads split the id range into parallel
range queries (``partitionColumn`` on the surrogate id), so a large table is
read by many tasks. Decimals keep decimal(18,8) and timestamps are written
and read as instants in the session time zone (UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.schemas import TICKS

TICK_COLUMN_TYPES = ("id BIGINT, symbol VARCHAR(20), price DECIMAL(18,8), timestamp TIMESTAMP, "
                     "created_at TIMESTAMP, source VARCHAR(20)")


def write_ticks(ticks: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace ``table`` with ``ticks`` (columns id, symbol, price, timestamp, created_at, source; no key)."""
    (ticks.select(*TICKS.fieldNames()).write.mode("overwrite")
     .option("createTableColumnTypes", TICK_COLUMN_TYPES)
     .jdbc(url, table, properties=properties or {}))


def read_ticks(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partitions: int | None = None) -> DataFrame:
    """Read ``table`` back in parallel id ranges, typed like the tick table."""
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=props)
              .first())
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.createDataFrame([], TICKS)
    n = partitions or spark.sparkContext.defaultParallelism
    df = spark.read.jdbc(url, table, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
                         numPartitions=n, properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TICKS.fields])


def tick_roundtrip(spark: SparkSession, ticks: DataFrame, url: str, table: str,
                   properties: dict | None = None) -> DataFrame:
    """Copy ``ticks`` into ``table`` and read them back."""
    write_ticks(ticks, url, table, properties)
    return read_ticks(spark, url, table, properties)
