"""Typed reads of the stored tables and the tick views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.schemas import PRIMARY_SOURCE, SECONDARY_SOURCE, TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Column-pruned, typed read of one stored table (``<data_dir>/<name>.parquet``)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Typed read of a table stored at an explicit path."""
    return spark.read.schema(TABLES[name]).parquet(path)


def with_source(ticks: DataFrame, default_source: str) -> DataFrame:
    """Fill a NULL source with the source the table was written for."""
    return ticks.withColumn("source", F.coalesce(F.col("source"), F.lit(default_source)))


def primary_ticks(price_ticks: DataFrame) -> DataFrame:
    """Primary-source ticks: explicit 'binance' rows plus rows that predate the source column."""
    return with_source(price_ticks, PRIMARY_SOURCE).where(F.col("source") == PRIMARY_SOURCE)


def tagged_ticks(price_ticks: DataFrame, secondary_ticks: DataFrame) -> DataFrame:
    """Both tick tables as one relation with filled sources and their ids kept.

    (source, id) identifies a stored row: ids are unique per table only.
    """
    cols = ["id", "symbol", "price", "timestamp", "created_at", "source"]
    return (with_source(price_ticks, PRIMARY_SOURCE).select(cols)
            .unionByName(with_source(secondary_ticks, SECONDARY_SOURCE).select(cols)))


def unified_prices(price_ticks: DataFrame, secondary_ticks: DataFrame) -> DataFrame:
    """Bag union of both tick tables without ids; sources are copied as stored, NULL included."""
    cols = ["symbol", "price", "timestamp", "created_at", "source"]
    return price_ticks.select(cols).unionByName(secondary_ticks.select(cols))
