"""Schema evolution of the tick table: the source column added with a default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.schemas import PRIMARY_SOURCE, TICKS
from tickflow.sources import catalog
from pyspark.sql.types import StructType

LEGACY_TICKS = StructType([f for f in TICKS.fields if f.name != "source"])


def add_source_column(spark: SparkSession, table: str, location: str, default: str = PRIMARY_SOURCE) -> None:
    """Register the tick table at ``location`` and add ``source`` with a default, once.

    Files written before the column existed are left as they are and read
    the default; so do later inserts that omit the column.
    """
    catalog.register_parquet_table(spark, table, location, LEGACY_TICKS)
    catalog.add_column_with_default(spark, table, "source", "string", f"'{default}'")


def read_ticks(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*TICKS.fieldNames())
