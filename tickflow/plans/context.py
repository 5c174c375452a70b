"""Shared loading for jobs: typed tables of one data folder and the report time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import configure
from tickflow.sources.tables import read_table


class Tables:
    """Lazy, typed readers for the stored tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def newest_tick_time(price_ticks: DataFrame) -> dt.datetime:
    """The greatest stored tick time: the default report time over a fixed data set."""
    return price_ticks.agg(F.max("timestamp")).first()[0]


def resolve_as_of(tables: Tables, as_of: dt.datetime | None) -> dt.datetime:
    return as_of if as_of is not None else newest_tick_time(tables.price_ticks)
