"""Compaction of a tick table that frequent loads have left in many small files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.sources.dated_files import TARGET_SIZE, DatedFiles


def compact_tick_files(table: DatedFiles, target_size: int = TARGET_SIZE) -> DataFrame:
    """Merge the small files of every date; per date the rows that are there and the files before and after."""
    spark = table.store.spark
    count = lambda name: spark.createDataFrame([(f.date,) for f in table.files()], "date string").groupBy("date").agg(
        F.count(F.lit(1)).alias(name))
    before = count("files_before")
    table.compact(target_size)
    rows = table.read().groupBy(F.to_date(table.column).cast("string").alias("date")).agg(F.count(F.lit(1)).alias("ticks"))
    return rows.join(before, "date").join(count("files_after"), "date").select(
        F.to_date("date").alias("date"), "ticks", "files_before", "files_after")
