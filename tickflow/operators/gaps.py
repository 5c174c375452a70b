"""Outages of the primary feed: stretches between consecutive ticks of a pair longer than a limit.

A window over a whole pair would sort that pair's history in one task, so
gaps are found inside (pair, hour) buckets, whose size is bounded by an
hour of ticks, and between consecutive non-empty buckets, using a small
table with each bucket's first and last tick time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.functions import hour_bucket


def feed_gaps(ticks: DataFrame, min_gap_seconds: int = 600) -> DataFrame:
    """Per pair, every gap of at least ``min_gap_seconds`` between consecutive distinct tick times."""
    times = (ticks.select("symbol", "timestamp").dropDuplicates(["symbol", "timestamp"])
             .withColumn("_bucket", hour_bucket("timestamp")))
    inner_w = Window.partitionBy("symbol", "_bucket").orderBy("timestamp")
    inner = (times.withColumn("gap_start", F.lag("timestamp").over(inner_w))
             .where(F.col("gap_start").isNotNull())
             .select("symbol", "gap_start", F.col("timestamp").alias("gap_end")))
    edges = times.groupBy("symbol", "_bucket").agg(F.min("timestamp").alias("_first"),
                                                   F.max("timestamp").alias("_last"))
    edge_w = Window.partitionBy("symbol").orderBy("_bucket")
    across = (edges.withColumn("gap_start", F.lag("_last").over(edge_w))
              .where(F.col("gap_start").isNotNull())
              .select("symbol", "gap_start", F.col("_first").alias("gap_end")))
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1_000_000)
    return (inner.unionByName(across)
            .withColumn("gap_seconds", seconds.cast("double"))
            .where(F.col("gap_seconds") >= F.lit(float(min_gap_seconds))))
