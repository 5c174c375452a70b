"""Streaming de-duplication of (symbol, timestamp) keys with state bounded by a watermark.

Of the rows that arrive for a key in one micro-batch, the earliest by (created_at, id)
goes on; ``dropDuplicates`` lets it pass if the key is new and remembers the
key until the watermark (greatest event time seen minus ``delay``) has passed it. Rows are
spread by key, so the ticks of a busy pair lie in all tasks. Rows older than the
watermark are dropped: such a first arrival may be missing, but a second row of a key can never appear.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tickflow.schemas import PRICE, TICKS
from tickflow.streaming.common import file_stream, start_file_sink

OUT = StructType([
    StructField("symbol", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("id", LongType()),
    StructField("price", PRICE),
])

KEY = ["symbol", "timestamp"]

# Groups of keys in a micro-batch; each is sorted in memory.
KEY_GROUPS = 1024


def _earliest(rows: pa.Table) -> pa.Table:
    """The earliest row of each key."""
    rows = rows.sort_by([("created_at", "ascending"), ("id", "ascending")])
    places = rows.select(KEY).append_column("place", pa.array(np.arange(len(rows))))
    return rows.take(places.group_by(KEY).aggregate([("place", "min")])["place_min"]).select(OUT.fieldNames())


def dedup_stream(ticks: DataFrame, delay: str = "1 hour") -> DataFrame:
    """First arrivals of each (symbol, timestamp) key of a tick stream."""
    group = F.pmod(F.xxhash64(*KEY), F.lit(KEY_GROUPS))
    first = ticks.select(*OUT.fieldNames(), "created_at").groupBy(group).applyInArrow(_earliest, OUT)
    # Where Spark drops late rows, it counts those exactly at the watermark as late; a millisecond more keeps them.
    return first.withWatermark("timestamp", f"{delay} 1 millisecond").dropDuplicates(KEY)


def start_stream_dedup(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       delay: str = "1 hour", available_now: bool = True, files_per_batch: int = 1):
    """Start the de-duplicating stream from tick files in ``landing_dir`` into Parquet at ``out_dir``."""
    # With one stateful step, late rows and forgotten keys can go by the same watermark; otherwise keys stay for one more micro-batch.
    several = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(several)
    spark.conf.set(several, "false")
    try:
        return start_file_sink(dedup_stream(file_stream(spark, landing_dir, TICKS, files_per_batch), delay), out_dir, checkpoint_dir, available_now)
    finally:
        spark.conf.set(several, before)
