"""Daily bars kept current while ticks of both services stream in.

Each micro-batch appends its ticks to an arrival table, then recomputes
every (symbol, date) the batch touches from all ticks arrived so far and
merges those bars into the daily bars; no tick is dropped for lateness.
The recomputation reads only the touched days (a range filter on the tick
time), so its cost follows the batch, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import bars
from tickflow.plans.loads import upsert_bars
from tickflow.schemas import PRIMARY_SOURCE, SECONDARY_SOURCE, TICKS
from tickflow.session import materialize
from tickflow.sources.store import Store
from tickflow.streaming.common import EPOCH, append_epoch, epoch_numbers, file_stream, with_epoch_schema

ARRIVED = "arrived_ticks"


def bars_micro_batch(store: Store, batch: DataFrame, epoch: int) -> None:
    batch = materialize(batch)
    append_epoch(store, ARRIVED, batch, epoch)
    touched = batch.select("symbol", F.to_date("timestamp").alias("date")).distinct()
    span = touched.agg(F.min("date"), F.max("date")).first()
    if span[0] is None:
        return
    lo = F.lit(span[0]).cast("timestamp")
    hi = F.lit(span[1]).cast("timestamp") + F.expr("INTERVAL 1 DAY")
    arrived = (store.read(ARRIVED, with_epoch_schema(TICKS)).where(F.col(EPOCH) <= epoch).drop(EPOCH)
               .where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)))
    recomputed = (bars.daily_bars_from_ticks(arrived)
                  .join(F.broadcast(touched), ["symbol", "date"], "left_semi"))
    upsert_bars(store, recomputed)


def _tagged(stream: DataFrame, default_source: str) -> DataFrame:
    return stream.withColumn("source", F.coalesce(F.col("source"), F.lit(default_source)))


def start_stream_daily_bars(spark: SparkSession, primary_dir: str, secondary_dir: str, store: Store,
                            checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1):
    """Start the bar-maintaining stream over landing folders of primary and secondary ticks."""
    primary = _tagged(file_stream(spark, primary_dir, TICKS, files_per_batch), PRIMARY_SOURCE)
    secondary = _tagged(file_stream(spark, secondary_dir, TICKS, files_per_batch), SECONDARY_SOURCE)
    number = epoch_numbers(store, ARRIVED, checkpoint_dir)
    writer = (primary.unionByName(secondary).writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, e: bars_micro_batch(store, df, number(int(e)))))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
