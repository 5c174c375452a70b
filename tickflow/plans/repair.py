"""The repair of a tick table that was filled without the gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import bars, gate, repair
from tickflow.plans.context import Tables
from tickflow.plans.gating import audit_rows
from tickflow.plans.loads import upsert_bars
from tickflow.plans.stores import batch_name, materialize, open_store


def repair_tick_history(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Remove copies and bad prices from the stored ticks, audit what was rejected and restate the days that lost ticks.

    The ticks are replaced last. A run that breaks off before that is repeated
    with the same outcome: its audit rows are not added again, and the bars come out the same.
    """
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir, seed=("price_ticks", "quality_rejects", "daily_bars"))
    ticks = materialize(store.read("price_ticks").dropDuplicates(["id"]))
    judged = materialize(repair.judge_stored_ticks(ticks, t.secondary_ticks, t.symbol_dim))
    kept = ticks.join(judged.where(F.col("action") == repair.KEPT).select("id"), "id", "left_semi")

    rejected = judged.where(F.col("action") == gate.REJECTED)
    name = batch_name(rejected, "id")
    if name is not None:
        ordered = rejected.withColumn("_order_a", F.unix_micros("timestamp")).withColumn("_order_b", F.col("id"))
        store.append("quality_rejects", audit_rows(ordered, store.read("quality_rejects")), f"repair-{name}")

    lost = materialize(judged.where(F.col("action") != repair.KEPT).select("symbol", F.to_date("timestamp").alias("date")).distinct())
    first, last = lost.agg(F.min("date"), F.max("date")).first()
    if first is not None:
        days = F.broadcast(lost.select("date").distinct())  # at most one row for each day of the calendar
        upsert_bars(store, bars.daily_ohlc(kept, t.secondary_ticks, first, last).join(days, "date", "left_semi"), emptied=lost)
    store.replace("price_ticks", kept.select(store.read("price_ticks").columns))
    return judged.select("id", "symbol", "timestamp", "price", "verdict", "action", "baseline_price")
