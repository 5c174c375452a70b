"""Moves old primary ticks out of the live table into an archive kept by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickflow.functions import order_key
from tickflow.plans.stores import batch_name, materialize, open_store
from tickflow.schemas import TICKS
from tickflow.sources.store import Store

ARCHIVED = StructType([*TICKS.fields, StructField("archive_month", DateType())])


def old_ticks(ticks: DataFrame, keep: dt.timedelta) -> DataFrame:
    """Ticks stored more than ``keep`` before the newest one, without each pair's latest tick."""
    newest = ticks.agg(F.unix_micros(F.max("created_at"))).first()[0]
    if newest is None:
        return ticks.where(F.lit(False))
    latest = ticks.groupBy("symbol").agg(F.max_by("id", order_key("timestamp", id_col="id", id_desc=True)).alias("id"))
    limit = F.timestamp_micros(F.lit(newest - keep // dt.timedelta(microseconds=1)))
    return ticks.where(F.col("created_at") < limit).join(latest, ["symbol", "id"], "left_anti").select(ticks.columns)


def _finish_move(store: Store, batch_id: str) -> None:
    """Take a batch that the archive holds out of the live table. Doing it twice changes nothing."""
    moved = store.read_batch("tick_archive", batch_id).select("id").distinct()
    live = store.read("price_ticks")
    store.replace("price_ticks", live.join(moved, "id", "left_anti").select(live.columns))
    store.append("finished_moves", moved.agg(F.count(F.lit(1)).alias("ids")), batch_id)


def archive_ticks(store: Store, keep: dt.timedelta) -> None:
    """Archive the old ticks of ``store``. A move that broke off is finished first.

    A batch is committed to the archive before it leaves the live table, so a
    tick is never in neither of them.
    """
    finished = set(store.batches("finished_moves"))
    for batch_id in store.batches("tick_archive"):
        if batch_id not in finished:
            _finish_move(store, batch_id)
    month = F.trunc(F.to_date("timestamp"), "month")
    old = materialize(old_ticks(store.read("price_ticks"), keep).withColumn("archive_month", month))
    batch_id = batch_name(old, "id")
    if batch_id is not None:
        by_month = old.withColumn("month", F.date_format("archive_month", "yyyy-MM"))
        store.append("tick_archive", by_month.repartitionByRange("month", "symbol", "timestamp"), batch_id,
                     partition_by=["month"])
        _finish_move(store, batch_id)


def archive_old_ticks(spark: SparkSession, data_dir: str, keep: dt.timedelta = dt.timedelta(days=30),
                      store_dir: str | None = None) -> DataFrame:
    """Archive old primary ticks; returns the live ticks (no month) and the archived ones as read back."""
    store = open_store(spark, data_dir, store_dir, seed=("price_ticks",))
    archive_ticks(store, keep)
    live = store.read("price_ticks").withColumn("archive_month", F.lit(None).cast("date"))
    return live.unionByName(store.read("tick_archive", ARCHIVED))
