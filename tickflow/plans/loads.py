"""Load jobs: keyed appends and rewrites of the tick, secondary and bar tables.

Every job works on a ``Store``: pass ``store_dir`` to load into an existing
store, or leave it out to work on a fresh store seeded from ``data_dir``.
Results that decide a write are materialized before the write, so the
job never re-reads a table it has already changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.operators import bars, conform, keyed
from tickflow.plans.context import Tables, resolve_as_of
from tickflow.plans.stores import append_rows, materialize, open_store, stored_ticks, tick_baselines
from tickflow.schemas import PRIMARY_SOURCE, SECONDARY_SOURCE
from tickflow.sources import landed
from tickflow.sources.store import Store

TICK_COLS = ["id", "symbol", "price", "timestamp", "created_at", "source"]


class JobFailed(RuntimeError):
    """A load refused its batch (for example, a duplicate key in an all-or-nothing append)."""


def _tracked_list_batch(t: Tables) -> DataFrame:
    return landed.ticker_list_ticks(t.landed_polls, t.symbol_dim, tracked_only=True)


def load_new_ticks(store: Store, batch: DataFrame, order, source: str = PRIMARY_SOURCE,
                   table: str = "price_ticks") -> DataFrame:
    """Insert-if-absent of ``batch`` into ``table``; returns the batch with its outcome.

    ``order`` is the arrival order deciding which row of a repeated key wins.
    """
    stored, batch = stored_ticks(store, table), materialize(batch)
    outcomes = materialize(keyed.insert_if_absent(batch, keyed.within_times(stored, batch), order))
    new = keyed.assign_ids(outcomes.where(F.col("outcome") == "inserted"), stored, *order)
    append_rows(store, table, new.select("id", "symbol", "price", "timestamp",
                                         F.current_timestamp().alias("created_at"), F.lit(source).alias("source")))
    return outcomes


def insert_if_absent(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append parsed primary ticks whose (symbol, timestamp) is new; the first arrival wins."""
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir, seed=("price_ticks",))
    order = [F.col("timestamp"), F.col("poll_id"), F.col("position")]
    out = load_new_ticks(store, _tracked_list_batch(t), order)
    return out.select("poll_id", "position", "symbol", "price", "timestamp", "outcome")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for a parsed batch: distinct, above every stored id, the same on every run."""
    t = Tables(spark, data_dir)
    batch = _tracked_list_batch(t).select("poll_id", "position", "symbol", "price", "timestamp")
    return keyed.assign_ids(batch, t.price_ticks, F.col("poll_id"), F.col("position"))


def refresh_baselines(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load a batch and return the small table of baselines, brought up to date from that batch alone."""
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir, seed=("price_ticks",))
    load_new_ticks(store, _tracked_list_batch(t), [F.col("timestamp"), F.col("poll_id"), F.col("position")])
    return tick_baselines(store)


def append_strict(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """All-or-nothing append of the tracked keyed-quote ticks to the secondary table."""
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir, seed=("secondary_ticks",))
    tracked = F.broadcast(t.symbol_dim.where(F.col("tracked")).select("symbol"))
    batch = landed.keyed_quote_ticks(t.landed_polls, t.symbol_dim).join(tracked, "symbol", "left_semi")
    stored, batch = store.read("secondary_ticks"), materialize(batch)
    checked = materialize(keyed.duplicate_keys(batch, keyed.within_times(stored, batch)))
    summary = checked.agg(F.count(F.lit(1)).alias("batch_rows"),
                          F.coalesce(F.sum(F.col("_dup").cast("long")), F.lit(0)).alias("duplicate_keys")).first()
    failed = summary["duplicate_keys"] > 0
    appended = 0
    if not failed:
        rows = keyed.assign_ids(checked, stored, F.col("timestamp"), F.col("poll_id"), F.col("provider_id"))
        appended = append_rows(store, "secondary_ticks", rows.select(
            "id", "symbol", "price", "timestamp", F.current_timestamp().alias("created_at"),
            F.lit(SECONDARY_SOURCE).alias("source")))
    return spark.createDataFrame(
        [(summary["batch_rows"], summary["duplicate_keys"], appended, failed)],
        "batch_rows bigint, duplicate_keys bigint, appended bigint, failed boolean")


def secondary_quote_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ungated, all-or-nothing load of tracked keyed quotes into the secondary table.

    A poll in which a known tracked id has no usd number adds nothing. Raises
    ``JobFailed`` (and writes nothing) if a key repeats in the batch or is
    already stored.
    """
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir, seed=("secondary_ticks",))
    batch = secondary_batch(t.landed_polls, t.symbol_dim)
    stored, batch = store.read("secondary_ticks"), materialize(batch)
    checked = materialize(keyed.duplicate_keys(batch, keyed.within_times(stored, batch)))
    dups = checked.where(F.col("_dup")).limit(1).count()
    if dups:
        raise JobFailed("duplicate (symbol, timestamp) in the secondary batch; nothing was written")
    rows = keyed.assign_ids(checked, stored, F.col("timestamp"), F.col("poll_id"), F.col("symbol"))
    append_rows(store, "secondary_ticks", rows.select(
        "id", "symbol", "price", "timestamp", F.current_timestamp().alias("created_at"),
        F.lit(SECONDARY_SOURCE).alias("source")))
    return checked.select("poll_id", "symbol", "price", "timestamp", "source")


def secondary_batch(polls: DataFrame, symbol_dim: DataFrame) -> DataFrame:
    """Ticks of delivered keyed-quote object bodies from the secondary service, tracked pairs only.

    A poll where a tracked pair's id has no usd number contributes nothing.
    """
    secondary = polls.where(F.col("source") == SECONDARY_SOURCE)
    entries = landed.keyed_quote_entries(secondary, symbol_dim).where(F.col("tracked"))
    # A window rather than a join with the void polls: a join would parse every body a second time.
    void = F.bool_or(F.col("usd").isNull()).over(Window.partitionBy("poll_id"))
    return (entries.withColumn("_void", void).where(~F.col("_void"))
            .select("poll_id", "symbol", "price", F.col("fetched_at").alias("timestamp"),
                    F.lit(SECONDARY_SOURCE).alias("source"))
            .dropDuplicates(["poll_id", "symbol"]))


def single_ticker_load(spark: SparkSession, data_dir: str, symbol: str = "BTCUSDT",
                       store_dir: str | None = None) -> DataFrame:
    """Prototype load of one pair's single-ticker polls, ungated; reports the stored row count."""
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir, seed=("price_ticks",))
    polls = t.landed_polls.where((F.col("source") == PRIMARY_SOURCE) & (F.col("endpoint") == "ticker_single"))
    batch = landed.ticker_single_ticks(polls).where(F.col("symbol") == symbol)
    out = load_new_ticks(store, batch, [F.col("timestamp"), F.col("poll_id")])
    counts = out.agg(F.count_if(F.col("outcome") == "inserted").alias("inserted"),
                     F.count_if(F.col("outcome") == "skipped").alias("skipped"))
    total = store.read("price_ticks").agg(F.count(F.lit(1)).alias("total_rows"))
    return counts.crossJoin(total)


def dedup_stored_ticks(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Compact the primary tick table to one row per (symbol, timestamp), keeping the first write."""
    store = open_store(spark, data_dir, store_dir, seed=("price_ticks",))
    store.replace("price_ticks", keyed.dedup_keep_first(store.read("price_ticks")))
    return store.read("price_ticks")


def conform_ticks(spark: SparkSession, data_dir: str, default_source: str = PRIMARY_SOURCE,
                  store_dir: str | None = None) -> DataFrame:
    """Apply the tick table rules; conforming rows go to the conformed table, the rest to quarantine."""
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir)
    checked = materialize(conform.conform_ticks(t.price_ticks, F.current_timestamp(), default_source))
    store.replace("conformed_ticks", checked.where(F.col("violation").isNull()).select(*TICK_COLS))
    store.replace("quarantined_ticks", checked.where(F.col("violation").isNotNull()))
    return checked


def partition_tick_store(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         dates: list[dt.date] | None = None) -> DataFrame:
    """Rewrite primary ticks into one folder per UTC date, sorted by pair and time inside each file.

    Range partitioning on (date, symbol, timestamp) into as many ranges as
    the scan has splits keeps output files near the scan split size and
    spreads a large day over many writer tasks. Only the partitions of
    ``dates`` (default all) are replaced.
    """
    from tickflow.session import scratch_dir

    t = Tables(spark, data_dir)
    out_dir = out_dir or scratch_dir(spark, "ticks-by-date")
    ticks = t.price_ticks.withColumn("date", F.to_date("timestamp"))
    if dates is not None:
        ticks = ticks.where(F.col("date").isin(list(dates)))
    n_days = ticks.select("date").distinct().count()
    n_files = max(1, n_days, ticks.rdd.getNumPartitions())
    layout = (ticks.repartitionByRange(n_files, "date", "symbol", "timestamp")
              .sortWithinPartitions("date", "symbol", "timestamp"))
    (layout.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(out_dir))
    return spark.read.parquet(out_dir).select(*TICK_COLS, "date")


# ---------------------------------------------------------------- daily bars

def upsert_bars(store: Store, batch_bars: DataFrame, emptied: DataFrame | None = None) -> DataFrame:
    """Merge ``batch_bars`` into the stored daily bars; returns one row per batch bar with action and id.

    The bars are kept by date: only the dates of the batch are read and written.
    Stored bars of the (symbol, date) pairs in ``emptied`` that the batch lacks are dropped.
    """
    batch = materialize(batch_bars)
    days = batch.select("date") if emptied is None else batch.select("date").unionByName(emptied.select("date"))
    dates = [r.date for r in days.distinct().collect()]  # at most one row for each day of the calendar
    every = store.read("daily_bars")
    stored = every.where(F.col("date").isin(dates)) if store.parts("daily_bars") is None else store.read_parts("daily_bars", dates)
    merged, actions = keyed.merge_bars(stored, batch, F.current_timestamp(), every)
    if emptied is not None:
        key = ["symbol", "date"]
        merged = merged.join(emptied.join(batch, key, "left_anti").select(key).distinct(), key, "left_anti")
    if dates:
        store.replace_parts("daily_bars", merged, "date", dates)
    return actions


def upsert_daily_summary(spark: SparkSession, data_dir: str, dates: list[dt.date] | None = None,
                         as_of: dt.datetime | None = None, store_dir: str | None = None) -> DataFrame:
    """Recompute the bars of ``dates`` (default: the day before as_of) and merge them into daily_bars."""
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir, seed=("daily_bars",))
    dates = dates or [bars.previous_day(resolve_as_of(t, as_of))]
    batch = _bars_for_dates(t, dates)
    return upsert_bars(store, batch).select("symbol", "date", "action", "id")


def _bars_for_dates(t: Tables, dates) -> DataFrame:
    """Bars of the given days; the scan is bounded by their range, then kept to the days themselves."""
    days = t.spark.createDataFrame([(d,) for d in sorted(set(dates))], "date date")
    ranged = bars.daily_ohlc(t.price_ticks, t.secondary_ticks, min(dates), max(dates))
    return ranged.join(F.broadcast(days), "date", "left_semi")


def backfill_daily_bars(spark: SparkSession, data_dir: str, from_date: dt.date | None = None,
                        to_date: dt.date | None = None, store_dir: str | None = None) -> DataFrame:
    """Recompute bars for an inclusive date range (default: the whole tables) and merge them."""
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir, seed=("daily_bars",))
    upsert_bars(store, bars.daily_ohlc(t.price_ticks, t.secondary_ticks, from_date, to_date))
    return store.read("daily_bars")


def restate_late_ticks(spark: SparkSession, data_dir: str, since: dt.datetime | None = None,
                       store_dir: str | None = None) -> DataFrame:
    """Recompute and upsert every day touched by ticks stored after ``since`` (default: the newest tick time)."""
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir, seed=("daily_bars",))
    since = since or resolve_as_of(t, None)
    both = t.price_ticks.select("timestamp", "created_at").unionByName(
        t.secondary_ticks.select("timestamp", "created_at"))
    touched = materialize(both.where(F.col("created_at") > F.lit(since).cast("timestamp"))
                          .select(F.to_date("timestamp").alias("date")).distinct())
    lo, hi = touched.agg(F.min("date"), F.max("date")).first()
    if lo is None:
        return spark.createDataFrame([], _RESTATED)
    # Only the touched days' time range is scanned; one row per touched day is broadcast,
    # which is bounded by the calendar, not by the data volume.
    recomputed = (bars.daily_ohlc(t.price_ticks, t.secondary_ticks, lo, hi)
                  .join(F.broadcast(touched), "date", "left_semi"))
    actions = upsert_bars(store, recomputed)
    return actions.select("symbol", "date", *bars_measures(), "action")


_RESTATED = ("symbol string, date date, open_price decimal(18,8), high_price decimal(18,8), "
             "low_price decimal(18,8), close_price decimal(18,8), avg_price decimal(18,8), record_count int, "
             "sources array<string>, action string")


def bars_measures():
    return ["open_price", "high_price", "low_price", "close_price", "avg_price", "record_count", "sources"]


def daily_analytics_run(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                        store_dir: str | None = None) -> DataFrame:
    """The daily analytics at one as_of: spread report, volatility head, previous day's bars upserted.

    The two reports are written as tables of the store; the returned rows
    are the bars written for the previous day with their action.
    """
    from tickflow.operators import spread

    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir, seed=("daily_bars",))
    as_of = resolve_as_of(t, as_of)
    report = spread.spread_report_lines(spread.cross_source_spread(t.price_ticks, t.secondary_ticks))
    store.replace("spread_report", report)
    head = bars.volatility_head(bars.hourly_volatility(t.price_ticks, t.secondary_ticks, as_of))
    store.replace("volatility_report", head)
    day = bars.previous_day(as_of)
    batch = bars.daily_ohlc(t.price_ticks, t.secondary_ticks, day, day)
    actions = upsert_bars(store, batch)
    return actions.select("symbol", "date", *bars_measures(), "action")
