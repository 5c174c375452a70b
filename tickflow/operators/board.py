"""Prices as dashboards and models want them: a board of the last day, and an even hourly series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.functions import order_key, ratio_half_up
from tickflow.operators.spread import DIFF_PCT
from tickflow.schemas import PRIMARY_SOURCE, SECONDARY_SOURCE
from tickflow.sources.tables import primary_ticks

HOUR = 3_600_000_000


def price_board(symbol_dim: DataFrame, price_ticks: DataFrame, secondary_ticks: DataFrame, rejects: DataFrame,
                as_of: dt.datetime) -> DataFrame:
    """One row per tracked pair, as of a time: last price, its day's change and range, the other source, rejects.

    Every table is reduced to one row a pair where it is read, so a busy pair
    costs no more than a quiet one after the first step. A pair without ticks has a
    row of NULLs and its number of rejects.
    """
    now = F.lit(as_of).cast("timestamp")
    day_ago = F.lit(as_of - dt.timedelta(hours=24)).cast("timestamp")
    pairs = symbol_dim.where("tracked").select("symbol")
    newest = order_key("timestamp", id_col="id", id_desc=True)
    recent = F.col("timestamp") > day_ago
    primary = primary_ticks(price_ticks).where(F.col("timestamp") <= now).groupBy("symbol").agg(
        F.max_by("price", newest).alias("last_price"), F.max("timestamp").alias("last_ts"),
        F.max_by("price", F.when(~recent, newest)).alias("_before"),
        F.max(F.when(recent, F.col("price"))).alias("high_24h"), F.min(F.when(recent, F.col("price"))).alias("low_24h"))
    secondary = secondary_ticks.where(F.col("timestamp") <= now).groupBy("symbol").agg(
        F.max_by("price", newest).alias("coingecko_price"))
    refused = rejects.where((F.col("created_at") > day_ago) & (F.col("created_at") <= now)).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rejects_24h"))
    last, before = F.col("last_price"), F.col("_before")
    percent = lambda part, whole: ratio_half_up(part.cast("decimal(19,8)") * 100, whole, 4, DIFF_PCT)
    return (pairs.join(primary, "symbol", "left").join(secondary, "symbol", "left").join(refused, "symbol", "left")
            .select("symbol", "last_price", "last_ts", percent(last - before, before).alias("change_pct"),
                    "high_24h", "low_24h", "coingecko_price",
                    percent(F.abs(last - F.col("coingecko_price")), last).alias("diff_pct"),
                    F.coalesce("rejects_24h", F.lit(0)).cast("long").alias("rejects_24h")))


def hourly_price_series(symbol_dim: DataFrame, price_ticks: DataFrame, secondary_ticks: DataFrame,
                        max_age: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """The price in force at every full hour, from a tracked pair's first tick to the newest tick of all.

    The primary feed's latest tick counts while it is at most ``max_age`` old;
    after that the later one of both feeds does. ``stale`` marks prices older than ``max_age``.

    Ticks shrink to the last one before each hour where they are read. What is
    then carried forward is a pair's hours, a few thousand a year, not its ticks.
    """
    micros = F.unix_micros("timestamp")
    newest = order_key("timestamp", id_col="id", id_desc=True)
    pairs = symbol_dim.where("tracked").select("symbol")

    def at_hours(ticks: DataFrame, name: str) -> DataFrame:
        return (ticks.where(F.col("price") > 0).join(pairs, "symbol", "left_semi")
                .groupBy("symbol", (micros + F.pmod(-micros, F.lit(HOUR))).alias("_hour"))
                .agg(F.struct(F.max("timestamp").alias("timestamp"), F.max_by("price", newest).alias("price")).alias(name),
                     F.min("timestamp").alias(f"{name}_first")))

    known = at_hours(price_ticks, "_p").join(at_hours(secondary_ticks, "_s"), ["symbol", "_hour"], "full")
    end = known.agg(F.max(F.greatest("_p.timestamp", "_s.timestamp")).alias("_end"))
    last_hour = F.unix_micros("_end") - F.pmod(F.unix_micros("_end"), F.lit(HOUR))
    # A pair's first hour is that of its earliest tick, as ticks belong to the hour that follows them.
    hours = (known.groupBy("symbol").agg(F.min("_hour").alias("_from")).join(F.broadcast(end))
             .where(F.col("_from") <= last_hour)
             .select("symbol", F.explode(F.sequence("_from", last_hour, F.lit(HOUR))).alias("_hour")))
    upto = Window.partitionBy("symbol").orderBy("_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = hours.join(known, ["symbol", "_hour"], "left").select(
        "symbol", "_hour", *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in ("_p", "_s")])

    age = max_age // dt.timedelta(microseconds=1)
    old = lambda tick: F.col("_hour") - F.unix_micros(f"{tick}.timestamp") > age
    primary = F.col("_p").isNotNull() & (~old("_p") | F.col("_s").isNull() | (F.col("_p.timestamp") >= F.col("_s.timestamp")))
    used = held.withColumn("_used", F.when(primary, F.col("_p")).otherwise(F.col("_s")))
    return used.select("symbol", F.timestamp_micros("_hour").alias("hour"), F.col("_used.price").alias("price"),
                       F.col("_used.timestamp").alias("price_ts"),
                       F.when(primary, F.lit(PRIMARY_SOURCE)).otherwise(F.lit(SECONDARY_SOURCE)).alias("source"),
                       old("_used").alias("stale"))
