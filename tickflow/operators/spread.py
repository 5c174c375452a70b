"""Cross-source spread: the primary feed's latest price against the secondary's."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import fixed_places, hour_bucket, money, ratio_half_up
from tickflow.operators.latest import latest_per_symbol
from tickflow.sources.tables import primary_ticks

DIFF_PCT = "decimal(24,4)"
DIVERGENCE_LIMIT = 1


def _spread(primary: DataFrame, secondary: DataFrame, keys) -> DataFrame:
    b = latest_per_symbol(primary, keys).withColumnRenamed("price", "binance_price").drop("timestamp")
    c = latest_per_symbol(secondary, keys).withColumnRenamed("price", "coingecko_price").drop("timestamp")
    diff = F.abs(F.col("binance_price") - F.col("coingecko_price")).cast("decimal(19,8)")
    return (b.join(c, list(keys), "left")
            .withColumn("price_diff", diff)
            .withColumn("diff_pct", ratio_half_up(F.col("price_diff") * 100, F.col("binance_price"), 4, DIFF_PCT)))


def cross_source_spread(price_ticks: DataFrame, secondary_ticks: DataFrame) -> DataFrame:
    """Latest primary vs latest secondary price per pair; pairs only in the secondary feed give no row."""
    return (_spread(primary_ticks(price_ticks), secondary_ticks, ["symbol"])
            .select("symbol", "binance_price", "coingecko_price", "price_diff", "diff_pct"))


def divergent(diff_pct, limit=DIVERGENCE_LIMIT):
    """Strictly above ``limit`` percent on the rounded percentage; NULL when there is none."""
    return F.when(diff_pct.isNotNull(), diff_pct > F.lit(limit))


def flag_divergence(price_ticks: DataFrame, secondary_ticks: DataFrame, limit=DIVERGENCE_LIMIT) -> DataFrame:
    return (cross_source_spread(price_ticks, secondary_ticks)
            .select("symbol", "binance_price", "coingecko_price", "diff_pct",
                    divergent(F.col("diff_pct"), limit).alias("divergent")))


def divergence_history(price_ticks: DataFrame, secondary_ticks: DataFrame, limit=DIVERGENCE_LIMIT,
                       zone: str | None = None) -> DataFrame:
    """Spread per pair and hour over the whole history, with the divergence flag."""
    p = primary_ticks(price_ticks).withColumn("hour", hour_bucket("timestamp", zone))
    s = secondary_ticks.withColumn("hour", hour_bucket("timestamp", zone))
    return (_spread(p, s, ["symbol", "hour"])
            .select("symbol", "hour", "binance_price", "coingecko_price", "price_diff", "diff_pct",
                    divergent(F.col("diff_pct"), limit).alias("divergent")))


def stale_secondary_quotes(price_ticks: DataFrame, secondary_ticks: DataFrame,
                           limit: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Pairs whose newest secondary quote is older than their newest primary tick by more than ``limit``."""
    newest = F.max("timestamp")
    p = primary_ticks(price_ticks).groupBy("symbol").agg(newest.alias("primary_ts"))
    s = secondary_ticks.groupBy("symbol").agg(newest.alias("secondary_ts"))
    return (p.join(s, "symbol").withColumn("_lag", F.unix_micros("primary_ts") - F.unix_micros("secondary_ts"))
            .where(F.col("_lag") > limit // dt.timedelta(microseconds=1))
            .select("symbol", "primary_ts", "secondary_ts", F.expr("_lag div 1000").alias("lag_ms")))


def spread_report_lines(spread: DataFrame) -> DataFrame:
    """Console lines of the spread report; a missing quote and its percentage show as zero."""
    line = F.concat(
        F.col("symbol"), F.lit(": Binance=$"), money("binance_price"),
        F.lit(" | CoinGecko=$"), money("coingecko_price", null_as_zero=True),
        F.lit(" | Diff="), fixed_places("diff_pct", 4, null_as_zero=True), F.lit("%"))
    return spread.select("symbol", line.alias("line"))
