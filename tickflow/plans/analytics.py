"""Read-only analytics jobs over the stored tick, reject, run and bar tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import audit, bars, board, gaps, latest, returns, spread
from tickflow.plans.context import Tables, resolve_as_of
from tickflow.sources import tables as src


def daily_ohlc(spark: SparkSession, data_dir: str, from_date: dt.date | None = None,
               to_date: dt.date | None = None, zone: str | None = None) -> DataFrame:
    """Daily bars per pair; the whole tables unless a date range is given."""
    t = Tables(spark, data_dir)
    return bars.daily_ohlc(t.price_ticks, t.secondary_ticks, from_date, to_date, zone)


def audit_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily bars against the stored ticks: missing, orphaned, stale and matching ones."""
    return bars.audit_bars(Tables(spark, data_dir).daily_bars, daily_ohlc(spark, data_dir))


def pair_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, volatility and deepest fall of every pair over its whole history."""
    return returns.pair_risk_report(daily_ohlc(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily returns between every two tracked pairs."""
    return returns.return_correlations(daily_ohlc(spark, data_dir), Tables(spark, data_dir).symbol_dim)


def daily_ohlc_previous_day(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Bars of the day before as_of's UTC date, the scheduled job's default."""
    t = Tables(spark, data_dir)
    day = bars.previous_day(resolve_as_of(t, as_of))
    return bars.daily_ohlc(t.price_ticks, t.secondary_ticks, day, day)


def hourly_volatility(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return bars.hourly_volatility(t.price_ticks, t.secondary_ticks, resolve_as_of(t, as_of))


def volatility_head(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return bars.volatility_head(bars.hourly_volatility(t.price_ticks, t.secondary_ticks, resolve_as_of(t, as_of)))


def hourly_volatility_history(spark: SparkSession, data_dir: str, from_ts: dt.datetime | None = None,
                              to_ts: dt.datetime | None = None, zone: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return bars.hourly_volatility_history(t.price_ticks, t.secondary_ticks, from_ts, to_ts, zone)


def cross_source_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return spread.cross_source_spread(t.price_ticks, t.secondary_ticks)


def flag_divergence(spark: SparkSession, data_dir: str, limit=spread.DIVERGENCE_LIMIT) -> DataFrame:
    t = Tables(spark, data_dir)
    return spread.flag_divergence(t.price_ticks, t.secondary_ticks, limit)


def spread_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return spread.spread_report_lines(spread.cross_source_spread(t.price_ticks, t.secondary_ticks))


def divergence_history(spark: SparkSession, data_dir: str, limit=spread.DIVERGENCE_LIMIT) -> DataFrame:
    t = Tables(spark, data_dir)
    return spread.divergence_history(t.price_ticks, t.secondary_ticks, limit)


def stale_secondary_quotes(spark: SparkSession, data_dir: str,
                           limit: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    t = Tables(spark, data_dir)
    return spread.stale_secondary_quotes(t.price_ticks, t.secondary_ticks, limit)


def latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.latest_per_symbol(Tables(spark, data_dir).price_ticks)


def latest_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return latest.latest_across_sources(t.price_ticks, t.secondary_ticks)


def unified_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return src.unified_prices(t.price_ticks, t.secondary_ticks)


def symbol_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bars.symbol_coverage_daily(t.price_ticks, t.secondary_ticks, t.symbol_dim)


def reject_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.reject_summary_daily(Tables(spark, data_dir).quality_rejects)


def rejects_today(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return audit.rejects_today(t.quality_rejects, resolve_as_of(t, as_of))


def run_health(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return audit.run_health(t.run_log, resolve_as_of(t, as_of))


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.run_health_daily(Tables(spark, data_dir).run_log)


def recent_summaries(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return audit.recent_summaries(t.daily_bars, resolve_as_of(t, as_of))


def duplicate_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_tick_report(Tables(spark, data_dir).price_ticks)


def feed_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: int = 600) -> DataFrame:
    """Outages of the primary feed per pair: gaps of at least ``min_gap_seconds`` between stored ticks."""
    return gaps.feed_gaps(Tables(spark, data_dir).price_ticks, min_gap_seconds)


def price_board(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Last price, day's change and range, cross-source difference and rejects of every tracked pair."""
    t = Tables(spark, data_dir)
    return board.price_board(t.symbol_dim, t.price_ticks, t.secondary_ticks, t.quality_rejects, resolve_as_of(t, as_of))


def hourly_price_series(spark: SparkSession, data_dir: str, max_age: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """An even hourly series of every tracked pair, bridged by the secondary feed during outages."""
    t = Tables(spark, data_dir)
    return board.hourly_price_series(t.symbol_dim, t.price_ticks, t.secondary_ticks, max_age)
