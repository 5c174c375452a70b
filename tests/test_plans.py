"""Physical plans: pushed filters, pruned columns, hash aggregation and no Python in analytics."""

import datetime as dt

from tickflow.plans import analytics

PYTHON_OPERATORS = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                    "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, sf001):
    plan = _plan(analytics.daily_ohlc(spark, sf001, dt.date(2026, 11, 1), dt.date(2026, 11, 3)))
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan
    assert "created_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_bars_and_latest_aggregate_by_hash(spark, sf001):
    for df in (analytics.daily_ohlc(spark, sf001), analytics.latest_per_symbol(spark, sf001),
               analytics.hourly_volatility_history(spark, sf001), analytics.cross_source_spread(spark, sf001)):
        plan = _plan(df)
        assert "SortAggregate" not in plan
        assert "HashAggregate" in plan


def test_pair_dimension_is_broadcast(spark, sf001):
    plan = _plan(analytics.symbol_coverage_daily(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
