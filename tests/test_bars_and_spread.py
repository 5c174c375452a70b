"""Bars, volatility and spread on hand-made ticks: rounding, ties, windows and golden values."""

import datetime as dt
from decimal import Decimal as D

from tests.helpers import  ticks
from tickflow.operators import spread


def test_spread_golden_values(spark):
    p = ticks(spark, [(1, "BTCUSDT", "77102.68", 0), (2, "ETHUSDT", "2104.39", 0), (3, "SOLUSDT", 100, 0),
                      (4, "XRPUSDT", 2, 0), (5, "DOGEUSDT", "0.10", 0), (6, "ZEROUSDT", 0, 0)])
    s = ticks(spark, [(1, "BTCUSDT", "77089.98", 0), (2, "ETHUSDT", "2103.50", 0), (3, "SOLUSDT", 101, 0),
                      (5, "DOGEUSDT", "0.102", 0), (6, "ZEROUSDT", 1, 0), (7, "ADAUSDT", "0.45", 0)],
              source="coingecko")
    flags = {r.symbol: r for r in spread.flag_divergence(p, s).collect()}
    assert set(flags) == {"BTCUSDT", "ETHUSDT", "SOLUSDT", "XRPUSDT", "DOGEUSDT", "ZEROUSDT"}
    assert flags["BTCUSDT"].diff_pct == D("0.0165") and flags["ETHUSDT"].diff_pct == D("0.0423")
    assert flags["SOLUSDT"].diff_pct == D("1.0000") and flags["SOLUSDT"].divergent is False
    assert flags["DOGEUSDT"].diff_pct == D("2.0000") and flags["DOGEUSDT"].divergent is True
    assert flags["XRPUSDT"].diff_pct is None and flags["XRPUSDT"].divergent is None
    assert flags["ZEROUSDT"].diff_pct is None
    lines = {r.symbol: r.line for r in spread.spread_report_lines(spread.cross_source_spread(p, s)).collect()}
    assert lines["XRPUSDT"] == "XRPUSDT: Binance=$2.00 | CoinGecko=$0.00 | Diff=0.0000%"
    assert lines["BTCUSDT"] == "BTCUSDT: Binance=$77,102.68 | CoinGecko=$77,089.98 | Diff=0.0165%"
