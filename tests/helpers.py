"""Small hand-made tables for unit tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tickflow.schemas import SYMBOL_DIM, TICKS

T0 = dt.datetime(2026, 10, 5, 12, 0, 0)


def ticks(spark, rows, source="binance"):
    """rows: (id, symbol, price, minute offset[, source]) -> a tick table."""
    out = []
    for r in rows:
        rid, sym, price, minute = r[:4]
        src = r[4] if len(r) > 4 else source
        ts = T0 + dt.timedelta(minutes=minute)
        out.append((rid, sym, None if price is None else Decimal(str(price)), ts, ts, src))
    return spark.createDataFrame(out, TICKS)


def dim(spark, rows=None):
    rows = rows or [
        ("BTCUSDT", "BTC", "USDT", "bitcoin", Decimal("0.15"), True),
        ("ETHUSDT", "ETH", "USDT", "ethereum", Decimal("0.15"), True),
        ("SOLUSDT", "SOL", "USDT", "solana", Decimal("0.20"), True),
        ("XRPUSDT", "XRP", "USDT", "ripple", Decimal("0.20"), True),
        ("DOGEUSDT", "DOGE", "USDT", "dogecoin", Decimal("0.25"), True),
        ("ADAUSDT", "ADA", "USDT", "cardano", None, False),
    ]
    return spark.createDataFrame(rows, SYMBOL_DIM)


def empty_ticks(spark):
    return spark.createDataFrame([], TICKS)
