"""Load jobs on a fresh store: bar upserts and restatements, baselines, exports and strict appends."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tickflow.plans import loads, reports
from tickflow.plans.context import Tables
from tickflow.session import scratch_dir

MEASURES = ["symbol", "date", "open_price", "high_price", "low_price", "close_price", "avg_price",
            "record_count", "sources"]


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_csv_export_file(spark, sf001, t):
    out_dir = scratch_dir(spark, "export")
    rows = reports.summary_csv_export(spark, sf001, as_of=dt.datetime(2026, 11, 30, 12), out_dir=out_dir)
    path = out_dir[len("file:"):] if out_dir.startswith("file:") else out_dir
    raw = open(os.path.join(path, "market_data_export_20261130.csv"), "rb").read()
    lines = raw.split(b"\r\n")
    assert lines[0] == b"Symbol,Date,Open,High,Low,Close,Avg,Records,Sources"
    assert b"\n" not in raw.replace(b"\r\n", b"")
    expected = t.daily_bars.where(F.col("date") >= F.lit(dt.date(2026, 11, 23))).count()
    assert rows.count() == expected and len([x for x in lines[1:] if x]) == expected
    first = rows.orderBy("line_no").first()
    assert first.line_no == 1 and first.Date == "2026-11-30" and first.Sources.startswith("[")
    dates = [r.Date for r in rows.orderBy("line_no").collect()]
    assert dates == sorted(dates, reverse=True)
    # A second export of the same day replaces the file.
    reports.summary_csv_export(spark, sf001, as_of=dt.datetime(2026, 11, 30, 12), out_dir=out_dir)
    assert [f for f in os.listdir(path) if not f.startswith(".")] == ["market_data_export_20261130.csv"]


def test_append_strict_all_or_nothing(spark, sf001):
    root = scratch_dir(spark, "strict")
    first = loads.append_strict(spark, sf001, store_dir=root).first()
    assert first.duplicate_keys == 0 and not first.failed and first.appended == first.batch_rows
    again = loads.append_strict(spark, sf001, store_dir=root).first()
    assert again.failed and again.appended == 0 and again.duplicate_keys == again.batch_rows


def test_partition_layout_replaces_only_given_dates(spark, sf001, t):
    out_dir = scratch_dir(spark, "by-date")
    full = loads.partition_tick_store(spark, sf001, out_dir=out_dir)
    assert full.count() == t.price_ticks.count()
    day = dt.date(2026, 11, 2)
    again = loads.partition_tick_store(spark, sf001, out_dir=out_dir, dates=[day])
    assert again.count() == t.price_ticks.count()
    per_day = {r.date: r.n for r in again.groupBy("date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_day[day] == t.price_ticks.where(F.to_date("timestamp") == F.lit(day)).count()
    path = out_dir[len("file:"):] if out_dir.startswith("file:") else out_dir
    assert sorted(d for d in os.listdir(path) if d.startswith("date="))[0] == "date=2026-10-01"


def test_conform_sets_violations_aside(spark):
    from decimal import Decimal as D

    from tickflow.operators.conform import conform_ticks
    from tickflow.schemas import TICKS

    now = dt.datetime(2026, 12, 1)
    ts = dt.datetime(2026, 11, 1)
    rows = [
        (1, "BTCUSDT", D(1), ts, None, None),
        (2, None, D(1), ts, ts, "binance"),
        (3, "Ä" * 20, D(1), ts, ts, "binance"),      # 20 code points: within the limit
        (4, "Ä" * 21, D(1), ts, ts, "binance"),
        (5, "ETHUSDT", None, ts, ts, "binance"),
        (6, "ETHUSDT", D(1), None, ts, "binance"),
        (7, "ETHUSDT", D(-1), ts, ts, "x" * 21),
        (8, "ETHUSDT", D(0), ts, ts, "coingecko"),
    ]
    got = {r.id: r for r in conform_ticks(spark.createDataFrame(rows, TICKS), F.lit(now)).collect()}
    assert got[1].source == "binance" and got[1].created_at == now and got[1].violation is None
    assert [got[i].violation for i in range(2, 9)] == [
        "NULL_SYMBOL", None, "SYMBOL_TOO_LONG", "NULL_PRICE", "NULL_TIMESTAMP", "SOURCE_TOO_LONG", None]
