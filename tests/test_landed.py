"""Parsing and classifying landed responses, including malformed ones.

The bodies below are made up for the test; they mimic the shapes and
faults of the two quote services' responses.
"""

import datetime as dt
import time
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.helpers import dim
from tickflow.schemas import LANDED_POLLS
from tickflow.sources import landed

T = dt.datetime(2026, 10, 5, 12, 0, 0)
GOOD_LIST = ('[{"symbol":"BTCUSDT","price":"77102.68000000"},{"symbol":"ADAUSDT","price":"abc"},'
             '{"symbol":"ETHUSDT","price":"2.1045e3"},{"symbol":" btcusdt","price":"1"},'
             '{"symbol":"SOLUSDT","price":"0.000000005"}]')


def polls(spark):
    def row(pid, src, ep, body, status=200, timed_out=False, landed_min=0, fetched_ms=250):
        fetched = T + dt.timedelta(milliseconds=fetched_ms)
        return (pid, src, ep, T, fetched, T + dt.timedelta(minutes=landed_min), None if timed_out else status,
                timed_out, "gave up" if timed_out else None, None if timed_out else body)
    rows = [
        row(1, "binance", "ticker_list", GOOD_LIST, fetched_ms=1999),
        row(1, "binance", "ticker_list", GOOD_LIST, landed_min=30, fetched_ms=1999),   # redelivery
        row(2, "binance", "ticker_list", '[{"symbol":"BTCUSDT","price":"abc"}]'),
        row(3, "binance", "ticker_list", "[]"),
        row(4, "binance", "ticker_list", '{"code":-1,"msg":"x"}'),
        row(5, "binance", "ticker_list", '[{"symbol":"BTCUSDT","price":"5821'),
        row(6, "binance", "ticker_list", '{"code":-1}', status=429),
        row(7, "binance", "ticker_list", None, timed_out=True),
        row(8, "binance", "ticker_single", '{"symbol":"BTCUSDT","price":"57889.64000000"}'),
        row(9, "binance", "ticker_single", '{"symbol":"BTCUSDT","price":"12345678901"}'),
        row(10, "coingecko", "keyed_quotes",
            '{"bitcoin":{"usd":0.01486961477},"ethereum":{"usd":1.2345e-05},"nope":{"usd":5},"ripple":{}}'),
        row(11, "coingecko", "keyed_quotes", '{"bitcoin":{"usd":1},"cardano":{}}'),
        row(12, "binance", "ticker_list", '[{"symbol":"BTCUSDT","price":"1"},{"price":"2"}]'),
        row(13, "coingecko", "keyed_quotes", "<html>busy</html>", status=502),
        row(15, "coingecko", "keyed_quotes", '{"bitcoin":{"usd":2.5},"oddcoin":5,"ethereum":{"usd":1e-3}}'),
        row(16, "coingecko", "keyed_quotes", '{"bitcoin":{"usd":"2.5"}}'),
        row(17, "coingecko", "keyed_quotes", '{"bitcoin":{"usd":3},"cardano":{"usd":"7"}}'),
        # The same poll id delivered twice with different content: the first delivery counts.
        row(14, "binance", "ticker_list", '[{"symbol":"BTCUSDT","price":"10"}]', landed_min=1),
        row(14, "binance", "ticker_list", '[{"symbol":"BTCUSDT","price":"99"},{"symbol":"ETHUSDT","price":"1"}]',
            landed_min=9),
    ]
    return spark.createDataFrame(rows, LANDED_POLLS)


def test_classification(spark):
    got = {r.poll_id: (r.error_class, r.error_message, r.latency_ms)
           for r in landed.classify_poll_errors(polls(spark), dim(spark)).collect()}
    assert got[1] == ("OK", None, 1999)
    assert got[2][0] == "ERROR" and got[2][1].startswith("ERROR_")
    assert got[3][0] == "OK" and got[4][0] == "ERROR" and got[5][0] == "ERROR" and got[12][0] == "ERROR"
    assert got[6] == ("HTTP_429", "HTTP_429", 0) and got[7] == ("API_TIMEOUT", "API_TIMEOUT", 0)
    assert got[8][0] == "OK" and got[9][0] == "ERROR"
    assert got[10][0] == "ERROR"  # a tracked pair's id holds no usd number
    assert got[11][0] == "OK"      # the empty quote belongs to an untracked pair
    assert got[13][0] == "HTTP_502"
    assert got[14][0] == "OK"
    assert got[15][0] == "OK"  # a non-object value of an untracked id does not matter
    assert got[16][0] == "ERROR"  # a tracked pair's usd written as text is not a number
    assert got[17][0] == "OK"
    assert len(got) == 17


def test_ticker_list_ticks(spark):
    rows = landed.ticker_list_ticks(polls(spark), dim(spark)).collect()
    by = {(r.poll_id, r.position): r for r in rows}
    assert set(by) == {(1, 0), (1, 2), (1, 4), (14, 0)}
    assert by[(14, 0)].price == D(10)
    assert by[(1, 2)].price == D("2104.5") and by[(1, 2)].price_text == "2.1045e3"
    assert by[(1, 4)].price == D("0.00000001")
    assert by[(1, 0)].timestamp == T + dt.timedelta(milliseconds=1999)
    every = landed.ticker_list_ticks(polls(spark), dim(spark), tracked_only=False).collect()
    assert {(r.poll_id, r.position) for r in every} == {(1, 0), (1, 1), (1, 2), (1, 3), (1, 4), (2, 0), (14, 0)}
    assert [r.price for r in every if r.position == 1 and r.poll_id == 1] == [None]


def test_single_and_keyed(spark):
    single = landed.ticker_single_ticks(polls(spark)).collect()
    assert [(r.poll_id, r.price) for r in single] == [(8, D("57889.64"))]
    keyed = {(r.poll_id, r.provider_id): r.price for r in landed.keyed_quote_ticks(polls(spark), dim(spark)).collect()}
    assert keyed == {(10, "bitcoin"): D("0.01486961"), (10, "ethereum"): D("0.00001235"), (11, "bitcoin"): D(1),
                     (15, "bitcoin"): D("2.5"), (15, "ethereum"): D("0.001"), (17, "bitcoin"): D(3)}


def test_time_for_keyed_quotes_follows_their_number(spark):
    # Made-up bodies of 4,000 quotes each. Parsing a body again for every quote would take minutes.
    body = "{" + ",".join(f'"coin-{n}":{{"usd":{n}.5}}' for n in range(4000)) + "}"
    bodies = spark.range(20).select(F.concat(F.lit(body), F.repeat(F.lit(" "), F.col("id").cast("int"))).alias("body"))
    begin = time.monotonic()
    found = bodies.select(F.explode(F.map_values(landed.keyed_quotes(F.col("body")))).alias("q")).agg(F.count("q.usd"), F.sum("q.usd")).first()
    assert found[0] == 80_000 and found[1] == 20 * (sum(range(4000)) + 2000)
    assert time.monotonic() - begin < 30
