"""The repair of ungated ticks, alerts on feeds that disagree, and the search for the newest good poll."""

import datetime as dt
import uuid
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.compare import bag
from tests.helpers import T0, ticks
from tickflow.operators import  repair
from tickflow.sources.tables import read_table
from tickflow.streaming import alerts


def test_chunks_do_not_change_the_repair(spark, sf0001):
    stored, pairs = read_table(spark, sf0001, "price_ticks").dropDuplicates(["id"]), read_table(spark, sf0001, "symbol_dim")
    quotes = stored.where("id % 3 = 0")  # confirms its own outliers, and jumps next to them
    whole, cut = (bag(repair.judge_stored_ticks(stored, quotes, pairs, chunk_rows=n).collect()) for n in (None, 40))
    assert whole == cut and any("CONFIRMED_MOVE" in row for row in whole)


def _alerts(rows, limit=Decimal(1)):
    """Alerts by walking all ticks in arrival order in plain Python."""
    held, open_, done, numbers = {}, {}, [], {}
    for r in sorted(rows, key=lambda r: (r.created_at, r.source, r.id)):
        prices = held.setdefault(r.symbol, {})
        if r.source not in prices or r.timestamp > prices[r.source][1]:
            prices[r.source] = (r.price, r.timestamp)
        if len(prices) < 2 or prices["binance"][0] == 0:
            continue
        p, s = prices["binance"][0], prices["coingecko"][0]
        percent = (abs(p - s) * 100 / p).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        alert = open_.get(r.symbol)
        if percent > limit and alert is None:
            numbers[r.symbol] = numbers.get(r.symbol, 0) + 1
            open_[r.symbol] = [r.symbol, numbers[r.symbol], r.created_at, None, percent]
        elif percent > limit:
            alert[4] = max(alert[4], percent)
        elif alert is not None:
            alert[3] = r.created_at
            done.append(open_.pop(r.symbol))
    return bag(tuple(a) for a in [*done, *open_.values()])


def _list_polls(spark, template, bodies):
    """Made-up ticker-list polls, one a minute, oldest first."""
    at = lambda k: T0 + dt.timedelta(minutes=k)
    rows = [template | {"poll_id": k, "requested_at": at(k), "fetched_at": at(k), "landed_at": at(k), "body": body,
                        "http_status": status, "timed_out": status is None} for k, (status, body) in enumerate(bodies)]
    return rows
