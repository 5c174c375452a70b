"""Gate tuning reports, the tick archive and the backfill of new pairs."""

import random

import numpy as np
import pytest

from tests.compare import assert_same_bag
from tickflow.operators import  tuning
from tickflow.operators import sql as expected_sql
from tickflow.plans import archive, gating, new_pairs
from tickflow.plans.stores import open_store
from tickflow.session import scratch_dir

CONFIRMED = """
WITH r AS (SELECT * FROM ({history}) WHERE outcome = 'rejected'),
q AS (SELECT symbol, timezone('UTC', "timestamp") AS ts, arg_min(price, id) AS price FROM secondary_ticks GROUP BY ALL),
j AS (SELECT r.*, q.price AS quote_price, q.ts AS quote_ts
      FROM r ASOF LEFT JOIN q ON r.symbol = q.symbol AND r."timestamp" >= q.ts),
k AS (SELECT id, symbol, "timestamp", price, verdict,
             CASE WHEN epoch_us("timestamp") - epoch_us(quote_ts) <= 3600000000 THEN quote_price END AS quote_price,
             CASE WHEN epoch_us("timestamp") - epoch_us(quote_ts) <= 3600000000 THEN quote_ts END AS quote_ts FROM j)
SELECT *, CASE WHEN quote_ts IS NULL THEN 'NO_QUOTE'
               WHEN price > 0 AND abs(price - quote_price) * 100 < price * 1.00005 THEN 'CONFIRMED'
               ELSE 'CONTRADICTED' END AS finding
FROM k
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_confirmed_rejects_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_bag(gating.confirm_rejects(spark, data), data,
                    CONFIRMED.format(history=expected_sql.read("validate_history").rstrip().rstrip(";")))


def test_second_backfill_adds_nothing(spark, sf0001):
    root = scratch_dir(spark, "backfill")
    store = open_store(spark, sf0001, root, seed=("price_ticks", "quality_rejects"))
    start = store.read("price_ticks").count(), store.read("quality_rejects").count()
    first = new_pairs.backfill_new_pairs(spark, sf0001, store_dir=root)
    counts = {r.outcome: r["count"] for r in first.groupBy("outcome").count().collect()}
    after = store.read("price_ticks").count(), store.read("quality_rejects").count()
    assert after == (start[0] + counts["inserted"], start[1] + counts.get("rejected", 0)) and counts["inserted"] > 0
    second = new_pairs.backfill_new_pairs(spark, sf0001, store_dir=root)
    assert second.drop("outcome").exceptAll(first.drop("outcome")).isEmpty()
    assert second.where("outcome = 'inserted'").isEmpty()
    assert (store.read("price_ticks").count(), store.read("quality_rejects").count()) == after
