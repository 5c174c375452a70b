"""Keyed writes on the Parquet store: idempotent appends, merges that keep unmatched rows, ids."""

import datetime as dt
import uuid
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.helpers import T0, ticks
from tickflow.operators import keyed
from tickflow.operators.ordering import with_position
from tickflow.schemas import DAILY_BARS
from tickflow.session import checkpoint_root
from tickflow.sources.store import Store


def _store(spark):
    return Store(spark, f"{checkpoint_root(spark)}/test-store-{uuid.uuid4().hex[:8]}")


def test_append_is_idempotent_per_batch(spark):
    store = _store(spark)
    t = ticks(spark, [(1, "BTCUSDT", 1, 0)])
    assert store.append("price_ticks", t, "b1") is True
    assert store.append("price_ticks", t, "b1") is False
    store.append("price_ticks", ticks(spark, [(2, "BTCUSDT", 2, 1)]), "b2")
    assert store.read("price_ticks").count() == 2
    store.replace("price_ticks", store.read("price_ticks").where(F.col("id") == 2))
    assert [r.id for r in store.read("price_ticks").collect()] == [2]


def test_insert_if_absent_first_write_wins(spark):
    stored = ticks(spark, [(1, "BTCUSDT", 100, 0)])
    batch = ticks(spark, [(10, "BTCUSDT", 101, 0), (11, "BTCUSDT", 5, 1), (12, "BTCUSDT", 6, 1), (13, "btcusdt", 7, 0)])
    out = {r.id: r.outcome for r in keyed.insert_if_absent(batch, stored, [F.col("id")]).collect()}
    assert out == {10: "skipped", 11: "inserted", 12: "skipped", 13: "inserted"}


def test_assign_ids_are_dense_above_stored_and_repeatable(spark):
    stored = ticks(spark, [(41, "BTCUSDT", 1, 0)])
    batch = ticks(spark, [(0, "A", 1, m) for m in range(50)]).drop("id").withColumn("k", F.monotonically_increasing_id())
    a = sorted(r.id for r in keyed.assign_ids(batch, stored, F.col("timestamp")).collect())
    b = sorted(r.id for r in keyed.assign_ids(batch, stored, F.col("timestamp")).collect())
    assert a == list(range(42, 92)) and a == b


def test_merge_bars_keeps_other_keys_and_identity(spark):
    day = dt.date(2026, 10, 5)
    created = T0 - dt.timedelta(days=3)
    stored = spark.createDataFrame([
        (7, "BTCUSDT", day, D(1), D(2), D(1), D(2), D("1.5"), 2, ["binance"], created, created),
        (8, "ETHUSDT", day, D(3), D(3), D(3), D(3), D(3), 1, ["binance"], created, created),
    ], DAILY_BARS)
    batch = spark.createDataFrame([("BTCUSDT", day, D(5), D(6), D(4), D(5), D(5), 3, ["binance", "coingecko"]),
                                   ("SOLUSDT", day, D(1), D(1), D(1), D(1), D(1), 1, ["binance"])],
                                  "symbol string, date date, open_price decimal(18,8), high_price decimal(18,8), "
                                  "low_price decimal(18,8), close_price decimal(18,8), avg_price decimal(18,8), "
                                  "record_count int, sources array<string>")
    now = F.lit(T0).cast("timestamp")
    merged, actions = keyed.merge_bars(stored, batch, now)
    m = {r.symbol: r for r in merged.collect()}
    assert m["BTCUSDT"].id == 7 and m["BTCUSDT"].created_at == created and m["BTCUSDT"].updated_at == T0
    assert m["BTCUSDT"].open_price == D(5) and m["BTCUSDT"].record_count == 3
    assert m["ETHUSDT"].updated_at == created and m["ETHUSDT"].open_price == D(3)
    assert m["SOLUSDT"].id == 9
    assert {(r.symbol, r.action) for r in actions.collect()} == {("BTCUSDT", "updated"), ("SOLUSDT", "inserted")}


def test_duplicate_keys_flags_batch_and_stored_repeats(spark):
    stored = ticks(spark, [(1, "BTCUSDT", 1, 0)])
    batch = ticks(spark, [(5, "BTCUSDT", 2, 0), (6, "ETHUSDT", 1, 3), (7, "ETHUSDT", 1, 3), (8, "SOLUSDT", 1, 3)])
    dups = {r.id: r._dup for r in keyed.duplicate_keys(batch, stored).collect()}
    assert dups == {5: True, 6: True, 7: True, 8: False}


def test_attach_reads_in_place_and_never_writes_there(spark):
    base_dir = f"{checkpoint_root(spark)}/attached-{uuid.uuid4().hex[:8]}"
    ticks(spark, [(1, "BTCUSDT", 1, 0), (2, "ETHUSDT", 2, 0)]).write.parquet(base_dir)
    before = sorted(spark.sparkContext._jvm.java.io.File(base_dir.replace("file:", "")).list())
    store = _store(spark)
    store.attach("price_ticks", base_dir)
    store.attach("price_ticks", "/elsewhere")  # already attached: no effect
    store.append("price_ticks", ticks(spark, [(3, "SOLUSDT", 3, 1)]), "b1")
    assert sorted(r.id for r in store.read("price_ticks").collect()) == [1, 2, 3]
    after = sorted(spark.sparkContext._jvm.java.io.File(base_dir.replace("file:", "")).list())
    assert before == after
    store.replace("price_ticks", store.read("price_ticks").where(F.col("id") > 1))
    assert sorted(r.id for r in store.read("price_ticks").collect()) == [2, 3]


def test_positions_are_sorted_in_as_many_tasks_as_asked(spark):
    rows = spark.range(4000).select((F.col("id") * 7919 % 4000).alias("key"))
    placed = with_position(rows, F.col("key"), tasks=40).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.key, r.position) for r in placed) == [(k, k + 1) for k in range(4000)]
    shares = Counter(r.task for r in placed)
    assert len(shares) > 30 and max(shares.values()) < 300
