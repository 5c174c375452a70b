"""Loads the past prices of pairs that become tracked from the landed primary responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import gate, keyed
from tickflow.plans.context import Tables
from tickflow.plans.gating import audit_rows
from tickflow.plans.stores import append_rows, materialize, open_store
from tickflow.schemas import PRIMARY_SOURCE
from tickflow.sources import landed

ARRIVAL = ("timestamp", "poll_id", "position")


def judge_new_pairs(ticks: DataFrame, stored: DataFrame, symbol_dim: DataFrame,
                    chunk_rows: int | None = gate.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Gate past ticks from each pair's first price on, then tell new keys from stored ones.

    Stored ticks never set a baseline, as later prices must not judge earlier
    ones. Two polls may share a fetch time, so the gate gets the poll id as its key time.
    """
    polled = gate.with_threshold(ticks, symbol_dim).withColumn("_poll_time", F.timestamp_micros("poll_id"))
    judged = gate.fold_gate(polled, ts_col="_poll_time", order=ARRIVAL, poll_col="poll_id", seq_cols=("position",),
                            chunk_rows=chunk_rows).drop("outcome")
    accepted = F.col("verdict") == gate.ACCEPTED
    loaded = keyed.insert_if_absent(judged.where(accepted), stored, [F.col(c) for c in ARRIVAL])
    return loaded.unionByName(judged.where(~accepted).withColumn("outcome", F.lit(gate.REJECTED)))


def backfill_new_pairs(spark: SparkSession, data_dir: str, symbols: list[str] | None = None,
                       store_dir: str | None = None) -> DataFrame:
    """Load the landed prices of ``symbols`` (default: all untracked pairs) and audit the rejected ones.

    A second run gives the same verdicts and adds neither ticks nor audit rows.
    """
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir, seed=("price_ticks", "quality_rejects"))
    chosen = t.symbol_dim.where(~F.col("tracked") if symbols is None else F.col("symbol").isin(list(symbols)))
    ticks = (landed.ticker_list_ticks(t.landed_polls, t.symbol_dim, tracked_only=False)
             .where(F.col("price").isNotNull()).join(chosen.select("symbol"), "symbol", "left_semi"))
    stored = store.read("price_ticks")
    out = materialize(judge_new_pairs(ticks, stored, t.symbol_dim))
    new = keyed.assign_ids(out.where(F.col("outcome") == gate.INSERTED), stored, *[F.col(c) for c in ARRIVAL])
    append_rows(store, "price_ticks", new.select(
        "id", "symbol", "price", "timestamp", F.current_timestamp().alias("created_at"),
        F.lit(PRIMARY_SOURCE).alias("source")))
    audited = store.read("quality_rejects")
    rejected = (out.where(F.col("outcome") == gate.REJECTED)
                .join(audited.select("symbol", "timestamp", "price"), ["symbol", "timestamp", "price"], "left_anti")
                .withColumn("_order_a", F.col("poll_id")).withColumn("_order_b", F.col("position")))
    append_rows(store, "quality_rejects", audit_rows(rejected, audited))
    return out.select("poll_id", "position", "symbol", "price", "timestamp", "verdict", "outcome", "baseline_price")
