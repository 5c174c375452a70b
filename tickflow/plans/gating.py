"""Gate jobs: snapshot checks of one run, the replayed history and its reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import order_key
from tickflow.operators import gate, keyed, tuning
from tickflow.operators.latest import latest_per_symbol
from tickflow.plans.context import Tables
from tickflow.plans.stores import materialize, open_store
from tickflow.schemas import PRIMARY_SOURCE
from tickflow.sources import landed
from tickflow.sources.store import Store


def validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tracked tick of each primary ticker list judged against the stored baselines."""
    t = Tables(spark, data_dir)
    ticks = landed.ticker_list_ticks(t.landed_polls, t.symbol_dim, tracked_only=True)
    judged = gate.judge_snapshot(ticks, latest_per_symbol(t.price_ticks), t.symbol_dim)
    return judged.select("poll_id", "position", "symbol", "price", "verdict",
                         "expected_range_min", "expected_range_max")


#: Polls whose bodies are parsed in the first step of the search for the newest good one, and at most in one step.
FIRST_LOOK, WIDEST_LOOK = 8, 4096


def latest_ok_poll(polls: DataFrame, symbol_dim: DataFrame) -> int | None:
    """Id of the newest successful primary ticker-list poll (ties to the greatest id).

    Goes back in time from the newest delivered poll and stops at the first
    step with a good one, so only a few bodies are parsed unless the service has been down for long.
    """
    lists = polls.where((F.col("source") == PRIMARY_SOURCE) & (F.col("endpoint") == "ticker_list"))
    heads = lists.select("poll_id", "landed_at", "fetched_at", "http_status", "timed_out")
    delivered = (landed.keep_first_delivery(heads, heads)
                 .where(~F.coalesce("timed_out", F.lit(False)) & F.col("http_status").between(200, 299))
                 .select("poll_id", order_key("fetched_at", id_col="poll_id").alias("_age")).distinct())
    look, before = FIRST_LOOK, None
    while True:
        older = delivered if before is None else delivered.where(F.col("_age") < F.lit(before))
        tried = older.orderBy(F.col("_age").desc()).limit(look).collect()
        if not tried:
            return None
        ok = {r.poll_id for r in landed.classify_poll_errors(lists.where(F.col("poll_id").isin([r.poll_id for r in tried])), symbol_dim)
              .where(F.col("error_class") == landed.OK).select("poll_id").collect()}
        found = next((r.poll_id for r in tried if r.poll_id in ok), None)
        if found is not None:
            return found
        look, before = min(4 * look, WIDEST_LOOK), tried[-1]["_age"]


def audit_rows(rejected: DataFrame, stored_rejects: DataFrame) -> DataFrame:
    """Reject audit rows (tick time, reason, rounded band) with ids above every stored reject id."""
    rows = rejected.select(
        "symbol", "price", "timestamp", F.col("verdict").alias("reject_reason"),
        "expected_range_min", "expected_range_max", "_order_a", "_order_b")
    with_ids = keyed.assign_ids(rows, stored_rejects, F.col("_order_a"), F.col("_order_b"))
    return with_ids.select("id", "symbol", "price", "timestamp", "reject_reason", "expected_range_min",
                           "expected_range_max", F.current_timestamp().alias("created_at"))


def route_poll(store: Store, polls: DataFrame, symbol_dim: DataFrame, poll_id: int) -> DataFrame:
    """Route one poll's ticks, then append its inserted ticks and reject audit rows to ``store``."""
    ticks = materialize(landed.ticker_list_ticks(polls.where(F.col("poll_id") == poll_id), symbol_dim, tracked_only=True))
    stored = store.read("price_ticks")
    judged = gate.judge_snapshot(ticks, latest_per_symbol(stored), symbol_dim)
    accepted = F.col("verdict") == gate.ACCEPTED
    candidates = keyed.first_in_batch(
        keyed.flag_stored(judged.where(accepted), keyed.within_times(stored, ticks)), [F.col("position")], keys=("symbol",))
    routed = candidates.withColumn(
        "outcome", F.when(~F.col("_stored") & F.col("_first"), F.lit(gate.INSERTED)).otherwise(F.lit(gate.SKIPPED)))
    rejected = judged.where(~accepted).withColumn("outcome", F.lit(gate.REJECTED))
    cols = ["poll_id", "position", "symbol", "price", "timestamp", "verdict", "outcome", "last_price",
            "expected_range_min", "expected_range_max"]
    outcomes = materialize(routed.select(cols).unionByName(rejected.select(cols)))

    new_ticks = keyed.assign_ids(outcomes.where(F.col("outcome") == gate.INSERTED), stored,
                                 F.col("position"))
    store.append("price_ticks", new_ticks.select(
        "id", "symbol", "price", "timestamp", F.current_timestamp().alias("created_at"),
        F.lit("binance").alias("source")), batch_id=f"poll-{poll_id}")
    rejects = outcomes.where(F.col("outcome") == gate.REJECTED).withColumn("_order_a", F.col("poll_id")) \
        .withColumn("_order_b", F.col("position"))
    store.append("quality_rejects", audit_rows(rejects, store.read("quality_rejects")), batch_id=f"poll-{poll_id}")
    return outcomes


def route_batch(spark: SparkSession, data_dir: str, poll_id: int | None = None,
                store_dir: str | None = None) -> DataFrame:
    """Split one primary poll into inserted, skipped and rejected ticks and load it."""
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir, seed=("price_ticks", "quality_rejects"))
    if poll_id is None:
        poll_id = latest_ok_poll(t.landed_polls, t.symbol_dim)
    outcomes = route_poll(store, t.landed_polls, t.symbol_dim, poll_id)
    return outcomes.select("poll_id", "position", "symbol", "price", "verdict", "outcome", "last_price")


def validate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gate.validate_history(t.price_ticks, t.symbol_dim).drop("streak")


def gate_verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gate.gate_verdict_summary(gate.validate_history(t.price_ticks, t.symbol_dim))


def lockout_periods(spark: SparkSession, data_dir: str, min_ticks: int = 10) -> DataFrame:
    t = Tables(spark, data_dir)
    return gate.lockout_periods(gate.validate_history(t.price_ticks, t.symbol_dim), min_ticks)


def threshold_backtest(spark: SparkSession, data_dir: str, candidates=tuning.CANDIDATES) -> DataFrame:
    t = Tables(spark, data_dir)
    return tuning.threshold_backtest(t.price_ticks, t.symbol_dim, candidates)


def confirm_rejects(spark: SparkSession, data_dir: str, max_age: dt.timedelta = dt.timedelta(hours=1),
                    limit=1) -> DataFrame:
    t = Tables(spark, data_dir)
    history = materialize(gate.validate_history(t.price_ticks, t.symbol_dim).where(F.col("outcome") == gate.REJECTED))
    return tuning.confirm_rejects(history, t.secondary_ticks, max_age, limit)


def write_rejects(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append one audit row per rejected tick of the replayed history.

    The batch id is derived from the replayed input, so a retried write
    finds its batch committed and adds nothing.
    """
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir, seed=("quality_rejects",))
    history = gate.validate_history(t.price_ticks, t.symbol_dim)
    fingerprint = t.price_ticks.agg(F.count(F.lit(1)), F.max("id"), F.max("created_at")).first()
    batch_id = "replay-{}-{}-{}".format(fingerprint[0], fingerprint[1],
                                        int(fingerprint[2].timestamp() * 1e6) if fingerprint[2] else 0)
    if store.has_batch("quality_rejects", batch_id):
        return store.read("quality_rejects").where(F.lit(False))
    rejected = (history.where(F.col("verdict") != gate.ACCEPTED)
                .withColumn("_order_a", F.unix_micros("timestamp")).withColumn("_order_b", F.col("id")))
    rows = materialize(audit_rows(rejected, store.read("quality_rejects")))
    store.append("quality_rejects", rows, batch_id=batch_id)
    return rows
