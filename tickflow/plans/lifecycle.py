"""Run-record jobs: the run log kept as start and finish events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import runs
from tickflow.plans.context import Tables
from tickflow.plans.stores import append_rows, open_store


def run_log_lifecycle(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Record the stored runs as start and finish events, then read every run's current state."""
    t = Tables(spark, data_dir)
    store = open_store(spark, data_dir, store_dir)
    starts, finishes = runs.events_from_run_log(t.run_log)
    for table, events, schema in (("run_starts", starts, runs.START_EVENTS), ("run_finishes", finishes, runs.FINISH_EVENTS)):
        append_rows(store, table, events.join(store.read(table, schema).select("id"), "id", "left_anti"))
    return runs.current_runs(store.read("run_starts", runs.START_EVENTS),
                             store.read("run_finishes", runs.FINISH_EVENTS))
