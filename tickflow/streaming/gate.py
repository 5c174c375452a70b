"""Streaming gate: judge each arriving primary tick against the baseline its pair carries.

Arrival order is (created_at, id). Each arrival is judged alone; an exact
repeated row counts once, at its first arrival; an accepted tick whose key
was inserted by an earlier arrival is skipped; an inserted tick becomes the
baseline only if it is newer than the baseline's tick.

All of that is keyed state in Spark's state store: per pair the baseline, which
never expires, and by hour of tick time the ids seen and the keys inserted. A micro-batch
reads the state of the pairs and hours it has ticks for and nothing else, so
it costs the same after a year as on the first day. Results do not depend on how arrivals
split into micro-batches, nor on stops and restarts from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tickflow.operators import gate
from tickflow.schemas import PRICE, PRICE_SQL, TICKS
from tickflow.streaming.common import file_stream, start_file_sink

OUTCOMES = StructType([
    StructField("id", TICKS["id"].dataType),
    StructField("symbol", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("price", PRICE),
    StructField("verdict", StringType()),
    StructField("outcome", StringType()),
    StructField("baseline_price", PRICE),
])

_HOUR = 3_600_000_000
_JUDGED = "id long, symbol string, ts long, price_units long, verdict string, outcome string, baseline_units long"


class PairGate(StatefulProcessor):
    """The gate of one pair. Prices are whole units of 1e-8, times are microseconds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.baseline = handle.getValueState("baseline", "price_units long, ts long")
        self.hours = handle.getMapState("hours", "hour long", "ids array<long>, inserted array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(rows)).sort_values(["created", "id"], kind="stable").drop_duplicates("id")
        hours = {int(h): self.hours.getValue((int(h),)) if self.hours.containsKey((int(h),)) else ([], []) for h in (arrived["ts"] // _HOUR).unique()}
        ids, inserted = ({v for found in hours.values() for v in found[k]} for k in (0, 1))
        arrived = arrived[~arrived["id"].isin(ids)].reset_index(drop=True)
        if not len(arrived):
            return
        before = self.baseline.get() if self.baseline.exists() else (None, None)
        judged, after = gate.judge_arrivals(arrived.assign(stored=arrived["ts"].isin(inserted)), tuple(before))
        if after[0] is not None:
            self.baseline.update(after)
        for hour, own in judged.groupby(judged["ts"] // _HOUR):
            new = own.loc[own["outcome"] == gate.INSERTED, "ts"]
            self.hours.updateValue((int(hour),), ([*hours[hour][0], *own["id"].tolist()], [*hours[hour][1], *new.tolist()]))
        yield judged.assign(symbol=key[0])[["id", "symbol", "ts", "price_units", "verdict", "outcome", "baseline_units"]]

    def close(self) -> None:
        pass


def gate_stream(ticks: DataFrame, symbol_dim: DataFrame) -> DataFrame:
    """Verdict, outcome and baseline of every tick of a stream, one row for each id."""
    units = F.lit(10 ** 8).cast("decimal(9,0)")
    price = lambda c: (F.col(c).cast("decimal(20,0)") / units).cast(PRICE_SQL)
    arrivals = gate.with_threshold(ticks, symbol_dim).select(
        "symbol", "id", (F.col("price") * units).cast("long").alias("price_units"), (F.col("threshold") * 10_000).cast("long").alias("t_units"),
        F.unix_micros("timestamp").alias("ts"), F.unix_micros("created_at").alias("created"))
    judged = arrivals.groupBy("symbol").transformWithStateInPandas(PairGate(), _JUDGED, "append", "none")
    return judged.select("id", "symbol", F.timestamp_micros("ts").alias("timestamp"), price("price_units").alias("price"), "verdict", "outcome",
                         price("baseline_units").alias("baseline_price"))


def start_stream_gate(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      symbol_dim: DataFrame, available_now: bool = True, files_per_batch: int = 1):
    """Start the gate over tick files landing in ``landing_dir``, with outcomes as Parquet in ``out_dir``; returns the StreamingQuery."""
    return start_file_sink(gate_stream(file_stream(spark, landing_dir, TICKS, files_per_batch), symbol_dim), out_dir, checkpoint_dir, available_now, few_keys=True)
