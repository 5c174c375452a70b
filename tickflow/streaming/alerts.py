"""Divergence alerts: watch both price feeds as they arrive and report when they disagree.

Each pair keeps the newest price of either feed and its open alert in Spark's state
store. An arrival may change the percentage between the two prices; an alert opens when it rises above
the limit and closes when it is back at or below it. Arrivals count in the order
(created_at, primary before secondary, id), so alerts depend neither on how
they split into micro-batches nor on stops and restarts.

A micro-batch writes the alerts that it opened, raised or closed.
``read_alerts`` puts these reports together, one row for each alert.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickflow.operators.spread import DIFF_PCT, DIVERGENCE_LIMIT
from tickflow.schemas import PRIMARY_SOURCE, SECONDARY_SOURCE, TICKS
from tickflow.sources.tables import primary_ticks
from tickflow.streaming.common import file_stream, start_file_sink

_REPORT = f"symbol string, alert_no long, opened long, closed long, max_diff_pct {DIFF_PCT}"
REPORTS = f"symbol string, alert_no long, opened_at timestamp, closed_at timestamp, max_diff_pct {DIFF_PCT}"


def both_feeds(price_ticks: DataFrame, secondary_ticks: DataFrame) -> DataFrame:
    """The ticks of both feeds as one table, as the stream expects them: ``source`` tells the feed and is never null."""
    secondary = secondary_ticks.withColumn("source", F.lit(SECONDARY_SOURCE))
    return primary_ticks(price_ticks).select(TICKS.fieldNames()).unionByName(secondary.select(TICKS.fieldNames()))


def _percent(primary: int, secondary: int) -> Decimal:
    """Difference in percent of the primary price, rounded half away from zero to four places."""
    size = (2 * abs(primary - secondary) * 1_000_000 + abs(primary)) // (2 * abs(primary))
    return Decimal(size if primary > 0 else -size).scaleb(-4)


class PairAlerts(StatefulProcessor):
    """The alerts of one pair. Prices are whole units of 1e-8, times are microseconds."""

    def __init__(self, limit: Decimal):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getMapState("held", "secondary boolean", "units long, ts long")
        self.alert = handle.getValueState("alert", f"number long, open boolean, opened long, highest {DIFF_PCT}")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(rows)).sort_values(["created", "secondary", "id"])
        held = {side: tuple(self.held.getValue((side,))) for side in (False, True) if self.held.containsKey((side,))}
        number, is_open, opened, highest = self.alert.get() if self.alert.exists() else (0, False, 0, Decimal(0))
        reports: dict[int, tuple] = {}
        for created, side, units, ts in arrived[["created", "secondary", "units", "ts"]].itertuples(index=False, name=None):
            if side not in held or ts > held[side][1]:
                held[side] = (int(units), int(ts))
            if len(held) < 2 or held[False][0] == 0:
                continue
            percent = _percent(held[False][0], held[True][0])
            if percent > self.limit:
                if not is_open:
                    number, is_open, opened, highest = number + 1, True, int(created), percent
                highest = max(highest, percent)
                reports[number] = (number, opened, None, highest)
            elif is_open:
                is_open = False
                reports[number] = (number, opened, int(created), highest)
        for side, newest in held.items():
            self.held.updateValue((side,), newest)
        self.alert.update((number, is_open, opened, highest))
        if reports:
            numbers, begins, ends, most = zip(*reports.values())
            yield pd.DataFrame({"symbol": key[0], "alert_no": numbers, "opened": begins, "closed": pd.array(ends, dtype="Int64"), "max_diff_pct": most})

    def close(self) -> None:
        pass


def alert_stream(ticks: DataFrame, limit=DIVERGENCE_LIMIT) -> DataFrame:
    """Reports of the alerts that each micro-batch changed. Ticks without a pair, price or time change nothing."""
    arrivals = ticks.where("symbol is not null and price is not null and timestamp is not null").select(
        "symbol", "id", F.unix_micros("created_at").alias("created"), (F.col("source") != PRIMARY_SOURCE).alias("secondary"),
        (F.col("price") * F.lit(10 ** 8).cast("decimal(9,0)")).cast("long").alias("units"), F.unix_micros("timestamp").alias("ts"))
    reports = arrivals.groupBy("symbol").transformWithStateInPandas(PairAlerts(Decimal(str(limit))), _REPORT, "append", "none")
    return reports.select("symbol", "alert_no", F.timestamp_micros("opened").alias("opened_at"), F.timestamp_micros("closed").alias("closed_at"), "max_diff_pct")


def start_stream_alerts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, limit=DIVERGENCE_LIMIT,
                        available_now: bool = True, files_per_batch: int = 1):
    """Start the alerts over files of both feeds (see ``both_feeds``) landing in ``landing_dir``; reports go to ``out_dir``."""
    return start_file_sink(alert_stream(file_stream(spark, landing_dir, TICKS, files_per_batch), limit), out_dir, checkpoint_dir, available_now)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alert, as of its last report; ``closed_at`` is null while it is open."""
    return spark.read.schema(REPORTS).parquet(out_dir).groupBy("symbol", "alert_no").agg(
        F.min("opened_at").alias("opened_at"), F.max("closed_at").alias("closed_at"), F.max("max_diff_pct").alias("max_diff_pct"))
