"""Clean-up of ticks that were stored without the gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators import gate, tuning

KEPT, DUPLICATE = "kept", "duplicate"


def judge_stored_ticks(ticks: DataFrame, secondary_ticks: DataFrame, symbol_dim: DataFrame,
                       max_age: dt.timedelta = dt.timedelta(hours=1), limit=1,
                       chunk_rows: int | None = gate.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """What should become of each stored tick: 'kept', 'duplicate' or 'rejected'.

    The ticks go through the gate in time order, as they should have when they
    came in. A drop or spike that the secondary feed confirms (its latest quote is at most ``max_age``
    old and ``limit`` percent away) is a real move: it is accepted and can become the
    baseline, so one jump of the market does not lock its pair out for good.

    ``ticks`` have one row per id. Whether a price is confirmed does not depend
    on the baseline, so it is looked up once, before the walk.
    """
    quoted = tuning.confirm_rejects(
        ticks.select("id", "symbol", "timestamp", "price", F.lit(None).cast("string").alias("verdict"),
                     F.lit(gate.REJECTED).alias("outcome")), secondary_ticks, max_age, limit)
    priced = gate.with_threshold(quoted.withColumn("confirmed", F.col("finding") == "CONFIRMED"), symbol_dim)
    judged = gate.fold_gate(priced, ts_col="timestamp", seq_cols=("id",), confirmed_col="confirmed", chunk_rows=chunk_rows)
    action = (F.when(F.col("outcome") == gate.INSERTED, F.lit(KEPT)).when(F.col("outcome") == gate.SKIPPED, F.lit(DUPLICATE))
              .otherwise(F.lit(gate.REJECTED)))
    return judged.withColumn("action", action).drop("outcome", "streak", "threshold")
