"""Reports for tuning the anomaly gate: other thresholds, and a second opinion on rejected prices."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.functions import ratio_half_up
from tickflow.operators import gate
from tickflow.operators.spread import DIFF_PCT
from tickflow.schemas import THRESHOLD

CANDIDATES = ("0.05", "0.10", "0.15", "0.20", "0.25", "0.30")


def threshold_backtest(price_ticks: DataFrame, symbol_dim: DataFrame, candidates=CANDIDATES,
                       chunk_rows: int | None = gate.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per pair and candidate threshold, how many verdicts of the replayed history would change.

    Each threshold is replayed on its own, as baselines follow from the verdicts
    made under it. One pass over a pair's ticks makes all replays, the one under its current threshold included, so a
    tick's verdicts come together and are counted where they are made.
    """
    tried = list(dict.fromkeys(Decimal(str(c)).quantize(Decimal("0.0001"), ROUND_HALF_UP) for c in candidates))
    ticks = gate.with_threshold(price_ticks.dropDuplicates(["id"]).select("id", "symbol", "price", "timestamp"),
                                symbol_dim)
    judged = gate.fold_gate(ticks, ts_col="timestamp", seq_cols=("id",), chunk_rows=chunk_rows, tried=[int(t.scaleb(4)) for t in tried])
    # Few combinations of verdicts occur, so ticks are counted by combination first.
    seen = judged.groupBy("symbol", F.col("threshold").alias("current_threshold"), "verdicts").agg(F.count(F.lit(1)).alias("n"))
    candidate = F.explode(F.array(*[F.struct(F.lit(t).cast(THRESHOLD).alias("threshold"), F.col("verdicts")[k].alias("verdict")) for k, t in enumerate(tried, 1)]))
    now, then = F.col("verdicts")[0], F.col("_then.verdict")
    rejected_now, rejected_then = now != 0, then != 0
    ticks_where = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return seen.withColumn("_then", candidate).groupBy("symbol", F.col("_then.threshold").alias("threshold"), "current_threshold").agg(
        F.sum("n").alias("ticks"),
        ticks_where(rejected_now).alias("current_rejected"),
        ticks_where(rejected_then).alias("rejected"),
        ticks_where(~rejected_now & rejected_then).alias("newly_rejected"),
        ticks_where(rejected_now & ~rejected_then).alias("newly_accepted"),
        ticks_where(now != then).alias("changed"))


def confirm_rejects(history: DataFrame, secondary_ticks: DataFrame, max_age: dt.timedelta = dt.timedelta(hours=1),
                    limit=1) -> DataFrame:
    """Each rejected tick with the secondary quote in force at its time, and whether that confirms the price.

    The quote is the pair's latest at or before the tick, ties to the smallest
    id, if at most ``max_age`` old. It therefore lies in the tick's stretch of
    ``max_age`` or the one before: quotes are put into their own and the next
    stretch, and no window is longer than two of them.
    """
    age = max_age // dt.timedelta(microseconds=1)
    width = max(age, 1)
    micros = F.unix_micros("timestamp")
    stretch = F.floor(micros / F.lit(width)).cast("long")
    rejects = history.where(F.col("outcome") == gate.REJECTED).select(
        "symbol", stretch.alias("_stretch"), micros.alias("_at"), F.lit(1).alias("_kind"), "id", "timestamp", "price",
        "verdict", F.lit(None).cast("struct<price:decimal(18,8),timestamp:timestamp>").alias("_quote"))
    quotes = secondary_ticks.select(
        "symbol", F.explode(F.array(stretch, stretch + 1)).alias("_stretch"), micros.alias("_at"),
        F.lit(0).alias("_kind"), "id", "timestamp", "price", F.lit(None).cast("string").alias("verdict"),
        F.struct("price", "timestamp").alias("_quote"))
    wanted = rejects.select("symbol", "_stretch").distinct()
    both = quotes.join(wanted, ["symbol", "_stretch"], "left_semi").unionByName(rejects)
    before = (Window.partitionBy("symbol", "_stretch").orderBy("_at", "_kind", F.col("id").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (both.withColumn("_quote", F.last("_quote", ignorenulls=True).over(before)).where(F.col("_kind") == 1)
             .withColumn("_quote", F.when(F.col("_at") - F.unix_micros("_quote.timestamp") <= age, F.col("_quote"))))
    price, quote = F.col("price"), F.col("_quote.price")
    diff = F.abs(price - quote).cast("decimal(19,8)")
    out = found.withColumn("diff_pct", ratio_half_up(diff * 100, price, 4, DIFF_PCT))
    finding = (F.when(F.col("_quote").isNull(), F.lit("NO_QUOTE"))
               .when((price > 0) & (F.col("diff_pct") <= F.lit(limit)), F.lit("CONFIRMED"))
               .otherwise(F.lit("CONTRADICTED")))
    return out.select("id", "symbol", "timestamp", "price", "verdict", quote.alias("quote_price"),
                      F.col("_quote.timestamp").alias("quote_ts"), "diff_pct", finding.alias("finding"))
