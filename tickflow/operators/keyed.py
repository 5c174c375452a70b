"""Keyed writes expressed as joins: insert-if-absent, strict append, id assignment, bar merge.

These operators only compute what a write should contain; ``sources.store``
performs the write. Key checks are joins against the stored keys (Spark
turns the smaller side into a broadcast or adds a runtime Bloom filter when
it can), and "first write wins" inside a batch is a rank over the key, whose
groups hold only the rows that share one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.operators.ordering import with_position
from tickflow.schemas import BAR_MEASURES
from tickflow.session import materialize

TICK_KEY = ("symbol", "timestamp")


def flag_stored(batch: DataFrame, stored: DataFrame, keys=TICK_KEY, name: str = "_stored") -> DataFrame:
    """Add a boolean ``name``: whether the stored table already holds the row's key."""
    stored_keys = stored.select(*keys).dropDuplicates(list(keys)).withColumn(name, F.lit(True))
    return (batch.join(stored_keys, list(keys), "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


def within_times(stored: DataFrame, batch: DataFrame, batch_time: str = "timestamp") -> DataFrame:
    """The stored ticks in the time range of ``batch``: only they can share its keys.

    The range reaches the scan as two literals, so files of other times are not read.
    """
    low, high = batch.agg(F.unix_micros(F.min(batch_time)), F.unix_micros(F.max(batch_time))).first()
    if low is None:
        return stored.where(F.lit(False))
    return stored.where(F.col("timestamp").between(F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high))))


def first_in_batch(batch: DataFrame, order, keys=TICK_KEY, name: str = "_first") -> DataFrame:
    """Add a boolean ``name``: whether the row is the earliest of its key in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return batch.withColumn(name, F.row_number().over(w) == 1)


def insert_if_absent(batch: DataFrame, stored: DataFrame, order, keys=TICK_KEY) -> DataFrame:
    """Outcome per batch row: 'inserted' if its key is new to the table and to earlier batch rows."""
    flagged = first_in_batch(flag_stored(batch, stored, keys), order, keys)
    outcome = F.when(~F.col("_stored") & F.col("_first"), F.lit("inserted")).otherwise(F.lit("skipped"))
    return flagged.withColumn("outcome", outcome).drop("_stored", "_first")


def duplicate_keys(batch: DataFrame, stored: DataFrame, keys=TICK_KEY) -> DataFrame:
    """Add ``_dup``: the key is already stored or occurs on another batch row."""
    w = Window.partitionBy(*keys)
    flagged = flag_stored(batch, stored, keys).withColumn("_n", F.count(F.lit(1)).over(w))
    return flagged.withColumn("_dup", F.col("_stored") | (F.col("_n") > 1)).drop("_stored", "_n")


def max_id(stored: DataFrame) -> Column:
    """The largest stored id as a one-row frame's column (0 for an empty table)."""
    return F.coalesce(F.max("id"), F.lit(0).cast("long"))


def assign_ids(batch: DataFrame, stored: DataFrame, *order, name: str = "id") -> DataFrame:
    """Give each batch row a distinct id above every stored id, dense in ``order``.

    The same batch and stored table give every row the same id again.
    """
    top = stored.agg(max_id(stored).alias("_max"))
    positioned = with_position(batch, *order, name="_pos")
    return (positioned.crossJoin(F.broadcast(top))
            .withColumn(name, (F.col("_max") + F.col("_pos")).cast("long"))
            .drop("_max", "_pos"))


def merge_bars(stored: DataFrame, batch: DataFrame, now: Column, every: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge recomputed daily bars into the stored bars by (symbol, date).

    Returns (merged table, one row per batch bar with action and id). A
    matched bar takes the batch measures and ``now`` as updated_at and keeps
    its id and created_at; a new key gets a fresh id above every stored id;
    stored bars without a batch row are kept as they are. If ``stored`` is only
    the part of the table that the batch touches, ``every`` is the whole of it.
    """
    keys = ["symbol", "date"]
    b = materialize(batch).select(*keys, *[F.col(m).alias(f"_b_{m}") for m in BAR_MEASURES]).withColumn("_in_batch", F.lit(True))
    joined = stored.join(b, keys, "full_outer")
    matched = F.col("_in_batch") & F.col("id").isNotNull()
    new = F.col("_in_batch") & F.col("id").isNull()
    top = (stored if every is None else every).agg(max_id(stored).alias("_max"))
    fresh = with_position(joined.where(new).select(*keys), F.col("symbol"), F.col("date"), name="_pos")
    fresh = fresh.crossJoin(F.broadcast(top)).select(*keys, (F.col("_max") + F.col("_pos")).alias("_new_id"))
    j = joined.join(fresh, keys, "left")
    cols = [F.coalesce(F.col("id"), F.col("_new_id")).alias("id"), *[F.col(k) for k in keys]]
    for m in BAR_MEASURES:
        cols.append(F.when(F.coalesce(F.col("_in_batch"), F.lit(False)), F.col(f"_b_{m}")).otherwise(F.col(m)).alias(m))
    cols.append(F.when(new, now).otherwise(F.col("created_at")).alias("created_at"))
    cols.append(F.when(F.coalesce(F.col("_in_batch"), F.lit(False)), now).otherwise(F.col("updated_at")).alias("updated_at"))
    action = F.when(matched, F.lit("updated")).when(new, F.lit("inserted"))
    # Both results come from one frame: the bars are computed once, and both see the same ids.
    merged = materialize(j.select(*cols, action.alias("action")))
    return merged.drop("action"), merged.where(F.col("action").isNotNull())


def dedup_keep_first(ticks: DataFrame, keys=TICK_KEY) -> DataFrame:
    """One row per key: the smallest id (exact copies collapse too)."""
    w = Window.partitionBy(*keys).orderBy(F.col("id").asc())
    return ticks.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
