"""Opening a writable tick store for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tickflow.functions import order_key
from tickflow.schemas import TICKS
from tickflow.session import materialize, scratch_dir
from tickflow.sources.store import Store
from tickflow.sources.tables import table_path


BASELINES = StructType([*(TICKS[c] for c in ("symbol", "id", "price", "timestamp")), StructField("generation", IntegerType())])
#: The baselines of more batches than this are merged into one file.
MOST_BASELINE_BATCHES = 64


def open_store(spark: SparkSession, data_dir: str, store_dir: str | None = None, seed=()) -> Store:
    """A store at ``store_dir`` (a new one under the checkpoint folder if None).

    Tables named in ``seed`` that the store does not hold yet start from the
    table of the same name in ``data_dir``, attached in place (never copied,
    never modified).
    """
    store = Store(spark, store_dir or scratch_dir(spark, "store"))
    for name in seed:
        store.attach(name, table_path(data_dir, name))
    return store


def stored_ticks(store: Store, table: str = "price_ticks") -> DataFrame:
    """All ticks ever loaded into a table, archived ones included: a key that was moved away is still taken."""
    live = store.read(table)
    if table != "price_ticks" or not store.exists("tick_archive"):
        return live
    return live.unionByName(store.read("tick_archive", TICKS).select(live.columns))


def tick_baselines(store: Store) -> DataFrame:
    """(symbol, price, timestamp): the latest stored primary tick of each pair, ties to the smallest id.

    They are kept in a small table with the latest ticks of every batch. Batches that it lacks, whoever loaded
    them, are read and added first, so a load that broke off or
    did not care is made up for, and no one reads all history again.
    """
    gen, known = store.generation("price_ticks"), store.all_batches("baselines")
    newest = order_key("timestamp", id_col="id", id_desc=True)
    latest = lambda rows: rows.groupBy("symbol").agg(*[F.max_by(c, newest).alias(c) for c in ("id", "price", "timestamp")])
    for name, ticks in store.increments("price_ticks").items():
        if name not in known:
            store.append("baselines", latest(ticks).withColumn("generation", F.lit(gen)), name)
    # Rows of a generation that was replaced may be of ticks that are gone.
    current = store.read("baselines", BASELINES).where(F.col("generation") == gen)
    if len(store.batches("baselines")) > MOST_BASELINE_BATCHES:
        store.replace("baselines", latest(current).withColumn("generation", F.lit(gen)).coalesce(1))
        current = store.read("baselines", BASELINES)
    return latest(current).drop("id")


def batch_name(rows: DataFrame, id_col: str) -> str | None:
    """A name for a set of rows, the same whenever they have the same ids; None for no rows."""
    n, least, mark = rows.agg(F.count(F.lit(1)), F.min(id_col), F.bit_xor(F.xxhash64(id_col))).first()
    return f"{least}-{n}-{mark & 0xFFFFFFFFFFFFFFFF:016x}" if n else None


def append_rows(store: Store, table: str, rows: DataFrame) -> int:
    """Append rows that have new ids as a batch named by its contents; returns how many were stored."""
    rows = materialize(rows)
    n, first, mark = rows.agg(F.count(F.lit(1)), F.min("id"), F.bit_xor(F.xxhash64(*rows.columns))).first()
    if n and not store.append(table, rows, f"{first}-{n}-{mark & 0xFFFFFFFFFFFFFFFF:016x}"):
        raise RuntimeError(f"these {n} rows were already appended to {table}")
    return n


__all__ = ["append_rows", "batch_name", "open_store", "materialize", "stored_ticks", "tick_baselines"]
