"""What loads leave in the store, on enough rows to be cut into several partitions."""

import pytest
from pyspark.sql import functions as F

from tickflow.operators.ordering import with_position
from tickflow.plans import loads
from tickflow.plans.stores import open_store
from tickflow.session import scratch_dir
from tickflow.sources.store import Store


def test_positions_of_many_wide_rows(spark):
    rows = spark.range(200_000).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 8).alias("wide"))
    out = with_position(rows, F.col("id")).agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(out) == (200_000, 200_000, 1, 200_000)


@pytest.mark.parametrize("job, table", [(loads.insert_if_absent, "price_ticks")])
def test_stored_rows_are_those_reported(spark, sf01, job, table):
    root = scratch_dir(spark, "stored")
    before = open_store(spark, sf01, root, seed=(table,)).read(table).count()
    out = job(spark, sf01, store_dir=root)
    inserted = out.where("outcome = 'inserted'").count() if "outcome" in out.columns else out.agg(F.sum("records_inserted")).first()[0]
    ticks = Store(spark, root).read(table)
    assert inserted > 10_000 and ticks.count() == before + inserted
    again = job(spark, sf01, store_dir=root)
    assert (again.where("outcome = 'inserted'").count() if "outcome" in again.columns else again.count()) == 0
    assert Store(spark, root).read(table).count() == before + inserted


def _land(spark, source, folder, upto):
    """A data folder that has only the first polls of another one."""
    for name in ("symbol_dim", "price_ticks", "quality_rejects"):
        spark.read.parquet(f"{source}/{name}.parquet").write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    polls = spark.read.parquet(f"{source}/landed_polls.parquet")
    polls.where(F.col("poll_id") <= upto).write.mode("overwrite").parquet(f"{folder}/landed_polls.parquet")


def test_replaced_table_remembers_its_batches(spark):
    store = Store(spark, scratch_dir(spark, "batches"))
    rows = spark.range(3)
    assert store.append("numbers", rows, "one")
    store.replace("numbers", rows.where("id > 0"))
    assert not store.append("numbers", rows, "one")
    assert store.read("numbers", rows.schema).count() == 2
