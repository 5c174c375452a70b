"""What a store keeps from load to load: bars by day, baselines, archived keys, and streams that begin anew."""

import datetime as dt

from tests.compare import bag
from tickflow.plans import archive, loads
from tickflow.session import scratch_dir
from tickflow.sources.store import Store


def test_upsert_writes_only_its_days(spark, sf0001):
    root, day = scratch_dir(spark, "bars"), dt.date(2026, 10, 20)
    loads.upsert_daily_summary(spark, sf0001, [day], store_dir=root)
    store = Store(spark, root)
    before, parts = store.read("daily_bars").collect(), store.parts("daily_bars")
    other = day + dt.timedelta(days=1)
    loads.upsert_daily_summary(spark, sf0001, [other], store_dir=root)
    after = store.parts("daily_bars")
    assert {d for d in after if after[d] != parts.get(d)} == {str(other)}
    rows = lambda found: bag(r for r in found if r.date != other)
    assert rows(store.read("daily_bars").collect()) == rows(before)
    assert store.read("daily_bars").select("id").distinct().count() == store.read("daily_bars").count()


def test_archived_ticks_are_not_loaded_again(spark, sf0001):
    root = scratch_dir(spark, "reload")
    assert not loads.insert_if_absent(spark, sf0001, root).where("outcome = 'inserted'").isEmpty()
    store = Store(spark, root)
    archive.archive_ticks(store, dt.timedelta(days=1))
    live = store.read("price_ticks").count()
    assert store.read("tick_archive", archive.ARCHIVED).count() > live
    assert loads.insert_if_absent(spark, sf0001, root).where("outcome = 'inserted'").isEmpty()
    assert store.read("price_ticks").count() == live
