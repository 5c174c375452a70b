"""Loads and compaction of a table that is kept by date."""

import datetime as dt

import pytest

from tests.compare import bag
from tests.helpers import ticks
from tickflow.schemas import TICKS
from tickflow.session import scratch_dir
from tickflow.sources.dated_files import DatedFiles
from tickflow.sources.store import Store


@pytest.fixture
def table(spark):
    found = DatedFiles(Store(spark, scratch_dir(spark, "dated")), "price_ticks", TICKS)
    for load in range(4):
        rows = [(10 * load + k, "BTCUSDT", 5 + k, 1440 * k) for k in range(load + 1)]
        found.append(ticks(spark, rows + rows[:1]))  # a repeated row stays twice
    return found


def _per_date(table):
    dates = [f.date for f in table.files()]
    return {d: dates.count(d) for d in dates}


def test_compaction_keeps_every_row_and_leaves_one_small_file_a_date(table):
    before = bag(table.read().collect())
    assert sum(before.values()) == 14 and _per_date(table) == {"2026-10-05": 4, "2026-10-06": 3, "2026-10-07": 2, "2026-10-08": 1}
    assert table.compact() == 9
    assert bag(table.read().collect()) == before and set(_per_date(table).values()) == {1}
    generation = table.store.generation("price_ticks")
    assert table.compact() == 0 and table.store.generation("price_ticks") == generation


def test_large_files_stay_as_they_are(table):
    files = table.files()
    assert table.compact(target_size=min(f.size for f in files)) == 0 and table.files() == files


def test_interrupted_compaction_changes_nothing(table, monkeypatch):
    before, files = bag(table.read().collect()), table.files()

    def broken(*_):
        raise OSError("stopped before the new list was published")
    with monkeypatch.context() as m:
        m.setattr(table.store, "_rename", broken)
        with pytest.raises(OSError):
            table.compact()
    assert table.files() == files and bag(table.read().collect()) == before
    assert table.compact() == 9 and bag(table.read().collect()) == before


def test_reads_open_only_the_files_of_the_dates_asked_for(table):
    rows = table.read(["2026-10-08"])
    assert rows.count() == 1 and len(rows.inputFiles()) == 1
    assert rows.first().timestamp.date() == dt.date(2026, 10, 8)
