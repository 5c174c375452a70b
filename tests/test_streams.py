"""Streaming jobs: results independent of micro-batch boundaries and of a restart."""

import datetime as dt
import os
import uuid

import pytest
from tickflow.plans.context import Tables
from tickflow.plans.loads import secondary_batch
from tickflow.session import checkpoint_root


def _land(df, order, root, n_files):
    """Write arrival-ordered files with increasing modification times; return their paths."""
    rows = df.orderBy(*order).collect()
    paths = []
    size = max(1, -(-len(rows) // n_files))
    for k in range(n_files):
        chunk = rows[k * size:(k + 1) * size]
        if not chunk:
            continue
        d = f"{root}/staged/{k:03d}"
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(d)
        part = [f for f in os.listdir(d) if f.startswith("part-")][0]
        paths.append(f"{d}/{part}")
    return paths


def _release(paths, landing, start):
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths):
        dst = f"{landing}/{start + i:04d}.parquet"
        os.rename(p, dst)
        os.utime(dst, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def _scratch(spark, name):
    """A new folder under the test session's (local) checkpoint directory."""
    root = checkpoint_root(spark)
    root = root[len("file:"):] if root.startswith("file:") else root
    return f"{root}/{name}-{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return Tables(spark, sf0001)


def test_quotes_are_parsed_once_for_each_poll(spark, tables):
    ticks = secondary_batch(tables.landed_polls, tables.symbol_dim)
    assert ticks._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1
