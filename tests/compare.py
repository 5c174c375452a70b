"""Row-bag comparison between a Spark result and a DuckDB query stating the expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

TABLE_NAMES = ["symbol_dim", "landed_polls", "price_ticks", "secondary_ticks", "quality_rejects",
               "run_log", "daily_bars"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    got = spark_df.select(*cols).collect()
    b_got, b_exp = bag(got), bag(expected)
    missing = b_exp - b_got
    extra = b_got - b_exp
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}")
