"""Order-insensitive comparison of a Spark result with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("retail_feed", "feed_files", "staged_sales", "core_products", "core_sales")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns], (
        spark_df.columns, rel.columns)
    expected = rows_of(rel.fetchall())
    got = rows_of(tuple(r) for r in spark_df.collect())
    assert len(got) == len(expected), (len(got), len(expected))
    diff = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diff, diff[:5]
