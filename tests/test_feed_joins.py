"""Joining feed lines to the log of deliveries."""

from __future__ import annotations

import datetime as dt

from tillwise.sources.feed import REQUIRED_HEADERS, accepted_feed_rows, delivery_status
from tillwise.sources.tables import FEED_FILES, RETAIL_FEED


def test_feed_is_not_held_in_memory_even_if_it_looks_small(spark, tmp_path):
    # Made-up deliveries: more files than lines, so the feed is the smaller table.
    files = [(f"store_{i}.csv", dt.datetime(2024, 12, 1, i % 24), ",".join(REQUIRED_HEADERS), i) for i in range(300)]
    lines = [tuple([f"T{i}"] + [None] * 10 + [f"store_{i % 2}.csv", i // 2]) for i in range(6)] + [tuple(["T0"] + [None] * 10 + ["store_0.csv", 0])]
    spark.createDataFrame(files, FEED_FILES).write.parquet(f"{tmp_path}/files")
    spark.createDataFrame(lines, RETAIL_FEED).write.parquet(f"{tmp_path}/feed")
    feed, deliveries = spark.read.parquet(f"{tmp_path}/feed"), spark.read.parquet(f"{tmp_path}/files")
    rows = accepted_feed_rows(feed, delivery_status(deliveries)).select("source_file", "source_line", "arrived_at")
    assert sorted((r.source_file, r.source_line) for r in rows.collect()) == [(f"store_{f}.csv", n) for f in (0, 1) for n in range(3)]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildLeft" not in plan
