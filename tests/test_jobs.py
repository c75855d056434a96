"""What jobs write and what they leave alone: partial failures, appended rows, raw files, samples."""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tillwise.plans import core, marts
from tillwise.plans.approx import stratified_sales_sample
from tillwise.plans.landings import load_landed_files
from tillwise.plans.marts import with_category
from tillwise.plans.models import FEATURES, category_demand_forecast, kmeans_segments, product_copurchase_pairs, segment_changes
from tillwise.operators.rules import FACT_COLUMNS, type_staged
from tillwise.sources.feed import REQUIRED_HEADERS
from tillwise.sources.store import default_root, latest_published, list_dirs, read_published
from tillwise.sources.tables import read_table


def test_a_failing_mart_leaves_the_others_written(spark, odd, out_dir, monkeypatch):
    core.refresh_marts(spark, odd, out_dir)
    before = latest_published(spark, f"{out_dir}/marts")

    def broken(*_):
        raise ValueError("no such column")

    monkeypatch.setattr(marts, "cohort_retention", broken)
    with pytest.raises(RuntimeError, match="cohort_retention: no such column"):
        core.refresh_marts(spark, odd, out_dir)
    failed = max(list_dirs(spark, f"{out_dir}/marts"))
    assert len(list_dirs(spark, f"{out_dir}/marts/{failed}")) == 6
    assert latest_published(spark, f"{out_dir}/marts") == before


def test_incremental_load_appends_only_new_rows(spark, odd, out_dir):
    staged, sales, products = (read_table(spark, odd, t) for t in ("staged_sales", "core_sales", "core_products"))
    run = core.load_core_incremental(spark, staged, sales, products, out_dir)
    stored = {r.transaction_id for r in sales.collect()}
    valid = type_staged(staged.where("is_processed = false")).where(F.size("violations") == 0)
    want = {}
    for row in sorted(valid.collect(), key=lambda r: r.load_id):
        if row.transaction_id not in stored:
            want.setdefault(row.transaction_id, row.load_id)
    added = spark.read.parquet(run.path("sales")).collect()
    top = max(r.sale_id for r in sales.collect())
    assert {r.transaction_id: r.sale_id - top for r in added} == want
    published = read_published(spark, latest_published(spark, f"{out_dir}/core"), "sales")
    assert published.count() == len(stored) + len(want)
    again = core.load_core_incremental(spark, core.with_updates(staged, run.read("staging")), published, run.read("products"), out_dir)
    assert spark.read.parquet(again.path("sales")).count() == 0
    assert rows_of(again.read("sales").collect()) == rows_of(published.select(*FACT_COLUMNS).collect())


def test_default_root_is_the_same_in_every_session(spark):
    # Spark's own checkpoint folder has a new name in each session.
    assert spark.sparkContext.getCheckpointDir().rpartition("/")[2] not in default_root(spark)


def test_csv_files_are_read_by_their_own_header(spark, out_dir):
    # Made up for this test: till exports with reordered, quoted, unknown and missing headers and broken lines.
    names = list(REQUIRED_HEADERS)
    row = dict(zip(names, ["T1", "C1", "Bakery", "SKU-1", "", "2", "5.00", "cash", 'Note, "quoted"\r\nsecond line', "2024-12-01", "True"]))

    def text(header: list[str], rows: list[list[str]], end: str = "\r\n") -> str:
        out = io.StringIO()
        csv.writer(out, lineterminator=end).writerows([header, *rows])
        return out.getvalue()

    backwards = ["Unknown", *reversed(names)]
    files = [
        ("a", 1, text(backwards, [["?", *[row[n] for n in reversed(names)]]])),
        ("b", 2, text(names, [["T2", "C2"], [*row.values(), "one too many"], list(row.values())], "\n").rstrip("\n") + "\n\n"),
        ("c", 3, text(names[1:], [list(row.values())[1:]])), ("d", 4, ",".join(names)), ("e", 5, ""), ("a", 6, text(names, [list(row.values())])),
    ]
    landed = spark.createDataFrame([(f, dt.datetime(2025, 1, day), c) for f, day, c in files], "source_file string, arrived_at timestamp_ntz, content string")
    run = load_landed_files(spark, landed, out_dir)
    loaded = {(r.source_file, r.source_record): r for r in run.read("staging").collect()}
    assert sorted((r.load_id, *key) for key, r in loaded.items()) == [(1, "a", 1), (2, "b", 1), (3, "b", 3)]
    assert loaded["a", 1].location == row["Location"] and float(loaded["a", 1].price) == 2.5 and loaded["a", 1].repair_method == "ratio"
    assert loaded["b", 1].customer_id == "C2" and loaded["b", 1].date is None
    assert [(r.source_file, r.source_record) for r in run.read("long_records").collect()] == [("b", 2)]
    assert [(r.source_file, r.source_record) for r in run.read("short_records").collect()] == [("b", 1)]
    skipped = {(r.source_file, r.arrived_at.day): r.status for r in run.read("skipped_files").collect()}
    assert skipped == {("a", 6): "repeated_delivery", ("c", 3): "rejected_missing_columns", ("e", 5): "rejected_missing_columns"}


def test_sample_has_every_stratum_and_adds_up(spark, sf001):
    sample = stratified_sales_sample(spark, sf001)
    got = {(r.category, r.month): (r.rows, r.total) for r in sample.groupBy("category", "month").agg(
        F.sum("weight").alias("total"), F.first("stratum_rows").alias("rows")).collect()}
    sales = with_category(read_table(spark, sf001, "core_sales"), read_table(spark, sf001, "core_products"))
    want = {(r[0], r[1]): r[2] for r in sales.groupBy("category", F.trunc("date", "month")).count().collect()}
    assert {k: rows for k, (rows, _) in got.items()} == want
    assert all(total == pytest.approx(rows) for rows, total in got.values())


def test_segments_settle_or_fail(spark, monkeypatch):
    points = [(str(i), float(i % 7), float(i % 5), float(i * i % 11)) for i in range(200)]
    table = spark.createDataFrame(points, ["customer_id", *FEATURES])
    assert kmeans_segments(table).select("segment").distinct().count() == 5
    assert {r.segment for r in kmeans_segments(table.limit(1)).collect()} == {0}
    monkeypatch.setattr("tillwise.plans.models.MOST_ROUNDS", 0)
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans_segments(table)


def test_large_equal_baskets_give_each_pair_once(spark, tmp_path):
    rows = [(f"C{c}", dt.date(2024, 1, 1), f"P{p:02d}") for c in range(3) for p in range(40)] + [("C9", dt.date(2024, 1, 2), "P00")]
    table = spark.createDataFrame(rows, "customer_id string, date date, product_id string").select(
        F.monotonically_increasing_id().alias("sale_id"), F.lit("t").alias("transaction_id"), "date", "product_id",
        F.lit(1).cast("decimal(10,2)").alias("price"), F.lit(1).alias("quantity"), "customer_id", F.lit("cash").alias("payment_method"))
    table.write.parquet(str(tmp_path / "core_sales.parquet"))
    pairs = product_copurchase_pairs(spark, str(tmp_path)).collect()
    assert sorted((r.product_a, r.product_b) for r in pairs) == list(itertools.combinations([f"P{p:02d}" for p in range(40)], 2))
    assert {(r.baskets, r.customers, r.support_pct) for r in pairs} == {(3, 3, 75.0)}


def test_forecasts_cover_the_same_months(spark, sf001):
    months = {}
    for row in category_demand_forecast(spark, sf001).collect():
        months.setdefault(row.category, set()).add(row.month)
    assert len({frozenset(m) for m in months.values()}) == 1


def test_segments_of_two_dates_are_matched(spark, sf001):
    sales = read_table(spark, sf001, "core_sales")
    same = segment_changes(sales, "2024-12-10", "2024-12-10").collect()
    assert same and not any(r.changed for r in same)
    new = sales.limit(1).withColumns({"customer_id": F.lit("new"), "date": F.lit(dt.date(2024, 12, 1))})
    sales = sales.unionByName(new)
    moved = segment_changes(sales, "2024-09-10", "2024-12-10").collect()
    assert len(moved) == sales.where("customer_id is not null and date <= '2024-12-10'").select("customer_id").distinct().count()
    assert {r.changed for r in moved} == {True, False, None} and all((r.changed is None) == (r.segment_before is None) for r in moved)
    known = [r for r in moved if r.changed is not None]
    assert sum(r.changed for r in known) < len(known) / 2
