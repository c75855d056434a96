"""Updated marts against marts computed anew."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.compare import rows_of
from tillwise.plans import activity, core, refresh
from tillwise.plans.marts import MART_NAMES, mart_builders
from tillwise.sources.store import Run, latest_published
from tillwise.sources.tables import CORE_PRODUCTS, CORE_SALES, read_table


def same_as_anew(run: Run, sales, products) -> None:
    for name, build in mart_builders(sales, products).items():
        assert rows_of(run.read(name).collect()) == rows_of(build().collect()), name


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_updated_marts_equal_a_full_refresh(spark, request, out_dir, tables):
    data_dir = request.getfixturevalue(tables)
    changes = {r.mart: r for r in refresh.marts_incremental_refresh(spark, data_dir, out_dir).collect()}
    staged, sales, products = (read_table(spark, data_dir, t) for t in ("staged_sales", "core_sales", "core_products"))
    added, _ = core.new_fact_rows(staged, sales, core.max_sale_id(sales))
    after = core.upsert_products(products, core.build_products(core.pending(staged)).select("product_id", "category"))
    last = latest_published(spark, f"{out_dir}/marts")
    run = Run(spark, f"{out_dir}/marts", last.rpartition("/")[2])
    same_as_anew(run, sales.unionByName(added), after)
    assert tuple(changes) == MART_NAMES
    for name, build in mart_builders(sales, products).items():
        change = changes[name]
        assert change["rows"] == run.read(name).count() and change["rows"] - change.inserted_rows + change.deleted_rows == build().count()


def test_groups_disappear_and_counts_fall_when_a_product_moves(spark, out_dir):
    def sale(number: int, product: str, customer: str, day: int = 1) -> tuple:
        return (number, f"T{number}", dt.date(2024, 1, day), product, Decimal("2.00"), 1, customer, "cash")

    stored = spark.createDataFrame([sale(1, "a", "x"), sale(2, "b", "y"), sale(3, "c", "x"), sale(4, "new", "z")], CORE_SALES)
    added = spark.createDataFrame([sale(5, "b", "y", 2)], CORE_SALES)
    products = spark.createDataFrame([("a", "A", None), ("b", "B", None), ("c", "B", None)], CORE_PRODUCTS)
    after = spark.createDataFrame([("a", "B", None), ("b", "B", None), ("c", "C", None), ("new", "N", None)], CORE_PRODUCTS)
    before, run, idle = (Run.start(spark, out_dir, "marts") for _ in range(3))
    refresh.write_marts(before, stored, products)
    changes = {name: tuple(counts) for name, *counts in refresh.update_marts(run, before, stored, added, products, after)}
    same_as_anew(run, stored.unionByName(added), after)
    assert changes["monthly_category_revenue"] == (3, 2, 1, 1) and changes["omnichannel_customers"] == (1, 0, 0, 0)
    nothing = refresh.update_marts(idle, run, stored.unionByName(added), added.limit(0), after, after)
    assert all(counts[1:] == [0, 0, 0] for _, *counts in nothing)
    same_as_anew(idle, stored.unionByName(added), after)


def test_repeated_and_missing_transaction_ids_count_once_and_never(spark, out_dir):
    def sale(number: int, transaction: str | None, product: str, customer: str | None, method: str | None, price: str | None = "2.00") -> tuple:
        return (number, transaction, dt.date(2024, 1, number), product, price and Decimal(price), 1, customer, method)

    stored = spark.createDataFrame([
        sale(1, "T1", "a", "x", "cash"), sale(2, "T1", "a", "y", "online"), sale(3, "T1", "b", "x", "cash"), sale(4, None, "a", "x", None),
        sale(5, "T5", "a", None, "online", None), sale(6, "T6", "c", "z", "card", None), sale(7, "T1", "a", "x", "cash")], CORE_SALES)
    added = spark.createDataFrame([sale(8, "T8", "b", "x", "card"), sale(9, "T9", "a", None, "cash")], CORE_SALES)
    products = spark.createDataFrame([("a", "A", None), ("b", "B", None), ("c", "B", None)], CORE_PRODUCTS)
    after = spark.createDataFrame([("a", "A", None), ("b", "A", None), ("c", "C", None)], CORE_PRODUCTS)
    before, run = (Run.start(spark, out_dir, "marts") for _ in range(2))
    refresh.write_marts(before, stored, products)
    same_as_anew(before, stored, products)
    refresh.update_marts(run, before, stored, added, products, after)
    same_as_anew(run, stored.unionByName(added), after)


def test_updates_only_shuffle_what_a_load_touched(spark, out_dir):
    """The stored sums of customers whom a load doesn't touch stay out of its grouping."""
    sales = spark.range(1, 40_001).selectExpr(
        "id AS sale_id", "concat('T', id) AS transaction_id", "DATE '2024-01-01' AS date", "'a' AS product_id", "2.00BD AS price", "1 AS quantity",
        "concat('C', id) AS customer_id", "'cash' AS payment_method")
    products = spark.createDataFrame([("a", "A", None)], CORE_PRODUCTS)
    run = Run.start(spark, out_dir, "marts")
    stored, _ = refresh.write_activity(run, sales, products)
    changes = stored.where("customer_id = 'C7'")
    kept, touched = activity.merged(stored, changes)
    assert kept.count() + touched.count() == 40_000 and touched.count() < 4_000
    assert touched.where("customer_id = 'C7'").first().store_sales == 2
