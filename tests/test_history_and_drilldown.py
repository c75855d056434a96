"""Reports over time and over all levels, against DuckDB, brute force and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same, duck
from tillwise.plans import drilldown, history
from tillwise.plans.marts import sales_channel_summary_query
from tillwise.sources.store import latest_published
from tillwise.sources.tables import CORE_PRODUCTS, CORE_SALES, STAGED_SALES, read_table

CASES = [
    (history.revenue_by_category_at_sale, history.REVENUE_BY_CATEGORY_AT_SALE_SQL),
    (drilldown.customers_by_period, drilldown.CUSTOMERS_BY_PERIOD_SQL),
    (drilldown.sales_subtotals, drilldown.SALES_SUBTOTALS_SQL),
]


@pytest.mark.parametrize("report, sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_matches_sql(spark, request, tables, report, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(report(spark, data_dir), duck(data_dir), sql)


def sale(number: int, day: str, product: str | None, customer: str | None = "c", price: str | None = "1.00") -> tuple:
    return (number, f"T{number}", dt.date.fromisoformat(day), product, price and Decimal(price), 1, customer, "cash")


def test_a_sale_keeps_the_category_of_its_day(spark):
    def staged(load_id: int, day: str, product: str, category: str | None) -> tuple:
        return (load_id, None, day, product, category, None, None, None, None, None, None, None, None, None)

    sales = spark.createDataFrame([sale(1, "2024-01-01", "a"), sale(2, "2024-01-05", "a"), sale(3, "2024-01-06", "a"), sale(4, "2024-02-09", "a", price=None),
                                   sale(5, "2024-01-01", "b"), sale(6, "2024-01-01", None), sale(7, "2024-01-01", "unknown")], CORE_SALES)
    rows = [staged(1, "2024-01-05", "a", " new "), staged(3, "2/1/2024", "a", "newer"), staged(2, "2024-02-01", "a", "no"), staged(9, "2024-02-30", "a", "no"),
            staged(4, "2024-01-02", "b", "late"), staged(5, "2024-02-02", "a", None)]
    products = spark.createDataFrame([("a", "now", None), ("b", "now", None)], CORE_PRODUCTS)
    found = history.revenue_by_past_category(sales, spark.createDataFrame(rows, STAGED_SALES), products).collect()
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert {(r.category, r.month): (r.revenue, r.transactions) for r in found} == {
        ("now", january): (2, 2), ("new", january): (2, 2), ("newer", february): (None, 1)}


def test_new_months_are_added_without_the_old_sales(spark, out_dir):
    products = spark.createDataFrame([("a", "A", None), ("b", "B", None)], CORE_PRODUCTS)
    first = [sale(1, "2024-01-01", "a", "x"), sale(2, "2024-01-01", "a", "y"), sale(3, "2024-03-01", "b", "x"), sale(4, "2024-03-01", "b", None)]
    more = [sale(5, "2024-01-09", "a", "z"), sale(6, "2024-04-01", "a", "y"), sale(7, "2024-04-01", "b", "w"), sale(8, "2024-04-01", "a", None)]
    drilldown.add_customer_months(spark, spark.createDataFrame(first, CORE_SALES), products, out_dir)
    second = drilldown.add_customer_months(spark, spark.createDataFrame(more, CORE_SALES), products, out_dir)
    assert latest_published(spark, second.job_root) == second.folder
    at_once = drilldown.add_customer_months(spark, spark.createDataFrame(first + more, CORE_SALES), products, out_dir + "2")
    found = [sorted(map(tuple, drilldown.customers_in_spans(run.read("months")).collect()), key=str) for run in (second, at_once)]
    assert found[0] == found[1] and len(found[0]) == 3 * 10
    spans = {(c, a.month, b.month): n for c, a, b, n in found[0]}
    assert (spans[None, 1, 4], spans[None, 2, 3], spans["A", 1, 1], spans["A", 2, 3], spans["B", 3, 4]) == (4, 1, 3, 0, 2)


def test_subtotals_count_transactions_with_several_rows_once(spark):
    products = spark.createDataFrame([("a", "A", None), ("b", "B", None)], CORE_PRODUCTS)
    rows = [sale(1, "2024-01-01", "a"), sale(1, "2024-01-02", "b", price=None), sale(1, "2024-01-02", "b", price=None), sale(2, "2024-01-02", "b", None, None)]
    found = {(r.level, r.category): r for r in drilldown.subtotals(spark.createDataFrame(rows, CORE_SALES), products).collect()}
    assert tuple(found["", None])[5:] == (2, 1, 1) and tuple(found["category", "B"])[5:] == (2, None, 1)


def test_members_are_counted_without_repeating_rows_for_levels(spark):
    rows = spark.createDataFrame([("a", None, "x", None, 1), ("a", "2024", "x", None, 1), ("b", None, "x", "p", 2), ("b", None, "x", "p", None)],
                                 "category string, month string, sales_channel string, payment_method string, who int")
    counted = drilldown.different_at_every_level(rows, "who", "n")
    assert "Expand" not in counted._jdf.queryExecution().optimizedPlan().toString()
    # Both are in the total, the channel, the missing month, and that month in the channel.
    assert sorted(r.n for r in counted.collect())[-5:] == [1, 2, 2, 2, 2]


def test_lowest_level_equals_the_channel_mart(spark, sf001):
    level = drilldown.sales_subtotals(spark, sf001).where("level = 'category,month,sales_channel'")
    mart = sales_channel_summary_query(spark, sf001)
    assert sorted(map(tuple, level.select(mart.columns).collect()), key=str) == sorted(map(tuple, mart.collect()), key=str)


def test_level_changes_equal_trying_every_split():
    draw = np.random.default_rng(2)
    for _ in range(60):
        values, penalty = np.round(draw.normal(0, 1, 14) + np.repeat(draw.integers(0, 4, 2), 7), 1), draw.choice([0.0, 0.5, 5.0])

        def cost(starts: tuple[int, ...]) -> float:
            return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(starts, [*starts[1:], 14]))

        splits = [(0, *cuts) for n in range(5) for cuts in combinations(range(3, 12), n) if all(b - a >= 3 for a, b in zip((0, *cuts), cuts))]
        found, least = tuple(history.level_changes(values, penalty, 3)), min(map(cost, splits))
        assert cost(found) == pytest.approx(least)
        assert len(found) == min(len(s) for s in splits if cost(s) < least + 1e-9)


def test_planted_shifts_are_found_through_the_weekly_rhythm(spark, sf001):
    # Made up: sales that double at weekends and change their level twice.
    days = pd.date_range("2024-01-01", periods=300).date.tolist()
    level = lambda i: 100 if i < 100 else 160 if i < 190 else 80
    rows = [("A", day, float(level(i) + 100 * (day.weekday() > 4) + i * 7 % 5)) for i, day in enumerate(days)] + [("B", days[9], 5.0)]
    found = history.sales_levels(spark.createDataFrame(rows, "category string, date date, revenue double"), days[0], days[-1]).collect()
    assert [(r.category, days.index(r.period_start)) for r in sorted(found)] == [("A", 0), ("A", 100), ("A", 190), ("B", 0)]
    levels = history.category_sales_levels(spark, sf001).collect()
    sales = read_table(spark, sf001, "core_sales")
    first, last = sales.selectExpr("min(date)", "max(date)").first()
    for category in {r.category for r in levels}:
        mine = sorted(r for r in levels if r.category == category)
        assert mine[0].period_start == first and mine[-1].period_end == last and mine[0].change is None
        assert all(b.period_start - a.period_end == dt.timedelta(1) and b.change == pytest.approx(b.level - a.level) for a, b in zip(mine, mine[1:]))
