"""Queries whose output is not fully fixed, checked by their laws against exact results."""

from __future__ import annotations

import math

from tests.compare import duck
from tillwise.plans import approx, models
from tillwise.plans.marts import monthly_category_revenue_query


def test_approx_distinct_customers_within_five_percent(spark, odd):
    got = {(r[0], r[1]): r[2] for r in approx.approx_distinct_customers_by_month(spark, odd).collect()}
    exact = dict(((c, m), n) for c, m, n in duck(odd).sql(
        "SELECT p.category, date_trunc('month', s.date)::DATE, count(DISTINCT s.customer_id) "
        "FROM core_sales s JOIN core_products p ON s.product_id = p.product_id GROUP BY 1, 2").fetchall())
    keys = {(r[0], r[1]) for r in monthly_category_revenue_query(spark, odd).collect()}
    assert set(got) == keys
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def _rank_ok(values, v, k):
    e = max(1, math.ceil(0.01 * len(values)))
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= k - 1 + e and at_or_below >= k - e


def test_approx_median_and_quantiles_rank_bounds(spark, sf001):
    prices: dict = {}
    for pid, price in duck(sf001).sql("SELECT product_id, price FROM core_sales "
                                     "WHERE product_id IS NOT NULL AND price IS NOT NULL").fetchall():
        prices.setdefault(pid, []).append(price)
    for r in approx.approx_product_median_price(spark, sf001).collect():
        vals = prices[r["product_id"]]
        assert r["rows"] == len(vals)
        assert _rank_ok(vals, r["approx_median"], math.ceil(len(vals) / 2))
    amounts: dict = {}
    for cat, amount in duck(sf001).sql(
            "SELECT p.category, s.price * s.quantity FROM core_sales s JOIN core_products p "
            "ON s.product_id = p.product_id WHERE s.price IS NOT NULL AND s.quantity IS NOT NULL").fetchall():
        amounts.setdefault(cat, []).append(amount)
    for r in approx.approx_line_amount_quantiles(spark, sf001).collect():
        vals = amounts[r["category"]]
        assert r["lines"] == len(vals)
        for p, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            assert _rank_ok(vals, r[col], math.ceil(p * len(vals)))


def test_heavy_hitters(spark, sf001):
    counts = dict(duck(sf001).sql("SELECT product_id, count(*) FROM core_sales "
                                  "WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in approx.approx_top_products(spark, sf001).collect()}
    assert {p for p, c in counts.items() if c >= 0.005 * n} <= set(got)
    for p, est in got.items():
        assert counts[p] >= 0.004 * n and abs(est - counts[p]) <= 0.001 * n


def test_kmeans_segments_are_a_fixed_point(spark, sf001):
    rows = models.customer_segments_kmeans(spark, sf001).collect()
    feats = ("f_recency", "f_frequency", "f_monetary")
    segs = {r["segment"] for r in rows}
    assert segs == {0, 1, 2, 3, 4}
    centers = {s: [sum(r[f] for r in rows if r["segment"] == s) / sum(1 for r in rows if r["segment"] == s)
                   for f in feats] for s in segs}
    for r in rows:
        d = {s: sum((r[f] - c[i]) ** 2 for i, f in enumerate(feats)) for s, c in centers.items()}
        assert d[r["segment"]] <= min(d.values()) * (1 + 1e-6) + 1e-12


def test_stratified_sample_is_reproducible(spark, sf001):
    a = approx.stratified_sales_sample(spark, sf001).select("sale_id").collect()
    b = approx.stratified_sales_sample(spark, sf001).select("sale_id").collect()
    assert sorted(a) == sorted(b) and len(a) > 0
