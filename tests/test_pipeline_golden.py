"""The whole run on a ten-row feed with hand-derived results.

The feed rows are made up for this test: two repairs by ratio (T02, T09), two
by product median (T03; T05, whose median 5.005 counts the repeated T01 that
the core load later drops), one unresolved price (T08), a padded category, a
decimal quantity, null tokens and an anonymous sale.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillwise.plans.core import run_pipeline
from tillwise.plans.marts import monthly_category_revenue, payment_method_summary
from tillwise.sources.tables import FEED_FILES, RETAIL_FEED
from tillwise.sources.store import latest_published

HEADER = ("Transaction ID,Customer ID,Category,Item,Price Per Unit,Quantity,Total Spent,Payment Method,"
          "Location,Transaction Date,Discount Applied")
LINES = """T01,C1,Food,P1,10.00,2,20.00,card,Online,2024-01-05,True
T02,C1, Food ,P1,,3,36.00,cash,In-store,2024-01-20,False
T03,C2,Food,P1,N/A,1,,online,Online,2024-02-10,
T04,C2,Drinks,P2,5.00,4.0,20.00,digital,Online,2024-03-01,False
T05,C3,Drinks,P2,$7.00,NULL,14.00,Credit Card,Online,2024-03-15,True
T01,C9,Drinks,P2,5.01,1,5.01,cash,In-store,2024-03-20,False
T06,C4,Food,,8.00,1,8.00,None,In-store,2024-01-31,
T07,,Drinks,P3,3.00,2,6.00,,In-store,2024-03-31,False
T08,C5,Toys,P4,nan,2,,cash,In-store,2024-02-29,False
T09,C5,NA,P5,,3,10.00,cash,In-store,2024-02-01,True"""


def _inputs(spark):
    rows = [tuple(line.split(",")) + ("store_1/sales.csv", i + 2) for i, line in enumerate(LINES.splitlines())]
    feed = spark.createDataFrame(rows, RETAIL_FEED)
    files = spark.createDataFrame([("store_1/sales.csv", dt.datetime(2024, 4, 1, 6), HEADER, 1)], FEED_FILES)
    return feed, files


def test_golden_run(spark, out_dir):
    feed, files = _inputs(spark)
    steps = {r["step"]: r["rows"] for r in run_pipeline(spark, feed, files, out_dir,
                                                         as_of=dt.date(2024, 4, 10)).collect()}
    assert steps["staging"] == 10 and steps["rejected_files"] == 0 and steps["audit"] == 9
    assert steps["products"] == 4 and steps["sales"] == 9 and steps["quarantine"] == 0

    staging_run = latest_published(spark, f"{out_dir}/staging")
    staged = {r["load_id"]: r for r in spark.read.parquet(f"{staging_run}/staging").collect()}
    assert [staged[i]["repair_method"] for i in range(1, 11)] == [
        "original", "ratio", "median", "original", "median", "original", "original", "original",
        "unresolved", "ratio"]
    assert staged[2]["price"] == Decimal("12.000000")
    assert staged[3]["price"] == Decimal("11.000000")
    assert staged[5]["price"] == Decimal("5.005000")
    assert staged[10]["price"] == Decimal("3.333333")
    report = spark.read.parquet(f"{staging_run}/repair_report").first()
    assert tuple(report) == (10, 2, 2, 1)

    core_run = latest_published(spark, f"{out_dir}/core")
    sales = {r["sale_id"]: tuple(r) for r in spark.read.parquet(f"{core_run}/sales").collect()}
    d = dt.date
    assert sales == {
        1: (1, "T01", d(2024, 1, 5), "P1", Decimal("10.00"), 2, "C1", "card"),
        2: (2, "T02", d(2024, 1, 20), "P1", Decimal("12.00"), 3, "C1", "cash"),
        3: (3, "T03", d(2024, 2, 10), "P1", Decimal("11.00"), 1, "C2", "online"),
        4: (4, "T04", d(2024, 3, 1), "P2", Decimal("5.00"), 4, "C2", "digital"),
        5: (5, "T05", d(2024, 3, 15), "P2", Decimal("5.01"), None, "C3", "Credit Card"),
        7: (7, "T06", d(2024, 1, 31), None, Decimal("8.00"), 1, "C4", None),
        8: (8, "T07", d(2024, 3, 31), "P3", Decimal("3.00"), 2, None, None),
        9: (9, "T08", d(2024, 2, 29), "P4", None, 2, "C5", "cash"),
        10: (10, "T09", d(2024, 2, 1), "P5", Decimal("3.33"), 3, "C5", "cash"),
    }
    products = {r["product_id"]: r["category"] for r in spark.read.parquet(f"{core_run}/products").collect()}
    assert products == {"P1": "Food", "P2": "Drinks", "P3": "Drinks", "P4": "Toys"}

    summary = {(r[0], r[1]): (r[2], r[3]) for r in spark.read.parquet(f"{core_run}/monthly_category_revenue").collect()}
    assert summary == {
        ("Food", d(2024, 1, 1)): (Decimal("56.00"), 2), ("Food", d(2024, 2, 1)): (Decimal("11.00"), 1),
        ("Drinks", d(2024, 3, 1)): (Decimal("26.00"), 3), ("Toys", d(2024, 2, 1)): (None, 1),
    }
    retention = {r["cohort"]: (r[1], r[2], r[3], r[4]) for r in
                 spark.read.parquet(f"{core_run}/cohort_retention").collect()}
    assert retention == {d(2024, 1, 1): (3, 2, Decimal("0.0"), 91), d(2024, 2, 1): (2, 2, Decimal("50.0"), 60),
                         d(2024, 3, 1): (1, 1, Decimal("100.0"), 31)}
    omni = {r[0]: (r[1], r[2]) for r in spark.read.parquet(f"{core_run}/omnichannel_customers").collect()}
    assert omni == {"omnichannel": (1, Decimal("20.00")), "online-only": (1, Decimal("20.00")),
                    "offline-only": (2, Decimal("40.00")), "unknown": (1, Decimal("20.00"))}


def test_marts_ignore_unknown_products_and_keep_unpriced_rows(spark):
    sales = spark.createDataFrame(
        [(1, "A", dt.date(2024, 1, 3), "P1", Decimal("2.50"), 2, "C1", "card"),
         (2, "B", dt.date(2024, 1, 9), "PX", Decimal("9.99"), 1, None, "cash"),
         (3, "C", dt.date(2024, 1, 9), "P1", None, 1, None, None)],
        "sale_id bigint, transaction_id string, date date, product_id string, price decimal(10,2), "
        "quantity int, customer_id string, payment_method string")
    products = spark.createDataFrame([("P1", "Food", None)], "product_id string, category string, valid_from timestamp_ntz")
    rows = monthly_category_revenue(sales, products).collect()
    assert [tuple(r) for r in rows] == [("Food", dt.date(2024, 1, 1), Decimal("5.00"), 2)]
    pay = {r[0]: (r[2], r[3]) for r in payment_method_summary(sales).where(F.col("month").isNotNull()).collect()}
    assert pay == {"card": (1, Decimal("5.00")), "cash": (1, Decimal("9.99"))}
