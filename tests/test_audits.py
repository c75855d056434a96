"""Audit reports against DuckDB expected-result SQL, and the check of declared keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tillwise.plans import audits

CASES = [
    (audits.resent_sale_corrections, audits.RESENT_SALE_CORRECTIONS_SQL),
    (audits.discount_by_location, audits.DISCOUNT_BY_LOCATION_SQL),
    (audits.missing_quantity_repair, audits.MISSING_QUANTITY_REPAIR_SQL),
    (audits.mart_restatement_report, audits.MART_RESTATEMENT_REPORT_SQL),
    (audits.store_sales_gaps, audits.STORE_SALES_GAPS_SQL),
]


@pytest.mark.parametrize("report, sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_matches_sql(spark, request, tables, report, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(report(spark, data_dir), duck(data_dir), sql)


def test_broken_keys_lists_each_repeated_value(spark):
    staging = spark.createDataFrame([(1,), (2,), (2,), (2,), (None,), (None,)], "load_id long")
    products = spark.createDataFrame([("a",), ("A",), ("a ",)], "product_id string")
    sales = spark.createDataFrame([(10**12, "t"), (10**12, "u"), (3, "t")], "sale_id long, transaction_id string")
    found = audits.broken_keys({"staging": staging, "products": products, "sales": sales}).collect()
    assert sorted(tuple(r) for r in found) == [
        ("raw_sales_pkey", "2", 3), ("sales_pkey", "1000000000000", 2), ("sales_transaction_id_key", "t", 2)]
