"""Codes recorded under several spellings."""

from __future__ import annotations

from tillwise.plans.spellings import several_spellings


def test_finds_misspelled_codes_and_leaves_neighbours_alone(spark):
    # Codes and slips are made up for this test.
    rows = [("product", "SKU-100489", 50), ("product", "sku-100489", 2), ("product", "SKU 1OO489", 1), ("product", "SUK-100489", 1),
            ("product", "SKU-100489", 5), ("product", "SKU-100488", 3), ("product", "SKU-1004890", 3), ("product", "BUNDLE-100489", 4),
            ("customer", "CUST_00004231", 9), ("customer", "cust_4231", 9), ("customer", "CUST_00004230", 1), ("customer", "100489", 1),
            ("customer", "guest", 7), ("customer", None, 7), ("customer", "GUEST", 7), ("customer", "C-0", 1), ("customer", "C-00", 2)]
    got = several_spellings(spark.createDataFrame(rows, "kind string, spelling string, rows long")).collect()
    assert sorted(map(tuple, got)) == [
        ("customer", "C-00", "C-0", 1), ("customer", "CUST_00004231", "cust_4231", 9), ("product", "SKU-100489", "SKU 1OO489", 1),
        ("product", "SKU-100489", "SUK-100489", 1), ("product", "SKU-100489", "sku-100489", 2)]
