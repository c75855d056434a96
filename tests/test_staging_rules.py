"""Typing and rule checks of staged rows, on hand-built rows including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillwise.operators.rules import legacy_price, legacy_quantity, type_staged, violation_rows
from tillwise.sources.tables import STAGED_SALES

ROWS = [
    # load_id, transaction_id, date, price, quantity
    (1, "T1", "2024-02-29", "10.005", "2"),
    (2, None, "2024-02-30", "$7.00", "2 pcs"),
    (3, "T3", None, "-5", "2.5"),
    (4, "T4", "12/31/2024", "0.004", "-1"),
    (5, "T5", "2024", "100000000", "4.0"),
    (6, "T6", "2024-12-03 00:00:00", "99999999.995", "1e1"),
    (7, "T7", "31.12.2024", None, None),
    (8, "T8", "2024-1-5", "1e-3", "0"),
]


def _staged(spark):
    full = [(lid, t, d, "P1", "Food", p, q, "C1", "cash", dt.datetime(2025, 1, 1), False, None, None, None)
            for lid, t, d, p, q in ROWS]
    return spark.createDataFrame(full, STAGED_SALES)


def test_violations(spark):
    got = {(r["load_id"], r["rule"], r["raw_value"]) for r in violation_rows(type_staged(_staged(spark))).collect()}
    assert got == {
        (2, "transaction_id_missing", None), (2, "date_invalid", "2024-02-30"), (2, "price_invalid", "$7.00"),
        (2, "quantity_invalid", "2 pcs"),
        (3, "date_missing", None), (3, "price_not_positive", "-5"), (3, "quantity_invalid", "2.5"),
        (4, "price_not_positive", "0.004"), (4, "quantity_not_positive", "-1"),
        (5, "date_invalid", "2024"), (5, "price_too_large", "100000000"),
        (6, "date_invalid", "2024-12-03 00:00:00"), (6, "price_too_large", "99999999.995"),
        (7, "date_invalid", "31.12.2024"),
        (8, "price_not_positive", "1e-3"), (8, "quantity_not_positive", "0"),
    }


def test_typed_values_of_valid_rows(spark):
    typed = {r["load_id"]: r for r in type_staged(_staged(spark)).collect()}
    assert typed[1]["t_date"] == dt.date(2024, 2, 29)
    assert typed[1]["t_price"] == Decimal("10.01")
    assert typed[1]["t_quantity"] == 2
    assert typed[5]["t_quantity"] == 4
    assert typed[6]["t_quantity"] == 10
    assert typed[8]["t_date"] == dt.date(2024, 1, 5)
    assert typed[4]["t_date"] == dt.date(2024, 12, 31)


def test_typing_is_compiled(spark, capsys):
    capsys.readouterr()
    type_staged(_staged(spark)).explain()
    plan = capsys.readouterr().out
    assert "lambda" not in plan and all("*(" in line for line in plan.splitlines() if "Project" in line)


def test_legacy_typing(spark):
    df = spark.createDataFrame([("-5.0", "4.0"), ("$7.00", "2 pcs"), ("1.2.3", "-2"), ("", ""),
                                ("123456789.00", "99999999999"), (None, None)], "p string, q string")
    got = [(r[0], r[1]) for r in df.select(legacy_price(F.col("p")), legacy_quantity(F.col("q"))).collect()]
    assert got == [(Decimal("5.00"), 40), (Decimal("7.00"), 2), (None, 2), (None, None), (None, None), (None, None)]
