"""Distributed operators against brute-force Python on small built rows.

The rows include a hot key holding most of the data, NULL keys and values,
ties and a single-row group.
"""

from __future__ import annotations

import os
import random
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F
from tillwise.operators.ordering import first_per_key, ordered_lag, sequence_ids


def _rows(seed: int = 3):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        key = "hot" if i % 10 < 7 else f"k{i % 13}"
        value = Decimal(rnd.randint(-50, 400)) / 100
        rows.append((key, value))
    rows += [("solo", Decimal("2.50")), (None, Decimal("1.00")), ("k1", None), ("tie", Decimal("1.00")),
             ("tie", Decimal("1.00")), ("tie", Decimal("3.00")), ("tie", Decimal("3.00"))]
    return rows


def test_sequence_ids_follow_the_order(spark):
    rnd = random.Random(1)
    rows = [(f"f{rnd.randint(0, 3)}", i) for i in range(2000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "f string, line long").repartition(7)
    got = [(r["f"], r["line"], r["id"]) for r in sequence_ids(df, ["f", "line"], "id", 10).collect()]
    expected = [(f, line, 10 + i) for i, (f, line) in enumerate(sorted(rows))]
    assert sorted(got) == expected


def test_numbered_rows_are_stored_in_columns(spark):
    df = spark.range(50_000).select("id", F.lit("the same long text in every row " * 10).alias("text"))
    numbered = sequence_ids(df, ["id"], "n").select("n")
    files = [f.removeprefix("file:") for f in numbered.inputFiles()]
    assert files and sum(map(os.path.getsize, files)) < 2_000_000
    assert "text" not in numbered._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]


def test_first_per_key_and_ordered_lag(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("a", 2, "y"), ("b", 5, "z"), (None, 1, "n")]
    rows += [("hot", i, "c" if i % 50 < 25 else "d") for i in range(1000)]
    df = spark.createDataFrame(rows, "k string, o long, c string")
    firsts = {(r["k"], r["o"]) for r in first_per_key(df, ["k"], ["o"]).collect()}
    assert ("a", 1) in firsts and ("b", 5) in firsts and ("hot", 0) in firsts and (None, 1) in firsts
    assert len(firsts) == 4
    lagged = {(r["k"], r["o"]): r["prev_c"] for r in ordered_lag(df, ["k"], ["o"], ["c"]).collect()}
    by_key: dict = {}
    for k, o, c in sorted(rows, key=lambda x: (str(x[0]), x[1])):
        by_key.setdefault(k, []).append((o, c))
    for k, seq in by_key.items():
        prev = None
        for o, c in seq:
            assert lagged[(k, o)] == prev
            prev = c
