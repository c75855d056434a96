"""Undeclared keys and dependencies, against trying every set of columns."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillwise.plans import dependencies
from tillwise.plans.dependencies import find_dependencies


def every_set(rows, columns):
    """The same answers by counting the groups of every set of columns."""
    rows = sorted(set(rows), key=repr)
    keys, dependencies, found = [], [], set()
    for size in range(len(columns) + 1):
        for x in combinations(range(len(columns)), size):
            name = ",".join(sorted(columns[i] for i in x))
            groups = Counter(tuple(r[i] for i in x) for r in rows)
            if len(rows) - len(groups) <= 0.02 * len(rows) and rows and not any(k <= set(x) for k in keys):
                keys.append(set(x))
                found.add(("key", name, None, len(rows), len(rows) - len(groups)))
            repeated = sum(n for n in groups.values() if n > 1)
            if not repeated or repeated < len(rows) / 2:
                continue
            for a in set(range(len(columns))) - set(x):
                most = {}
                for value, n in Counter((tuple(r[i] for i in x), r[a]) for r in rows).items():
                    most[value[0]] = max(n, most.get(value[0], 0))
                lacking = len(rows) - sum(most.values())
                if lacking <= 0.15 * repeated and not any(d <= set(x) and b == a for d, b in dependencies):
                    dependencies.append((set(x), a))
                    found.add(("dependency", name, columns[a], repeated, lacking))
    return found


def made_up_sales(n, seed):
    """Rows with a product that fixes the category but for slips, a total that follows from two columns, and nulls."""
    draw = random.Random(seed)
    for i in range(n):
        product, quantity = draw.randrange(12), draw.randrange(1, 5)
        category = None if product == 3 else f"c{product % 4}" if draw.random() > 0.05 else "c9"
        yield (f"t{i - (i % 60 == 7)}", f"p{product}", category, str(quantity), str((product % 5 + 1) * quantity), "yes" if draw.random() > 0.1 else None)


@pytest.mark.parametrize("n, seed", [(400, 1), (150, 2), (30, 3), (2, 4), (1, 5), (0, 6)])
def test_finds_what_trying_every_set_finds(spark, n, seed):
    columns = ["ticket", "product", "category", "quantity", "total", "member"]
    rows = list(made_up_sales(n, seed))
    table = spark.createDataFrame(rows + rows[:5], ", ".join(f"{c} string" for c in columns))
    got = [tuple(r) for r in find_dependencies(table, columns).collect()]
    assert len(got) == len(set(got)) and set(got) == every_set(rows, columns)
    if n == 400:
        assert {("product", "category"), ("product,quantity", "total")} <= {r[1:3] for r in got}


@pytest.mark.parametrize("dealing, frequent", [(2, 30), (10, 1000), (5, 40)])
def test_large_tables_are_counted_in_parts(spark, monkeypatch, dealing, frequent):
    """Limits are lowered, so that these few rows are dealt into parts and have frequent values."""
    monkeypatch.setattr(dependencies, "PART_ROWS", 100)
    monkeypatch.setattr(dependencies, "DEALING_VALUES", dealing)
    monkeypatch.setattr(dependencies, "FREQUENT_ROWS", frequent)
    columns = ["ticket", "product", "category", "quantity", "total", "member"]
    rows = list(made_up_sales(400, 1))
    got = [tuple(r) for r in find_dependencies(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), columns).collect()]
    assert len(got) == len(set(got)) and set(got) == every_set(rows, columns)


def test_rows_are_not_shuffled_for_each_set(spark):
    """However many sets there are, the rows move once for each column that deals them."""
    rows = spark.range(3000).select(*[F.xxhash64(F.lit(i), F.col("id") % n).alias(f"c{i}") for i, n in enumerate((700, 500, 7, 3))])
    counter = dependencies.GroupCounter(rows, 3000)
    sets = [frozenset(x) for n in (2, 3) for x in combinations(rows.columns, n)]
    first = counter.groups(sets)
    dealt = dict(counter._dealt)
    assert counter.groups(sets) == first and counter._dealt == dealt and set(dealt) == {"c0", "c1"}
    assert first[frozenset(["c0", "c2"])] == (700, 3000) and first[frozenset(["c2", "c3"])] == (21, 3000)
