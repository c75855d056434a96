"""The filter audit against running every order of the filters one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from tests.llm.rows import SCHEMA
from tillwise.llm.filter_audit import bit_counts, filter_interactions


def test_bits_are_counted_at_each_position():
    random_words = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 5, 1000):
        words = random_words.integers(0, 1 << 32, n, dtype=np.uint32)
        assert bit_counts(words).tolist() == [sum(int(w) >> i & 1 for w in words) for i in range(32)]


def failed(texts: list[tuple[int | None, str]], at: int) -> set[str]:
    doc_id, text = texts[at]
    words = re.findall("[^\x20\x09-\x0D]+", text)
    found = {"A"} if len(words) < 50 else set()
    found |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
    found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
    found |= {"D"} if re.search("[#$%&*|]", text) else set()
    copies = doc_id is not None and any(i is not None and i < doc_id and t == text for i, t in texts)
    return found | ({"E"} if copies else set())


def test_figures_equal_running_every_order(spark):
    # Made-up texts that fail the filters in many combinations.
    pick = random.Random(5)
    vocabulary = [f"wört{i}" for i in range(150)]
    texts: list[str | None] = [None, "", "  ", "A", "x" * 5000, "A\x0bB\x1cC"]
    for _ in range(120):
        words = pick.choices(vocabulary[:pick.choice([20, 150])], k=pick.choice([10, 49, 50, 80]))
        words = [w.upper() if pick.random() < pick.choice([0, 0.3]) else w for w in words]
        texts.append(pick.choice([" ", "\n", " # "]).join(words))
        if pick.random() < 0.4:
            texts.append(pick.choice(texts))
    ids = [None if i % 50 == 7 else i for i in range(len(texts))]
    pick.shuffle(ids)
    sources = [pick.choice(["a", "b", None, ""]) for _ in texts]
    table = spark.createDataFrame([(i, t, s, 1, 0.5, 7, "x") for i, t, s in zip(ids, texts, sources)], SCHEMA)
    marks = {i: (pick.randint(0, 1), pick.randint(0, 1)) for i in range(0, len(texts), 2)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(None, 1, 1), (0, *marks[0])], "doc_id long, quality int, toxic int")

    plain = [(i, t or "") for i, t in zip(ids, texts)]
    fails = [failed(plain, at) for at in range(len(plain))]
    expected, shares = {}, {}
    for part in ("a", "b", ""):
        mine = [at for at, s in enumerate(sources) if (s or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, start=1):
                gone = [at for at in left if name in fails[at]]
                failing = [at for at in mine if name in fails[at]]
                labelled = [marks.get(ids[at], (0, 0)) for at in gone]
                left = [at for at in left if name not in fails[at]]
                shares[part, name] = shares.get((part, name), 0) + len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(fails[at] == {name} for at in mine),
                    sum(q for q, _ in labelled), sum(t for _, t in labelled))
    found = filter_interactions(table, labels).collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in found} == expected and len(found) == 3 * 600
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in found)
    assert filter_interactions(table.limit(0), labels).collect() == []
