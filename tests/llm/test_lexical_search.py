"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import pytest

from tests.llm.rows import documents, invented_texts
from tillwise.llm import lexical_search
from tillwise.llm.lexical_search import best_documents


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term) for term in found]


def expected(texts: list[str | None], items: dict[int, str], k: int) -> list[tuple]:
    held = [Counter(terms(t)) for t in texts]
    n_documents, length = sum(map(bool, held)), sum(c.total() for c in held)
    rows = []
    for item_id, text in items.items():
        scores = []
        for doc_id, own in enumerate(held):
            m = 75 + 25 * own.total() * n_documents // length if length else 0
            score = 0
            for term in terms(text):
                with_term = sum(term in c for c in held)
                weight = floor(1000 * log((2 * n_documents + 2) / (2 * with_term + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 12 * m)) if own[term] else 0
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(rows)


@pytest.mark.parametrize("leaf, tree", [(128, 2_000_000), (2, 300)])
def test_results_equal_scoring_everything(spark, monkeypatch, leaf, tree):
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(lexical_search, "TREE_ENTRIES", tree)
    texts = invented_texts(4, 150) + ["Wort-wort WORT.wort_Éé\x7fx" + "1" * 80, "É é", "ab " * 20_000]
    items = {i: t or "" for i, t in enumerate(invented_texts(4, 30, 20))} | {90: "wort Wort nirgends", 91: "É", 92: "1" * 80, 93: "?!"}
    table = spark.createDataFrame(list(items.items()) + [(None, "ab"), (94, None)], "item_id long, text string")
    found = best_documents(documents(spark, texts).repartition(3), table, 7)
    assert sorted(map(tuple, found.collect())) == expected(texts, items, 7)


def test_empty_tables_and_rows_without_ids(spark):
    item = spark.createDataFrame([(1, "a b"), (1, "c")], "item_id long, text string")
    assert best_documents(documents(spark, []), item).collect() == []
    assert best_documents(documents(spark, ["a", None]), item.limit(0)).collect() == []
    found = best_documents(documents(spark, ["a", "a b c", "a", "x"], [None, 3, 2, 2]), item).collect()
    assert [(r.rank, r.doc_id) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 3), (2, 2)]
