"""Near-duplicate classes, compared with the similarity of every pair."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import documents
from tillwise.llm import near_duplicates
from tillwise.llm.components import connected_components
from tillwise.llm.near_duplicates import (
    SIMILARITY, common_shingles, draw_samples, near_duplicate_classes, shingles, spanning_tree, weigh, weighted_jaccard,
)


def edited_copies(seed: int) -> list[str | None]:
    """Made-up texts, each with copies that differ in more and more words."""
    pick = random.Random(seed)
    texts: list[str | None] = [None, "", "two words", "two words", "one"]
    for _ in range(12):
        words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(pick.randint(30, 200))]
        texts.append(" ".join(words))
        for edits in (0, 1, 2, 4, 8):
            copy = list(words)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    return texts


def classes_by_pairs(links: list[tuple[int, int]], size: int) -> dict[int, int]:
    least = list(range(size))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return dict(enumerate(least))


def pages_of_a_template(seed: int, count: int) -> list[str]:
    """Made-up pages that share most words; every two neighbours share some more and are near duplicates."""
    pick = random.Random(seed)

    def words(n: int) -> list[str]:
        return ["".join(pick.choices("abcdefgh", k=7)) for _ in range(n)]

    template, texts = words(400), []
    for _ in range(count // 2):
        shared = words(14)
        texts += [" ".join(template + shared + words(17)) for _ in range(2)]
    return texts


@pytest.mark.parametrize("texts, chunk", [(edited_copies(4), 512), (pages_of_a_template(5, 300), 40)], ids=["copies", "template"])
def test_classes_match_all_pairs(spark, monkeypatch, texts, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK_DOCUMENTS", chunk)
    table = documents(spark, texts)
    common = common_shingles(table)
    first, found, counts = shingles(pa.array(texts, pa.string()))
    weights, ends = weigh(found, counts, common), np.append(first[1:], len(found))
    sets = [(found[a:b], weights[a:b]) for a, b in zip(first, ends)]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if weighted_jaccard(sets[a], sets[b]) >= SIMILARITY]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(table).collect()}
    assert got == classes_by_pairs(links, len(texts))


def test_common_shingles_are_counted_in_all_documents(spark):
    # The first part of the table has the phrase in one document of 200, the others in 15 each.
    texts = ["one phrase that many share" if i % 200 < (1 if i < 200 else 15) else f"text {i}" for i in range(800)]
    common = common_shingles(documents(spark, texts).coalesce(4))
    _, found, counts = shingles(pa.array([texts[0], "text 1"]))
    assert weigh(found, counts, common) == pytest.approx([1 + np.log(800 / 46) / np.log(800), 2])


def test_every_further_document_lowers_a_weight(spark):
    texts = [f"shared by {n} of these texts" for n in (1, 2, 4, 30) for _ in range(n)] + [f"text {i}" for i in range(963)]
    common = common_shingles(documents(spark, texts))
    first, found, counts = shingles(pa.array([f"shared by {n} of these texts" for n in (1, 2, 4, 30)]))
    weights = weigh(found, counts, common)[first]
    assert weights == pytest.approx([1 + np.log(1000 / n) / np.log(1000) for n in (1, 2, 4, 30)])


def test_samples_agree_as_often_as_sets_are_similar():
    random_ = np.random.default_rng(2)
    agree, similar = [], []
    for _ in range(60):
        shared, own = np.sort(random_.integers(0, 1 << 48, 300, dtype=np.uint64)), int(random_.integers(1, 100))
        sets = [np.unique(np.concatenate([shared, random_.integers(0, 1 << 48, own, dtype=np.uint64)])) for _ in range(2)]
        weights = [np.where(s % np.uint64(3) == 0, 1.3, 2.0) for s in sets]
        a, b = (draw_samples(np.array([0]), s, w)[0] for s, w in zip(sets, weights))
        agree.append((a == b).mean())
        similar.append(weighted_jaccard((sets[0], weights[0]), (sets[1], weights[1])))
    assert abs(np.mean(agree) - np.mean(similar)) < 0.03


def test_sets_may_hold_equal_elements():
    a = (np.array([1, 5, 5, 9], dtype=np.uint32), np.ones(4))
    b = (np.array([5], dtype=np.uint32), np.ones(1))
    assert 0 < weighted_jaccard(a, b) < 1 and 0 < weighted_jaccard(b, a) < 1


def test_spanning_tree_joins_all_rows():
    a, b, agree = spanning_tree(np.random.default_rng(1).integers(0, 3, (20, 60)).astype(np.uint8))
    assert set(classes_by_pairs(list(zip(a.tolist(), b.tolist())), 20).values()) == {0} and len(agree) == 19


def test_rows_without_id_and_empty_tables(spark):
    rows = near_duplicate_classes(documents(spark, ["same text here", "same text here", None], [None, 4, 5])).collect()
    assert sorted((r.doc_id or 0, r.class_id) for r in rows if r.doc_id) == [(4, 4), (5, 5)] and len(rows) == 3
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_components_of_long_chains_and_loops(spark):
    pick = random.Random(1)
    links = [(i, i + 1) for i in range(100, 130)] + [(pick.randrange(60), pick.randrange(60)) for _ in range(40)] + [(5, 5)]
    pick.shuffle(links)
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = classes_by_pairs(links, 140)
    assert got == {v: want[v] for pair in links for v in pair if pair[0] != pair[1]}
