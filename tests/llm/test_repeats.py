"""Removal of repeated passages and strings, compared with looking at every window."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents, invented_texts
from tillwise.llm import repeated_strings
from tillwise.llm.anchors import spans
from tillwise.llm.hashing import RollingHash
from tillwise.llm.repeated_passages import remove_repeated_passages
from tillwise.llm.repeated_spans import multikey_order
from tillwise.llm.repeated_strings import remove_repeated_strings


def kept_words(texts: list[str | None]) -> dict[int, tuple[int, str]]:
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    out = {}
    for doc_id, w in enumerate(words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        out[doc_id] = (len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return out


def kept_bytes(texts: list[str | None]) -> dict[int, tuple[int, bytes]]:
    seen, out = set(), {}
    for doc_id, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone |= set(range(i, i + 100))
            seen.add(data[i:i + 100])
        out[doc_id] = (len(gone), bytes(b for i, b in enumerate(data) if i not in gone))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_a_count_of_every_window(spark, seed):
    texts = invented_texts(seed, 60)
    got = {r.doc_id: (r.n_removed, r.text) for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert got == kept_words(texts)


@pytest.mark.parametrize("hot_share", [repeated_strings.HOT_SHARE, 0])
def test_strings_match_a_search_for_every_string(spark, monkeypatch, hot_share):
    monkeypatch.setattr(repeated_strings, "HOT_SHARE", hot_share)
    texts = invented_texts(3, 60)
    rows = remove_repeated_strings(documents(spark, texts)).collect()
    assert {r.doc_id: (sum(x.end - x.start for x in r.removed), bytes(r.kept)) for r in rows} == kept_bytes(texts)


def test_rows_without_id_and_empty_tables(spark):
    same = "word " * 80
    for operator in (remove_repeated_passages, remove_repeated_strings):
        rows = operator(documents(spark, [same, same], [None, None])).collect()
        assert [r.doc_id for r in rows] == [None, None]
        assert operator(documents(spark, [])).collect() == []


def test_long_arrays_are_cut_without_losing_windows():
    values = RollingHash(np.random.default_rng(1).integers(0, 9, 700, dtype=np.uint64))
    inside = np.ones(691, dtype=bool)
    inside[[3, 200, 201, 500]] = False
    whole, cut = (spans(values, inside, 10, 4, at_once) for at_once in (1 << 27, 50))
    for _, _, first, count, anchor in (whole, cut):
        assert np.concatenate([np.arange(a, a + n) for a, n in zip(first, count)]).tolist() == np.flatnonzero(inside).tolist()
    assert len(cut[0]) > len(whole[0]) and np.repeat(whole[4], whole[3]).tolist() == np.repeat(cut[4], cut[3]).tolist()


def test_multikey_order_sorts_like_tuples():
    random = np.random.default_rng(0)
    for size in range(25):
        keys = [random.integers(0, 3, size) for _ in range(4)]
        order, group = multikey_order(size, 4, lambda k, rows: keys[k][rows])
        got = [tuple(k[i] for k in keys) for i in order]
        assert got == sorted(got)
        assert all((a == b) == (g == h) for a, b, g, h in zip(got, got[1:], group, group[1:]))
