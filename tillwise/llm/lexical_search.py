"""Ranked lexical search: for each benchmark item, the documents that match its words best.

Scores follow the usual scheme of text retrieval: rare terms weigh more, repeats of a
term count ever less, and long documents are held to more.  All is done in whole numbers,
so results don't depend on how the corpus is divided.

A first pass counts in how many documents each item term occurs.  In the second, a
document keeps only the terms that some item has, most frequent first, so documents in the
order of these lists form a tree in which common beginnings share a path (an FP-tree).
Every node knows how often each term occurs at most in a document below it, and how
low the length norm can be there.  That bounds the score of all documents below for
any item, so the tree is searched depth first, best branches first, and branches that
cannot reach the results found so far are left out.

Items are few beside the corpus.  They go to every task in portions of bounded size, each with
its own passes over the documents, and documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm import tables
from tillwise.llm.hashing import Words, slices

RESULTS = 20
PORTION_WORDS = 1_000_000
#: Branches with fewer documents are not divided further.
LEAF_DOCUMENTS = 128
#: A tree takes documents until they hold this many different terms in all.
TREE_ENTRIES = 2_000_000


@dataclass
class Items:
    """Some items to search for, and the terms that occur in them, by hash in order."""

    ids: np.ndarray
    terms: np.ndarray
    of_item: list[np.ndarray]

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Items:
        words = Words(pa.array(texts, pa.string()), folded=True)
        terms, places = np.unique(words.hashes, return_inverse=True)
        return cls(np.array(ids, dtype=np.int64), terms, np.split(places, words.first[1:-1]))

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of terms of each text, and the text, item term and count of every item term in a text."""
        words = Words(texts, folded=True)
        at = np.minimum(np.searchsorted(self.terms, words.hashes), max(0, len(self.terms) - 1))
        known = self.terms[at] == words.hashes if len(self.terms) else np.zeros(len(at), dtype=bool)
        text = np.repeat(np.arange(len(texts)), np.diff(words.first))
        pairs, times = np.unique(text[known] * len(self.terms) + at[known], return_counts=True)
        return np.diff(words.first), pairs // max(1, len(self.terms)), pairs % max(1, len(self.terms)), times


@dataclass
class Statistics:
    """What scores need to know of the whole corpus; terms are numbered from the most frequent one."""

    documents: int
    length: int
    weights: np.ndarray
    number: np.ndarray

    @classmethod
    def of(cls, documents: int, length: int, documents_with: np.ndarray) -> Statistics:
        order = np.argsort(-documents_with, kind="stable")
        number = np.empty(len(order), dtype=np.int64)
        number[order] = np.arange(len(order))
        weights = [floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in documents_with[order].tolist()]
        return cls(documents, length, np.array(weights, dtype=np.int64), number)

    def norm(self, lengths: np.ndarray) -> np.ndarray:
        """What a document's length adds to the divisor of its scores: 100 at the average length."""
        return 75 + 25 * lengths.astype(np.int64) * self.documents // self.length


def saturated(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """The part of a score that grows with a term's occurrences and falls with the document's length."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


class DocumentTree:
    """Documents by their terms, most frequent terms first.

    The documents lie in the order of their term lists, so every node is a range of
    them.  ``first`` and ``last`` delimit the nodes, ``children`` lists the parts of each.
    """

    def __init__(self, ids: np.ndarray, norms: np.ndarray, terms: list[np.ndarray], times: list[np.ndarray], vocabulary: int) -> None:
        keys = [t.astype(">u4").tobytes() for t in terms]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        self.ids, self._norms = ids[order], norms[order]
        self._lists = [terms[i] for i in order]
        self.terms, self.times = np.concatenate(self._lists), np.concatenate([times[i] for i in order])
        lengths = np.fromiter(map(len, self._lists), dtype=np.int64, count=len(order))
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self.parts = saturated(self.times, np.repeat(self._norms, lengths))
        self.first, self.last, self.children = [0], [len(order)], [[]]
        self._divide()
        self._bound(vocabulary)

    def _divide(self) -> None:
        waiting = [0]
        while waiting:
            node = waiting.pop()
            start, end = self.first[node], self.last[node]
            a, b = self._lists[start], self._lists[end - 1]
            if end - start <= LEAF_DOCUMENTS or np.array_equal(a, b):
                continue
            # The first and the last list of a range share what all of them share.
            shared = min(len(a), len(b))
            shared = int(np.append(a[:shared] != b[:shared], True).argmax())
            following = np.fromiter((t[shared] if len(t) > shared else -1 for t in self._lists[start:end]), dtype=np.int64, count=end - start)
            cuts, held = [start], start
            for cut in (start + 1 + np.flatnonzero(np.diff(following))).tolist() + [end]:
                if cut - cuts[-1] > LEAF_DOCUMENTS and held > cuts[-1]:  # neighbouring small branches stay together
                    cuts.append(held)
                held = cut
            for child in zip(cuts, [*cuts[1:], end]):
                self.children[node].append(len(self.first))
                waiting.append(len(self.first))
                self.first.append(child[0])
                self.last.append(child[1])
                self.children.append([])

    def _bound(self, vocabulary: int) -> None:
        """For each term, the nodes below which it occurs, and the most it can add to a score there."""
        most, found = np.zeros(vocabulary, dtype=np.int64), []
        for node, (start, end) in enumerate(zip(self.first, self.last)):
            inside = slice(self.starts[start], self.starts[end])
            present = np.unique(self.terms[inside])
            np.maximum.at(most, self.terms[inside], self.times[inside])
            found.append((present, np.full(len(present), node), saturated(most[present], self._norms[start:end].min())))
            most[present] = 0
        term, node, part = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(term, kind="stable")
        self._node, self._part = node[order], part[order]
        self._of_term = np.searchsorted(term[order], np.arange(vocabulary + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and ids, in order) with what this tree has for an item that consists of ``terms``.

        ``weights`` has the weight of each of the item's terms times its repeats there, and 0 for others.
        """
        bounds = np.zeros(len(self.first), dtype=np.int64)
        for term in terms.tolist():
            held = slice(self._of_term[term], self._of_term[term + 1])
            bounds[self._node[held]] += weights[term] * self._part[held]
        waiting = [0]
        while waiting:
            node = waiting.pop()
            least = best[0][-1] if len(best[0]) == k else 1
            if bounds[node] < least:
                continue
            if self.children[node]:
                waiting += sorted(self.children[node], key=bounds.__getitem__)
                continue
            start, end = self.first[node], self.last[node]
            inside = slice(self.starts[start], self.starts[end])
            scores = np.add.reduceat(weights[self.terms[inside]] * self.parts[inside], self.starts[start:end] - self.starts[start])
            good = np.flatnonzero(scores >= least)
            if len(good):
                best = leading(np.append(best[0], scores[good]), np.append(best[1], self.ids[start + good]), k)
        return best


def leading(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their ids, equal scores by id."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _statistics(documents: DataFrame, items: Items) -> Statistics:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_by, rows, length = np.zeros(len(items.terms), dtype=np.int64), 0, 0
        for batch in slices(batches, "text"):
            lengths, _, terms, _ = items.occurrences(batch.column("text"))
            held_by += np.bincount(terms, minlength=len(held_by))
            rows, length = rows + np.count_nonzero(lengths), length + int(lengths.sum())
        yield pa.RecordBatch.from_pydict({"term": np.arange(-2, len(held_by)), "n": np.concatenate([[rows, length], held_by])})

    # One row for each term of the portion.
    counts = dict(documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return Statistics.of(counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(i, 0) for i in range(len(items.terms))], dtype=np.int64))


def _best_by_task(documents: DataFrame, items: Items, corpus: Statistics, k: int) -> DataFrame:
    """The ``k`` best documents of every item among those that a task reads."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(items.ids)
        wanted = [np.unique(corpus.number[terms], return_counts=True) for terms in items.of_item]
        weights = np.zeros(len(items.terms), dtype=np.int64)
        ids, norms, terms, times, held = [], [], [], [], 0

        def search_held() -> None:
            tree = DocumentTree(np.concatenate(ids), np.concatenate(norms), terms, times, len(items.terms))
            for i, (mine, repeats) in enumerate(wanted):
                weights[mine] = corpus.weights[mine] * repeats
                best[i] = tree.search(mine, weights, best[i], k)
                weights[mine] = 0

        for batch in slices(batches, "text"):
            lengths, text, term, n = items.occurrences(batch.column("text"))
            if not len(text):
                continue
            order = np.lexsort((corpus.number[term], text))
            cuts = np.flatnonzero(np.diff(text)) + 1
            terms += np.split(corpus.number[term][order], cuts)
            times += np.split(n[order], cuts)
            matching = text[np.append(0, cuts)]
            ids.append(batch.column("doc_id").to_numpy()[matching])
            norms.append(corpus.norm(lengths[matching]))
            held += len(text)
            if held > TREE_ENTRIES:
                search_held()
                ids, norms, terms, times, held = [], [], [], [], 0
        if held:
            search_held()
        sizes = [len(scores) for scores, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(items.ids, sizes)), *(pa.array(np.concatenate(x)) for x in zip(*best))],
                                             ["item_id", "score", "doc_id"])

    return documents.mapInArrow(search, "item_id long, score long, doc_id long")


def best_documents(documents: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` highest-scoring ``documents`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, equal scores by ``doc_id``.  Only scores
    above 0 count, so items may have fewer rows or none.  Terms are runs of letters and digits, with A to Z in
    lower case and all that is not ASCII taken as letters.  Rows without ``doc_id`` or ``item_id`` take no part,
    null texts have no terms, a repeated ``doc_id`` is ranked for each row, and the texts of a repeated ``item_id`` make one item.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    items = items.where("item_id is not null and text is not null").groupBy("item_id").agg(
        F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    words = items.agg(F.sum(F.size(F.split("text", r"\W+")))).first()[0] or 0
    portions, found = 1 + words // PORTION_WORDS, None
    for i in range(portions):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == i).collect()
        portion = Items.of([row["item_id"] for row in rows], [row["text"] for row in rows])
        best = _best_by_task(documents, portion, _statistics(documents, portion), k)
        found = best if found is None else found.unionByName(best)
    # A task gives k rows for an item at most, whatever it read.
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every item of ``benchmark``, the 20 ``documents`` that match its words best."""
    return best_documents(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
