"""Finding documents that contain benchmark items, also edited or partly reworded ones.

Every benchmark item is cut into word triples.  Triples that common language uses
anyway say nothing and are set aside, by how many documents hold them; the rare ones
are seeds.  A passage that shares enough seeds with an item is aligned with it word by
word (Smith-Waterman), which allows for words that were changed, added or left out.

Items of one or two words are their own seed and have to occur exactly.

An item with one word in five changed still keeps a certain number of its triples, so
asking for that number loses nothing and spares most alignments.

The benchmark is small beside the corpus.  Its seeds go to every task in portions of
bounded size, each with its own pass over the documents, and documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import tables
from tillwise.llm.hashing import Words, slices

SEED_WORDS = 3
#: Share of an item's words that may be changed, added or left out.
EDITED = 0.2
#: What an alignment scores at least, relative to the item itself: 1 for each equal word, -1 for each other.
LEAST_SCORE = 1 - 2 * EDITED
#: A seed is rare if this share of documents has it at most, or hardly more than have the item's rarest seeds.
#: Common ones are kept too while an item has so few that edits could break them all.
RARE_SHARE = 0.001
PORTION_WORDS = 1_000_000


@dataclass
class Portion:
    """Some benchmark items: their words, and for each distinct seed the items that hold it."""

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray
    first: np.ndarray
    items: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str | None]) -> Portion:
        words = Words(pa.array(texts, pa.string()), loose=True)
        item, lengths = np.repeat(np.arange(len(ids)), np.diff(words.first)), np.diff(words.first)
        found = []
        for width in range(1, SEED_WORDS + 1):
            inside, hashes = words.windows(width)
            inside &= np.minimum(lengths, SEED_WORDS)[item[:len(inside)]] == width
            found.append(np.rec.fromarrays([hashes[inside], item[:len(inside)][inside]], names="seed,item"))
        pairs = np.unique(np.concatenate(found))
        return cls(np.array(ids), np.split(words.hashes, words.first[1:-1]), *_by_seed(pairs["seed"], pairs["item"], len(ids), words.first))

    def rare(self, documents_with: np.ndarray, total: int) -> Portion:
        """The same items with their rare seeds, and always so many of the rarest that an edited copy holds one."""
        each = np.repeat(documents_with, np.diff(self.first))
        seeds = np.repeat(self.seeds, np.diff(self.first))
        order = np.lexsort((each, self.items))
        starts = np.searchsorted(self.items[order], np.arange(len(self.ids) + 1))
        quarter = np.append(each[order], 0)[starts[:-1] + np.diff(starts) // 4]
        lengths = np.concatenate([[0], np.cumsum([len(w) for w in self.words], dtype=np.int64)])
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order)) - starts[self.items[order]]
        keep = (each <= np.maximum(total * RARE_SHARE, 2 * quarter[self.items])) | (rank <= _breakable(lengths)[self.items])
        return Portion(self.ids, self.words, *_by_seed(seeds[keep], self.items[keep], len(self.ids), lengths))

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` where a seed begins, and which seed."""
        if not len(self.seeds):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        slots = np.zeros(1 << 20, dtype=bool)
        slots[self.seeds >> np.uint64(44)] = True
        found = []
        for width in {min(len(item), SEED_WORDS) for item in self.words} - {0}:
            inside, hashes = words.windows(width)
            places = np.flatnonzero(inside & slots[hashes >> np.uint64(44)])
            which = np.minimum(np.searchsorted(self.seeds, hashes[places]), len(self.seeds) - 1)
            real = self.seeds[which] == hashes[places]
            found.append((places[real], which[real]))
        places, which = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(places, kind="stable")
        return places[order], which[order]


def _breakable(first: np.ndarray) -> np.ndarray:
    """How many seeds of each item edits can break: as many as a seed has words for each edited word."""
    return SEED_WORDS * np.floor(np.diff(first) * EDITED)


def _by_seed(seed: np.ndarray, item: np.ndarray, items: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Items by distinct seed, and how many distinct seeds a copy of each item keeps at least when it is edited."""
    seeds, starts = np.unique(seed, return_index=True)
    needed = np.maximum(1, np.bincount(item, minlength=items) - _breakable(first))
    return seeds, np.append(starts, len(seed)), item, needed


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment's score, divided by the item's length."""
    across, best = np.arange(len(passage) + 1), 0
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    for word in item:
        new = np.maximum(row - 1, 0)
        np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1), out=new[1:])
        row = np.maximum.accumulate(new + across) - across  # words added to the passage
        best = max(best, int(row.max()))
    return best / max(1, len(item))


def _documents_with(documents: DataFrame, portion: Portion) -> tuple[np.ndarray, int]:
    """For each seed, how many documents hold it, and the number of all documents."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(len(portion.seeds), dtype=np.int64), 0
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), loose=True)
            places, which = portion.hits(words)
            text = np.searchsorted(words.first, places, side="right")
            found += np.bincount(np.unique(text * len(found) + which) % max(1, len(found)), minlength=len(found))
            rows += batch.num_rows
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"seed": np.append(seen, -1), "n": np.append(found[seen], rows)})

    counts = dict(documents.select(F.lower("text").alias("text")).mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n")).collect())
    total = counts.pop(-1, 0)
    found = np.zeros(len(portion.seeds), dtype=np.int64)
    found[list(counts)] = list(counts.values())
    return found, total


def _matches(documents: DataFrame, portion: Portion) -> DataFrame:
    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"), loose=True)
            places, which = portion.hits(words)
            # One row for each hit and item that holds the seed.
            times = np.diff(portion.first)[which]
            of_hit = np.repeat(np.arange(len(places)), times)
            item = portion.items[np.repeat(portion.first[which] - np.cumsum(times) + times, times) + np.arange(len(of_hit))]
            text = np.searchsorted(words.first, places[of_hit], side="right") - 1
            pair = text * len(portion.ids) + item
            order = np.argsort(pair, kind="stable")
            cuts = np.flatnonzero(np.diff(pair[order], prepend=-1, append=-1))
            rows = []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                hit = of_hit[order[a:b]]
                i, t = item[order[a]], text[order[a]]
                if len(np.unique(which[hit])) < portion.needed[i]:
                    continue
                wanted = portion.words[i]
                start = max(words.first[t], places[hit[0]] - 2 * len(wanted))
                end = min(words.first[t + 1], places[hit[-1]] + 2 * len(wanted))
                score = align(wanted, words.hashes[start:end])
                if score >= LEAST_SCORE:
                    rows.append((t, i, score))
            if rows:
                t, i, score = (np.array(x) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(t)), pa.array(portion.ids[i]), pa.array(score)],
                                                 ["doc_id", "item_id", "score"])

    return documents.select("doc_id", F.lower("text").alias("text")).mapInArrow(match, "doc_id long, item_id long, score double")


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents (``doc_id``, ``text``) that contain items of ``benchmark`` (``item_id``, ``text``).

    One row per document and item, with the alignment's ``score`` (1: every word
    in order).  Capitals and punctuation do not matter.  Null texts contain nothing.
    Items without words, and rows without ``item_id``, take no part.  Repeated rows
    are reported for each.
    """
    sized = benchmark.where("item_id is not null and text is not null").select("item_id", F.lower("text").alias("text"))
    words = sized.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    portions = 1 + words // PORTION_WORDS
    found = None
    for i in range(portions):
        items = sized.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == i).collect()
        portion = Portion.of([row["item_id"] for row in items], [row["text"] for row in items])
        matches = _matches(documents, portion.rare(*_documents_with(documents, portion)))
        found = matches if found is None else found.unionByName(matches)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` that contain items of ``benchmark``."""
    return find_benchmark_items(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
