"""How text filters interact: what each one removes, wherever it stands in their order.

Filters that run one after another hide each other's work.  A document that two of
them reject is credited to the first, so reordering or dropping a filter has effects
that its own count does not show.

For five filters there are 32 subsets that a pipeline could run.  Each document becomes a
32-bit word in which bit S is set if the document survives all filters of subset S.
Counting the set bits at each position over all documents gives the survivors of every
subset at once, and every figure for every order of the filters follows from those 32
counts.  The bits are added with carry-save adders: three words of equal weight become a
sum and a carry, so most of the work is a few bitwise operations on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import tables

LEAST_WORDS = 50
#: Distinct words, as a percentage of all words.
LEAST_DISTINCT = 65
#: Capital letters A to Z, as a percentage of all characters.
MOST_CAPITALS = 5
MARKUP = "[#$%&*|]"
#: The filter that rejects later copies.  It looks at the whole table, the others at one text.
COPIES = "E"
MOST_FILTERS = 5

REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_filters(text: Column) -> dict[str, Column]:
    """What makes a text fail: few words (A), repeated words (B), capitals (C) or markup characters (D)."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        "C": 100 * capitals > MOST_CAPITALS * F.char_length(text),
        "D": text.rlike(MARKUP),
    }


def failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``fails`` of each document: bit i is set if it fails the i-th filter.

    A text is a copy if a smaller ``doc_id`` has the same one.  Texts are compared by
    their SHA-256 digests, so no text is shuffled, and the first ones are looked up by
    ``doc_id``, so a text that very many documents share does not meet in one task.
    """
    text = F.coalesce("text", F.lit(""))
    fails = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_filters(text).values())), F.lit(0))
    judged = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), fails.alias("fails"),
                              F.unhex(F.sha2(text, 256)).alias("digest"))
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.when(F.col("is_first").isNull() & F.col("doc_id").isNotNull(), 1 << len(text_filters(text))).otherwise(0)
    return judged.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", (F.col("fails") + copy).alias("fails"))


def surviving_subsets(filters: int) -> np.ndarray:
    """For each combination of failed filters, the word of all subsets of filters that let such a document pass."""
    subsets = np.arange(1 << filters, dtype=np.uint32)
    passes = (subsets[:, None] & subsets) == 0
    return (passes.astype(np.uint32) << subsets).sum(axis=1, dtype=np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set."""
    counts, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate([words[:0], *carries]), 2 * weight
    return counts


def subset_survivors(judged: DataFrame, filters: int) -> DataFrame:
    """``part``, ``subset`` and how many documents survive it: ``survivors``, and ``good`` and ``toxic`` ones among them.

    ``judged`` has ``part``, ``fails``, ``good`` and ``toxic``.
    """
    words_of = surviving_subsets(filters)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            words = words_of[batch.column("fails").to_numpy()]
            good, toxic = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("good", "toxic"))
            of_part = parts.indices.to_numpy()
            order = np.argsort(of_part, kind="stable")
            for part, rows in zip(parts.dictionary, np.split(order, np.flatnonzero(np.diff(of_part[order])) + 1)):
                counts = [bit_counts(words[rows[chosen]])[:len(words_of)] for chosen in (slice(None), good[rows], toxic[rows])]
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * len(words_of)), pa.array(range(len(words_of)), pa.int32()),
                                                  *map(pa.array, counts)], ["part", "subset", "survivors", "good", "toxic"])

    counted = judged.select("part", "fails", "good", "toxic").mapInArrow(
        count, "part string, subset int, survivors long, good long, toxic long")
    return counted.groupBy("part", "subset").agg(*(F.sum(name).alias(name) for name in ("survivors", "good", "toxic")))


def order_report(names: str, survivors: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """Figures for every order of the filters ``names`` and every step in it, from the survivors of each subset."""
    everything, share = len(survivors) - 1, {}
    for i, name in enumerate(names):
        # In how many orders exactly the filters of a subset stand before this one.
        share[name] = sum(factorial(s.bit_count()) * factorial(len(names) - 1 - s.bit_count()) * int(survivors[s] - survivors[s | 1 << i])
                          for s in range(everything + 1) if not s >> i & 1)
    rows = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, start=1):
            own = 1 << names.index(name)
            after = before | own
            removed = survivors[before] - survivors[after]
            rows.append(("".join(order), step, survivors[after], removed, survivors[0] - survivors[own] - removed,
                         survivors[everything ^ own] - survivors[everything], good[before] - good[after], toxic[before] - toxic[after],
                         share[name]))
            before = after
    return rows


def audit_filters(judged: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step: what the step's filter keeps and removes there.

    ``judged`` has a row per document: ``part``, ``fails`` (bit i: fails the filter ``names[i]``), and whether
    it is ``good`` and ``toxic``.  ``redundant`` counts documents that fail the filter but were removed before,
    ``unique_fails`` those that fail no other, ``good_lost`` and ``toxic_lost`` labelled ones removed here, and
    ``shapley`` what the filter removes summed over all orders.  An empty table has no parts, so no rows.
    """
    if len(names) > MOST_FILTERS:
        raise ValueError(f"a document's word has room for the subsets of {MOST_FILTERS} filters")

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("subset")
        steps = order_report(names, *(rows[name].to_numpy() for name in ("survivors", "good", "toxic")))
        return pd.DataFrame([(rows["part"].iloc[0], *step) for step in steps], columns=[column.split()[0] for column in REPORT.split(", ")])

    # A group has one row per subset of the filters.
    return subset_survivors(judged, len(names)).groupBy("part").applyInPandas(report, REPORT)


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_filters`` for the filters above, by ``source``.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) tells good and toxic documents; of repeated labels any
    counts.  Null texts are empty, a null source is the part ``''``, and documents without ``doc_id`` are
    never copies.  Rows that repeat a ``doc_id`` with the same text all count as the first.
    """
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = failures(documents).join(labels, "doc_id", "left")
    marked = judged.select("part", "fails", *(F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")))
    return audit_filters(marked, "".join(text_filters(F.lit(""))) + COPIES)


def document_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the text filters interact on all ``documents``."""
    return filter_interactions(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "labels"))
