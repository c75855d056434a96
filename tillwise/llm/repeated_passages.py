"""Removing passages of 35 words or more that occur more than once in a corpus.

A window is 35 consecutive words of one document.  Its Rabin-Karp hash stands for its
words, and each word in a window that also starts anywhere else is removed.  Spans of windows
that share an anchor are compared first, which settles most windows together; the
windows of the other repeated anchors are counted in Spark one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import tables
from tillwise.llm.anchors import spans
from tillwise.llm.hashing import RollingHash, Words, slices, within_texts
from tillwise.llm.repeated_spans import OPEN, REPEATED, covered, flat, mark_spans, marks_of, numbers

WINDOW, GRAM = 35, 12


def _word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words = Words(texts)
    anchor, whole, first, count, _ = spans(RollingHash(words.hashes), within_texts(words.first, WINDOW), WINDOW, GRAM)
    text = np.searchsorted(words.first, first, side="right") - 1
    return text, anchor, whole, first - words.first[text], count


def _open_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of each window that may have an equal under the same anchor."""
    for batch in slices(batches, "text"):
        row, first, count, flags = marks_of(batch, "open", "late")
        some = flags & OPEN > 0
        row, first, count = row[some], first[some], count[some]
        words = Words(batch.column("text"))
        start, row = numbers(first, count), np.repeat(row, count)
        at = start + words.first[row]
        hashes = RollingHash(words.hashes).stretches(at, at + WINDOW)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array(start)],
                                         ["window", "doc_id", "start"])


def _without_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        row, first, count, flags = marks_of(batch, "marks", "open", "late")
        single_row, single = flat(batch, "starts")
        again = flags & REPEATED > 0
        row = np.concatenate([row[again], single_row])
        start = np.concatenate([first[again], single])
        length = np.append(count[again] - 1, np.zeros(len(start) - again.sum(), dtype=np.int64)) + WINDOW
        order = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[order], np.arange(batch.num_rows + 1))
        out = []
        for i, text in enumerate(batch.column("text").to_pylist()):
            words = (text or "").encode().split()
            mine = order[cuts[i]:cuts[i + 1]]
            removed = covered(len(words), start[mine], length[mine])
            out.append((len(words), int(removed.sum()), b" ".join(compress(words, ~removed) if len(mine) else words).decode()))
        counts = [pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) without any passage that occurs more than once.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that are
    left with one space between them.  Words are runs of characters other than the space
    and the controls from tab to carriage return, and are compared as they are.
    Whether a passage is repeated is judged on the input: all its copies go, and
    copies within one document count.  Null texts have no words.  Rows with equal
    ``doc_id`` count as one document; rows without are returned whole.
    """
    marked = mark_spans(documents, _word_spans)
    windows = marked.mapInArrow(_open_windows, "window long, doc_id long, start long").distinct()
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    starts = windows.join(twice, "window").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    return marked.join(starts, "doc_id", "left").mapInArrow(
        _without_repeats, "doc_id long, n_words long, n_removed long, text string")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` once repeated passages are gone."""
    left = remove_repeated_passages(tables.read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
