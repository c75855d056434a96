"""Sorting a corpus's spans so that repeated ones stand next to each other.

Documents are cut into spans (see ``anchors``).  Sampled splitters deal the spans
out by what their anchors begin with, so every task gets a bucket of neighbouring
keys and about as many rows, however often one of them occurs.  Each task sorts its
bucket by one key after the other and compares neighbours.  Where a group of equal
spans or anchors reaches over a boundary between buckets, the rows at the boundary are
settled afterwards, two for each bucket.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import tables
from tillwise.llm.hashing import slices

#: What is known of a span, in the lowest bits of its mark: it occurs more than once; it
#: occurs earlier; it is the first of its kind and others share its anchor.
REPEATED, EARLIER, OPEN = 1, 2, 4
_COUNT_BITS = 7

#: For a batch of texts: text, leading key, hash of the whole, first window in the text and number of windows.
SpanFinder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def unpack_marks(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and flags of each mark."""
    return marks >> (_COUNT_BITS + 3), (marks >> 3) & ((1 << _COUNT_BITS) - 1), marks & 7


def multikey_order(size: int, keys: int, key_of: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by the first key, rows that are equal in it by the second, and so on.

    ``key_of(k, rows)`` gives the k-th key of some rows; only rows that are still tied
    are asked for.  Returns the order, and for each place in it the number of its group
    of rows that are equal in all keys.
    """
    order, group = np.arange(size), np.zeros(size, dtype=np.int64)
    tied = np.arange(size)
    for k in range(keys):
        if not len(tied):
            break
        rows, groups = order[tied], group[tied]
        values = key_of(k, rows)
        sort = np.lexsort((values, groups)) if k else np.argsort(values, kind="stable")
        order[tied], values = rows[sort], values[sort]
        new = np.zeros(size, dtype=bool)
        new[tied[1:]] = (values[1:] != values[:-1]) & (groups[1:] == groups[:-1])
        group += np.cumsum(new)
        equal = np.append(False, group[1:] == group[:-1])
        tied = np.flatnonzero(equal | np.append(equal[1:], False))
    return order, group


def _compare(rows: list[np.ndarray], bucket: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[dict]]:
    """Document, mark and key of the spans of one bucket of which anything is known.

    Of the first and the last kind of span, the first is returned apart.
    """
    order, _ = multikey_order(len(rows[0]), len(rows), lambda k, some: rows[k][some])
    key, whole, doc, place = (column[order] for column in rows)
    same = (np.diff(key) == 0) & (np.diff(whole) == 0)
    new = np.append(True, ~(same & (np.diff(doc) == 0) & (np.diff(place) == 0)))  # a repeated row is no second span
    key, whole, doc, place = key[new], whole[new], doc[new], place[new]
    anchors = np.flatnonzero(np.append(True, np.diff(key) != 0))
    first = np.append(True, (np.diff(key) != 0) | (np.diff(whole) != 0))
    kinds = np.flatnonzero(first)
    size = np.diff(np.append(kinds, len(key)))
    rivals = np.repeat(np.add.reduceat(first, anchors, dtype=np.int64) > 1, np.diff(np.append(anchors, len(key))))
    flags = np.repeat((size > 1) * REPEATED, size) | np.where(first, rivals * OPEN, EARLIER)
    edges = []
    for kind in {0, len(kinds) - 1}:
        at = kinds[kind]
        flags[at] = 0
        edges.append({"bucket": bucket, "key": int(key[at]), "whole": int(whole[at]), "doc_id": int(doc[at]),
                      "place": int(place[at]), "size": int(size[kind]), "rivals": bool(rivals[at])})
    known = np.flatnonzero(flags)
    return doc[known], place[known] << 3 | flags[known], key[known], edges


def _settle_edges(edges: list) -> list[tuple[int, list[int], list[int]]]:
    """Documents with the marks and keys of the spans that stand first or last in their buckets."""
    kinds, anchors = defaultdict(list), defaultdict(set)
    for edge in sorted(edges, key=lambda e: (e["bucket"], e["key"], e["whole"])):
        kinds[edge["key"], edge["whole"]].append(edge)
        anchors[edge["key"]] |= {edge["whole"]} | ({None} if edge["rivals"] else set())
    marks = defaultdict(lambda: ([], []))
    for (key, _), same in kinds.items():
        repeated = REPEATED * (sum(edge["size"] for edge in same) > 1)
        for i, edge in enumerate(same):
            flags = repeated | (EARLIER if i else OPEN * (len(anchors[key]) > 1))
            marks[edge["doc_id"]][0].append(edge["place"] << 3 | flags)
            marks[edge["doc_id"]][1].append(key)
    return [(doc_id, *both) for doc_id, both in marks.items()]


def mark_spans(documents: DataFrame, find: SpanFinder) -> DataFrame:
    """``doc_id`` and ``text`` with marks (see ``unpack_marks``) of the spans of which anything is known.

    The marks are spread over ``marks``, for spans that are settled, ``open`` and
    ``late``; the latter two have the anchors' keys beside them, in the same order.

    Spans are told apart by document and place, so rows with equal ``doc_id`` count
    as one document.  Rows without ``doc_id`` take no part.
    """
    def spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, key, whole, first, count = find(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(whole.view(np.int64)), batch.column("doc_id").take(pa.array(text)),
                 pa.array(first << _COUNT_BITS | count)], ["key", "whole", "doc_id", "place"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[column.to_numpy() for column in batch.columns] for batch in batches if batch.num_rows]
        if held:
            doc, marks, keys, edges = _compare([np.concatenate(column) for column in zip(*held)], TaskContext.get().partitionId())
            is_open = marks & OPEN > 0
            nothing = pa.nulls(len(edges), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(marks, mask=is_open), pa.array(marks, mask=~is_open), pa.array(keys, mask=~is_open),
                 pa.nulls(len(doc), edge_type)], names)
            yield pa.RecordBatch.from_arrays([nothing] * 4 + [pa.array(edges, edge_type)], names)

    names = ["doc_id", "mark", "open", "key", "edge"]
    edge_type = pa.struct([("bucket", pa.int32()), *((x, pa.int64()) for x in ("key", "whole", "doc_id", "place", "size")),
                           ("rivals", pa.bool_())])
    edge = "struct<bucket:int,key:long,whole:long,doc_id:long,place:long,size:long,rivals:boolean>"
    rows = documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        spans, "key long, whole long, doc_id long, place long")
    buckets = rows.repartitionByRange("key", "whole", "doc_id", "place")
    marked = tables.settled(buckets.mapInArrow(compare, f"doc_id long, mark long, open long, key long, edge {edge}").groupBy("doc_id").agg(
        F.collect_list("mark").alias("marks"), F.collect_list("open").alias("open"), F.collect_list("key").alias("open_keys"),
        F.collect_list("edge").alias("edges")))
    edges = marked.where("doc_id is null").select("edges").first()
    late = documents.sparkSession.createDataFrame(
        _settle_edges(edges[0] if edges else []), "doc_id long, late array<long>, late_keys array<long>")
    return documents.select("doc_id", "text").join(marked.drop("edges"), "doc_id", "left").join(
        F.broadcast(late), "doc_id", "left")  # two rows for each bucket at most


def marks_of(batch: pa.RecordBatch, *columns: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all marks in some columns of a batch: row, first window, number of windows and flags."""
    rows, marks = zip(*(flat(batch, name) for name in columns))
    return np.concatenate(rows), *unpack_marks(np.concatenate(marks))


def flat(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of all elements of a column of arrays."""
    column = batch.column(name)
    return pc.list_parent_indices(column).to_numpy(), pc.list_flatten(column).to_numpy()


def numbers(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair, ``count`` numbers long."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def covered(size: int, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Which of ``size`` places lie in any of the stretches."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + length, -1)
    return np.cumsum(change[:-1]) > 0
