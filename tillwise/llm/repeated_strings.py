"""Removing byte strings that already occurred earlier in a corpus, by sorting suffixes.

Texts are taken as UTF-8 bytes.  A byte is removed if it lies in a string of 100 bytes
that also starts earlier: in a document with a smaller id, or further up in its own.

A suffix array of all bytes would be many times as large as the corpus, so suffixes
are sorted in two steps.  The first sorts those that start at anchors; every string of
100 bytes names one (see ``anchors``).  Sampled splitters deal them out by their leading
bytes, buckets sort locally and compare neighbours, also across their boundaries.  That
settles all stretches that are copied with their surroundings.  What is left are the edges of
copies.  There, each byte starts a suffix, and suffixes with the same anchor are sorted by
multikey quicksort, eight bytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import tables
from tillwise.llm.anchors import spans
from tillwise.llm.hashing import byte_hash, joined_bytes, slices, within_texts
from tillwise.llm.repeated_spans import EARLIER, OPEN, covered, flat, mark_spans, marks_of, multikey_order, numbers

LENGTH, GRAM = 100, 32
#: Anchors with more different surroundings than this share of all, or than this number,
#: don't fit into one group; their suffixes are compared one by one.
HOT_SHARE, HOT_SPANS = 1 / 100, 50_000
GROUPED_SPANS = 20_000


def _byte_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Spans whose key is the anchor's first three bytes, followed by a hash of the whole anchor."""
    data, text_starts = joined_bytes(texts, b"")
    anchor, whole, first, count, at = spans(byte_hash(data), within_texts(text_starts, LENGTH), LENGTH, GRAM)
    lead = data[at].astype(np.uint64) << np.uint64(16) | data[at + 1].astype(np.uint64) << np.uint64(8) | data[at + 2]
    text = np.searchsorted(text_starts, first, side="right") - 1
    return text, (lead << np.uint64(39)) | (anchor >> np.uint64(25)), whole, first - text_starts[text], count


def _open_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Row, key, first suffix and number of suffixes of the spans that are not settled."""
    row, first, count, flags = marks_of(batch, "open", "late")
    key = np.concatenate([flat(batch, "open_keys")[1], flat(batch, "late_keys")[1]])
    some = flags & OPEN > 0
    return row[some], key[some], first[some], count[some]


def _earlier_suffixes(rows: pd.DataFrame) -> pd.DataFrame:
    """Of spans given with their bytes, the runs of suffixes whose first 100 bytes also start earlier."""
    data = np.frombuffer(b"".join(rows["bytes"]) + bytes(8), dtype=np.uint8)
    count = rows["n"].to_numpy()
    begin = np.cumsum(count + LENGTH - 1) - (count + LENGTH - 1)
    at, span = numbers(begin, count), np.repeat(np.arange(len(rows)), count)
    start = numbers(rows["first"].to_numpy(), count)
    doc_id = rows["doc_id"].to_numpy()[span]
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    # The last key overlaps the one before it, as 100 is no multiple of 8.
    places = [*range(0, LENGTH - 8, 8), LENGTH - 8]
    order, group = multikey_order(len(at), len(places), lambda k, some: eight[at[some] + places[k]].view(">u8").ravel().astype(np.uint64))
    order = order[np.lexsort((start[order], doc_id[order], group))]
    earlier = np.zeros(len(at), dtype=bool)
    earlier[order[1:]] = group[1:] == group[:-1]
    new = earlier & ~(np.append(False, earlier[:-1]) & np.append(True, np.diff(span) == 0))
    runs = np.flatnonzero(new)
    sizes = np.bincount(np.cumsum(new)[earlier] - 1, minlength=len(runs))
    return pd.DataFrame({"doc_id": doc_id[runs], "first": start[runs], "n": sizes})


def _without_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        row, first, count, flags = marks_of(batch, "marks", "open", "late")
        again = flags & EARLIER > 0
        more_row, more = flat(batch, "runs")
        row = np.concatenate([row[again], more_row])
        start = np.concatenate([first[again], more >> 7])
        length = np.concatenate([count[again], more & 127]) + LENGTH - 1
        order = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[order], np.arange(batch.num_rows + 1))
        out = []
        for i, text in enumerate(batch.column("text").to_pylist()):
            data, mine = (text or "").encode(), order[cuts[i]:cuts[i + 1]]
            edges = np.flatnonzero(np.diff(covered(len(data), start[mine], length[mine]), prepend=False, append=False))
            removed = list(zip(edges[0::2].tolist(), edges[1::2].tolist()))
            kept = b"".join(data[a:b] for a, b in zip([0, *edges[1::2].tolist()], [*edges[0::2].tolist(), len(data)]))
            out.append({"doc_id": None, "n_bytes": len(data), "removed": [{"start": a, "end": b} for a, b in removed], "kept": kept})
        columns = pa.RecordBatch.from_pylist(out, schema=_RESULT)
        yield columns.set_column(0, "doc_id", batch.column("doc_id"))


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                     ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) without any string of 100 bytes that also starts earlier.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (start and end of each maximal removed
    run) and ``kept``, the bytes that are left.  These can end within a character.  What is repeated is
    judged on the input, and strings never reach over the end of a document.  Null texts are
    empty.  Rows with equal ``doc_id`` count as one document; rows without are
    returned whole.
    """
    marked = mark_spans(documents, _byte_spans)
    # Anchors with very many different surroundings.
    keys = marked.select(F.explode(F.concat(*(F.coalesce(c, F.array().cast("array<long>")) for c in ("open_keys", "late_keys")))).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n"))
    total = shared.agg(F.sum("n")).first()[0] or 0
    hot = np.array([row[0] for row in shared.where(F.col("n") > min(total * HOT_SHARE, HOT_SPANS)).select("key").collect()], dtype=np.int64)
    parts = max(64, total // GROUPED_SPANS)

    def grouped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, key, first, count = _open_spans(batch)
            data, text_starts = joined_bytes(batch.column("text"), b"")
            some = ~np.isin(key, hot)
            row, key, first, count = row[some], key[some], first[some], count[some]
            begin = text_starts[row] + first
            whole = data.tobytes()
            held = [whole[a:b] for a, b in zip(begin.tolist(), (begin + count + LENGTH - 1).tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(key), batch.column("doc_id").take(pa.array(row)), pa.array(first), pa.array(count),
                                              pa.array(held, pa.binary())], ["key", "doc_id", "first", "n", "bytes"])

    def single(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, key, first, count = _open_spans(batch)
            some = np.isin(key, hot)
            start, row = numbers(first[some], count[some]), np.repeat(row[some], count[some])
            data, text_starts = joined_bytes(batch.column("text"), b"")
            at = text_starts[row] + start
            hashes = byte_hash(data).stretches(at, at + LENGTH)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array(start)],
                                             ["string", "doc_id", "first"])

    part = F.pmod(F.xxhash64("key"), F.lit(parts))
    runs = marked.mapInArrow(grouped, "key long, doc_id long, first long, n long, bytes binary").groupBy(part).applyInPandas(
        _earlier_suffixes, "doc_id long, first long, n long")
    if len(hot):
        strings = marked.mapInArrow(single, "string long, doc_id long, first long")
        origin = strings.groupBy("string").agg(F.min(F.struct("doc_id", "first")).alias("origin"), F.count("*").alias("n")).where("n > 1")
        runs = runs.unionByName(strings.join(origin.select("string", "origin"), "string").where(
            F.struct("doc_id", "first") != F.col("origin")).select("doc_id", "first", F.lit(1).cast("long").alias("n")))
    by_document = runs.groupBy("doc_id").agg(F.collect_list(F.shiftleft("first", 7) + F.col("n")).alias("runs"))
    return marked.join(by_document, "doc_id", "left").mapInArrow(
        _without_copies, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def document_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all ``documents`` once strings that occurred earlier are gone."""
    left = remove_repeated_strings(tables.read(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
