"""Token files: a corpus as token ids, packed so that readers can start at any block.

Documents are range-partitioned by id, so files follow each other in ascending
``doc_id`` order, and each task writes its documents as segments.  A segment
holds up to some million ids in patched frame-of-reference blocks: the block's minimum
is subtracted, what remains is packed at a width that fits most of its ids, and
the high bits of the few larger ones stand in an exception list.  The start of
every block is indexed.  Spark writes and commits the segments as rows of Parquet
files, so any storage that Spark reaches will do, and a lost task is written again.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import tables
from tillwise.llm.hashing import joined_bytes, piece_hashes, slices

BLOCK = 256
#: Of a block's ids, at least this share fits into its packed width.
FITTING = 0.9
#: A segment holds documents with this many bytes of text at most, or a single longer one.
SEGMENT_BYTES = 2 << 20
#: How byte-level vocabularies write the space and the line feed.
SPACE_LETTERS = {b" ": "\u0120", b"\n": "\u010a"}
SEGMENT_SCHEMA = ("part int, first_token long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
                  "minima binary, widths binary, block_starts binary, packed binary, "
                  "exception_counts binary, exception_places binary, exception_values binary")


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """The blocks of a segment, as little-endian arrays.

    Block starts count 64-bit words in ``packed``.  Each block has its number of
    exceptions, and each exception its place in the block and its high bits, in
    whole numbers as short as the segment allows.
    """
    blocks = np.resize(ids, (-(-len(ids) // BLOCK), BLOCK)) if len(ids) else np.zeros((0, BLOCK), dtype=np.uint32)
    minima = blocks.min(axis=1, initial=2**32 - 1).astype(np.uint32)
    rest = blocks - minima[:, None]
    fits = int(BLOCK * FITTING)
    widths = np.ceil(np.log2(np.partition(rest, fits, axis=1)[:, fits].astype(np.float64) + 1)).astype(np.uint8)
    high = rest >> np.minimum(widths, 31)[:, None]
    high[widths == 32] = 0
    exceptions = np.nonzero(high)
    high = high[exceptions]
    short = np.min_scalar_type(int(high.max(initial=0)))
    sizes = widths.astype(np.int64) * (BLOCK // 64)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), dtype=np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        mine = np.flatnonzero(widths == width)
        values = rest[mine].astype(np.uint64) & np.uint64((1 << width) - 1)
        values = np.ascontiguousarray(values.reshape(-1, 64).T)
        words = np.zeros((width, values.shape[1]), dtype=np.uint64)
        for i in range(64):
            word, bit = divmod(i * width, 64)
            words[word] |= values[i] << np.uint64(bit)
            if bit + width > 64:
                words[word + 1] |= values[i] >> np.uint64(64 - bit)
        packed[starts[mine, None] + np.arange(width * (BLOCK // 64))] = words.T.reshape(len(mine), -1)
    return {"minima": minima.tobytes(), "widths": widths.tobytes(), "block_starts": starts.astype(np.uint32).tobytes(),
            "packed": packed.tobytes(), "exception_places": exceptions[1].astype(np.uint8).tobytes(),
            "exception_counts": np.bincount(exceptions[0], minlength=len(blocks)).astype(np.uint16).tobytes(),
            "exception_values": high.astype(short).tobytes()}


def unpack(segment: dict[str, bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a segment."""
    read = lambda name, kind: np.frombuffer(segment[name], dtype=kind)
    widths, starts, packed = read("widths", np.uint8), read("block_starts", np.uint32).astype(np.int64), read("packed", np.uint64)
    ids = np.zeros((len(widths), BLOCK), dtype=np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        mine = np.flatnonzero(widths == width)
        words = packed[starts[mine, None] + np.arange(width * (BLOCK // 64))]
        words = np.ascontiguousarray(words.reshape(-1, width).T)
        values = np.empty((64, words.shape[1]), dtype=np.uint64)
        for i in range(64):
            word, bit = divmod(i * width, 64)
            values[i] = words[word] >> np.uint64(bit)
            if bit + width > 64:
                values[i] |= words[word + 1] << np.uint64(64 - bit)
        ids[mine] = (values & np.uint64((1 << width) - 1)).T.reshape(len(mine), BLOCK)
    places = read("exception_places", np.uint8)
    block = np.repeat(np.arange(len(widths)), read("exception_counts", np.uint16))
    high = read("exception_values", f"<u{len(segment['exception_values']) // max(1, len(places)) or 1}").astype(np.uint32)
    ids[block, places] |= high << widths[block].astype(np.uint32)
    ids += read("minima", np.uint32)[:, None]
    return ids.reshape(-1)[:n]


class WordwiseEncoder:
    """Encodes many texts at once, each different word only once.

    It gives the ids that the tokenizer gives for the whole text, for tokenizers
    that encode words one by one, each with the space before it, as byte-level BPE
    does.  Texts are cut only where such a tokenizer always cuts: before single
    spaces and line feeds between other characters, and before punctuation that ends
    a word.  The ids of pieces are remembered for the next texts.
    """

    MOST_WORDS = 500_000
    #: Bytes after which, and before which, a space may belong to a run of white space.
    #: Behind 0xC3 the same bytes end a letter.
    _AFTER = np.isin(np.arange(256), [*range(0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
    _BEFORE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
    _LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    _PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._known: dict[int, bytes] = {}  # by the hash of the piece
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._begins = {}
        for space, letter in SPACE_LETTERS.items():
            self._begins[space] = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self._begins[space][[i for token, i in vocabulary.items() if token[0] == letter]] = True

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: list[int], pieces: list[bytes]) -> None:
        """Remember the ids of pieces of text.  Those with one space, at their start, are encoded many in one text."""
        kinds = {space: ([], []) for space in (*self._begins, b"")}
        for key, piece in zip(hashes, pieces):
            space = piece[:1]
            if space not in self._begins or piece.rfind(space) > 0 or not piece[1:2].isalnum():
                space = b""
            kinds[space][0].append(key)
            kinds[space][1].append(piece)
        others = kinds.pop(b"")
        for space, (keys, words) in kinds.items():
            texts = [b"".join(words[i:i + 100]).decode() for i in range(0, len(words), 100)]
            ids = np.fromiter(chain.from_iterable(self._encoded(texts)), dtype=np.uint32)
            starts = (np.flatnonzero(self._begins[space][ids]) * 4).tolist()
            data = ids.tobytes()
            self._known.update(zip(keys, [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])], strict=True))
        self._known.update(zip(others[0], (np.array(i, dtype=np.uint32).tobytes() for i in self._encoded([p.decode() for p in others[1]]))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many belong to each."""
        data, text_starts = joined_bytes(texts, b"")
        cut = np.zeros(len(data), dtype=bool)
        if len(data) > 3:
            here, before, after = data[2:-1], data[1:-2], data[3:]
            open_end = self._AFTER[before] & ((before < 0x80) | (data[:-3] != 0xC3))
            cut[2:-1] = (here == 0x20) & ~open_end & ~self._BEFORE[after]
            cut[2:-1] |= (here == 0x0A) & self._LETTER[after] & (before > 0x20) & (before < 0x7F)
            cut[2:-1] |= self._PUNCTUATION[here] & self._LETTER[before]
        cut[text_starts[:-1][np.diff(text_starts) > 0]] = True
        starts = np.flatnonzero(cut)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(text_starts) - 1, dtype=np.int64)
        ends = np.append(starts[1:], len(data))
        which, hashes = pd.factorize(piece_hashes(data, starts, ends))
        if len(self._known) > self.MOST_WORDS:
            self._known.clear()
        keys = hashes.tolist()
        found = list(map(self._known.get, keys))
        new = np.array([i for i, ids in enumerate(found) if ids is None], dtype=np.int64)
        if len(new):
            example = np.empty(len(keys), dtype=np.int64)
            example[which] = np.arange(len(which))
            whole, at = data.tobytes(), example[new]
            self._learn(hashes[new].tolist(), [whole[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            found = list(map(self._known.get, keys))
        ids = np.frombuffer(b"".join(found), dtype=np.uint32)
        sizes = np.fromiter(map(len, found), dtype=np.int64) // 4
        offsets, lengths = (np.cumsum(sizes) - sizes)[which], sizes[which]
        done = np.concatenate([[0], np.cumsum(lengths)])
        ids = ids[np.repeat(offsets - done[:-1], lengths) + np.arange(done[-1])]
        return ids, np.diff(done[np.searchsorted(starts, text_starts)])


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordwiseEncoder:
    return WordwiseEncoder(tokenizer_json)


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode every whole text of ``documents`` (``doc_id``, ``text``) and write the ids below ``path``.

    ``tokenizer_json`` is the content of a file of the tokenizers library for
    byte-level BPE.  ``end_id`` follows each document.  A null text counts as empty,
    and documents with equal or null ids all stay (nulls first).  ``path`` must not exist.
    """
    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        part, done = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", SEGMENT_BYTES):
            ids, lengths = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(lengths), end_id).astype(np.uint32)
            row = {"part": part, "first_token": done, "n_tokens": len(ids), "doc_ids": batch.column("doc_id").to_pylist(),
                   "doc_lengths": (lengths + 1).tolist(), **pack(ids)}
            yield pa.RecordBatch.from_pylist([row], schema=schema)
            done += len(ids)

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", longs),
                        ("doc_lengths", longs), *((x, pa.binary()) for x in (
                            "minima", "widths", "block_starts", "packed", "exception_counts", "exception_places", "exception_values"))])
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it, and ``ids`` are
    little-endian 32-bit integers, the end id included.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each task that wrote: small whatever the corpus.
    parts = segments.groupBy("part").agg(F.sum("n_tokens"))
    before, total = {}, 0
    for part, n in sorted(parts.collect()):
        before[part], total = total, total + n

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = unpack(row, row["n_tokens"])
                ends = np.cumsum(np.array(row["doc_lengths"], dtype=np.int64))
                starts = ends - row["doc_lengths"]
                data = pa.py_buffer(ids.tobytes())
                offsets = pa.py_buffer((np.concatenate([[0], ends]) * 4).astype(np.int32).tobytes())
                whole = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, data])
                first = before[row["part"]] + row["first_token"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + first), whole], ["doc_id", "start", "ids"])

    return segments.mapInArrow(documents, "doc_id long, start long, ids binary")


def token_digests(documents: DataFrame) -> DataFrame:
    """Place, length and checksum of each document's ids."""
    return documents.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                            F.crc32("ids").alias("ids_crc32"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` as token files and return what the files hold.

    The tokenizer's file lies in the folder that the environment variable
    ``TOKENIZER_DIR`` names; only the session's own machine reads it.
    """
    return token_digests(write_and_read(tables.read(spark, data_dir, "documents")))


def write_and_read(documents: DataFrame) -> DataFrame:
    """``documents`` as read back from token files in a new shared folder."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = tables.new_folder(documents.sparkSession, "token_files")
    write_token_files(documents, path, tokenizer_json)
    return read_token_files(documents.sparkSession, path)
