"""Scoring texts for quality with a small convolutional network over their bytes.

Learned filters slide over every byte of the whole text.  Each filter's highest
response is taken in overlapping chunks of 256 bytes, and the mean, the highest
and the lowest of these chunk responses together give one probability.  Looking at
bytes, the network needs no word list and works in any language; its filters find
junk characters and shouting, and their silence shows text that only repeats itself.

The network is fitted with numpy on a bounded sample of labelled documents, and
is a few thousand numbers in size.  Scoring needs no shuffle: each task scores
the texts it reads, a bounded piece at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import tables
from tillwise.llm.hashing import slices

#: A filter's width in bytes, the number of filters, and half a chunk's length.
WIDTH, FILTERS, HALF = 6, 16, 128
#: Rows per class, and bytes per row, of the labelled sample that the network learns from.
SAMPLE_ROWS, SAMPLE_BYTES = 1500, 1 << 16
_HALVES_AT_A_TIME = 1024


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts in rows of ``HALF`` bytes, each text ending in zeros, and the first row of each text."""
    rows = np.array([(len(t) + WIDTH - 1) // HALF + 1 for t in texts])
    data = b"".join(t.ljust(n * HALF, b"\0") for t, n in zip(texts, rows.tolist()))
    return np.frombuffer(data + bytes(WIDTH), dtype=np.uint8), np.cumsum(rows) - rows


@dataclass
class ByteNetwork:
    """``filters[i, b]`` is what byte ``b`` adds to each filter at its place ``i``."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 3) -> ByteNetwork:
        random = np.random.default_rng(seed)
        return cls(random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, dtype=np.float32),
                   random.normal(0, 0.1, 3 * FILTERS).astype(np.float32), np.zeros(1, dtype=np.float32))

    def _responses(self, data: np.ndarray, places: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """The highest response of each filter in each half chunk, and on demand where it stands."""
        n = (len(data) - WIDTH) // HALF
        highest = np.empty((n, FILTERS), dtype=np.float32)
        where = np.empty((n, FILTERS), dtype=np.int64) if places else None
        for a in range(0, n, _HALVES_AT_A_TIME):
            b = min(n, a + _HALVES_AT_A_TIME)
            total = self.filters[0][data[a * HALF:b * HALF]]
            for i in range(1, WIDTH):
                total += self.filters[i][data[a * HALF + i:b * HALF + i]]
            total = total.reshape(b - a, HALF, FILTERS)
            if places:
                at = total.argmax(axis=1)
                where[a:b] = at + np.arange(a, b)[:, None] * HALF
                highest[a:b] = np.take_along_axis(total, at[:, None], axis=1)[:, 0]
            else:
                total.max(axis=1, out=highest[a:b])
        return np.tanh(highest + self.bias), where

    @staticmethod
    def _chunks(halves: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each half chunk, the half that leads in the chunk of it and the next one of the same text."""
        following = np.arange(1, len(halves) + 1)
        following[np.append(first[1:], len(halves)) - 1] -= 1
        own = np.arange(len(halves))[:, None]
        return np.where(halves[following] > halves, following[:, None], own)

    def _combined(self, halves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lead = self._chunks(halves, first)
        chunks = np.take_along_axis(halves, lead, axis=0)
        count = np.diff(np.append(first, len(halves)))[:, None]
        features = np.hstack([np.add.reduceat(chunks, first) / count, np.maximum.reduceat(chunks, first), np.minimum.reduceat(chunks, first)])
        return features, chunks, lead

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of good quality for each text."""
        data, first = _laid_out(texts)
        features, _, _ = self._combined(self._responses(data, places=False)[0], first)
        return 1 / (1 + np.exp(-(features.astype(np.float64) @ self.weights + self.offset)))

    def gradients(self, texts: list[bytes], labels: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
        """Slopes of the log loss.  Only the bytes under each leading response matter."""
        data, first = _laid_out(texts)
        halves, where = self._responses(data, places=True)
        features, chunks, lead = self._combined(halves, first)
        error = (1 / (1 + np.exp(-(features @ self.weights + self.offset))) - labels) * importance / len(texts)
        count = np.diff(np.append(first, len(halves)))
        text = np.repeat(np.arange(len(texts)), count)
        mean, high, low = np.split(self.weights, 3)
        slope = mean / count[text][:, None] + high * (chunks == features[text, FILTERS:2 * FILTERS]) + low * (chunks == features[text, 2 * FILTERS:])
        slope = slope * error[text][:, None] * (1 - chunks**2)
        filter_of = np.broadcast_to(np.arange(FILTERS), lead.shape)
        at = where[lead, filter_of]
        filters = np.stack([np.bincount((data[at + i].astype(np.int64) * FILTERS + filter_of).ravel(), slope.ravel(), 256 * FILTERS)
                            .reshape(256, FILTERS) for i in range(WIDTH)])
        return [filters, slope.sum(axis=0), error @ features, error.sum(keepdims=True)]


def _some_part(text: bytes, random: np.random.Generator) -> bytes:
    """Half the time the whole text, else a random part of it, so that length alone tells nothing."""
    if len(text) < 32 or random.random() < 0.5:
        return text
    length = int(random.integers(16, len(text)))
    start = int(random.integers(0, len(text) - length + 1))
    return text[start:start + length]


def fit(texts: list[bytes], labels: list[int], steps: int = 1000, batch: int = 32, rate: float = 0.01) -> ByteNetwork:
    """Fit a network by Adam.  Both classes weigh the same, however rare one is."""
    network, random = ByteNetwork.untrained(), np.random.default_rng(5)
    y = np.array(labels, dtype=np.float64)
    good = y.sum()
    importance = len(y) / 2 / np.where(y == 1, good, len(y) - good)
    values = [network.filters, network.bias, network.weights, network.offset]
    slope_means, square_means, step = [np.zeros(v.shape) for v in values], [np.zeros(v.shape) for v in values], 0
    while texts and step < steps:
        order = random.permutation(len(texts))
        for start in range(0, min(len(texts), (steps - step) * batch), batch):
            some, step = order[start:start + batch], step + 1
            slopes = network.gradients([_some_part(texts[i], random) for i in some], y[some], importance[some])
            for value, slope, m, s in zip(values, slopes, slope_means, square_means):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope**2 - s)
                value -= (rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)).astype(value.dtype)
    return network


def held_out(doc_id: Column) -> Column:
    """Documents whose labels serve for testing only, a fixed quarter of all."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit on labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 not; null rows do not
    count).  At most ``SAMPLE_ROWS`` labels of each class are taken, in an order
    hashed from their ids, and of these the texts of up to ``SAMPLE_BYTES`` bytes.
    Without any labelled text every document scores about one half.
    """
    known = labels.where("quality in (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = None
    for quality in (0, 1):
        some = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
        chosen = some if chosen is None else chosen.unionByName(some)
    sample = documents.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES).join(
        F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text").collect()  # bounded by the two limits
    sample.sort()
    return fit([row["text"].encode() for row in sample], [row["quality"] for row in sample])


def score_quality(documents: DataFrame, network: ByteNetwork, name: str = "score") -> DataFrame:
    """``documents`` with a column ``name``, the probability that the whole text is good.

    A column that already has this name is replaced.  Null and empty texts are
    scored as well, as texts without any content.
    """
    columns = [F.col(c) for c in documents.columns if c != name]
    schema = documents.select(*columns, F.lit(0.0).alias(name)).schema

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            yield batch.append_column(name, pa.array(network.scores(texts), pa.float64()))

    return documents.select(*columns).mapInArrow(scored, schema)


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score and verdict for all ``documents``."""
    documents = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, fit_on_labels(documents, tables.read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
