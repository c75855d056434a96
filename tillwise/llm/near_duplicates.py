"""Finding near-duplicate documents by weighted MinHash.

A document is the set of its five-word shingles, weighted by TF-IDF.  A shingle counts as
often as it occurs, times its inverse document frequency, which falls with the logarithm of the
number of documents that hold it: from 2 for one document to 1 for all.  Were it to fall to 0, a
single edit would outweigh all that a large group of copies shares.  Two documents are near
duplicates if their weighted Jaccard similarity is 0.8 or more.

1. Improved consistent weighted sampling draws 60 samples from each document, such
   that two documents draw the same sample with a probability equal to their
   similarity.  Equal texts are represented by one of them from here on.
2. Samples are banded by four.  Documents that agree on a band form a bucket.
3. Each bucket proposes a spanning tree of its most similar documents, by their
   samples, rather than all pairs.  Buckets of any size are cut into blocks that
   share a document, differently for each band.
4. Proposed pairs are verified on their full shingle sets.  Connected ones form a class.
5. A proposed link may fail while others between the same documents would hold.  So
   buckets that hold several classes are searched again, now for every similar pair
   that is still apart, and what is found joins the classes.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import tables
from tillwise.llm.components import connected_components
from tillwise.llm.hashing import RollingHash, Words, mix, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 15, 4
SAMPLES = BANDS * ROWS
#: Size of each of the two tables that count the documents of every shingle, and of the parts that they are added up in.
_PLACES, _BLOCK_PLACES = 1 << 19, 1 << 12
#: Pairs whose samples agree less than this are not worth verifying: three standard
#: deviations below the similarity asked for.
PROPOSED = SIMILARITY - 3 * (SIMILARITY * (1 - SIMILARITY) / SAMPLES) ** 0.5
BLOCK_DOCUMENTS = 2048
#: Buckets with several classes are compared in tiles of two chunks of about this size.
CHUNK_DOCUMENTS = 512
_POOL_BITS = 14


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: where each text's begin, the 48-bit shingles in order, and their counts.

    A text with fewer words is one shingle, and so is one without words.
    """
    words = Words(texts)
    inside, hashes = words.windows(SHINGLE_WORDS)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))[:len(inside)][inside]
    short = np.flatnonzero(np.diff(words.first) < SHINGLE_WORDS)
    whole = RollingHash(words.hashes).stretches(words.first[short], words.first[short + 1])
    keys = (np.concatenate([text, short]).astype(np.uint64) << np.uint64(48)) | (np.concatenate([hashes[inside], whole]) >> np.uint64(16))
    keys.sort()
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    first = np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << np.uint64(48))
    return first, keys & np.uint64((1 << 48) - 1), counts


def common_shingles(documents: DataFrame) -> np.ndarray:
    """Inverse document frequencies, two for each shingle, in the places that ``_places`` gives.

    Shingles are counted by their hash in two tables of a fixed size, as feature hashing does.  What other
    shingles add to a place on average is taken off, and documents up to three standard deviations of
    it count as one.  That is far less than a thousandth of all documents in any table that is not tiny.
    """
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(2 * _PLACES, dtype=np.int64)
        for batch in slices(batches, "text"):
            n += np.bincount(_places(shingles(batch.column("text"))[1]).ravel(), minlength=len(n))
        if n.any():
            blocks = n.astype(np.int32).reshape(-1, _BLOCK_PLACES)
            yield pa.RecordBatch.from_pydict({"block": np.arange(len(blocks)), "n": pa.array([x.tobytes() for x in blocks], pa.binary())})

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        n = np.zeros(_BLOCK_PLACES, dtype=np.int64)
        for x in rows["n"]:
            n += np.frombuffer(x, dtype=np.int32)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "n": [n.tobytes()], "held": [n.sum()]})

    total = documents.count()
    counts = tables.settled(documents.select("text").mapInArrow(counted, "block long, n binary").groupBy("block").applyInPandas(
        added, "block long, n binary, held long"))
    others = (counts.agg(F.sum("held")).first()[0] or 0) / (2 * _PLACES)
    least = max(1.0, 3 * others ** 0.5)

    def weighted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.rint(np.frombuffer(n, dtype=np.int64) - others) for n in batch.column("n").to_pylist()]
            weights = [(1 + np.log(total / np.clip(n, least, total)) / log(total / least)).astype(np.float32).tobytes() for n in found]
            yield pa.RecordBatch.from_pydict({"block": batch.column("block"), "weights": pa.array(weights, pa.binary())})

    frequencies = np.full((2 * _PLACES // _BLOCK_PLACES, _BLOCK_PLACES), 2, dtype=np.float32)
    if total > least:
        for row in counts.select("block", "n").mapInArrow(weighted, "block long, weights binary").collect():
            frequencies[row["block"]] = np.frombuffer(row["weights"], dtype=np.float32)
    return frequencies.ravel()


def _places(found: np.ndarray) -> np.ndarray:
    """Where the tables of document frequencies have each shingle, one row for each of the two tables."""
    hashed = mix(found, 3)
    return np.stack([hashed & np.uint64(_PLACES - 1), (hashed >> np.uint64(32) & np.uint64(_PLACES - 1)) + np.uint64(_PLACES)]).astype(np.int64)


def weigh(found: np.ndarray, counts: np.ndarray, common: np.ndarray) -> np.ndarray:
    """TF-IDF of shingles: how often the text has each, times its inverse document frequency.

    A place may be shared with a more frequent shingle, so the rarer reading of the two holds.
    """
    return common[_places(found)].max(axis=0).astype(np.float64) * counts


@functools.cache
def _random_pool() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each sample, a pool of the random numbers r, ln c and b that shingles draw from by their hash."""
    random = np.random.default_rng(11)
    shape = (SAMPLES, 1 << _POOL_BITS)
    r, log_c, b = random.gamma(2, 1, shape), np.log(random.gamma(2, 1, shape)), random.random(shape)
    return r, log_c, b, _sample_keys(r, log_c, b, np.float64(2.0))


def _sample_keys(r: np.ndarray, log_c: np.ndarray, b: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The value to minimise in the upper half, and the weight's step, which belongs to the sample, in the lower."""
    step = np.floor(np.log(weight) / r + b)
    value = np.exp(np.clip(log_c - r * (step - b + 1), -80, 80)).astype(np.float32)
    return (value.view(np.uint32).astype(np.uint64) << np.uint64(32)) | (mix(step.astype(np.int64).astype(np.uint64)) >> np.uint64(32))


def draw_samples(first: np.ndarray, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``SAMPLES`` consistent weighted samples of each text, as 32-bit numbers."""
    r, log_c, b, usual = _random_pool()
    own = mix(found) >> np.uint64(32)
    unusual = np.flatnonzero(weights != 2.0)
    samples = np.empty((len(first), SAMPLES), dtype=np.uint32)
    for k, factor in enumerate(np.random.default_rng(7).integers(1 << 62, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)):
        place = (found * factor) >> np.uint64(64 - _POOL_BITS)
        keys = usual[k][place]
        if len(unusual):
            at = place[unusual]
            keys[unusual] = _sample_keys(r[k][at], log_c[k][at], b[k][at], weights[unusual])
        samples[:, k] = np.minimum.reduceat(keys ^ own, first).astype(np.uint32)
    return samples


def spanning_tree(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links that join all rows through the most similar ones, and the share of samples on which each agrees."""
    n = len(samples)
    likeness, nearest = np.full(n, -1), np.zeros(n, dtype=np.int64)
    left, last, tree = np.ones(n, dtype=bool), 0, []
    left[0] = False
    for _ in range(n - 1):
        agree = (samples == samples[last]).sum(axis=1)
        closer = left & (agree > likeness)
        likeness[closer], nearest[closer] = agree[closer], last
        last = int(np.argmax(np.where(left, likeness, -2)))
        left[last] = False
        tree.append((last, nearest[last], likeness[last]))
    a, b, agree = np.array(tree).reshape(-1, 3).T
    return a, b, agree / samples.shape[1]


def _bucket_members(texts: DataFrame, rows: int) -> DataFrame:
    """``band`` and ``id`` of all ``texts`` that share a bucket, with the bucket's size ``n`` and its ``leader``."""
    banded = texts.select("id", F.explode("bands").alias("band"))
    buckets = tables.settled(banded.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("leader")).where("n > 1"), rows)
    return tables.settled(banded.join(buckets, "band").select("band", "id", "n", "leader"), rows)


def _proposed_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``texts`` (``id``, ``bands``, ``samples``) that share a bucket and look similar."""
    blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS).cast("int")
    # The leader is in every block of its bucket.
    own = F.when(F.col("id") == F.col("leader"), F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id", "band"), blocks).cast("int")))
    dealt = members.select("band", "id", F.explode(own).alias("block")).join(texts.select("id", "samples"), "id")
    parts = max(64, members.count() // 20_000)

    def propose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["band", "block", "id"], ignore_index=True)
        ids = rows["id"].to_numpy()
        samples = np.frombuffer(b"".join(rows["samples"]), dtype=np.uint8).reshape(-1, SAMPLES)
        starts = np.flatnonzero((rows[["band", "block"]].diff() != 0).any(axis=1))
        ends = np.append(starts[1:], len(rows))
        pairs = starts[ends - starts == 2]
        found = [(pairs, pairs + 1, (samples[pairs] == samples[pairs + 1]).mean(axis=1))]
        for start, end in zip(starts.tolist(), ends.tolist()):
            if end - start > 2:
                a, b, agree = spanning_tree(samples[start:end])
                found.append((a + start, b + start, agree))
        a, b, agree = (np.concatenate(x) for x in zip(*found))
        a, b = ids[a[agree >= PROPOSED]], ids[b[agree >= PROPOSED]]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    part = F.pmod(F.xxhash64("band", "block"), F.lit(parts))
    return dealt.groupBy(part).applyInPandas(propose, "a long, b long").where("a < b").distinct()


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two weighted sets, each given as elements in order and their weights.

    Elements are 32-bit hashes, so in rare cases two of a set are equal; they then
    count as if the other set had each, which changes the result by next to nothing.
    """
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    shared = np.minimum(a[1], b[1][at])[b[0][at] == a[0]].sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def _shingle_sets(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """``id``, ``elements`` and ``weights`` of each document's shingle set."""
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            first, found, counts = shingles(batch.column("text"))
            weights = weigh(found, counts, common).astype(np.float32)
            elements, cuts = found.astype(np.uint32), zip(first, np.append(first[1:], len(found)))
            rows = []
            for a, b in cuts:
                order = np.argsort(elements[a:b])
                rows.append((elements[a:b][order].tobytes(), weights[a:b][order].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.binary()) for x in zip(*rows))],
                                             ["id", "elements", "weights"])

    return documents.select("doc_id", "text").mapInArrow(sets, "id long, elements binary, weights binary")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough."""
    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.frombuffer(x, dtype=kind) for x in batch.column(name).to_pylist()]
                       for name, kind in (("ea", np.uint32), ("wa", np.float32), ("eb", np.uint32), ("wb", np.float32))]
            keep = [weighted_jaccard((ea, wa), (eb, wb)) >= SIMILARITY for ea, wa, eb, wb in zip(*columns)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs
    for end in "ab":
        both = both.join(sets.select(F.col("id").alias(end), F.col("elements").alias(f"e{end}"), F.col("weights").alias(f"w{end}")), end)
    return both.mapInArrow(similar, "a long, b long")


def _similar_apart(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``rows``, the later ones of its tile that look similar but are in other classes.

    Rows are in order of their tiles.  A pair counts only in the first band that it shares,
    and two rows of one chunk only in the chunk's first tile.
    """
    samples = np.frombuffer(b"".join(rows["samples"]), dtype=np.uint8).reshape(-1, SAMPLES)
    bands = np.stack(rows["bands"].to_list())
    band, low, chunk, kind = (rows[name].to_numpy() for name in ("band", "low", "chunk", "class"))
    starts = np.flatnonzero((rows[["band", "low", "high"]].diff() != 0).any(axis=1))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)]):
        for x in range(start, end - 1):
            rest = slice(x + 1, end)
            others = x + 1 + np.flatnonzero((kind[rest] != kind[x]) & ((chunk[rest] != chunk[x]) | (low[x] == 0)))
            others = others[(samples[others] == samples[x]).mean(axis=1) >= PROPOSED]
            if len(others):
                others = others[bands[x][(bands[others] == bands[x]).argmax(axis=1)] == band[x]]
            if len(others):
                yield x, others


def _links_between(classes: DataFrame, members: DataFrame, texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Verified pairs that join ``classes`` (``vertex``, ``component``) wherever documents of two are similar.

    Every pair that shares a bucket and looks similar is verified, unless its classes are already joined.
    Documents of a bucket's largest class need no comparison with each other, so each meets only the others.
    """
    placed = members.join(classes, F.col("id") == F.col("vertex"), "left").select(
        "band", "id", F.coalesce("component", "id").alias("class"))
    sizes = placed.groupBy("band", "class").agg(F.count("*").alias("size"))
    mixed = tables.settled(sizes.groupBy("band").agg(F.sum("size").alias("n"), F.max(F.struct("size", "class")).alias("largest"))
                           .where("n > largest.size").select(
        "band", F.col("largest.class").alias("main"),
        F.ceil(F.col("largest.size") / CHUNK_DOCUMENTS).cast("int").alias("chunks"),
        F.ceil((F.col("n") - F.col("largest.size")) / CHUNK_DOCUMENTS).cast("int").alias("others")))
    in_main, dealt = F.col("class") == F.col("main"), F.xxhash64("id", "band")
    last = F.col("chunks") + F.col("others") - 1
    chunk = F.when(in_main, F.pmod(dealt, "chunks")).otherwise(F.col("chunks") + F.pmod(dealt, "others")).cast("int")
    meets = F.when(in_main, F.sequence("chunks", last)).otherwise(F.array_remove(F.sequence(F.lit(0), last), F.col("chunk")))
    tiles = placed.join(mixed, "band").withColumn("chunk", chunk).withColumn("other", F.explode(meets)).select(
        "band", "id", "class", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
    tiles = tables.settled(tiles)
    order = ["band", "low", "high", "id"]

    def look(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, ignore_index=True)
        wanted = np.zeros(len(rows), dtype=bool)
        for x, others in _similar_apart(rows):
            wanted[x] = wanted[others] = True
        return rows[wanted]

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, ignore_index=True)
        ids, kind = rows["id"].tolist(), rows["class"].tolist()
        found = [(np.frombuffer(e, dtype=np.uint32), np.frombuffer(w, dtype=np.float32)) for e, w in zip(rows["elements"], rows["weights"])]
        joined, links = {}, []

        def current(name: int) -> int:
            while name in joined:
                name = joined[name]
            return name

        for x, others in _similar_apart(rows):
            for y in others.tolist():
                a, b = current(kind[x]), current(kind[y])
                if a != b and weighted_jaccard(found[x], found[y]) >= SIMILARITY:
                    joined[a] = b
                    links.append((ids[x], ids[y]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    seen = tiles.join(texts.select("id", "bands", "samples"), "id")
    part = F.pmod(F.xxhash64("band", "low", "high"), F.lit(max(64, tiles.count() // 5_000)))
    similar = tables.settled(seen.groupBy(part).applyInPandas(look, seen.schema))
    part = F.pmod(F.xxhash64("band", "low", "high"), F.lit(max(64, similar.count() // 1_000)))
    return similar.join(sets, "id").groupBy(part).applyInPandas(link, "a long, b long")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``documents`` (``doc_id``, ``text``).

    A class is named by the smallest ``doc_id`` in it; a document without near
    duplicates is a class of its own.  Classes are closed over links: two documents
    of a class may be less similar than 0.8 if others link them.  Texts without any
    word, null ones included, are equal to each other.  Rows that repeat a ``doc_id`` are
    classified by their own texts.  Rows without ``doc_id`` take no part and get a null class.
    """
    numbered = documents.select("doc_id", "text").where("doc_id is not null")
    common, total = common_shingles(numbered), numbered.count()

    def sampled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            first, found, counts = shingles(batch.column("text"))
            samples = draw_samples(first, found, weigh(found, counts, common))
            bands = RollingHash(samples.ravel().astype(np.uint64)).windows(ROWS)[::ROWS].reshape(-1, BANDS)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
            digests = [hashlib.md5((t or "").encode(), usedforsecurity=False).digest() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.ravel())),
                 pa.array([row.tobytes() for row in (samples & np.uint32(255)).astype(np.uint8)], pa.binary())],
                ["doc_id", "digest", "bands", "samples"])

    drawn = tables.settled(numbered.mapInArrow(sampled, "doc_id long, digest binary, bands array<long>, samples binary"))
    texts = tables.settled(drawn.groupBy("digest").agg(F.min(F.struct("doc_id", "bands", "samples")).alias("t")).select(
        "digest", F.col("t.doc_id").alias("id"), "t.bands", "t.samples"), total)
    members = _bucket_members(texts, BANDS * total)
    needed = members.select(F.col("id").alias("doc_id")).distinct()
    sets = tables.settled(_shingle_sets(numbered.join(needed, "doc_id", "left_semi"), common))
    links = tables.settled(_verified(tables.settled(_proposed_pairs(members, texts)), sets))
    classes = connected_components(links)
    more = tables.settled(_links_between(classes, members, texts, sets))
    if not more.isEmpty():
        classes = connected_components(more.unionByName(classes.select(F.col("vertex").alias("a"), F.col("component").alias("b"))))
    of_text = tables.settled(texts.select("digest", "id").join(classes, F.col("id") == F.col("vertex"), "left").select(
        "digest", F.coalesce("component", "id").alias("class_id")), total)
    return drawn.select("doc_id", "digest").join(of_text, "digest").select("doc_id", "class_id").unionByName(
        documents.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("class_id")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all ``documents``."""
    return near_duplicate_classes(tables.read(spark, data_dir, "documents"))
