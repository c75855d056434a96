"""Exact search for the vectors with the highest inner product, by exhaustive scoring.

Queries and candidates are dealt into blocks of bounded size, and every query
block meets every candidate block in a task of its own.  There the candidates
stand as one posting array per term (a vector's component).  Each term's
postings, weighted by the queries that have the term, are added into dense score
arrays; a partial selection then keeps the best of the block, and the blocks'
winners are merged per query.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm import tables

#: Every row is copied to each block of the other side, so blocks are as large as a task can hold:
#: so many rows, or fewer if their components would take more than so many bytes.
BLOCK_ROWS = 32_768
BLOCK_BYTES = 32 * 2**20
LEAST_BLOCKS = 16
_SCORES_AT_A_TIME = 2**18


def scaled_integers(vector: Column, factor: int = 64) -> Column:
    """floor(factor * x) for each component; null if the vector or a component is null or not finite."""
    number = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(number, lambda x: F.floor(x * factor).cast("long")))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, id and score of the ``k`` best candidates per query; smaller ids win ties."""
    order = np.argsort(ids, kind="stable")
    postings, ids = np.ascontiguousarray(candidates[order].T), ids[order]
    # Scores that surely fit are summed in 32 bits, at twice the speed.
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(postings).max(initial=0)) * len(postings)
    kind = np.int32 if reach < 2**31 else np.int64
    queries, postings = queries.astype(kind), postings.astype(kind)
    n, rows, found, scores = len(ids), [], [], []
    rank = np.arange(n - 1, -1, -1, dtype=np.int64)
    at_a_time = max(_SCORES_AT_A_TIME // max(n, 1), 1)
    for start in range(0, len(queries), at_a_time):
        some = queries[start:start + at_a_time]
        total = np.zeros((len(some), n), dtype=kind)
        for term in np.flatnonzero(some.any(axis=0)):
            using = np.flatnonzero(some[:, term])
            if len(using) == len(some):
                total += some[:, term, None] * postings[term]
            else:
                total[using] += some[using, term, None] * postings[term]
        # Score and order in one number, so that a selection settles ties as well.
        keyed = total.astype(np.int64) * n + rank
        keyed[query_ids[start:start + len(some), None] == ids] = np.iinfo(np.int64).min
        best = np.argpartition(keyed, n - k, axis=1)[:, n - k:] if k < n else np.tile(np.arange(n), (len(some), 1))
        row, column = np.repeat(np.arange(len(some)), best.shape[1]), best.ravel()
        real = keyed[row, column] != np.iinfo(np.int64).min
        rows.append(row[real] + start)
        found.append(ids[column[real]])
        scores.append(total[row[real], column[real]].astype(np.int64))
    return tuple(np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (rows, found, scores))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of integers; vectors shorter than ``width`` end in zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best ``candidates`` of every query, both given as ``vec_id`` and ``terms`` (whole numbers).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  Ties go to the
    smaller ``vec_id``, and rows with the query's own id never count.  Candidates that repeat a
    ``vec_id`` are ranked for each row, and queries that repeat one are ranked together.  Queries have
    fewer rows if there are fewer candidates.  Rows whose ``vec_id`` or ``terms`` is
    null take no part.  Missing components of shorter vectors count as 0.  Sums
    must fit into 64 bits, with room for the number of rows in a block.
    """
    queries, candidates = (d.select("vec_id", "terms").where("vec_id is not null and terms is not null") for d in (queries, candidates))
    sizes = [d.agg(F.count("*"), F.max(F.size("terms"))).first() for d in (queries, candidates)]
    widest = max(width or 1 for _, width in sizes)
    block_rows = max(min(BLOCK_ROWS, BLOCK_BYTES // (8 * widest)), 1)
    blocks = [max(least, ceil(rows / block_rows)) for (rows, _), least in zip(sizes, (1, LEAST_BLOCKS))]
    own = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in blocks]
    all_blocks = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    met = queries.select(F.lit(True).alias("query"), "vec_id", "terms", own[0].alias("a"), all_blocks[1].alias("b")).unionByName(
        candidates.select(F.lit(False).alias("query"), "vec_id", "terms", all_blocks[0].alias("a"), own[1].alias("b")))

    def search(pair: pd.DataFrame) -> pd.DataFrame:
        width = int(pair["terms"].map(len).max())
        q, c = pair[pair["query"]], pair[~pair["query"]]
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids = q["vec_id"].to_numpy()
        rows, found, scores = best_in_block(_matrix(q["terms"], width), ids, _matrix(c["terms"], width), c["vec_id"].to_numpy(), k)
        return pd.DataFrame({"query_id": ids[rows], "vec_id": found, "score": scores})

    winners = met.groupBy("a", "b").applyInPandas(search, "query_id long, vec_id long, score long")
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return winners.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product."""
    vectors = tables.read(spark, data_dir, "embeddings").select("vec_id", scaled_integers(F.col("embedding")).alias("terms"))
    return top_k(vectors.where("vec_id % 20 = 0"), vectors)
