"""Mixing documents of several sources to target weights by Poisson replication.

A source that should make up more of the mix than it holds has its documents
repeated; one that should make up less has documents left out.  Each document
draws its number of copies from a Poisson distribution whose mean is the
repetition rate its source needs, so every document decides alone, without any
count or order being shared between tasks.  The draw inverts the distribution
at a number hashed from the document, so a rerun gives the same mix.  Copies are
then dealt out over all partitions in an order that is hashed as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import tables

#: A table of repetition rates is sent to all executors up to this many sources.
BROADCAST_SOURCES = 10_000


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights that lie between the sources' own shares (1) and equal shares (0)."""
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(exponent)).alias("weight"))


def poisson_table(rate: Column) -> tuple[Column, Column]:
    """The first count of a table of cumulative Poisson probabilities, and the table as an array.

    The table spans all counts that a 53-bit random number can reach.
    """
    reach = 10 * F.sqrt(rate) + 20
    low = F.greatest(F.lit(0), F.floor(rate - reach)).cast("int")
    high = F.ceil(rate + reach).cast("int")
    log_factorial = F.aggregate(F.sequence(F.lit(0), low), F.lit(0.0), lambda s, i: s + F.log(F.greatest(i, F.lit(1)).cast("double")))
    log_p = low * F.log(rate) - rate - log_factorial
    start = F.struct(log_p.alias("log_p"), F.exp(log_p).alias("sum"), F.array(F.exp(log_p)).alias("table"))

    def add(state: Column, count: Column) -> Column:
        next_log = state["log_p"] + F.log(rate) - F.log(count.cast("double"))
        total = state["sum"] + F.exp(next_log)
        return F.struct(next_log.alias("log_p"), total.alias("sum"), F.concat(state["table"], F.array(total)).alias("table"))

    return low, F.aggregate(F.sequence(low + 1, high), start, add, lambda state: state["table"])


def uniform(*key: Column) -> Column:
    """A number from 0 up to 1 that depends on ``key`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, size: Column | None = None,
                total: float | None = None, seed: int = 17) -> DataFrame:
    """``documents`` repeated or left out so that sources take shares in proportion to ``weights``.

    ``weights`` has ``source`` and ``weight``; a source without a positive weight
    is left out.  By default sources count with the square root of their size.
    ``size`` measures a document (default: each counts 1; the length of the text
    mixes by characters) and ``total`` is the expected size of the mix (default:
    that of the input).  Null is a source like any other.

    Returns the columns of ``documents``; copies of a document are equal rows.
    Documents with equal ``doc_id`` draw the same number; without an id, the text
    takes its place.
    """
    if size is None:
        size = F.lit(1)
    sizes = tables.settled(documents.groupBy("source").agg(F.sum(size).alias("size")))
    if weights is None:
        weights = tempered_weights(sizes)
    wanted = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    rates = sizes.where("size > 0").alias("s").join(wanted.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select(
        F.col("s.source").alias("_source"), "size", "weight")
    sums = rates.agg(F.sum("weight").alias("all_weights")).crossJoin(sizes.agg(F.sum("size").alias("all_sizes")))  # one row
    target = F.lit(total) if total is not None else F.col("all_sizes")
    rates = rates.join(F.broadcast(sums)).withColumn(
        "_rate", (F.col("weight") / F.col("all_weights") * target / F.col("size")).cast("double"))
    low, table = poisson_table(F.col("_rate"))
    rates = tables.settled(rates.select("_source", low.alias("_low"), table.alias("_table")))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    # Whole rows travel as one column, so that their columns may have any names.
    key = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    rows = documents.select(F.struct("*").alias("row"), "source", key.alias("key"), uniform(F.lit(seed), key).alias("draw"))
    drawn = rows.join(rates, F.col("source").eqNullSafe(F.col("_source")))
    copies = F.col("_low") + F.size(F.filter("_table", lambda p: p < F.col("draw")))
    copied = drawn.withColumn("copies", copies).where("copies > 0").select(
        "row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    ordered = copied.select("row", F.xxhash64(F.lit(seed + 1), "key", "copy").alias("order"))
    return ordered.repartition("order").sortWithinPartitions("order").select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents``, mixed so that large sources no longer crowd out small ones."""
    return mix_sources(tables.read(spark, data_dir, "documents"))
