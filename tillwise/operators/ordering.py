"""Order-dependent operators that stay distributed.

``sequence_ids`` numbers rows 1..N in a total order without funnelling all
rows through one task: rows are range-partitioned on the order key (Spark
samples the key to balance partitions), numbered inside each partition, and
shifted by the row counts of the partitions before them.  Only one small row
per partition travels to every task.

``first_per_key`` keeps the first row of each key by an order column.  It is a
rank-1 window, which Spark plans as a partial group limit before the shuffle,
so a key that holds a large share of all rows is cut down to one row per input
partition before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.store import shared_root, stored_once


def sequence_ids(df: DataFrame, order: Sequence[str], id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order``, which must be unique per row.

    The range-partitioned, locally numbered rows are written to the
    shared checkpoint directory before the offsets are taken, so a retried
    task or a lost executor cannot renumber rows: partition boundaries and
    positions are fixed once written.
    """
    order = list(order)
    positioned = stored_once(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "numbered",
    )
    sizes = positioned.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first"))
    # One row per partition: the running total over this tiny table is cheap.
    offsets = sizes.withColumn(
        "_before",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (
        positioned.join(F.broadcast(offsets.select("_part", "_first", "_before")), "_part")
        .withColumn(id_col, (F.lit(start) + F.col("_before") + F.col("_pos") - F.col("_first")).cast("long"))
        .drop("_part", "_pos", "_first", "_before")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each key by ``order`` (ascending); rows with equal keys beyond it are dropped."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def ordered_lag(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` = value of ``c`` on the previous row of the same key by ``order``.

    Unlike ``lag`` over a window partitioned by key, a key holding a large
    share of all rows is not sent to one task: rows are range-partitioned on
    ``(keys, order)``, lagged inside each partition, and the first row of a
    key in a partition takes the last row of that key from the nearest
    earlier partition (a table of at most one row per partition and key).
    ``order`` must be unique within a key.
    """
    shared_root(df.sparkSession)
    keys, order, cols = list(keys), list(order), list(cols)
    within = Window.partitionBy("_part", *keys).orderBy(*order)
    ranged = df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id())
    for c in cols:
        ranged = ranged.withColumn(prefix + c, F.lag(c).over(within))
    ranged = ranged.withColumn("_first", F.row_number().over(within) == 1).checkpoint(eager=True)
    last = F.max_by(F.struct(*cols), F.struct(*order))
    edges = ranged.groupBy("_part", *keys).agg(last.alias("_last"))
    carried = (edges.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_part")))
               .select("_part", *keys, "_carry"))
    joined = ranged.join(carried, ["_part", *keys], "left")
    for c in cols:
        joined = joined.withColumn(prefix + c, F.when(F.col("_first"), F.col("_carry")[c])
                                   .otherwise(F.col(prefix + c)))
    return joined.drop("_part", "_first", "_carry")
