"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import tables


def _stars(links: DataFrame, rows: int) -> DataFrame:
    """Point every vertex's links at the smallest vertex next to it; the ``links``, ``rows`` or fewer, go from ``u`` to ``v``."""
    # Kept as a table of its own, so that a vertex with very many links can be split in the join.
    least = tables.settled(links.groupBy("u").agg(F.min("v").alias("least")), rows)
    return links.join(least, "u").select("u", "v", F.least("u", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component``, the smallest vertex that it is linked to over any number of steps.

    ``links`` has columns ``a`` and ``b``.  Vertices that only meet themselves are left out,
    and so are links with a null end.

    Links are redrawn in turn around larger and around smaller neighbours until only
    stars are left, which takes a few rounds even for long chains.
    """
    links = tables.settled(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before, rows = None, 2 * links.count()
    links = links.coalesce(max(tables.LEAST_TASKS, rows // tables.ROWS_PER_TASK))
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = tables.settled(_stars(both, rows).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct(), rows)
        smaller = _stars(larger, rows)
        links = tables.settled(smaller.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            smaller.select("u", F.col("least").alias("v"))).where("u != v").distinct(), rows)
