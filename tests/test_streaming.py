"""Streaming jobs over landing folders of several files, stopped and restarted.

The landing files are cut from the odd staged table by load_id range; a first
run sees only some of them, a second run with the same checkpoint sees the
rest.  The final tables must equal the batch jobs' results.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tillwise.plans.core import build_fact_full, build_products, load_core_incremental
from tillwise.sources.tables import read_table, stream_table


def _land(spark, odd, landing, parts, upto):
    staged = read_table(spark, odd, "staged_sales")
    hi = staged.agg(F.max("load_id")).first()[0]
    step = hi // parts + 1
    for i in range(upto):
        (staged.where((F.col("load_id") > i * step) & (F.col("load_id") <= (i + 1) * step))
         .coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, "staged_sales", f"part={i:03d}")))


def _stream(spark, landing):
    return (spark.readStream.schema(read_table(spark, landing, "staged_sales").schema)
            .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
            .parquet(os.path.join(landing, "staged_sales")))


def test_table_stream_reads_single_file_tables(spark, odd):
    df = stream_table(spark, odd, "feed_files")
    assert df.isStreaming


def _write_parts(df, folder, bounds, column):
    """One file for each range of ``column``, the last range first, so that files arrive out of order."""
    for i, (low, high) in enumerate(reversed(bounds)):
        df.where(F.col(column).between(low, high)).coalesce(1).write.parquet(os.path.join(folder, f"part={i:03d}"))


def _file_stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))
