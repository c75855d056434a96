"""The daily run: new feed files into staging, everything pending into the core, and the marts brought up to date.

A run continues from the last one published under the same root, so it knows which files were
delivered before and which staged rows are processed.  The first run takes the
warehouse as it is handed over.  Stored rows are never written again: a run adds its own
files, and its publish marker names those that they extend.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import timestamp_lit
from tillwise.operators.ordering import sequence_ids
from tillwise.operators.repair import ratio_repair, repair_prices
from tillwise.operators.rules import FACT_COLUMNS
from tillwise.plans.core import (
    DEFAULT_RUN_TIME, build_products, max_sale_id, new_fact_rows, pending, staging_as_text, upsert_products,
)
from tillwise.plans.ingest import FEED_ORDER, staged_rows
from tillwise.plans.marts import DEFAULT_AS_OF
from tillwise.plans.refresh import update_marts, write_marts
from tillwise.sources.feed import accepted_feed_rows, audit_deliveries
from tillwise.sources.store import Run, default_root, latest_published, new_run_id, read_published
from tillwise.sources.tables import read_table


def current_staging(staging: DataFrame, processed: DataFrame) -> DataFrame:
    """Staged rows with their flags as of the run that stored ``processed``, the last load_id that it merged."""
    done = processed.first()[0]
    flag = F.col("is_processed")
    return staging_as_text(staging).withColumn("is_processed", F.when(~flag & (F.col("load_id") <= done), True).otherwise(flag))


def load_day(spark: SparkSession, feed: DataFrame, feed_files: DataFrame, root: str,
             handed_over: tuple[DataFrame, DataFrame, DataFrame] | None = None,
             run_time: _dt.datetime = DEFAULT_RUN_TIME, as_of: _dt.date | str = DEFAULT_AS_OF) -> Run:
    """Load the newly delivered ``feed_files`` with their lines in ``feed``; everything is published together or not at all.

    ``handed_over`` has the staged rows, sales and products that the first run under ``root`` starts from.
    Writes ``staging``, ``deliveries`` (all of this run, with their status), ``delivered`` (how often each file has come
    so far), ``quarantine``, ``products``, ``sales``, ``processed`` and the marts.
    """
    run = Run.start(spark, root, "warehouse")
    last = latest_published(spark, run.job_root)
    if last:
        before, prior = Run(spark, run.job_root, last.rpartition("/")[2]), read_published(spark, last, "delivered")
        stored_staging, sales, products = (read_published(spark, last, name) for name in ("staging", "sales", "products"))
        staged = current_staging(stored_staging, read_published(spark, last, "processed"))
    elif handed_over:
        before, prior = None, None
        staged, sales, products = handed_over
        stored_staging = staged
    else:
        raise ValueError(f"no run is published in {run.job_root}, so the first one has to be handed a warehouse")

    deliveries = run.write(audit_deliveries(feed_files, feed, prior), "deliveries")
    counts = deliveries.groupBy("source_file").agg(F.max("delivery").cast("long").alias("deliveries"))
    run.write(counts if prior is None else counts.unionByName(prior).groupBy("source_file").agg(F.max("deliveries").alias("deliveries")), "delivered")

    highest = staged.agg(F.max("load_id")).first()[0] or 0
    numbered = sequence_ids(ratio_repair(accepted_feed_rows(feed, deliveries)), FEED_ORDER, "load_id", highest + 1)
    run.append(staging_as_text(staged_rows(repair_prices(numbered), timestamp_lit(run_time))), stored_staging, "staging")
    waiting = pending(staged).unionByName(staging_as_text(spark.read.parquet(run.path("staging"))))
    added, quarantine = new_fact_rows(waiting, sales, max_sale_id(sales))
    run.write(quarantine, "quarantine")
    run.append(added, sales, "sales")
    new_products = run.write(upsert_products(products, build_products(waiting).select("product_id", "category"), run_time), "products")
    run.write(waiting.agg(F.greatest(F.max("load_id"), F.lit(highest)).alias("load_id")), "processed")
    if before:
        update_marts(run, before, sales, spark.read.parquet(run.path("sales")), products, new_products, as_of)
    else:
        write_marts(run, run.read("sales"), new_products, as_of)
    run.publish()
    return run


def daily_warehouse_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all feed files into the stored warehouse and return its sales afterwards."""
    root = root or f"{default_root(spark)}/daily_warehouse_load/{new_run_id()}"
    feed, files, *warehouse = (read_table(spark, data_dir, t) for t in ("retail_feed", "feed_files", "staged_sales", "core_sales", "core_products"))
    return load_day(spark, feed, files, root, tuple(warehouse)).read("sales").select(*FACT_COLUMNS)
