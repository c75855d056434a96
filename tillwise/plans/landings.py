"""Ingest of raw CSV files: from whole files to the staging table.

The rules are those of the feed's ingest; what differs is that the files are not
yet split into columns.  Records that don't fit their header are kept apart or
listed, so that nothing is lost without a trace.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import clear_null_tokens, timestamp_lit
from tillwise.operators.ordering import sequence_ids
from tillwise.operators.repair import audit_sets, repair_prices, repair_report
from tillwise.plans.ingest import AUDIT_COLUMNS, DEFAULT_RUN_TIME, STAGING_COLUMNS
from tillwise.sources.feed import FEED_TO_STAGING, REQUIRED_HEADERS
from tillwise.sources.landings import csv_records, file_status
from tillwise.sources.store import Run
from tillwise.sources.tables import read_table

LANDED_COLUMNS = tuple("source_record" if c == "source_line" else c for c in STAGING_COLUMNS)


def load_landed_files(spark: SparkSession, landed: DataFrame, root: str | None = None,
                      run_time: _dt.datetime = DEFAULT_RUN_TIME) -> Run:
    """Load CSV files into staging and publish all tables of the run together.

    Writes ``staging``, ``skipped_files`` (rejected or delivered before),
    ``long_records`` (more fields than the header: not loaded), ``short_records``
    (fewer: loaded, the rest NULL), ``repair_audit`` and ``repair_report``.
    """
    run = Run.start(spark, root, "landed_staging")
    records = run.write(csv_records(landed), "records")
    files = run.write(file_status(records), "files")
    accepted = files.where("status = 'accepted'").select("source_file", "arrived_at")
    rows = records.where("source_record > 0").join(accepted, ["source_file", "arrived_at"], "left_semi")
    run.write(files.where("status != 'accepted'"), "skipped_files")
    sizes = ("source_file", "arrived_at", "source_record", "n_fields", "n_header", "values")
    run.write(rows.where("n_fields > n_header").select(*sizes), "long_records")
    run.write(rows.where("n_fields < n_header").select(*sizes), "short_records")

    named = [clear_null_tokens(F.col("values")[i]).alias(FEED_TO_STAGING[header.lower().replace(" ", "_")])
             for i, header in enumerate(REQUIRED_HEADERS)]
    loaded = rows.where("n_fields <= n_header").select("source_file", "arrived_at", "source_record", *named)
    repaired = repair_prices(sequence_ids(loaded, ("arrived_at", "source_file", "source_record"), "load_id"))
    staging = run.write(repaired.withColumn("load_time", timestamp_lit(run_time)).withColumn("is_processed", F.lit(False)).select(
        *LANDED_COLUMNS, "price_raw"), "staging")
    run.write(audit_sets(staging, AUDIT_COLUMNS), "repair_audit", fmt="csv", partition_by=["audit_set"], header=True)
    run.write(repair_report(staging), "repair_report")
    run.publish()
    return run


def landed_csv_to_staging(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the ingest of landed CSV files and return the stored staging table."""
    return load_landed_files(spark, read_table(spark, data_dir, "landed_files"), root).read("staging").select(*LANDED_COLUMNS)
