"""Reading the corpus tables.

The corpus operators take any DataFrame that has the columns they name, so a
table is read as it is stored; only the columns that a query uses leave the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.store import shared_root
from tillwise.sources.tables import table_path


#: Small results are kept in few files, so that the next step doesn't start a task for a handful of rows.
ROWS_PER_TASK = 20_000
LEAST_TASKS = 8


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def settled(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps then plan with its true size, and lost executors cost no recomputation.  ``rows``
    tells about how many rows ``df`` has at most, if that is known and ``df`` ends in a shuffle.
    """
    shared_root(df.sparkSession)
    return (df if rows is None else df.coalesce(max(LEAST_TASKS, rows // ROWS_PER_TASK))).checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for new files, in the folder that all executors share."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
