"""Reading the warehouse's input tables.

Every table has a declared schema; nothing is inferred.  ``read_table``
selects the declared columns by name so a Parquet file with extra or
reordered columns still binds correctly, and the scan only reads what a
query projects (column pruning reaches the Parquet reader).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

RETAIL_FEED = T.StructType([
    T.StructField("transaction_id", _S), T.StructField("customer_id", _S),
    T.StructField("category", _S), T.StructField("item", _S),
    T.StructField("price_per_unit", _S), T.StructField("quantity", _S),
    T.StructField("total_spent", _S), T.StructField("payment_method", _S),
    T.StructField("location", _S), T.StructField("transaction_date", _S),
    T.StructField("discount_applied", _S), T.StructField("source_file", _S),
    T.StructField("source_line", T.LongType()),
])

FEED_FILES = T.StructType([
    T.StructField("source_file", _S), T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("header_line", _S), T.StructField("store_code", T.IntegerType()),
])

STAGED_SALES = T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("transaction_id", _S),
    T.StructField("date", _S), T.StructField("product_id", _S),
    T.StructField("category", _S), T.StructField("price", _S),
    T.StructField("quantity", _S), T.StructField("customer_id", _S),
    T.StructField("payment_method", _S), T.StructField("load_time", T.TimestampNTZType()),
    T.StructField("is_processed", T.BooleanType()), T.StructField("location", _S),
    T.StructField("total_spent", _S), T.StructField("discount", _S),
])

CORE_PRODUCTS = T.StructType([
    T.StructField("product_id", _S), T.StructField("category", _S),
    T.StructField("valid_from", T.TimestampNTZType()),
])

CORE_SALES = T.StructType([
    T.StructField("sale_id", T.LongType()), T.StructField("transaction_id", _S),
    T.StructField("date", T.DateType()), T.StructField("product_id", _S),
    T.StructField("price", T.DecimalType(10, 2)), T.StructField("quantity", T.IntegerType()),
    T.StructField("customer_id", _S), T.StructField("payment_method", _S),
])

LANDED_FILES = T.StructType([
    T.StructField("source_file", _S), T.StructField("arrived_at", T.TimestampNTZType()), T.StructField("content", _S),
])

SCHEMAS: dict[str, T.StructType] = {
    "landed_files": LANDED_FILES,
    "retail_feed": RETAIL_FEED,
    "feed_files": FEED_FILES,
    "staged_sales": STAGED_SALES,
    "core_products": CORE_PRODUCTS,
    "core_sales": CORE_SALES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: ``name.parquet`` or a folder ``name``."""
    single = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(single):
        return single
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared column set and types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    A table stored as a folder streams every file that lands in it; a table
    stored as a single ``name.parquet`` file is streamed from ``data_dir``
    with a file-name filter.  ``files_per_batch`` caps the files per micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder = os.path.join(data_dir, name)
    if "://" not in data_dir and os.path.isdir(folder):
        return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
