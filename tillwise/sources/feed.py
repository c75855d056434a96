"""The raw sales feed: header checks, delivery audit and null-token cleanup.

Store tills export CSV files whose headers may be reordered, quoted, extended
with unknown columns or missing required ones; the same file name can also be
delivered more than once.  ``feed_files`` logs each delivery with its header,
``retail_feed`` holds the lines with every value still text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import NULL_TOKENS, clear_null_tokens
from tillwise.sources.tables import read_table

# The eleven CSV headers the loader requires, in the original export order.
REQUIRED_HEADERS: tuple[str, ...] = (
    "Transaction ID", "Customer ID", "Category", "Item", "Price Per Unit", "Quantity",
    "Total Spent", "Payment Method", "Location", "Transaction Date", "Discount Applied",
)

# Feed column (header lower-cased, spaces as underscores) -> staging column.
FEED_TO_STAGING: dict[str, str] = {
    "transaction_id": "transaction_id",
    "customer_id": "customer_id",
    "category": "category",
    "item": "product_id",
    "price_per_unit": "price",
    "quantity": "quantity",
    "total_spent": "total_spent",
    "payment_method": "payment_method",
    "location": "location",
    "transaction_date": "date",
    "discount_applied": "discount",
}

FEED_VALUE_COLUMNS: tuple[str, ...] = tuple(FEED_TO_STAGING)

NORMALIZED_COLUMNS: tuple[str, ...] = (
    "transaction_id", "customer_id", "category", "product_id", "price", "quantity",
    "total_spent", "payment_method", "location", "date", "discount", "source_file", "source_line",
)


def header_names(header_line: Column) -> Column:
    """Split a header at commas; each name loses one pair of enclosing double quotes."""
    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        return F.when(quoted, x.substr(F.lit(2), F.length(x) - 2)).otherwise(x)
    return F.transform(F.split(header_line, ",", -1), unquote)


def delivery_status(feed_files: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Each delivery's number per file name, header check and status.

    ``delivery`` is the rank of ``arrived_at`` among deliveries of the same
    file name, counting ``prior`` deliveries (a table of already seen
    ``source_file`` names with their delivery counts) when given.  The window
    runs per file name over its deliveries only.
    """
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    by_file = Window.partitionBy("source_file")
    names = header_names(F.col("header_line"))
    rank = F.row_number().over(by_file.orderBy("arrived_at"))
    df = feed_files
    if prior is not None:
        df = df.join(prior.select("source_file", F.col("deliveries").alias("_prior")), "source_file", "left")
        rank = rank + F.coalesce(F.col("_prior"), F.lit(0))
    return (
        df.withColumn("delivery", rank.cast("int"))
        .withColumn("missing_columns", F.array_sort(F.array_except(required, names)))
        .withColumn("extra_columns", F.array_sort(F.array_except(names, required)))
        .withColumn(
            "status",
            F.when(F.col("delivery") > 1, F.lit("repeated_delivery"))
             .when(F.size("missing_columns") > 0, F.lit("rejected_missing_columns"))
             .otherwise(F.lit("accepted")))
        .select("source_file", "delivery", "arrived_at", "store_code", "missing_columns",
                "extra_columns", "status")
    )


def audit_deliveries(feed_files: DataFrame, feed: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Classify every delivery as accepted, rejected for missing columns, or repeated.

    ``prior`` deliveries count as in ``delivery_status``.  One row per ``feed_files`` row.  ``rows`` is the file's line count in the
    feed divided by its number of deliveries, since every delivery repeats the
    same lines.  The per-file counts are a partial aggregation of the feed, so
    only one small row per file is shuffled.
    """
    line_counts = feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("_lines"))
    deliveries = feed_files.groupBy("source_file").agg(F.count(F.lit(1)).alias("_deliveries"))
    return (
        delivery_status(feed_files, prior)
        .join(deliveries, "source_file")
        .join(line_counts, "source_file", "left")
        .withColumn("rows", F.expr("coalesce(_lines, 0) div _deliveries").cast("long"))
        .drop("_lines", "_deliveries")
    )


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Staging names, null tokens turned into NULL, one row per feed row."""
    cols = [clear_null_tokens(F.col(src)).alias(dst) for src, dst in FEED_TO_STAGING.items()]
    return feed.select(*cols, "source_file", "source_line").select(*NORMALIZED_COLUMNS)


def files_with_copies(feed: DataFrame) -> DataFrame:
    """The names of files that have some line more than once.

    Line numbers are marked in bit fields while the feed is read, so hardly anything is shuffled.
    """
    line = F.col("source_line")
    lines = feed.groupBy("source_file", F.bitmap_bucket_number(line)).agg(
        F.count(line).alias("_lines"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(line))).alias("_different"))
    return lines.where("_lines > _different").select("source_file").distinct()


def accepted_feed_rows(feed: DataFrame, audit: DataFrame) -> DataFrame:
    """Normalized lines of accepted first deliveries, one row per (source_file, source_line).

    A repeated delivery puts identical copies of its lines in the feed; they
    share (source_file, source_line), so one copy of each is kept.  Only files that
    hold copies are shuffled for it.  Lists of files have one short row per file and go to
    every task.  Otherwise a feed of which few columns are used can look smaller than they
    do, and would then itself be held in memory and joined by a single task.
    """
    accepted = F.broadcast(audit.where(F.col("status") == "accepted").select("source_file", "arrived_at"))
    rows, copied = normalize_feed(feed).join(accepted, "source_file", "inner"), F.broadcast(files_with_copies(feed))
    repeated = rows.join(copied, "source_file", "left_semi").dropDuplicates(["source_file", "source_line"])
    return rows.join(copied, "source_file", "left_anti").unionByName(repeated)


def normalized_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed renamed to staging names with null tokens cleared, one row per feed row."""
    return normalize_feed(read_table(spark, data_dir, "retail_feed"))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery classified as accepted, rejected or repeated, with its row count."""
    feed = read_table(spark, data_dir, "retail_feed")
    files = read_table(spark, data_dir, "feed_files")
    return audit_deliveries(files, feed)


# ---- expected-result SQL (DuckDB, over the tables as views under their names) ---------------------

def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


NULL_TOKENS_SQL = ", ".join(_sql_text(t) for t in NULL_TOKENS)

NORMALIZED_FEED_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {src} IN ({NULL_TOKENS_SQL}) THEN NULL ELSE {src} END AS {dst}"
    for src, dst in FEED_TO_STAGING.items()
) + ", source_file, source_line FROM retail_feed"

_REQUIRED_SQL = "[" + ", ".join(_sql_text(h) for h in REQUIRED_HEADERS) + "]"

FEED_FILE_AUDIT_SQL = f"""
WITH f AS (
  SELECT *, list_transform(string_split(header_line, ','),
              lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                        THEN x[2:length(x) - 1] ELSE x END) AS names,
         row_number() OVER (PARTITION BY source_file ORDER BY arrived_at) AS delivery,
         count(*) OVER (PARTITION BY source_file) AS deliveries
  FROM feed_files),
lc AS (SELECT source_file, count(*) AS n FROM retail_feed GROUP BY 1),
a AS (
  SELECT f.*, list_sort(list_filter({_REQUIRED_SQL}, lambda x: NOT list_contains(names, x))) AS missing_columns,
         list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains({_REQUIRED_SQL}, x)))) AS extra_columns
  FROM f)
SELECT a.source_file, delivery::INTEGER AS delivery, arrived_at, store_code, missing_columns, extra_columns,
       CASE WHEN delivery > 1 THEN 'repeated_delivery'
            WHEN len(missing_columns) > 0 THEN 'rejected_missing_columns' ELSE 'accepted' END AS status,
       (coalesce(lc.n, 0) // deliveries)::BIGINT AS rows
FROM a LEFT JOIN lc ON a.source_file = lc.source_file
"""
