"""Data-quality and load-monitoring reports over the feed, staging and core.

These reports answer the questions an ingest team asks every morning:
which files arrived late or malformed, which columns are dirty, which
transactions repeat or conflict, how the product categories evolved, where
an incremental load's rows went and how much staging is still pending.
All are grouped aggregations over one scan of their inputs; per-file and
per-transaction counts are partial aggregates, so a file or id holding a
large share of the rows is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    FEED_NUMBER_PATTERN, ONLINE_METHODS, is_null_token, is_number, parse_date, sales_channel,
    trim_spaces,
)
from tillwise.operators.ordering import ordered_lag
from tillwise.operators.rules import is_valid, type_staged
from tillwise.plans.core import RULE_FLAGS_SQL, TYPED_STAGED_SQL, pending, trimmed_products
from tillwise.plans.ingest import numbered_feed_rows
from tillwise.sources.feed import FEED_FILE_AUDIT_SQL, FEED_VALUE_COLUMNS, NULL_TOKENS_SQL, audit_deliveries
from tillwise.sources.tables import read_table

NUMERIC_FEED_FIELDS = ("price_per_unit", "quantity", "total_spent")
DATE_FEED_FIELDS = ("transaction_date",)


def late_arriving_rows(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Per first delivery, empty ones included: rows, rows without a usable date, rows dated long before arrival."""
    feed = read_table(spark, data_dir, "retail_feed")
    files = read_table(spark, data_dir, "feed_files")
    first = audit_deliveries(files, feed).where(F.col("delivery") == 1).select("source_file", "arrived_at")
    lines = feed.select("source_file", "source_line", "transaction_date").dropDuplicates(
        ["source_file", "source_line"])
    dated = (first.join(lines, "source_file", "left")
             .withColumn("_date", parse_date("transaction_date"))
             .withColumn("_lag", F.datediff(F.to_date("arrived_at"), F.col("_date"))))
    return (dated.groupBy("source_file", "arrived_at")
            .agg(F.count("source_line").alias("rows"),
                 F.count_if(F.col("source_line").isNotNull() & F.col("_date").isNull()).cast("long").alias("unparsable_dates"),
                 F.count_if(F.col("_lag") > late_days).cast("long").alias("late_rows"),
                 F.max("_lag").cast("int").alias("max_lag_days")))


def _field_stats(field: str) -> list[Column]:
    c = F.col(field)
    token = is_null_token(c)
    present = c.isNotNull() & ~token
    if field in NUMERIC_FEED_FIELDS:
        bad = present & ~is_number(c, FEED_NUMBER_PATTERN)
    elif field in DATE_FEED_FIELDS:
        bad = present & parse_date(c).isNull()
    else:
        bad = F.lit(False)
    return [
        F.count_if(c.isNull()).alias(f"{field}__absent"),
        F.count_if(token).alias(f"{field}__null_tokens"),
        F.count_if(present & (trim_spaces(c) != c)).alias(f"{field}__padded"),
        F.count_if(bad).alias(f"{field}__unparsable"),
    ]


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file and CSV column: absent values, null tokens, padded and unparsable values.

    All 44 counters come from one grouped aggregation per file; the result
    is then unpivoted to one row per (file, field) with ``stack``.
    """
    feed = read_table(spark, data_dir, "retail_feed")
    stats = [s for f in FEED_VALUE_COLUMNS for s in _field_stats(f)]
    wide = feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), *stats)
    parts = ", ".join(
        f"'{f}', `{f}__absent`, `{f}__null_tokens`, `{f}__padded`, `{f}__unparsable`" for f in FEED_VALUE_COLUMNS)
    long = wide.selectExpr(
        "source_file", "rows",
        f"stack({len(FEED_VALUE_COLUMNS)}, {parts}) as (field, absent, null_tokens, padded, unparsable)")
    return long.select("source_file", "field", *[F.col(c).cast("long").alias(c) for c in
                                                  ("rows", "absent", "null_tokens", "padded", "unparsable")])


def feed_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids loaded more than once: line copies versus conflicting versions, files, staged ids."""
    feed = read_table(spark, data_dir, "retail_feed")
    files = read_table(spark, data_dir, "feed_files")
    values = ["transaction_id", "customer_id", "category", "product_id", "price", "quantity",
              "total_spent", "payment_method", "location", "date", "discount"]
    # Two 64-bit hashes stand for a version, so that lines are moved without their texts.
    given = [x for c in values for x in (F.col(c).isNull(), F.col(c))]
    version = F.struct(*(F.xxhash64(F.lit(seed), *given) for seed in (1, 2))).alias("_version")
    rows = numbered_feed_rows(feed, files, keep=("transaction_id", version)).where(F.col("transaction_id").isNotNull())
    per_version = (rows.groupBy("transaction_id", "_version")
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("load_id").alias("_first"))
                   .groupBy("transaction_id")
                   .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("versions"),
                        F.min("_first").alias("first_load_id"))
                   .where(F.col("rows") >= 2))
    per_file = (rows.groupBy("transaction_id", "source_file").agg(F.lit(1).alias("_x"))
                .groupBy("transaction_id").agg(F.count(F.lit(1)).cast("long").alias("files")))
    staged = (read_table(spark, data_dir, "staged_sales").where(F.col("transaction_id").isNotNull())
              .select("transaction_id").distinct().withColumn("_staged", F.lit(True)))
    return (per_version.join(per_file, "transaction_id").join(staged, "transaction_id", "left")
            .select("transaction_id", "rows", "versions", "files", "first_load_id",
                    F.coalesce("_staged", F.lit(False)).alias("in_staging")))


def location_channel_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment-based channel against the recorded store location of staged rows."""
    staged = read_table(spark, data_dir, "staged_sales")
    grouped = (staged.groupBy(sales_channel("payment_method").alias("channel"), "location")
               .agg(F.count(F.lit(1)).cast("long").alias("rows")))
    ch, loc = F.col("channel"), F.col("location")
    mismatch = (F.when((ch == "online") & (loc == "In-store"), F.lit(True))
                 .when((ch == "in-store") & (loc == "Online"), F.lit(True))
                 .when((ch == "online") & (loc == "Online"), F.lit(False))
                 .when((ch == "in-store") & (loc == "In-store"), F.lit(False)))
    return grouped.withColumn("mismatch", mismatch)


def fold_text(c: Column) -> Column:
    """Unicode lower case, outer white space removed, inner runs of white space made one space."""
    lowered = F.lower(c)
    stripped = F.regexp_replace(lowered, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(stripped, r"(?U)\s+", " ")


def payment_method_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact payment method spellings with counts, folded form and both online readings."""
    sales = read_table(spark, data_dir, "core_sales").where(F.col("payment_method").isNotNull())
    grouped = sales.groupBy("payment_method").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    folded = fold_text(F.col("payment_method"))
    return grouped.select("payment_method", "rows", folded.alias("folded"),
                          F.col("payment_method").isin(list(ONLINE_METHODS)).alias("counted_online"),
                          folded.isin(list(ONLINE_METHODS)).alias("folded_online"))


def staging_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging load: rows pending, processed and unflagged, and the load_id range."""
    staged = read_table(spark, data_dir, "staged_sales")
    flag = F.col("is_processed")
    return (staged.groupBy("load_time")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count_if(flag == F.lit(False)).cast("long").alias("pending"),
                 F.count_if(flag == F.lit(True)).cast("long").alias("processed"),
                 F.count_if(flag.isNull()).cast("long").alias("unflagged"),
                 F.min("load_id").alias("first_load_id"), F.max("load_id").alias("last_load_id")))


def product_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 category history: one period per product and run of equal categories in load order.

    The previous row's category comes from ``ordered_lag`` (range-partitioned,
    so a product on a large share of rows is not one task); period starts are
    then few rows, and their ``valid_to`` is the next start of the product.
    """
    staged = read_table(spark, data_dir, "staged_sales")
    rows = trimmed_products(staged, "load_time")
    lagged = ordered_lag(rows, ["product_id"], ["load_id"], ["category"])
    starts = lagged.where(F.col("prev_category").isNull() | (F.col("prev_category") != F.col("category")))
    starts = starts.select("product_id", F.col("load_id").alias("first_load_id"), "category",
                           F.col("load_time").alias("valid_from"))
    # The next period is the previous row in descending start order.
    nxt = ordered_lag(starts.withColumn("_desc", -F.col("first_load_id")), ["product_id"], ["_desc"],
                      ["valid_from", "first_load_id"], prefix="next_")
    return nxt.select("product_id", "first_load_id", "category", "valid_from",
                      F.col("next_valid_from").alias("valid_to"),
                      F.col("next_first_load_id").isNull().alias("is_current"))


def core_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging load: where an incremental core load sends each pending row."""
    staged = read_table(spark, data_dir, "staged_sales")
    typed = type_staged(pending(staged)).withColumn("_valid", is_valid())
    first_valid = (typed.where(F.col("_valid")).groupBy("transaction_id")
                   .agg(F.min("load_id").alias("_first")))
    stored = (read_table(spark, data_dir, "core_sales").select("transaction_id").distinct()
              .withColumn("_stored", F.lit(True)))
    flagged = (typed.join(first_valid, "transaction_id", "left").join(stored, "transaction_id", "left"))
    valid = F.col("_valid")
    is_stored = valid & F.col("_stored").isNotNull()
    is_dup = valid & ~is_stored & (F.col("load_id") != F.col("_first"))
    return (flagged.groupBy("load_time")
            .agg(F.count(F.lit(1)).cast("long").alias("pending"),
                 F.count_if(~valid).cast("long").alias("violating"),
                 F.count_if(is_stored).cast("long").alias("already_stored"),
                 F.count_if(is_dup).cast("long").alias("duplicate_in_batch"),
                 F.count_if(valid & ~is_stored & ~is_dup).cast("long").alias("inserted")))


def repair_backtest(stand_in: DataFrame) -> DataFrame:
    """How well the price repair recovers prices that were present but hidden.

    ``stand_in`` holds loaded feed rows where some prices were made missing:
    ``hidden`` marks them and ``true_price`` keeps the original repaired-scale
    value.  The repair runs on the stand-in rows exactly as on a real load;
    per method that repaired hidden rows the report gives how many it
    repaired, how many hit the original to the cent and the mean absolute
    error.
    """
    from tillwise.operators.repair import repair_prices

    repaired = repair_prices(stand_in).where(F.col("hidden"))
    same_cents = F.round(F.col("price"), 2) == F.round(F.col("true_price"), 2)
    exact = F.when(F.col("repair_method") == "unresolved", F.lit(False)).otherwise(same_cents)
    return (repaired.groupBy(F.col("repair_method").alias("method"))
            .agg(F.count(F.lit(1)).cast("long").alias("hidden_rows"),
                 F.count_if(exact).cast("long").alias("exact_rows"),
                 F.avg(F.abs(F.col("price") - F.col("true_price")).cast("double")).alias("mean_abs_error")))



# ---- expected-result SQL (DuckDB, over the tables as views under their names) ---------------------

STAGING_BACKLOG_SQL = """
SELECT load_time, count(*)::BIGINT AS rows, count(*) FILTER (WHERE is_processed = false)::BIGINT AS pending,
       count(*) FILTER (WHERE is_processed)::BIGINT AS processed,
       count(*) FILTER (WHERE is_processed IS NULL)::BIGINT AS unflagged,
       min(load_id) AS first_load_id, max(load_id) AS last_load_id
FROM staged_sales GROUP BY 1
"""

LOCATION_CHANNEL_MISMATCH_SQL = """
WITH g AS (
  SELECT CASE WHEN payment_method IN ('online', 'card', 'digital') THEN 'online' ELSE 'in-store' END AS channel,
         location, count(*)::BIGINT AS rows
  FROM staged_sales GROUP BY 1, 2)
SELECT channel, location, rows,
       CASE WHEN channel = 'online' AND location = 'In-store' THEN true
            WHEN channel = 'in-store' AND location = 'Online' THEN true
            WHEN channel = 'online' AND location = 'Online' THEN false
            WHEN channel = 'in-store' AND location = 'In-store' THEN false END AS mismatch
FROM g
"""

PAYMENT_METHOD_VARIANTS_SQL = """
WITH g AS (SELECT payment_method, count(*)::BIGINT AS rows FROM core_sales
           WHERE payment_method IS NOT NULL GROUP BY 1),
f AS (SELECT *, regexp_replace(regexp_replace(lower(payment_method), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')
                AS folded FROM g)
SELECT payment_method, rows, folded, payment_method IN ('online', 'card', 'digital') AS counted_online,
       folded IN ('online', 'card', 'digital') AS folded_online
FROM f
"""


PRODUCT_SCD2_HISTORY_SQL = """
WITH r AS (SELECT product_id, trim(category, ' ') AS category, load_id, load_time
           FROM staged_sales WHERE product_id IS NOT NULL AND category IS NOT NULL),
l AS (SELECT *, lag(category) OVER (PARTITION BY product_id ORDER BY load_id) AS prev FROM r),
starts AS (SELECT product_id, load_id AS first_load_id, category, load_time AS valid_from
           FROM l WHERE prev IS NULL OR prev <> category)
SELECT product_id, first_load_id, category, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY first_load_id) AS valid_to,
       lead(first_load_id) OVER (PARTITION BY product_id ORDER BY first_load_id) IS NULL AS is_current
FROM starts
"""


def _date_sql(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN try_strptime({column}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({column}, '%m/%d/%Y') END::DATE")


LATE_ARRIVING_ROWS_SQL = f"""
WITH audit AS ({FEED_FILE_AUDIT_SQL}),
firsts AS (SELECT source_file, arrived_at FROM audit WHERE delivery = 1),
lines AS (SELECT DISTINCT ON (source_file, source_line) source_file, source_line, transaction_date FROM retail_feed),
d AS (SELECT f.source_file, f.arrived_at, l.source_line, {_date_sql('l.transaction_date')} AS sd
      FROM firsts f LEFT JOIN lines l ON l.source_file = f.source_file)
SELECT source_file, arrived_at, count(source_line)::BIGINT AS rows,
       count(source_line) FILTER (WHERE sd IS NULL)::BIGINT AS unparsable_dates,
       count(*) FILTER (WHERE CAST(arrived_at AS DATE) - sd > 30)::BIGINT AS late_rows,
       CAST(max(CAST(arrived_at AS DATE) - sd) AS INTEGER) AS max_lag_days
FROM d GROUP BY 1, 2
"""


def _profile_sql(field: str) -> str:
    token = f"{field} IN ({NULL_TOKENS_SQL})"
    present = f"({field} IS NOT NULL AND NOT {token})"
    if field in NUMERIC_FEED_FIELDS:
        bad = f"{present} AND NOT regexp_full_match({field}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"
    elif field in DATE_FEED_FIELDS:
        bad = f"{present} AND {_date_sql(field)} IS NULL"
    else:
        bad = "false"
    return (f"SELECT source_file, '{field}' AS field, count(*)::BIGINT AS rows, "
            f"count(*) FILTER (WHERE {field} IS NULL)::BIGINT AS absent, "
            f"count(*) FILTER (WHERE {token})::BIGINT AS null_tokens, "
            f"count(*) FILTER (WHERE {present} AND trim({field}, ' ') <> {field})::BIGINT AS padded, "
            f"count(*) FILTER (WHERE {bad})::BIGINT AS unparsable FROM retail_feed GROUP BY 1")


FEED_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(f) for f in FEED_VALUE_COLUMNS)

FEED_DUPLICATE_TRANSACTIONS_SQL = f"""
WITH audit AS ({FEED_FILE_AUDIT_SQL}),
lines AS (
  SELECT DISTINCT ON (f.source_file, f.source_line) f.*, a.arrived_at
  FROM retail_feed f JOIN audit a ON f.source_file = a.source_file WHERE a.status = 'accepted'),
n AS (SELECT *, row_number() OVER (ORDER BY arrived_at, source_file, source_line) AS load_id FROM lines),
t AS (
  SELECT {', '.join(f"CASE WHEN {c} IN ({NULL_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}" for c in FEED_VALUE_COLUMNS)},
         source_file, load_id
  FROM n),
k AS (SELECT * FROM t WHERE transaction_id IS NOT NULL),
v AS (SELECT transaction_id, count(*) AS c, min(load_id) AS first FROM k GROUP BY {', '.join(FEED_VALUE_COLUMNS)}),
agg AS (SELECT transaction_id, sum(c)::BIGINT AS rows, count(*)::BIGINT AS versions, min(first)::BIGINT AS first_load_id
        FROM v GROUP BY 1 HAVING sum(c) >= 2),
files AS (SELECT transaction_id, count(DISTINCT source_file)::BIGINT AS files FROM k GROUP BY 1)
SELECT agg.transaction_id, rows, versions, files, first_load_id,
       agg.transaction_id IN (SELECT transaction_id FROM staged_sales WHERE transaction_id IS NOT NULL) AS in_staging
FROM agg JOIN files ON agg.transaction_id = files.transaction_id
"""


CORE_LOAD_RECONCILIATION_SQL = f"""
WITH typed AS ({TYPED_STAGED_SQL}), f AS ({RULE_FLAGS_SQL}),
p AS (
  SELECT *, NOT (r_txn OR r_date_missing OR r_date_invalid OR coalesce(r_price_invalid, false)
                 OR coalesce(r_price_not_positive, false) OR coalesce(r_price_too_large, false)
                 OR coalesce(r_qty_invalid, false) OR coalesce(r_qty_not_positive, false)) AS valid
  FROM f WHERE is_processed = false),
fv AS (SELECT transaction_id, min(load_id) AS first FROM p WHERE valid GROUP BY 1),
x AS (SELECT p.*, fv.first, p.transaction_id IN (SELECT transaction_id FROM core_sales) AS stored
      FROM p LEFT JOIN fv ON p.transaction_id = fv.transaction_id)
SELECT load_time, count(*)::BIGINT AS pending, count(*) FILTER (WHERE NOT valid)::BIGINT AS violating,
       count(*) FILTER (WHERE valid AND stored)::BIGINT AS already_stored,
       count(*) FILTER (WHERE valid AND NOT stored AND load_id <> first)::BIGINT AS duplicate_in_batch,
       count(*) FILTER (WHERE valid AND NOT stored AND load_id = first)::BIGINT AS inserted
FROM x GROUP BY 1
"""
