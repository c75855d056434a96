"""Core loads: staging rows into the product dimension and the sales fact.

Two modes, as a warehouse team runs them:

* ``full`` rebuilds the fact and the dimension from every staged row;
* ``incremental`` merges only pending rows (``is_processed`` false) into the
  stored core: new transactions are appended, stored rows never change, and
  products are upserted as a type-1 dimension.

In both, staged text is typed and checked first; a row with any rule
violation goes to quarantine instead of the fact.  Of the valid rows, the
first of each transaction id by ``load_id`` wins.  Every run writes its
tables (dimension, fact, quarantine, flagged staging snapshot and the seven
marts) into a fresh run folder and publishes them only when all succeeded.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import empty_to_null, parse_date, timestamp_lit, trim_spaces
from tillwise.operators.membership import maybe_among
from tillwise.operators.ordering import first_per_key
from tillwise.operators.rules import (
    FACT_COLUMNS, fact_projection, is_valid, legacy_price, legacy_quantity, type_staged,
    violation_rows,
)
from tillwise.plans.marts import DEFAULT_AS_OF, MART_NAMES, mart_builders
from tillwise.sources.store import Run, stored_once
from tillwise.sources.tables import STAGED_SALES, read_table

DEFAULT_RUN_TIME = _dt.datetime(2025, 2, 1, 6, 0, 0)


def pending(staged: DataFrame) -> DataFrame:
    """Rows not yet moved to core; a NULL flag is not pending."""
    return staged.where(F.col("is_processed") == F.lit(False))


def mark_processed(staged: DataFrame) -> DataFrame:
    """Every staged row with false flags set to true; true and NULL stay as they are."""
    flag = F.col("is_processed")
    return staged.withColumn("is_processed", F.when(flag == F.lit(False), F.lit(True)).otherwise(flag))


def with_updates(staged: DataFrame, updates: DataFrame) -> DataFrame:
    """Staged rows with those of ``updates`` in place of the ones that have the same load_id."""
    return staged.join(updates.select("load_id"), "load_id", "left_anti").select(*updates.columns).unionByName(updates)


def trimmed_products(staged: DataFrame, *more: str) -> DataFrame:
    """(product_id, trimmed category, load_id) and ``more`` columns of staged rows with both present."""
    return (staged.where(F.col("product_id").isNotNull() & F.col("category").isNotNull())
            .select("product_id", trim_spaces("category").alias("category"), "load_id", *more))


def build_products(staged: DataFrame, run_time: _dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """One row per product: the trimmed category of its highest load_id.

    ``max_by`` is a partial aggregate, so a product on a large share of rows
    is reduced map-side before the shuffle.
    """
    return (
        trimmed_products(staged)
        .groupBy("product_id")
        .agg(F.max_by("category", "load_id").alias("category"))
        .withColumn("valid_from", timestamp_lit(run_time))
    )


def upsert_products(current: DataFrame, incoming: DataFrame,
                    run_time: _dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Type-1 upsert of ``incoming`` (product_id, category) into ``current``.

    New products get the run timestamp; a stored product takes the incoming
    category and moves ``valid_from`` to midnight of the run date only when the
    category really changed (NULL-safe); untouched products keep their row.
    """
    cur = current.select("product_id", F.col("category").alias("_cur_cat"), F.col("valid_from").alias("_cur_from"),
                         F.lit(True).alias("_stored"))
    inc = incoming.select("product_id", F.col("category").alias("_new_cat"), F.lit(True).alias("_incoming"))
    midnight = timestamp_lit(_dt.datetime.combine(run_time.date(), _dt.time()))
    merged = cur.join(inc, "product_id", "full")
    changed = ~F.col("_cur_cat").eqNullSafe(F.col("_new_cat"))
    return merged.select(
        "product_id",
        F.when(F.col("_incoming"), F.col("_new_cat")).otherwise(F.col("_cur_cat")).alias("category"),
        F.when(F.col("_stored").isNull(), timestamp_lit(run_time))
         .when(F.col("_incoming") & changed, midnight)
         .otherwise(F.col("_cur_from")).alias("valid_from"),
    )


def build_fact_full(staged: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(fact, quarantine) from all staged rows; ``sale_id`` = ``load_id``.

    ``keep`` carries extra staged columns along with the fact rows.
    """
    typed = type_staged(staged)
    first = first_per_key(typed.where(is_valid()), ["transaction_id"], ["load_id"])
    return fact_projection(first, F.col("load_id"), keep), quarantine_rows(typed)


def quarantine_rows(typed: DataFrame) -> DataFrame:
    """Violating staged rows with the names of the rules they break."""
    return (typed.where(~is_valid())
            .select(*[f.name for f in STAGED_SALES.fields],
                    F.col("violations").getField("rule").alias("rules")))


def new_fact_rows(staged: DataFrame, stored_sales: DataFrame, base_sale_id: int) -> tuple[DataFrame, DataFrame]:
    """(rows to append, quarantine) for an incremental load of the pending staged rows.

    A valid pending row is inserted when its transaction id is neither
    stored nor held by a valid pending row with a lower load_id.  New
    sale ids are ``base_sale_id + load_id``: unique, above every stored id,
    increasing with load_id, and stable under retries.

    The stored ids are read, but only those that may be among the pending ones are
    shuffled, so the work follows the size of the load.  Pending rows are typed once, and
    only the columns of the fact are sorted to find the first of each transaction.
    """
    typed = stored_once(type_staged(pending(staged)), "typed")
    valid = fact_projection(typed.where(is_valid()), F.lit(base_sale_id) + F.col("load_id"))
    first = stored_once(first_per_key(valid, ["transaction_id"], ["sale_id"]), "first")
    stored = maybe_among(stored_sales.select("transaction_id"), first.select("transaction_id"), "transaction_id")
    return first.join(stored, "transaction_id", "left_anti").select(*FACT_COLUMNS), quarantine_rows(typed)


def max_sale_id(sales: DataFrame) -> int:
    value = sales.agg(F.max("sale_id")).first()[0]
    return int(value) if value is not None else 0


def _write_marts(run: Run, sales: DataFrame, products: DataFrame, as_of) -> list[tuple[str, int, str]]:
    """Write every mart, trying all of them even if some fail; returns (mart, rows, status)."""
    outcomes, errors = [], {}
    for name, build in mart_builders(sales, products, as_of).items():
        try:
            outcomes.append((name, run.write(build(), name).count(), "ok"))
        except Exception as error:
            errors[name] = error
    if errors:
        told = "; ".join(f"{name}: {error}" for name, error in errors.items())
        raise RuntimeError(f"mart refresh failed, run {run.run_id} not published: {told}") from next(iter(errors.values()))
    return outcomes


def load_core_full(spark: SparkSession, staged: DataFrame, root: str | None = None,
                   run_time: _dt.datetime = DEFAULT_RUN_TIME, as_of=DEFAULT_AS_OF) -> Run:
    """Rebuild dimension and fact from all staged rows, then the marts; publish all together."""
    run = Run.start(spark, root, "core")
    products = run.write(build_products(staged, run_time), "products")
    fact, quarantine = build_fact_full(staged)
    sales = run.write(fact, "sales")
    run.write(quarantine, "quarantine")
    run.write(mark_processed(staged), "staging")
    _write_marts(run, sales, products, as_of)
    run.publish()
    return run


def load_core_incremental(spark: SparkSession, staged: DataFrame, stored_sales: DataFrame,
                          stored_products: DataFrame, root: str | None = None,
                          run_time: _dt.datetime = DEFAULT_RUN_TIME, as_of=DEFAULT_AS_OF) -> Run:
    """Merge pending staged rows into the stored core, flag them, refresh the marts, publish.

    Only what changes is written: ``sales`` holds the new rows beside the stored
    files, and ``staging`` the rows that are now processed (see ``with_updates``).
    """
    run = Run.start(spark, root, "core")
    incoming = build_products(pending(staged), run_time).select("product_id", "category")
    products = run.write(upsert_products(stored_products, incoming, run_time), "products")
    rows, quarantine = new_fact_rows(staged, stored_sales, max_sale_id(stored_sales))
    sales = run.append(rows, stored_sales, "sales")
    run.write(quarantine, "quarantine")
    run.write(mark_processed(pending(staged)), "staging")
    _write_marts(run, sales, products, as_of)
    run.publish()
    return run


# ---- queries over the given tables -------------------------------------------------------


def staging_to_core_full(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the full core load over the staged rows and return the stored sales fact."""
    return load_core_full(spark, read_table(spark, data_dir, "staged_sales"), root).read("sales")


def staging_to_core_incremental(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the incremental core load and return the whole stored fact after the merge."""
    staged, sales, products = (read_table(spark, data_dir, t)
                               for t in ("staged_sales", "core_sales", "core_products"))
    return load_core_incremental(spark, staged, sales, products, root).read("sales")


def product_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension from all staged rows, the latest load winning on conflict."""
    return build_products(read_table(spark, data_dir, "staged_sales"))


def product_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-1 upsert of pending staged products into the stored dimension."""
    staged = read_table(spark, data_dir, "staged_sales")
    incoming = build_products(pending(staged)).select("product_id", "category")
    return upsert_products(read_table(spark, data_dir, "core_products"), incoming)


def staging_mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row with its flag after a core load consumed the pending ones."""
    return mark_processed(read_table(spark, data_dir, "staged_sales")).select(
        "load_id", "transaction_id", "is_processed")


def staging_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule violation of each staged row, with the offending text."""
    return violation_rows(type_staged(read_table(spark, data_dir, "staged_sales")))


BUSINESS_COLUMNS: tuple[str, ...] = (
    "transaction_id", "date", "product_id", "category", "price", "quantity", "customer_id",
    "payment_method", "location", "total_spent", "discount",
)


def staging_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids repeated among pending rows: copies versus conflicting versions, and ids already stored.

    Versions are distinct combinations of the business columns (grouping
    treats NULLs as equal), counted by a two-level aggregation (per id and
    version, then per id) so a very repeated id is reduced map-side.
    """
    staged = pending(read_table(spark, data_dir, "staged_sales")).where(F.col("transaction_id").isNotNull())
    per_version = (staged.groupBy(*BUSINESS_COLUMNS)
                   .agg(F.count(F.lit(1)).alias("_rows"), F.min("load_id").alias("_first")))
    per_id = (per_version.groupBy("transaction_id")
              .agg(F.sum("_rows").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("versions"),
                   F.min("_first").alias("first_load_id"))
              .where(F.col("rows") >= 2))
    stored = read_table(spark, data_dir, "core_sales").select("transaction_id").distinct() \
        .withColumn("in_core", F.lit(True))
    return (per_id.join(stored, "transaction_id", "left")
            .select("transaction_id", "rows", "versions", "first_load_id",
                    F.coalesce(F.col("in_core"), F.lit(False)).alias("in_core")))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose staged rows carry more than one trimmed category, and the one a load keeps."""
    rows = trimmed_products(read_table(spark, data_dir, "staged_sales"))
    per_cat = (rows.groupBy("product_id", "category")
               .agg(F.count(F.lit(1)).alias("_rows"), F.max("load_id").alias("_last")))
    return (per_cat.groupBy("product_id")
            .agg(F.array_sort(F.collect_list("category")).alias("categories"),
                 F.max_by("category", "_last").alias("kept_category"),
                 F.sum("_rows").cast("long").alias("rows"))
            .where(F.size("categories") >= 2))


def legacy_typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending rows typed the way the legacy loader did, for reconciling legacy figures."""
    staged = pending(read_table(spark, data_dir, "staged_sales")).where(F.col("transaction_id").isNotNull())
    first = first_per_key(staged, ["transaction_id"], ["load_id"])
    return first.select(
        "load_id", "transaction_id", parse_date("date").alias("date"), "product_id",
        legacy_price(F.col("price")).alias("price"), legacy_quantity(F.col("quantity")).alias("quantity"),
        empty_to_null("customer_id").alias("customer_id"),
        empty_to_null("payment_method").alias("payment_method"),
    )


def refresh_marts(spark: SparkSession, data_dir: str, root: str | None = None,
                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recompute and store the seven marts from the core tables; one outcome row per mart.

    Every mart is attempted even after a failure; the run is published only
    when all seven succeeded, otherwise the job raises and the previously
    published marts stay as they were.
    """
    sales, products = read_table(spark, data_dir, "core_sales"), read_table(spark, data_dir, "core_products")
    run = Run.start(spark, root, "marts")
    outcomes = _write_marts(run, sales, products, as_of)
    run.publish()
    return spark.createDataFrame(outcomes, "mart string, rows bigint, status string")


def staging_as_text(staging: DataFrame) -> DataFrame:
    """Staging rows in the staged table's column set, every value as the staged text type."""
    return staging.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGED_SALES.fields])


def run_pipeline(spark: SparkSession, feed: DataFrame, feed_files: DataFrame, root: str | None = None,
                 run_time: _dt.datetime = DEFAULT_RUN_TIME, as_of=_dt.date(2025, 2, 10)) -> DataFrame:
    """Feed to staging to core to marts, stopping at the first failing stage.

    Each stage publishes its own run; a failure raises before the next stage
    starts, so earlier published outputs stay readable.  Returns one row per
    written step with the rows it wrote.
    """
    from tillwise.plans.ingest import load_staging

    ingest = load_staging(spark, feed, feed_files, root, run_time)
    staging = ingest.read("staging")
    core = load_core_full(spark, staging_as_text(staging), root, run_time, as_of)
    audit_rows = spark.read.option("header", True).csv(ingest.path("repair_audit")).count()
    steps = [
        ("staging", staging.count()),
        ("rejected_files", ingest.read("rejected_files").count()),
        ("audit", audit_rows),
        ("products", core.read("products").count()),
        ("sales", core.read("sales").count()),
        ("quarantine", core.read("quarantine").count()),
    ] + [(name, core.read(name).count()) for name in MART_NAMES]
    return spark.createDataFrame(steps, "step string, rows bigint")


def feed_to_marts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole run over the feed tables; one row per step with its written row count."""
    return run_pipeline(spark, read_table(spark, data_dir, "retail_feed"),
                        read_table(spark, data_dir, "feed_files"), root)


# ---- expected-result SQL (DuckDB, over the tables as views under their names) ---------------------

STAGING_MARK_PROCESSED_SQL = """
SELECT load_id, transaction_id, CASE WHEN is_processed = false THEN true ELSE is_processed END AS is_processed
FROM staged_sales
"""

PRODUCT_DIMENSION_BUILD_SQL = """
SELECT product_id, arg_max(trim(category, ' '), load_id) AS category,
       TIMESTAMP '2025-02-01 06:00:00' AS valid_from
FROM staged_sales WHERE product_id IS NOT NULL AND category IS NOT NULL GROUP BY 1
"""

PRODUCT_DIMENSION_UPSERT_SQL = """
WITH inc AS (
  SELECT product_id, arg_max(trim(category, ' '), load_id) AS category
  FROM staged_sales WHERE is_processed = false AND product_id IS NOT NULL AND category IS NOT NULL GROUP BY 1)
SELECT coalesce(c.product_id, i.product_id) AS product_id,
       CASE WHEN i.product_id IS NOT NULL THEN i.category ELSE c.category END AS category,
       CASE WHEN c.product_id IS NULL THEN TIMESTAMP '2025-02-01 06:00:00'
            WHEN i.product_id IS NOT NULL AND c.category IS DISTINCT FROM i.category THEN TIMESTAMP '2025-02-01 00:00:00'
            ELSE c.valid_from END AS valid_from
FROM core_products c FULL OUTER JOIN inc i ON c.product_id = i.product_id
"""

PRODUCT_CATEGORY_CONFLICTS_SQL = """
WITH r AS (SELECT product_id, trim(category, ' ') AS category, load_id
           FROM staged_sales WHERE product_id IS NOT NULL AND category IS NOT NULL)
SELECT product_id, list_sort(list(DISTINCT category)) AS categories, arg_max(category, load_id) AS kept_category,
       count(*)::BIGINT AS rows
FROM r GROUP BY 1 HAVING count(DISTINCT category) >= 2
"""

STAGING_KEY_CONFLICTS_SQL = """
WITH p AS (SELECT * FROM staged_sales WHERE is_processed = false AND transaction_id IS NOT NULL),
v AS (SELECT transaction_id, count(*) AS n, min(load_id) AS first_load_id FROM p
      GROUP BY transaction_id, date, product_id, category, price, quantity, customer_id, payment_method,
               location, total_spent, discount),
t AS (SELECT transaction_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions, min(first_load_id) AS first_load_id
      FROM v GROUP BY 1 HAVING sum(n) >= 2)
SELECT t.transaction_id, rows, versions, first_load_id,
       t.transaction_id IN (SELECT transaction_id FROM core_sales) AS in_core
FROM t
"""

_STAGED_NUMBER = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

TYPED_STAGED_SQL = rf"""
  SELECT *,
         coalesce(regexp_full_match(price, '{_STAGED_NUMBER}'), false) AS p_num,
         TRY_CAST(price AS DECIMAL(38,18)) AS p_val,
         coalesce(regexp_full_match(quantity, '{_STAGED_NUMBER}'), false)
           AND TRY_CAST(quantity AS DECIMAL(38,18)) = floor(TRY_CAST(quantity AS DECIMAL(38,18))) AS q_whole,
         TRY_CAST(quantity AS DECIMAL(38,18)) AS q_val,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime(date, '%Y-%m-%d')
              WHEN regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(date, '%m/%d/%Y')
         END::DATE AS d
  FROM staged_sales"""

RULE_FLAGS_SQL = """
  SELECT *,
         transaction_id IS NULL AS r_txn, date IS NULL AS r_date_missing, date IS NOT NULL AND d IS NULL AS r_date_invalid,
         price IS NOT NULL AND NOT p_num AS r_price_invalid,
         p_num AND round(p_val, 2) <= 0 AS r_price_not_positive,
         p_num AND (p_val IS NULL OR round(p_val, 2) >= 100000000) AS r_price_too_large,
         quantity IS NOT NULL AND NOT q_whole AS r_qty_invalid,
         q_whole AND q_val <= 0 AS r_qty_not_positive
  FROM typed"""

STAGING_CONSTRAINT_VIOLATIONS_SQL = f"""
WITH typed AS ({TYPED_STAGED_SQL}), f AS ({RULE_FLAGS_SQL})
SELECT load_id, 'transaction_id_missing' AS rule, CAST(NULL AS VARCHAR) AS raw_value FROM f WHERE r_txn
UNION ALL SELECT load_id, 'date_missing', NULL FROM f WHERE r_date_missing
UNION ALL SELECT load_id, 'date_invalid', date FROM f WHERE r_date_invalid
UNION ALL SELECT load_id, 'price_invalid', price FROM f WHERE r_price_invalid
UNION ALL SELECT load_id, 'price_not_positive', price FROM f WHERE r_price_not_positive
UNION ALL SELECT load_id, 'price_too_large', price FROM f WHERE r_price_too_large
UNION ALL SELECT load_id, 'quantity_invalid', quantity FROM f WHERE r_qty_invalid
UNION ALL SELECT load_id, 'quantity_not_positive', quantity FROM f WHERE r_qty_not_positive
"""

STAGING_TO_CORE_FULL_SQL = f"""
WITH typed AS ({TYPED_STAGED_SQL}), f AS ({RULE_FLAGS_SQL}),
valid AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY load_id) AS rn FROM f
  WHERE NOT (r_txn OR r_date_missing OR r_date_invalid OR coalesce(r_price_invalid, false)
             OR coalesce(r_price_not_positive, false) OR coalesce(r_price_too_large, false)
             OR coalesce(r_qty_invalid, false) OR coalesce(r_qty_not_positive, false)))
SELECT load_id AS sale_id, transaction_id, d AS date, product_id,
       CAST(round(p_val, 2) AS DECIMAL(10,2)) AS price,
       CASE WHEN q_whole THEN TRY_CAST(q_val AS INTEGER) END AS quantity,
       nullif(customer_id, '') AS customer_id, nullif(payment_method, '') AS payment_method
FROM valid WHERE rn = 1
"""

LEGACY_TYPED_SALES_SQL = r"""
WITH p AS (
  SELECT *, regexp_replace(price, '[^0-9.]', '', 'g') AS ps, regexp_replace(quantity, '[^0-9]', '', 'g') AS qs,
         row_number() OVER (PARTITION BY transaction_id ORDER BY load_id) AS rn
  FROM staged_sales WHERE is_processed = false AND transaction_id IS NOT NULL)
SELECT load_id, transaction_id,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(date, '%Y-%m-%d')
            WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(date, '%m/%d/%Y')
       END::DATE AS date,
       product_id,
       CASE WHEN regexp_full_match(ps, '[0-9]+\.?[0-9]*|\.[0-9]+')
            THEN TRY_CAST(round(TRY_CAST(ps AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS price,
       CASE WHEN length(qs) > 0 THEN TRY_CAST(qs AS INTEGER) END AS quantity,
       nullif(customer_id, '') AS customer_id, nullif(payment_method, '') AS payment_method
FROM p WHERE rn = 1
"""
