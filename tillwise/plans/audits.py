"""Audits of what loads did: broken keys, ignored corrections, restated figures, quantities to restore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import STAGED_NUMBER_PATTERN, line_amount, month_start, parse_date, parse_number, ratio
from tillwise.operators.rules import FACT_COLUMNS, fact_projection, is_valid, type_staged
from tillwise.plans.core import (
    PRODUCT_DIMENSION_BUILD_SQL, PRODUCT_DIMENSION_UPSERT_SQL, RULE_FLAGS_SQL, TYPED_STAGED_SQL, build_fact_full,
    build_products, max_sale_id, new_fact_rows, pending, upsert_products,
)
from tillwise.plans.marts import monthly_category_revenue, revenue_sum, with_category
from tillwise.sources.feed import FEED_FILE_AUDIT_SQL, accepted_feed_rows, audit_deliveries
from tillwise.sources.store import Run
from tillwise.sources.tables import read_table

#: The declared keys of the warehouse: name, table and column.
DECLARED_KEYS = (
    ("raw_sales_pkey", "staging", "load_id"), ("products_pkey", "products", "product_id"),
    ("sales_pkey", "sales", "sale_id"), ("sales_transaction_id_key", "sales", "transaction_id"),
)


def broken_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value of a declared key that two or more rows hold, with their number.

    Rows are counted per value before they are shuffled, so a value on very many rows is no burden.
    """
    found = None
    for name, table, column in DECLARED_KEYS:
        counts = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows")).where("rows > 1").select(F.lit(name).alias("key_name"), "key_value", "rows")
        found = counts if found is None else found.unionByName(counts)
    return found


def resent_sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields in which the last valid resent version of a stored sale differs from it.

    Loads never change stored sales, so these are corrections that the warehouse ignores.
    """
    fields = FACT_COLUMNS[2:]
    typed = type_staged(read_table(spark, data_dir, "staged_sales")).where(is_valid())
    sent = fact_projection(typed, F.col("load_id")).groupBy("transaction_id").agg(
        F.max(F.struct(F.col("sale_id").alias("load_id"), *fields)).alias("sent"))
    stored = read_table(spark, data_dir, "core_sales").select("transaction_id", F.struct(*fields).alias("stored"))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"stored.{f}").cast("string").alias("stored_value"),
                               F.col(f"sent.{f}").cast("string").alias("resent_value")) for f in fields])
    differing = F.filter(pairs, lambda p: ~p["stored_value"].eqNullSafe(p["resent_value"]))
    return stored.join(sent, "transaction_id").select("transaction_id", F.col("sent.load_id").alias("load_id"), F.explode(differing).alias("d")).select(
        "transaction_id", "d.field", "d.stored_value", "d.resent_value", "load_id")


def repaired_quantities(staged: DataFrame) -> DataFrame:
    """The fact of a full load with missing quantities worked out from line total and price.

    ``restored`` marks the rows that lacked a quantity.  The quantity is the one whole
    number that, times the price, gives the total in cents; without such a number it stays NULL.
    """
    fact, _ = build_fact_full(staged, keep=("total_spent",))
    total = F.round(parse_number("total_spent", STAGED_NUMBER_PATTERN), 2)
    whole = F.round(F.try_divide(total, F.col("price")), 0).try_cast("int")
    fits = (whole >= 1) & (whole * F.col("price") == total)
    return fact.withColumn("restored", F.col("quantity").isNull()).withColumn(
        "quantity", F.coalesce("quantity", F.when(fits, whole))).drop("total_spent")


def missing_quantity_repair(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the sales fact with restored quantities; return the rows that lacked one."""
    run = Run.start(spark, root, "quantity_repair")
    sales = run.write(repaired_quantities(read_table(spark, data_dir, "staged_sales")), "sales")
    run.publish()
    return sales.where("restored").select("sale_id", "transaction_id", "price", "quantity",
                                          line_amount().cast("decimal(31,2)").alias("restored_revenue"))


def mart_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly category figures that an incremental core load changes, and why.

    The change is split into newly inserted sales and stored sales whose product
    moved category or became known.
    """
    staged, sales, products = (read_table(spark, data_dir, t) for t in ("staged_sales", "core_sales", "core_products"))
    inserted, _ = new_fact_rows(staged, sales, max_sale_id(sales))
    upserted = upsert_products(products, build_products(pending(staged)).select("product_id", "category"))
    after_sales = sales.select(*FACT_COLUMNS).unionByName(inserted)

    def side(fact: DataFrame, dimension: DataFrame, name: str) -> DataFrame:
        mart = monthly_category_revenue(fact, dimension)
        return mart.select("category", "month", F.col("revenue").alias(f"{name}_revenue"), F.col("transactions").alias(f"{name}_transactions"))

    added = with_category(inserted, upserted).groupBy("category", month_start("date").alias("month")).agg(revenue_sum().alias("added"))
    both = side(sales, products, "old").join(side(after_sales, upserted, "new"), ["category", "month"], "full").join(
        added, ["category", "month"], "left")
    zero = F.lit(0).cast("decimal(31,2)")
    new, old, more = (F.coalesce(c, zero) for c in ("new_revenue", "old_revenue", "added"))
    changed = ~(F.col("old_revenue").eqNullSafe(F.col("new_revenue")) & F.col("old_transactions").eqNullSafe(F.col("new_transactions")))
    return both.where(changed).select("category", "month", "old_revenue", "new_revenue", "old_transactions", "new_transactions",
                                      more.cast("decimal(31,2)").alias("inserted_revenue"), (new - old - more).cast("decimal(31,2)").alias("moved_revenue"))


def discount_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and average check by store location, discount flag, category and month."""
    staged = read_table(spark, data_dir, "staged_sales")
    fact, _ = build_fact_full(staged, keep=("discount", "location"))
    flag = F.when(F.col("discount") == "True", True).when(F.col("discount") == "False", False)
    keys = ["location", "discount_applied", "category", "month"]
    rows = with_category(fact, build_products(staged)).withColumns({"discount_applied": flag, "month": month_start("date")})
    # Per customer first, so that distinct customers need no second pass over the rows.
    per_customer = rows.groupBy(*keys, "customer_id").agg(F.count(F.lit(1)).alias("n"), revenue_sum().alias("r"))
    total = per_customer.groupBy(*keys).agg(F.sum("n").cast("long").alias("transactions"), F.sum("r").cast("decimal(31,2)").alias("revenue"),
                                            F.count("customer_id").cast("long").alias("unique_customers"))
    return total.select(*keys, "transactions", "revenue", ratio(F.col("revenue"), F.col("transactions")).alias("avg_check"), "unique_customers")


def store_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which a store should have sold but no sale reached staging.

    A store is expected to sell from the first to the last day that its files cover,
    by their names.  A sale counts for a day only if its own file covers the day.
    """
    feed, deliveries = read_table(spark, data_dir, "retail_feed"), read_table(spark, data_dir, "feed_files")
    audit = audit_deliveries(deliveries, feed)
    day = lambda i: F.to_date(F.regexp_extract("source_file", r"sales_([0-9]{8})_([0-9]{8})\.csv", i), "yyyyMMdd")
    files = audit.where("delivery = 1").select("source_file", "store_code", "status", day(1).alias("from"), day(2).alias("to"))
    expected = files.groupBy("store_code").agg(F.explode(F.sequence(F.min("from"), F.max("to"))).alias("day"))
    sold = accepted_feed_rows(feed, audit).select("source_file", parse_date("date").alias("day")).distinct()
    covered = sold.join(files, "source_file").where(F.col("day").between(F.col("from"), F.col("to"))).select("store_code", "day").distinct()
    missing = expected.join(covered, ["store_code", "day"], "left_anti")
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("store_code").orderBy("day")))
    gaps = missing.withColumn("run", run).groupBy("store_code", "run").agg(
        F.min("day").alias("gap_start"), F.max("day").alias("gap_end"), F.count(F.lit(1)).cast("int").alias("days")).drop("run")
    rejected = files.where("status = 'rejected_missing_columns'").select("store_code", "from", "to")
    overlap = (F.col("from") <= F.col("gap_end")) & (F.col("to") >= F.col("gap_start"))
    return gaps.join(rejected, "store_code", "left").groupBy("store_code", "gap_start", "gap_end", "days").agg(
        F.count_if(overlap).alias("rejected_files"))


# ---- expected-result SQL (DuckDB, over the tables as views under their names) ---------------------

_VALID = f"""
typed AS ({TYPED_STAGED_SQL}), flags AS ({RULE_FLAGS_SQL}),
valid AS (
  SELECT *, CAST(round(p_val, 2) AS DECIMAL(10,2)) AS v_price, CAST(q_val AS INT) AS v_quantity,
         nullif(customer_id, '') AS v_customer, nullif(payment_method, '') AS v_payment
  FROM flags
  WHERE NOT (r_txn OR r_date_missing OR r_date_invalid OR coalesce(r_price_invalid OR r_price_not_positive OR r_price_too_large, false)
             OR coalesce(r_qty_invalid OR r_qty_not_positive, false))),
fact AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id) = 1)"""

RESENT_SALE_CORRECTIONS_SQL = f"""
WITH {_VALID},
last AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1),
pair AS (
  SELECT s.transaction_id, l.load_id, unnest([
    {{'field': 'date', 'stored_value': s.date::VARCHAR, 'resent_value': l.d::VARCHAR}},
    {{'field': 'product_id', 'stored_value': s.product_id, 'resent_value': l.product_id}},
    {{'field': 'price', 'stored_value': s.price::VARCHAR, 'resent_value': l.v_price::VARCHAR}},
    {{'field': 'quantity', 'stored_value': s.quantity::VARCHAR, 'resent_value': l.v_quantity::VARCHAR}},
    {{'field': 'customer_id', 'stored_value': s.customer_id, 'resent_value': l.v_customer}},
    {{'field': 'payment_method', 'stored_value': s.payment_method, 'resent_value': l.v_payment}}]) AS x
  FROM core_sales s JOIN last l ON s.transaction_id = l.transaction_id)
SELECT transaction_id, x.field AS field, x.stored_value AS stored_value, x.resent_value AS resent_value, load_id
FROM pair WHERE x.stored_value IS DISTINCT FROM x.resent_value
"""

DISCOUNT_BY_LOCATION_SQL = f"""
WITH {_VALID}, prod AS ({PRODUCT_DIMENSION_BUILD_SQL})
SELECT f.location, CASE WHEN f.discount = 'True' THEN true WHEN f.discount = 'False' THEN false END AS discount_applied,
       p.category, date_trunc('month', f.d)::DATE AS month, count(*)::BIGINT AS transactions,
       CAST(sum(v_price * v_quantity) AS DECIMAL(31,2)) AS revenue,
       CAST(sum(v_price * v_quantity) AS DOUBLE) / count(*) AS avg_check, count(DISTINCT v_customer)::BIGINT AS unique_customers
FROM fact f JOIN prod p ON f.product_id = p.product_id GROUP BY 1, 2, 3, 4
"""

MISSING_QUANTITY_REPAIR_SQL = f"""
WITH {_VALID},
total AS (
  SELECT load_id, transaction_id, v_price,
         CASE WHEN regexp_full_match(total_spent, '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN round(TRY_CAST(total_spent AS DECIMAL(38,18)), 2) END AS total
  FROM fact WHERE v_quantity IS NULL),
n AS (SELECT *, CAST(round(total / v_price) AS BIGINT) AS n FROM total)
SELECT load_id AS sale_id, transaction_id, v_price AS price,
       CASE WHEN n BETWEEN 1 AND 2147483647 AND n * v_price = total THEN n END::INT AS quantity,
       CAST(CASE WHEN n BETWEEN 1 AND 2147483647 AND n * v_price = total THEN total END AS DECIMAL(31,2)) AS restored_revenue
FROM n
"""

MART_RESTATEMENT_REPORT_SQL = f"""
WITH {_VALID}, prod AS ({PRODUCT_DIMENSION_UPSERT_SQL}),
added AS (
  SELECT * FROM valid WHERE is_processed = false AND transaction_id NOT IN (SELECT transaction_id FROM core_sales)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id) = 1),
before AS (
  SELECT p.category, date_trunc('month', s.date)::DATE AS month, count(*) AS n, sum(s.price * s.quantity) AS r
  FROM core_sales s JOIN core_products p ON s.product_id = p.product_id GROUP BY 1, 2),
lines AS (
  SELECT product_id, date, price * quantity AS amount, false AS fresh FROM core_sales
  UNION ALL SELECT product_id, d, v_price * v_quantity, true FROM added),
after AS (
  SELECT p.category, date_trunc('month', l.date)::DATE AS month, count(*) AS n, sum(amount) AS r, sum(amount) FILTER (WHERE fresh) AS a
  FROM lines l JOIN prod p ON l.product_id = p.product_id GROUP BY 1, 2)
SELECT coalesce(b.category, a.category) AS category, coalesce(b.month, a.month) AS month,
       CAST(b.r AS DECIMAL(31,2)) AS old_revenue, CAST(a.r AS DECIMAL(31,2)) AS new_revenue,
       b.n::BIGINT AS old_transactions, a.n::BIGINT AS new_transactions, CAST(coalesce(a.a, 0) AS DECIMAL(31,2)) AS inserted_revenue,
       CAST(coalesce(a.r, 0) - coalesce(b.r, 0) - coalesce(a.a, 0) AS DECIMAL(31,2)) AS moved_revenue
FROM before b FULL OUTER JOIN after a ON b.category = a.category AND b.month = a.month
WHERE b.r IS DISTINCT FROM a.r OR b.n IS DISTINCT FROM a.n
"""

STORE_SALES_GAPS_SQL = f"""
WITH audit AS ({FEED_FILE_AUDIT_SQL}),
files AS (
  SELECT source_file, store_code, status, strptime(regexp_extract(source_file, 'sales_([0-9]+)_', 1), '%Y%m%d')::DATE AS f,
         strptime(regexp_extract(source_file, '_([0-9]+).csv', 1), '%Y%m%d')::DATE AS t
  FROM audit WHERE delivery = 1),
expected AS (SELECT store_code, unnest(generate_series(min(f), max(t), INTERVAL 1 DAY))::DATE AS day FROM files GROUP BY 1),
sold AS (
  SELECT source_file, CASE
    WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime(transaction_date, '%Y-%m-%d')
    WHEN regexp_full_match(transaction_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(transaction_date, '%m/%d/%Y') END::DATE AS day
  FROM retail_feed),
missing AS (
  SELECT * FROM expected e WHERE NOT EXISTS (
    SELECT 1 FROM sold s JOIN files x USING (source_file)
    WHERE x.status = 'accepted' AND x.store_code = e.store_code AND s.day = e.day AND s.day BETWEEN x.f AND x.t)),
gaps AS (
  SELECT store_code, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS days
  FROM (SELECT *, day - row_number() OVER (PARTITION BY store_code ORDER BY day)::INT AS run FROM missing) GROUP BY store_code, run)
SELECT g.*, (SELECT count(*) FROM files x WHERE x.store_code = g.store_code AND x.status = 'rejected_missing_columns'
             AND x.f <= g.gap_end AND x.t >= g.gap_start)::BIGINT AS rejected_files
FROM gaps g
"""
