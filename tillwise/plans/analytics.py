"""Sales analytics over the core tables: trends, seasonality, products and prices.

Most reports start from ``monthly_category_revenue`` (already pre-aggregated
per product before the dimension join) or from per-product/per-day
aggregates, so the heavy work is one partial aggregation over the fact and
everything after it runs on small grouped tables.  Period comparisons
(previous month, same month last year) are equi-joins on a shifted month key
rather than ordered windows, which keeps them partitioned by category and
makes a missing month yield NULL instead of skipping to an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import date_lit, line_amount, month_start, percent_change, ratio
from tillwise.operators.median import exact_median
from tillwise.plans.core import (
    PRODUCT_DIMENSION_BUILD_SQL, STAGING_TO_CORE_FULL_SQL, build_fact_full, build_products,
)
from tillwise.plans.marts import DEFAULT_AS_OF, monthly_category_revenue, revenue_sum, with_category
from tillwise.sources.tables import read_table


def _core(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "core_sales"), read_table(spark, data_dir, "core_products")


def monthly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline monthly figures over all sales."""
    sales = read_table(spark, data_dir, "core_sales")
    priced = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    agg = (sales.groupBy(month_start("date").alias("month"))
           .agg(F.count(F.lit(1)).alias("sales"),
                F.count_distinct("transaction_id").alias("transactions"),
                revenue_sum().alias("revenue"),
                F.count_distinct("customer_id").alias("customers"),
                F.count_if(priced).alias("_priced")))
    return agg.select(
        "month", F.col("sales").cast("long"), F.col("transactions").cast("long"), "revenue",
        F.col("customers").cast("long"),
        ratio(F.col("revenue"), F.col("transactions")).alias("avg_check"),
        ratio(F.col("_priced"), F.col("sales")).alias("priced_share"),
    )


def _shifted_compare(mcr: DataFrame, months: int, prev_name: str, pct_name: str) -> DataFrame:
    earlier = mcr.select("category", F.add_months("month", months).alias("month"),
                         F.col("revenue").alias(prev_name))
    return (mcr.join(earlier, ["category", "month"], "left")
            .select("category", "month", "revenue", prev_name,
                    percent_change(F.col("revenue"), F.col(prev_name)).alias(pct_name)))


def category_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and month against the calendar month just before."""
    mcr = monthly_category_revenue(*_core(spark, data_dir))
    return _shifted_compare(mcr, 1, "prev_month_revenue", "growth_pct")


def category_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and month against the same month a year earlier."""
    mcr = monthly_category_revenue(*_core(spark, data_dir))
    return _shifted_compare(mcr, 12, "last_year_revenue", "yoy_pct")


def category_seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each calendar month's average revenue relative to the category's average month."""
    mcr = monthly_category_revenue(*_core(spark, data_dir)).where(F.col("revenue").isNotNull())
    base = mcr.groupBy("category").agg(F.avg(F.col("revenue").cast("double")).alias("_base"))
    per_month = (mcr.groupBy("category", F.month("month").alias("month_of_year"))
                 .agg(F.avg(F.col("revenue").cast("double")).alias("month_avg"),
                      F.count(F.lit(1)).cast("long").alias("years_seen")))
    return (per_month.join(base, "category")
            .select("category", F.col("month_of_year").cast("int"), "month_avg", "years_seen",
                    ratio(F.col("month_avg"), F.col("_base")).alias("season_index")))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of the month's revenue."""
    mcr = monthly_category_revenue(*_core(spark, data_dir)).where(F.col("revenue").isNotNull())
    totals = mcr.groupBy("month").agg(F.sum("revenue").alias("_total"))
    return (mcr.join(totals, "month")
            .select("category", "month", "revenue",
                    (F.lit(100.0) * ratio(F.col("revenue"), F.col("_total"))).alias("share_pct")))


def top_products_per_category_month(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The best-selling products by revenue in each category and month; boundary ties kept.

    Sales are aggregated per (product, month) before the dimension join; the
    rank window then runs per (category, month) over at most the products of
    one category, and Spark applies the rank limit before the shuffle.
    """
    sales, products = _core(spark, data_dir)
    per_product = (sales.where(F.col("product_id").isNotNull())
                   .groupBy("product_id", month_start("date").alias("month"))
                   .agg(revenue_sum().alias("revenue"), F.sum("quantity").cast("long").alias("units")))
    joined = with_category(per_product, products).where(F.col("revenue").isNotNull())
    w = Window.partitionBy("category", "month").orderBy(F.col("revenue").desc())
    return (joined.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("category", "month", "product_id", "revenue", "units", "rank"))


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with trailing 7- and 28-day sums over every calendar day in range.

    The trailing sums are computed by letting each day's revenue contribute
    to the 28 following days (an ``explode`` and a grouped sum), which stays
    fully distributed instead of ordering all days in one window partition.
    """
    sales = read_table(spark, data_dir, "core_sales")
    daily = (sales.groupBy(F.col("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("sales"), F.sum(line_amount()).alias("revenue")))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    full = (days.join(daily, "day", "left")
            .select("day", F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(31,2)").alias("revenue")))
    spread = (full.select("day", "revenue", F.explode(F.sequence(F.lit(0), F.lit(27))).alias("lag"))
              .select(F.date_add("day", F.col("lag")).alias("day"), "lag", "revenue")
              .groupBy("day")
              .agg(F.sum(F.when(F.col("lag") < 7, F.col("revenue"))).alias("revenue_7d"),
                   F.sum("revenue").alias("revenue_28d")))
    return (full.join(spread, "day", "left")
            .select("day", "sales", "revenue",
                    F.col("revenue_7d").cast("decimal(31,2)"), F.col("revenue_28d").cast("decimal(31,2)")))


def weekday_sales_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue per category by ISO weekday (1 Monday .. 7 Sunday)."""
    sales, products = _core(spark, data_dir)
    per_day = (sales.where(F.col("product_id").isNotNull())
               .groupBy("product_id", "date")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(line_amount()).alias("_rev")))
    joined = with_category(per_day, products).withColumn(
        "weekday", ((F.dayofweek("date") + 5) % 7 + 1).cast("int"))
    agg = (joined.groupBy("category", "weekday")
           .agg(F.sum("_n").cast("long").alias("sales"), F.sum("_rev").cast("decimal(31,2)").alias("revenue"),
                F.count_distinct("date").cast("long").alias("days")))
    return agg.select("category", "weekday", "sales", "revenue", "days",
                      ratio(F.col("revenue"), F.col("days")).alias("avg_daily_revenue"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly unit price range and exact median per product."""
    sales = (read_table(spark, data_dir, "core_sales")
             .where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
             .withColumn("month", month_start("date")))
    stats = (sales.groupBy("product_id", "month")
             .agg(F.count(F.lit(1)).cast("long").alias("sales"), F.min("price").alias("min_price"),
                  F.max("price").alias("max_price")))
    med = exact_median(sales, ["product_id", "month"], "price", out="median_price",
                       scale=3, out_type="decimal(13,3)")
    return stats.join(med, ["product_id", "month"]).select(
        "product_id", "month", "sales", "min_price", "max_price", "median_price")


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of a product's prevailing daily price between consecutive sale days.

    The day price is the most frequent price of the day (lower price on a
    tie).  The comparison window runs per product over its sale days, which
    the calendar bounds regardless of how many rows a product has.
    """
    sales = (read_table(spark, data_dir, "core_sales")
             .where(F.col("product_id").isNotNull() & F.col("price").isNotNull()))
    counts = sales.groupBy("product_id", "date", "price").agg(F.count(F.lit(1)).alias("_n"))
    day_price = (counts.groupBy("product_id", "date")
                 .agg(F.max(F.struct(F.col("_n"), (-F.col("price")).alias("_neg"))).alias("_best"))
                 .select("product_id", "date", (-F.col("_best._neg")).cast("decimal(10,2)").alias("new_price")))
    w = Window.partitionBy("product_id").orderBy("date")
    changes = (day_price.withColumn("previous_date", F.lag("date").over(w))
               .withColumn("old_price", F.lag("new_price").over(w))
               .where(F.col("previous_date").isNotNull() & (F.col("old_price") != F.col("new_price"))))
    return changes.select("product_id", "date", "previous_date", "old_price", "new_price",
                          percent_change(F.col("new_price"), F.col("old_price")).alias("change_pct"))


# Order value bands: label and exclusive upper bound, in ascending order.
VALUE_BANDS: tuple[tuple[str, int | None], ...] = (
    ("0-5", 5), ("5-10", 10), ("10-25", 25), ("25-50", 50), ("50-100", 100), ("100-250", 250), ("250+", None),
)


def value_band(amount: F.Column) -> F.Column:
    expr = None
    for label, upper in VALUE_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        else:
            cond = amount < F.lit(upper)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def order_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of sale line amounts per category in fixed value bands."""
    sales, products = _core(spark, data_dir)
    lines = (sales.where(F.col("price").isNotNull() & F.col("quantity").isNotNull())
             .withColumn("amount", line_amount())
             .groupBy("product_id", value_band(F.col("amount")).alias("band"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_rev")))
    return (with_category(lines, products)
            .groupBy("category", "band")
            .agg(F.sum("_n").cast("long").alias("lines"), F.sum("_rev").cast("decimal(31,2)").alias("revenue")))


def price_outliers(spark: SparkSession, data_dir: str, min_rows: int = 5) -> DataFrame:
    """Sales priced below half or above twice their product's exact median price."""
    sales = (read_table(spark, data_dir, "core_sales")
             .where(F.col("product_id").isNotNull() & F.col("price").isNotNull()))
    med = (exact_median(sales, ["product_id"], "price", out="median_price", scale=3,
                        out_type="decimal(13,3)", count_out="_n")
           .where(F.col("_n") >= min_rows).drop("_n"))
    joined = sales.join(med, "product_id")
    far = (F.col("price") < F.col("median_price") * F.lit(0.5)) | (F.col("price") > F.col("median_price") * F.lit(2))
    return joined.where(far).select("sale_id", "product_id", "price", "median_price",
                                    ratio(F.col("price"), F.col("median_price")).alias("ratio"))


def mart_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the sales the marts leave out or cannot price."""
    sales, products = _core(spark, data_dir)
    both = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    per_product = (sales.groupBy(month_start("date").alias("month"), "product_id")
                   .agg(F.count(F.lit(1)).alias("_n"),
                        F.count_if(F.col("customer_id").isNull()).alias("_no_cust"),
                        F.count_if(F.col("payment_method").isNull()).alias("_no_pay"),
                        F.count_if(~both).alias("_unpriced"),
                        F.sum(line_amount()).alias("_rev")))
    known = products.select("product_id", F.lit(True).alias("_known")).distinct()
    flagged = per_product.join(known, "product_id", "left")
    no_product = F.col("product_id").isNull()
    unknown = F.col("product_id").isNotNull() & F.col("_known").isNull()
    return (flagged.groupBy("month")
            .agg(F.sum("_n").cast("long").alias("sales"),
                 F.sum(F.when(no_product, F.col("_n")).otherwise(0)).cast("long").alias("no_product"),
                 F.sum(F.when(unknown, F.col("_n")).otherwise(0)).cast("long").alias("unknown_product"),
                 F.sum("_no_cust").cast("long").alias("no_customer"),
                 F.sum("_no_pay").cast("long").alias("no_payment_method"),
                 F.sum("_unpriced").cast("long").alias("unpriced"),
                 F.sum(F.when(no_product | unknown, F.col("_rev"))).cast("decimal(31,2)").alias("dropped_revenue")))


def dormant_products(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Dimension products without sales in the last ``days`` days before as_of."""
    sales, products = _core(spark, data_dir)
    end = date_lit(as_of)
    recent = (F.col("date") > F.date_sub(end, days)) & (F.col("date") <= end)
    per_product = (sales.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.max("date").alias("last_sale"), F.count_if(recent).alias("_recent")))
    return (products.select("product_id", "category").join(per_product, "product_id", "left")
            .select("product_id", "category", "last_sale",
                    F.coalesce("_recent", F.lit(0)).cast("long").alias("sales_90d"))
            .withColumn("dormant", F.col("sales_90d") == 0))


def discount_fact(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The fact a full core load builds from the staged rows, with each row's discount flag,
    and the product dimension it builds."""
    staged = read_table(spark, data_dir, "staged_sales")
    fact, _ = build_fact_full(staged, keep=("discount",))
    flag = (F.when(F.col("discount") == "True", F.lit(True))
             .when(F.col("discount") == "False", F.lit(False)))
    return fact.withColumn("discount_applied", flag).drop("discount"), build_products(staged)


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and average check by discount flag, category and month."""
    fact, products = discount_fact(spark, data_dir)
    agg = (with_category(fact, products)
           .groupBy("discount_applied", "category", month_start("date").alias("month"))
           .agg(F.count(F.lit(1)).cast("long").alias("transactions"), revenue_sum().alias("revenue"),
                F.count_distinct("customer_id").cast("long").alias("unique_customers")))
    return agg.select("discount_applied", "category", "month", "transactions", "revenue",
                      ratio(F.col("revenue"), F.col("transactions")).alias("avg_check"), "unique_customers")


def payment_discount_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment methods per month split by whether a discount applied."""
    fact, _ = discount_fact(spark, data_dir)
    return (fact.where(F.col("payment_method").isNotNull())
            .groupBy("payment_method", month_start("date").alias("month"), "discount_applied")
            .agg(F.count(F.lit(1)).cast("long").alias("transactions"), revenue_sum().alias("revenue"),
                 F.count_distinct("customer_id").cast("long").alias("unique_customers")))



# ---- expected-result SQL (DuckDB, over the tables as views under their names) ---------------------

_MCR = """
  SELECT p.category, date_trunc('month', s.date)::DATE AS month,
         CAST(sum(s.price * s.quantity) AS DECIMAL(31,2)) AS revenue
  FROM core_sales s JOIN core_products p ON s.product_id = p.product_id GROUP BY 1, 2"""

MONTHLY_KPI_SUMMARY_SQL = """
SELECT date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS sales,
       count(DISTINCT transaction_id)::BIGINT AS transactions,
       CAST(sum(price * quantity) AS DECIMAL(31,2)) AS revenue,
       count(DISTINCT customer_id)::BIGINT AS customers,
       CAST(sum(price * quantity) AS DOUBLE) / count(DISTINCT transaction_id) AS avg_check,
       CAST(count(*) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL) AS DOUBLE) / count(*) AS priced_share
FROM core_sales GROUP BY 1
"""

CATEGORY_MONTH_OVER_MONTH_SQL = f"""
WITH m AS ({_MCR})
SELECT a.category, a.month, a.revenue, b.revenue AS prev_month_revenue,
       CASE WHEN b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue - b.revenue AS DOUBLE) * 100.0 / CAST(b.revenue AS DOUBLE) END AS growth_pct
FROM m a LEFT JOIN m b ON a.category = b.category AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

CATEGORY_YEAR_OVER_YEAR_SQL = f"""
WITH m AS ({_MCR})
SELECT a.category, a.month, a.revenue, b.revenue AS last_year_revenue,
       CASE WHEN b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue - b.revenue AS DOUBLE) * 100.0 / CAST(b.revenue AS DOUBLE) END AS yoy_pct
FROM m a LEFT JOIN m b ON a.category = b.category AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH m AS (SELECT * FROM ({_MCR}) WHERE revenue IS NOT NULL)
SELECT category, month, revenue,
       100.0 * (CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY month) AS DOUBLE), 0))
         AS share_pct
FROM m
"""

TOP_PRODUCTS_PER_CATEGORY_MONTH_SQL = """
WITH t AS (
  SELECT p.category, date_trunc('month', s.date)::DATE AS month, s.product_id,
         CAST(sum(s.price * s.quantity) AS DECIMAL(31,2)) AS revenue, CAST(sum(s.quantity) AS BIGINT) AS units
  FROM core_sales s JOIN core_products p ON s.product_id = p.product_id GROUP BY 1, 2, 3),
r AS (SELECT *, rank() OVER (PARTITION BY category, month ORDER BY revenue DESC) AS rnk
      FROM t WHERE revenue IS NOT NULL)
SELECT category, month, product_id, revenue, units, rnk::INTEGER AS rank FROM r WHERE rnk <= 10
"""

DAILY_REVENUE_ROLLING_SQL = """
WITH d AS (SELECT date AS day, count(*) AS sales, coalesce(sum(price * quantity), 0) AS revenue
           FROM core_sales GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT days.day, coalesce(d.sales, 0)::BIGINT AS sales,
             CAST(coalesce(d.revenue, 0) AS DECIMAL(31,2)) AS revenue
      FROM days LEFT JOIN d ON days.day = d.day)
SELECT day, sales, revenue,
       CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DECIMAL(31,2)) AS revenue_7d,
       CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS DECIMAL(31,2)) AS revenue_28d
FROM f
"""

WEEKDAY_SALES_PATTERN_SQL = """
SELECT p.category, CAST(isodow(s.date) AS INTEGER) AS weekday, count(*)::BIGINT AS sales,
       CAST(sum(s.price * s.quantity) AS DECIMAL(31,2)) AS revenue,
       count(DISTINCT s.date)::BIGINT AS days,
       CAST(sum(s.price * s.quantity) AS DOUBLE) / count(DISTINCT s.date) AS avg_daily_revenue
FROM core_sales s JOIN core_products p ON s.product_id = p.product_id GROUP BY 1, 2
"""

PRODUCT_PRICE_HISTORY_SQL = """
SELECT product_id, date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS sales,
       min(price) AS min_price, max(price) AS max_price,
       CAST(CAST(median(CAST(price * 100 AS BIGINT)) AS DECIMAL(18,1)) / 100 AS DECIMAL(13,3)) AS median_price
FROM core_sales WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
"""

ORDER_VALUE_BANDS_SQL = """
WITH l AS (
  SELECT p.category, s.price * s.quantity AS amount
  FROM core_sales s JOIN core_products p ON s.product_id = p.product_id
  WHERE s.price IS NOT NULL AND s.quantity IS NOT NULL)
SELECT category,
       CASE WHEN amount < 5 THEN '0-5' WHEN amount < 10 THEN '5-10' WHEN amount < 25 THEN '10-25'
            WHEN amount < 50 THEN '25-50' WHEN amount < 100 THEN '50-100' WHEN amount < 250 THEN '100-250'
            ELSE '250+' END AS band,
       count(*)::BIGINT AS lines, CAST(sum(amount) AS DECIMAL(31,2)) AS revenue
FROM l GROUP BY 1, 2
"""

MART_COVERAGE_GAPS_SQL = """
SELECT date_trunc('month', s.date)::DATE AS month, count(*)::BIGINT AS sales,
       count(*) FILTER (WHERE s.product_id IS NULL)::BIGINT AS no_product,
       count(*) FILTER (WHERE s.product_id IS NOT NULL AND p.product_id IS NULL)::BIGINT AS unknown_product,
       count(*) FILTER (WHERE s.customer_id IS NULL)::BIGINT AS no_customer,
       count(*) FILTER (WHERE s.payment_method IS NULL)::BIGINT AS no_payment_method,
       count(*) FILTER (WHERE s.price IS NULL OR s.quantity IS NULL)::BIGINT AS unpriced,
       CAST(sum(s.price * s.quantity) FILTER (WHERE p.product_id IS NULL) AS DECIMAL(31,2)) AS dropped_revenue
FROM core_sales s LEFT JOIN core_products p ON s.product_id = p.product_id GROUP BY 1
"""

DORMANT_PRODUCTS_SQL = """
WITH s AS (
  SELECT product_id, max(date) AS last_sale,
         count(*) FILTER (WHERE date > DATE '2024-12-10' - INTERVAL 90 DAY AND date <= DATE '2024-12-10') AS n
  FROM core_sales WHERE product_id IS NOT NULL GROUP BY 1)
SELECT p.product_id, p.category, s.last_sale, coalesce(s.n, 0)::BIGINT AS sales_90d, coalesce(s.n, 0) = 0 AS dormant
FROM core_products p LEFT JOIN s ON p.product_id = s.product_id
"""

PRICE_OUTLIERS_SQL = """
WITH m AS (
  SELECT product_id,
         CAST(CAST(median(CAST(price * 100 AS BIGINT)) AS DECIMAL(18,1)) / 100 AS DECIMAL(13,3)) AS median_price
  FROM core_sales WHERE product_id IS NOT NULL AND price IS NOT NULL
  GROUP BY 1 HAVING count(*) >= 5)
SELECT s.sale_id, s.product_id, s.price, m.median_price,
       CAST(s.price AS DOUBLE) / CAST(m.median_price AS DOUBLE) AS ratio
FROM core_sales s JOIN m ON s.product_id = m.product_id
WHERE s.price IS NOT NULL AND (s.price < m.median_price * 0.5 OR s.price > m.median_price * 2)
"""

PRODUCT_PRICE_CHANGES_SQL = """
WITH c AS (SELECT product_id, date, price, count(*) AS n FROM core_sales
           WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT product_id, date, price AS new_price
      FROM (SELECT *, row_number() OVER (PARTITION BY product_id, date ORDER BY n DESC, price ASC) AS rn FROM c)
      WHERE rn = 1),
l AS (SELECT *, lag(date) OVER (PARTITION BY product_id ORDER BY date) AS previous_date,
             lag(new_price) OVER (PARTITION BY product_id ORDER BY date) AS old_price FROM d)
SELECT product_id, date, previous_date, old_price, new_price,
       CASE WHEN old_price = 0 THEN NULL
            ELSE CAST(new_price - old_price AS DOUBLE) * 100.0 / CAST(old_price AS DOUBLE) END AS change_pct
FROM l WHERE previous_date IS NOT NULL AND old_price <> new_price
"""

CATEGORY_SEASONALITY_INDEX_SQL = f"""
WITH m AS (SELECT * FROM ({_MCR}) WHERE revenue IS NOT NULL),
b AS (SELECT category, avg(CAST(revenue AS DOUBLE)) AS base FROM m GROUP BY 1)
SELECT m.category, CAST(month(m.month) AS INTEGER) AS month_of_year, avg(CAST(m.revenue AS DOUBLE)) AS month_avg,
       count(*)::BIGINT AS years_seen, avg(CAST(m.revenue AS DOUBLE)) / nullif(max(b.base), 0) AS season_index
FROM m JOIN b ON m.category = b.category GROUP BY 1, 2
"""

_DISCOUNT_FACT = (
    STAGING_TO_CORE_FULL_SQL.replace("nullif(payment_method, '') AS payment_method",
                                     "nullif(payment_method, '') AS payment_method, discount"))

DISCOUNT_EFFECTIVENESS_SQL = f"""
WITH fact AS ({_DISCOUNT_FACT}), prod AS ({PRODUCT_DIMENSION_BUILD_SQL})
SELECT CASE WHEN f.discount = 'True' THEN true WHEN f.discount = 'False' THEN false END AS discount_applied,
       p.category, date_trunc('month', f.date)::DATE AS month, count(*)::BIGINT AS transactions,
       CAST(sum(f.price * f.quantity) AS DECIMAL(31,2)) AS revenue,
       CAST(sum(f.price * f.quantity) AS DOUBLE) / count(*) AS avg_check,
       count(DISTINCT f.customer_id)::BIGINT AS unique_customers
FROM fact f JOIN prod p ON f.product_id = p.product_id GROUP BY 1, 2, 3
"""

PAYMENT_DISCOUNT_MIX_SQL = f"""
WITH fact AS ({_DISCOUNT_FACT})
SELECT payment_method, date_trunc('month', date)::DATE AS month,
       CASE WHEN discount = 'True' THEN true WHEN discount = 'False' THEN false END AS discount_applied,
       count(*)::BIGINT AS transactions, CAST(sum(price * quantity) AS DECIMAL(31,2)) AS revenue,
       count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM fact WHERE payment_method IS NOT NULL GROUP BY 1, 2, 3
"""
