"""Customer analytics: value, recency, cohorts, loyalty and segments.

The fact is first reduced to one row per (customer, month) or per customer
with partial aggregation; a customer who buys very often therefore costs one
row per month, not one per sale.  Windows partitioned by customer only ever
see those per-month or per-day rows, which the calendar bounds.  Rankings
over all customers (VIP, RFM scores, top-decile revenue) use the
range-partitioned positions of ``tillwise.operators.median`` instead of a
single ordered window over every customer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import date_lit, line_amount, ratio
from tillwise.operators.median import group_rank, top_k_sum
from tillwise.plans.marts import DEFAULT_AS_OF, customer_months, with_category
from tillwise.sources.tables import read_table


def _known(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "core_sales").where(F.col("customer_id").isNotNull())


def customer_totals(sales: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per known customer: distinct orders, spend (0 when unpriced), first and last date, recency."""
    return (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("transaction_id").cast("long").alias("orders"),
             F.coalesce(F.sum(line_amount()), F.lit(0)).cast("decimal(31,2)").alias("revenue"),
             F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .withColumn("recency_days", F.datediff(date_lit(as_of), F.col("last_date")).cast("int"))
    )


def vip_and_dormant_customers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                              vip_share: float = 0.05, dormant_days: int = 90) -> DataFrame:
    """VIP customers (top share by spend, boundary ties included) and dormant ones by recency."""
    totals = customer_totals(_known(spark, data_dir), as_of)
    ranked = group_rank(totals, [], "revenue", out="_rank", descending=True, count_out="_n")
    return ranked.select(
        "customer_id", F.col("revenue").alias("total_spent"), F.col("last_date").alias("last_purchase"),
        F.col("recency_days").alias("days_since_last"),
        (F.col("_rank") <= F.ceil(F.lit(vip_share) * F.col("_n"))).alias("vip"),
        (F.col("recency_days") > dormant_days).alias("dormant"),
    )


def _score(rank: str, n: str = "_n") -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank) - 1) / F.col(n))).cast("int")


def customer_rfm_scores(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 from tie-sharing ranks over all customers."""
    totals = customer_totals(_known(spark, data_dir), as_of)
    ranked = group_rank(totals, [], "recency_days", out="_r", descending=True, count_out="_n")
    ranked = group_rank(ranked, [], "orders", out="_f")
    ranked = group_rank(ranked, [], "revenue", out="_m")
    scored = (ranked.withColumn("r_score", _score("_r")).withColumn("f_score", _score("_f"))
              .withColumn("m_score", _score("_m")))
    return scored.select(
        "customer_id", "recency_days", F.col("orders").alias("frequency"), F.col("revenue").alias("monetary"),
        "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm"))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, tenure, average order value and value per month of activity span."""
    totals = customer_totals(_known(spark, data_dir))
    span = ((F.year("last_date") - F.year("first_date")) * 12
            + F.month("last_date") - F.month("first_date") + 1)
    return totals.select(
        "customer_id", "orders", "revenue", "first_date", "last_date",
        F.datediff("last_date", "first_date").cast("int").alias("tenure_days"),
        ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        ratio(F.col("revenue"), span).alias("monthly_value"))


def _with_cohort(cm: DataFrame) -> DataFrame:
    """Customer-month rows with the customer's first month (window over its months only)."""
    return cm.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))


def _months_between(later: str, earlier: str) -> F.Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each first-purchase month and later month: active cohort customers and their share."""
    cm = _with_cohort(customer_months(_known(spark, data_dir)))
    cells = (cm.groupBy("cohort", _months_between("month", "cohort").alias("period"))
             .agg(F.count(F.lit(1)).cast("long").alias("active")))
    sizes = cells.where(F.col("period") == 0).select("cohort", F.col("active").alias("cohort_size"))
    return (cells.join(sizes, "cohort")
            .select("cohort", "period", "cohort_size", "active",
                    (F.lit(100.0) * ratio(F.col("active"), F.col("cohort_size"))).alias("retention_pct")))


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a customer's consecutive purchase days: mean, exact median and maximum.

    Rows are first reduced to distinct (customer, date); the gap window and
    the median then work on at most one value per calendar day of a customer.
    """
    days = _known(spark, data_dir).select("customer_id", "date").distinct()
    w = Window.partitionBy("customer_id").orderBy("date")
    gaps = days.withColumn("gap", F.datediff("date", F.lag("date").over(w)))
    return (gaps.groupBy("customer_id")
            .agg(F.count(F.lit(1)).cast("long").alias("purchase_days"),
                 F.avg("gap").alias("mean_gap_days"),
                 F.median("gap").cast("double").alias("median_gap_days"),
                 F.max("gap").cast("int").alias("max_gap_days"))
            .where(F.col("purchase_days") >= 2))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly customers, sales and revenue of first-month buyers versus returning ones."""
    cm = _with_cohort(customer_months(_known(spark, data_dir)))
    kind = F.when(F.col("month") == F.col("cohort"), F.lit("new")).otherwise(F.lit("returning"))
    return (cm.groupBy("month", kind.alias("customer_kind"))
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.sum("sales").cast("long").alias("sales"),
                 F.sum("revenue").cast("decimal(31,2)").alias("revenue")))


def customer_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's spend per category, its share, and the favourite category."""
    sales = _known(spark, data_dir).where(F.col("product_id").isNotNull())
    per_product = (sales.groupBy("customer_id", "product_id")
                   .agg(F.sum(line_amount()).alias("_rev")))
    products = read_table(spark, data_dir, "core_products")
    per_cat = (with_category(per_product, products)
               .groupBy("customer_id", "category")
               .agg(F.coalesce(F.sum("_rev"), F.lit(0)).cast("decimal(31,2)").alias("revenue")))
    by_customer = Window.partitionBy("customer_id")
    top = F.row_number().over(by_customer.orderBy(F.col("revenue").desc(), F.col("category").asc()))
    return per_cat.select(
        "customer_id", "category", "revenue",
        (F.lit(100.0) * ratio(F.col("revenue"), F.sum("revenue").over(by_customer))).alias("share_pct"),
        (top == 1).alias("is_top"))


def customer_revenue_concentration(spark: SparkSession, data_dir: str, top_share: float = 0.1) -> DataFrame:
    """Per month, the share of revenue brought by the top tenth of customers."""
    cm = customer_months(_known(spark, data_dir)).select(
        "month", "customer_id", F.coalesce("revenue", F.lit(0)).cast("decimal(31,2)").alias("revenue"))
    k = F.ceil(F.lit(top_share) * F.col("_n"))
    top = top_k_sum(cm, ["month"], "revenue", k, "top_revenue")
    totals = cm.groupBy("month").agg(F.sum("revenue").cast("decimal(31,2)").alias("total_revenue"))
    return (top.join(totals, "month")
            .select("month", F.col("_n").cast("long").alias("customers"),
                    F.col("_k").cast("long").alias("top_customers"),
                    F.col("top_revenue").cast("decimal(31,2)").alias("top_revenue"), "total_revenue",
                    (F.lit(100.0) * ratio(F.col("top_revenue"), F.col("total_revenue"))).alias("top_share_pct")))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly active customers over one and three months, and new customers per month."""
    cm = _with_cohort(customer_months(_known(spark, data_dir)).select("customer_id", "month"))
    span = cm.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    one = cm.groupBy("month").agg(F.count(F.lit(1)).alias("active_1m"),
                                  F.count_if(F.col("month") == F.col("cohort")).alias("new_customers"))
    three = (cm.select("customer_id", F.explode(F.array(*[F.add_months("month", i) for i in range(3)]))
                       .alias("month"))
             .distinct()
             .groupBy("month").agg(F.count(F.lit(1)).alias("active_3m")))
    return (months.join(one, "month", "left").join(three, "month", "left")
            .select("month", F.coalesce("active_1m", F.lit(0)).cast("long").alias("active_1m"),
                    F.coalesce("active_3m", F.lit(0)).cast("long").alias("active_3m"),
                    F.coalesce("new_customers", F.lit(0)).cast("long").alias("new_customers")))



# ---- expected-result SQL (DuckDB, over the tables as views under their names) ---------------------

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH t AS (
  SELECT customer_id, count(DISTINCT transaction_id)::BIGINT AS orders,
         CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(31,2)) AS revenue,
         min(date) AS first_date, max(date) AS last_date
  FROM core_sales WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, orders, revenue, first_date, last_date,
       CAST(last_date - first_date AS INTEGER) AS tenure_days,
       CAST(revenue AS DOUBLE) / orders AS avg_order_value,
       CAST(revenue AS DOUBLE) / ((year(last_date) - year(first_date)) * 12 + month(last_date) - month(first_date) + 1)
         AS monthly_value
FROM t
"""

COHORT_RETENTION_MATRIX_SQL = """
WITH cm AS (SELECT DISTINCT customer_id, date_trunc('month', date)::DATE AS month
            FROM core_sales WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort FROM cm),
cells AS (SELECT cohort,
                 CAST((year(month) - year(cohort)) * 12 + month(month) - month(cohort) AS INTEGER) AS period,
                 count(*)::BIGINT AS active
          FROM c GROUP BY 1, 2)
SELECT a.cohort, a.period, b.active AS cohort_size, a.active,
       100.0 * (CAST(a.active AS DOUBLE) / b.active) AS retention_pct
FROM cells a JOIN cells b ON a.cohort = b.cohort AND b.period = 0
"""

NEW_VS_RETURNING_REVENUE_SQL = """
WITH s AS (SELECT customer_id, date_trunc('month', date)::DATE AS month, price * quantity AS amount
           FROM core_sales WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM s GROUP BY 1)
SELECT s.month, CASE WHEN s.month = f.cohort THEN 'new' ELSE 'returning' END AS customer_kind,
       count(DISTINCT s.customer_id)::BIGINT AS customers, count(*)::BIGINT AS sales,
       CAST(sum(amount) AS DECIMAL(31,2)) AS revenue
FROM s JOIN f ON s.customer_id = f.customer_id GROUP BY 1, 2
"""

ROLLING_ACTIVE_CUSTOMERS_SQL = """
WITH cm AS (SELECT DISTINCT customer_id, date_trunc('month', date)::DATE AS month
            FROM core_sales WHERE customer_id IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM cm),
firsts AS (SELECT customer_id, min(month) AS first FROM cm GROUP BY 1)
SELECT m.month,
       (SELECT count(*) FROM cm WHERE cm.month = m.month)::BIGINT AS active_1m,
       (SELECT count(DISTINCT customer_id) FROM cm
         WHERE cm.month <= m.month AND cm.month > CAST(m.month - INTERVAL 3 MONTH AS DATE))::BIGINT AS active_3m,
       (SELECT count(*) FROM firsts WHERE firsts.first = m.month)::BIGINT AS new_customers
FROM months m
"""

VIP_AND_DORMANT_CUSTOMERS_SQL = """
WITH t AS (
  SELECT customer_id, CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(31,2)) AS total_spent,
         max(date) AS last_purchase
  FROM core_sales WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, rank() OVER (ORDER BY total_spent DESC) AS rnk, count(*) OVER () AS n FROM t)
SELECT customer_id, total_spent, last_purchase,
       CAST(DATE '2024-12-10' - last_purchase AS INTEGER) AS days_since_last,
       rnk <= ceil(0.05 * n) AS vip, (DATE '2024-12-10' - last_purchase) > 90 AS dormant
FROM r
"""

CUSTOMER_RFM_SCORES_SQL = """
WITH t AS (
  SELECT customer_id, CAST(DATE '2024-12-10' - max(date) AS INTEGER) AS recency_days,
         count(DISTINCT transaction_id)::BIGINT AS frequency,
         CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(31,2)) AS monetary
  FROM core_sales WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY recency_days DESC) AS rr,
             rank() OVER (ORDER BY frequency) AS fr,
             rank() OVER (ORDER BY monetary) AS mr FROM t),
s AS (SELECT *, CAST(1 + (5 * (rr - 1)) // n AS INTEGER) AS r_score, CAST(1 + (5 * (fr - 1)) // n AS INTEGER) AS f_score,
             CAST(1 + (5 * (mr - 1)) // n AS INTEGER) AS m_score FROM r)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM s
"""

CUSTOMER_CATEGORY_AFFINITY_SQL = """
WITH c AS (
  SELECT s.customer_id, p.category, CAST(coalesce(sum(s.price * s.quantity), 0) AS DECIMAL(31,2)) AS revenue
  FROM core_sales s JOIN core_products p ON s.product_id = p.product_id
  WHERE s.customer_id IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, category, revenue,
       100.0 * (CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY customer_id) AS DOUBLE), 0))
         AS share_pct,
       row_number() OVER (PARTITION BY customer_id ORDER BY revenue DESC, category) = 1 AS is_top
FROM c
"""

REPEAT_PURCHASE_INTERVAL_SQL = """
WITH d AS (SELECT DISTINCT customer_id, date FROM core_sales WHERE customer_id IS NOT NULL),
g AS (SELECT customer_id, date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS gap FROM d)
SELECT customer_id, count(*)::BIGINT AS purchase_days, avg(gap) AS mean_gap_days,
       CAST(median(gap) AS DOUBLE) AS median_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
"""

CUSTOMER_REVENUE_CONCENTRATION_SQL = """
WITH cm AS (
  SELECT date_trunc('month', date)::DATE AS month, customer_id,
         CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(31,2)) AS revenue
  FROM core_sales WHERE customer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC) AS pos,
             count(*) OVER (PARTITION BY month) AS n FROM cm)
SELECT month, max(n)::BIGINT AS customers, CAST(ceil(0.1 * max(n)) AS BIGINT) AS top_customers,
       CAST(sum(revenue) FILTER (WHERE pos <= ceil(0.1 * n)) AS DECIMAL(31,2)) AS top_revenue,
       CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue,
       100.0 * (CAST(sum(revenue) FILTER (WHERE pos <= ceil(0.1 * n)) AS DOUBLE)
                / nullif(CAST(sum(revenue) AS DOUBLE), 0)) AS top_share_pct
FROM r GROUP BY 1
"""
