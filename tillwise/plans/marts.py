"""The seven dashboard marts over the core tables.

Each mart is a function of DataFrames (``sales``, ``products``, ``as_of``) so
the same code serves the batch jobs, the streaming jobs and the tests; the
``*_query`` wrappers read the stored core tables.

Joins to the product dimension follow one pattern: where the measures are
additive, sales are first aggregated per ``(product_id, ...)`` so the join
sees one row per product and key instead of one per sale.  That removes the
skew of a very frequent product from the join and shrinks the shuffle to
the size of the result.  Distinct counts are not additive, so those marts
join first; adaptive execution broadcasts the dimension when its measured
size is small and splits skewed partitions otherwise.

Revenue is exact: ``price`` is decimal(10,2), ``price * quantity`` is
decimal(21,2) and its sum decimal(31,2).  A group with no priced row has a
NULL revenue.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    ONLINE_METHODS, customer_type, date_lit, is_online, line_amount, month_start, ratio,
    rounded_percent, sales_channel,
)
from tillwise.sources.tables import read_table

DEFAULT_AS_OF = _dt.date(2024, 12, 10)

MART_NAMES: tuple[str, ...] = (
    "monthly_category_revenue", "monthly_average_check", "cohort_retention",
    "customer_category_activity", "sales_channel_summary", "omnichannel_customers",
    "payment_method_summary",
)


def with_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join to the dimension on exact product_id: NULL and unknown products drop out."""
    return sales.join(products.select("product_id", "category"), "product_id", "inner")


def revenue_sum() -> F.Column:
    return F.sum(line_amount()).cast("decimal(31,2)")


def monthly_category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and sale rows per (category, month); the sales trend and seasonality mart."""
    per_product = (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id", month_start("date").alias("month"))
        .agg(F.sum(line_amount()).alias("_rev"), F.count(F.lit(1)).alias("_n"))
    )
    return (
        with_category(per_product, products)
        .groupBy("category", "month")
        .agg(F.sum("_rev").cast("decimal(31,2)").alias("revenue"),
             F.sum("_n").cast("long").alias("transactions"))
    )


def category_activity(sales: DataFrame, products: DataFrame, **keys: F.Column) -> DataFrame:
    """Revenue, distinct transactions and distinct customers per category and ``keys``.

    Transactions and customers are counted apart, each reduced per product before
    the dimension join.  Two distinct counts in one aggregation would multiply the joined sales.
    """
    known = sales.where(F.col("product_id").isNotNull()).withColumns(keys)

    def per(column: str):
        parts = known.groupBy("product_id", *keys, column).agg(F.sum(line_amount()).alias("_rev"))
        return with_category(parts, products).groupBy("category", *keys)

    money = per("transaction_id").agg(F.sum("_rev").cast("decimal(31,2)").alias("revenue"),
                                      F.count_distinct("transaction_id").cast("long").alias("transactions")).alias("m")
    people = per("customer_id").agg(F.count_distinct("customer_id").cast("long").alias("unique_customers")).alias("p")
    same = [F.col(f"m.{k}").eqNullSafe(F.col(f"p.{k}")) for k in ("category", *keys)]
    return money.join(people, reduce(and_, same)).select("m.*", "unique_customers")


def monthly_average_check(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Average check (revenue / distinct transactions) and value per customer by month and category."""
    return category_activity(sales, products, month=month_start("date")).select(
        "month", "category",
        ratio(F.col("revenue"), F.col("transactions")).alias("avg_check"),
        ratio(F.col("revenue"), F.col("unique_customers")).alias("avg_customer_value"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
    )


def customer_months(sales: DataFrame) -> DataFrame:
    """Known customers' sales pre-aggregated per (customer_id, month)."""
    return (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum(line_amount()).alias("revenue"),
             F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )


def cohort_retention(sales: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Cohorts by first purchase month with size and the share active since last month began.

    ``months_since_first_purchase`` counts whole calendar months to as_of's
    month; ``days_since_first_purchase`` counts days to its first day.
    """
    as_of_month = month_start(date_lit(as_of))
    since = F.add_months(as_of_month, -1)
    per_customer = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(month_start(F.min("date")).alias("first_month"), month_start(F.max("date")).alias("last_month"))
    )
    months_between = ((F.year(as_of_month) - F.year("cohort")) * 12
                      + F.month(as_of_month) - F.month("cohort"))
    return (
        per_customer.groupBy(F.col("first_month").alias("cohort"))
        .agg(F.count(F.lit(1)).alias("customers"),
             F.count_if(F.col("last_month") >= since).alias("_retained"))
        .select(
            "cohort",
            months_between.cast("int").alias("months_since_first_purchase"),
            F.col("customers").cast("long").alias("customers"),
            rounded_percent(F.col("_retained"), F.col("customers"), 1, "decimal(4,1)").alias("retention_rate"),
            F.datediff(as_of_month, F.col("cohort")).cast("int").alias("days_since_first_purchase"),
        )
    )


def customer_category_activity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Spend and distinct transactions per known customer, category and month."""
    return (
        with_category(sales.where(F.col("customer_id").isNotNull()), products)
        .groupBy("customer_id", "category", month_start("date").alias("month"))
        .agg(revenue_sum().alias("total_spent"),
             F.count_distinct("transaction_id").cast("long").alias("transactions_count"))
    )


def sales_channel_summary(sales: DataFrame, products: DataFrame,
                          methods: tuple[str, ...] = ONLINE_METHODS) -> DataFrame:
    """Online versus in-store per category and month, the channel read from the payment method."""
    return category_activity(
        sales, products, sales_channel=sales_channel("payment_method", methods), month=month_start("date"),
    ).select("sales_channel", "category", "month", "transactions", "revenue", "unique_customers")


def channel_flags(sales: DataFrame, methods: tuple[str, ...] = ONLINE_METHODS) -> DataFrame:
    """Per known customer: ever paid online, ever paid offline (NULL methods set neither)."""
    online = is_online("payment_method", methods)
    return (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.bool_or(online).alias("is_online"), F.bool_or(~online).alias("is_offline"),
             F.count(F.lit(1)).alias("sales"))
    )


def omnichannel_customers(sales: DataFrame, methods: tuple[str, ...] = ONLINE_METHODS) -> DataFrame:
    """Customers per channel type and their share of all known customers.

    The grand total comes from a window over the (at most four) grouped
    rows, not from a second scan of the customer flags.
    """
    from pyspark.sql import Window

    counts = (
        channel_flags(sales, methods)
        .groupBy(customer_type("is_online", "is_offline").alias("customer_type"))
        .agg(F.count(F.lit(1)).alias("customers_count"))
    )
    total = F.sum("customers_count").over(Window.partitionBy())
    return counts.select(
        "customer_type",
        F.col("customers_count").cast("long").alias("customers_count"),
        rounded_percent(F.col("customers_count"), total, 2, "decimal(5,2)").alias("percentage"),
    )


def payment_method_summary(sales: DataFrame) -> DataFrame:
    """Sale rows, revenue and customers per exact payment method and month."""
    return (
        sales.where(F.col("payment_method").isNotNull())
        .groupBy("payment_method", month_start("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("transactions"), revenue_sum().alias("revenue"),
             F.count_distinct("customer_id").cast("long").alias("unique_customers"))
    )


def mart_builders(sales: DataFrame, products: DataFrame,
                  as_of: _dt.date | str = DEFAULT_AS_OF) -> dict[str, Callable[[], DataFrame]]:
    """For each of the seven marts, in refresh order, a function that builds it."""
    return {
        "monthly_category_revenue": lambda: monthly_category_revenue(sales, products),
        "monthly_average_check": lambda: monthly_average_check(sales, products),
        "cohort_retention": lambda: cohort_retention(sales, as_of),
        "customer_category_activity": lambda: customer_category_activity(sales, products),
        "sales_channel_summary": lambda: sales_channel_summary(sales, products),
        "omnichannel_customers": lambda: omnichannel_customers(sales),
        "payment_method_summary": lambda: payment_method_summary(sales),
    }


def _core(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "core_sales"), read_table(spark, data_dir, "core_products")


def monthly_category_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, products = _core(spark, data_dir)
    return monthly_category_revenue(sales, products)


def monthly_average_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, products = _core(spark, data_dir)
    return monthly_average_check(sales, products)


def cohort_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(read_table(spark, data_dir, "core_sales"))


def customer_category_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, products = _core(spark, data_dir)
    return customer_category_activity(sales, products)


def sales_channel_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, products = _core(spark, data_dir)
    return sales_channel_summary(sales, products)


def omnichannel_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return omnichannel_customers(read_table(spark, data_dir, "core_sales"))


def payment_method_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_method_summary(read_table(spark, data_dir, "core_sales"))


def customer_channel_type_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known customer: online and offline flags and the resulting channel type."""
    flags = channel_flags(read_table(spark, data_dir, "core_sales"))
    return flags.select("customer_id", "is_online", "is_offline",
                        customer_type("is_online", "is_offline").alias("customer_type"),
                        F.col("sales").cast("long").alias("sales"))


def customer_lifecycle_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known customer: first and last month, active months, orders and spend."""
    sales = read_table(spark, data_dir, "core_sales").where(F.col("customer_id").isNotNull())
    return (
        sales.groupBy("customer_id")
        .agg(month_start(F.min("date")).alias("first_month"),
             month_start(F.max("date")).alias("last_month"),
             F.count_distinct(month_start("date")).cast("long").alias("active_months"),
             F.count_distinct("transaction_id").cast("long").alias("total_orders"),
             revenue_sum().alias("total_spent"))
    )


# ---- expected-result SQL (DuckDB, over the tables as views under their names) ---------------------

_ONLINE = "('online', 'card', 'digital')"

MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT p.category, date_trunc('month', s.date)::DATE AS month,
       CAST(sum(s.price * s.quantity) AS DECIMAL(31,2)) AS revenue, count(*)::BIGINT AS transactions
FROM core_sales s JOIN core_products p ON s.product_id = p.product_id
GROUP BY 1, 2
"""

MONTHLY_AVERAGE_CHECK_SQL = """
SELECT date_trunc('month', s.date)::DATE AS month, p.category,
       CAST(sum(s.price * s.quantity) AS DOUBLE) / count(DISTINCT s.transaction_id) AS avg_check,
       CAST(sum(s.price * s.quantity) AS DOUBLE) / nullif(count(DISTINCT s.customer_id), 0) AS avg_customer_value,
       count(DISTINCT s.customer_id)::BIGINT AS unique_customers
FROM core_sales s JOIN core_products p ON s.product_id = p.product_id
GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = """
WITH c AS (
  SELECT customer_id, date_trunc('month', min(date))::DATE AS first_month,
         date_trunc('month', max(date))::DATE AS last_month
  FROM core_sales WHERE customer_id IS NOT NULL GROUP BY 1),
g AS (
  SELECT first_month, count(*) AS n, count(*) FILTER (WHERE last_month >= DATE '2024-11-01') AS k
  FROM c GROUP BY 1)
SELECT first_month AS cohort,
       CAST((2024 - year(first_month)) * 12 + 12 - month(first_month) AS INTEGER) AS months_since_first_purchase,
       n::BIGINT AS customers,
       CAST(((2000 * k + n) // (2 * n)) / 10.0 AS DECIMAL(4,1)) AS retention_rate,
       CAST(DATE '2024-12-01' - first_month AS INTEGER) AS days_since_first_purchase
FROM g
"""

CUSTOMER_CATEGORY_ACTIVITY_SQL = """
SELECT s.customer_id, p.category, date_trunc('month', s.date)::DATE AS month,
       CAST(sum(s.price * s.quantity) AS DECIMAL(31,2)) AS total_spent,
       count(DISTINCT s.transaction_id)::BIGINT AS transactions_count
FROM core_sales s JOIN core_products p ON s.product_id = p.product_id
WHERE s.customer_id IS NOT NULL
GROUP BY 1, 2, 3
"""

SALES_CHANNEL_SUMMARY_SQL = f"""
SELECT CASE WHEN s.payment_method IN {_ONLINE} THEN 'online' ELSE 'in-store' END AS sales_channel,
       p.category, date_trunc('month', s.date)::DATE AS month,
       count(DISTINCT s.transaction_id)::BIGINT AS transactions,
       CAST(sum(s.price * s.quantity) AS DECIMAL(31,2)) AS revenue,
       count(DISTINCT s.customer_id)::BIGINT AS unique_customers
FROM core_sales s JOIN core_products p ON s.product_id = p.product_id
GROUP BY 1, 2, 3
"""

OMNICHANNEL_CUSTOMERS_SQL = f"""
WITH f AS (
  SELECT customer_id, bool_or(payment_method IN {_ONLINE}) AS o, bool_or(payment_method NOT IN {_ONLINE}) AS x
  FROM core_sales WHERE customer_id IS NOT NULL GROUP BY 1),
t AS (
  SELECT CASE WHEN o AND x THEN 'omnichannel' WHEN o THEN 'online-only' WHEN x THEN 'offline-only'
              ELSE 'unknown' END AS customer_type, count(*) AS k
  FROM f GROUP BY 1),
total AS (SELECT sum(k) AS n FROM t)
SELECT customer_type, k::BIGINT AS customers_count,
       CAST(((20000 * k + n) // (2 * n)) / 100.0 AS DECIMAL(5,2)) AS percentage
FROM t, total
"""

PAYMENT_METHOD_SUMMARY_SQL = """
SELECT payment_method, date_trunc('month', date)::DATE AS month, count(*)::BIGINT AS transactions,
       CAST(sum(price * quantity) AS DECIMAL(31,2)) AS revenue, count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM core_sales WHERE payment_method IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_CHANNEL_TYPE_SQL = f"""
WITH f AS (
  SELECT customer_id, bool_or(payment_method IN {_ONLINE}) AS is_online,
         bool_or(payment_method NOT IN {_ONLINE}) AS is_offline, count(*)::BIGINT AS sales
  FROM core_sales WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, is_online, is_offline,
       CASE WHEN is_online AND is_offline THEN 'omnichannel' WHEN is_online THEN 'online-only'
            WHEN is_offline THEN 'offline-only' ELSE 'unknown' END AS customer_type, sales
FROM f
"""

CUSTOMER_LIFECYCLE_STATS_SQL = """
SELECT customer_id, date_trunc('month', min(date))::DATE AS first_month,
       date_trunc('month', max(date))::DATE AS last_month,
       count(DISTINCT date_trunc('month', date))::BIGINT AS active_months,
       count(DISTINCT transaction_id)::BIGINT AS total_orders,
       CAST(sum(price * quantity) AS DECIMAL(31,2)) AS total_spent
FROM core_sales WHERE customer_id IS NOT NULL
GROUP BY 1
"""
