"""Sales seen through time: by the category a product had when it was sold, and by changes of level."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import line_amount, month_start, parse_date
from tillwise.plans.core import RULE_FLAGS_SQL, TYPED_STAGED_SQL, max_sale_id, new_fact_rows, trimmed_products
from tillwise.plans.marts import with_category
from tillwise.sources.tables import read_table

#: A change of level has to last for this many days.
LEAST_DAYS = 28


def category_days(staged: DataFrame) -> DataFrame:
    """``product_id``, ``date`` and the ``category`` that the product had on it, for every day on which it was staged."""
    return (trimmed_products(staged, parse_date("date").alias("date")).where(F.col("date").isNotNull())
            .groupBy("product_id", "date").agg(F.max_by("category", "load_id").alias("category")))


def revenue_by_past_category(sales: DataFrame, staged: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and sale rows per month and category, each sale counting for its product's category of that day.

    That is the category last staged on or before the day, or the one in ``products`` if there is none.
    Sales and categories are first reduced to one row per product and day, so however often a
    product is sold, looking back over its days is a small step.
    """
    days = sales.where(F.col("product_id").isNotNull()).groupBy("product_id", "date").agg(
        F.sum(line_amount()).alias("_revenue"), F.count(F.lit(1)).alias("_sales"))
    so_far = Window.partitionBy("product_id").orderBy("date")
    dated = days.join(category_days(staged), ["product_id", "date"], "full").withColumn(
        "_then", F.last("category", ignorenulls=True).over(so_far)).where(F.col("_sales").isNotNull()).drop("category")
    known = dated.join(products.select("product_id", F.col("category").alias("_now")), "product_id", "left")
    return (known.withColumn("category", F.coalesce("_then", "_now")).where(F.col("category").isNotNull())
            .groupBy("category", month_start("date").alias("month"))
            .agg(F.sum("_revenue").cast("decimal(31,2)").alias("revenue"), F.sum("_sales").cast("long").alias("transactions")))


def revenue_by_category_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by the category of the day of sale, after merging the pending staged rows."""
    staged, sales, products = (read_table(spark, data_dir, t) for t in ("staged_sales", "core_sales", "core_products"))
    added, _ = new_fact_rows(staged, sales, max_sale_id(sales))
    return revenue_by_past_category(sales.unionByName(added), staged, products)


def level_changes(values: np.ndarray, penalty: float, least: int = LEAST_DAYS) -> list[int]:
    """Where the periods begin that split ``values`` best: squared distances from each period's mean, and a penalty per period.

    Of equally good splits it is one with the fewest periods.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values - values.mean(), (values - values.mean()) ** 2))
    cost, periods, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
    cost[0] = 0.0
    for end in range(min(least, n), n + 1):
        begin = np.arange(0, max(1, end - least + 1))
        total = cost[begin] + penalty + squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        good = np.flatnonzero(total <= total.min() + 1e-9 * (1 + abs(total.min())))
        best = good[np.argmin(periods[good])]
        cost[end], periods[end], start[end] = total[best], periods[best] + 1, best
    starts, end = [], n
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def sales_levels(daily: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """The periods between changes of each category's daily ``revenue`` (``category``, ``date``), cleared of the weekly rhythm.

    Days without sales count as 0.  A category has one row per day, so it fits into one task.
    """
    days = pd.date_range(first_day, last_day)

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        revenue = pd.Series(rows["revenue"].astype(float).to_numpy(), pd.to_datetime(rows["date"])).reindex(days, fill_value=0.0)
        level = (revenue - revenue.groupby(days.weekday).transform("mean") + revenue.mean()).to_numpy()
        noise = (np.diff(level) ** 2).mean() / 2 if len(level) > 1 else 0.0
        starts = level_changes(level, 3 * log(len(level)) * noise) if len(level) >= 2 * LEAST_DAYS else [0]
        ends = [*starts[1:], len(level)]
        means = pd.Series([level[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({"category": rows["category"].iloc[0], "period_start": days[starts].date,
                             "period_end": days[[b - 1 for b in ends]].date, "level": means, "change": means.diff()})

    return daily.groupBy("category").applyInPandas(
        periods, "category string, period_start date, period_end date, level double, change double")


def category_sales_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which the level of a category's sales changed."""
    sales = read_table(spark, data_dir, "core_sales")
    first_day, last_day = sales.agg(F.min("date"), F.max("date")).first()
    per_product = sales.where(F.col("product_id").isNotNull()).groupBy("product_id", "date").agg(F.sum(line_amount()).alias("_revenue"))
    daily = with_category(per_product, read_table(spark, data_dir, "core_products")).groupBy("category", "date").agg(
        F.coalesce(F.sum("_revenue"), F.lit(0)).alias("revenue"))
    if first_day is None:
        return spark.createDataFrame([], "category string, period_start date, period_end date, level double, change double")
    return sales_levels(daily, first_day, last_day)


# ---- expected-result SQL (DuckDB, over the tables as views under their names) ---------------------

REVENUE_BY_CATEGORY_AT_SALE_SQL = f"""
WITH typed AS ({TYPED_STAGED_SQL}), f AS ({RULE_FLAGS_SQL}),
valid AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY load_id) AS rn FROM f
  WHERE is_processed = false
    AND NOT (r_txn OR r_date_missing OR r_date_invalid OR coalesce(r_price_invalid, false)
             OR coalesce(r_price_not_positive, false) OR coalesce(r_price_too_large, false)
             OR coalesce(r_qty_invalid, false) OR coalesce(r_qty_not_positive, false))),
fact AS (
  SELECT product_id, date, price, quantity FROM core_sales
  UNION ALL
  SELECT product_id, d, CAST(round(p_val, 2) AS DECIMAL(10,2)), CASE WHEN q_whole THEN TRY_CAST(q_val AS INTEGER) END
  FROM valid WHERE rn = 1 AND transaction_id NOT IN (SELECT transaction_id FROM core_sales)),
history AS (
  SELECT product_id, d, arg_max(trim(category, ' '), load_id) AS category
  FROM typed WHERE product_id IS NOT NULL AND category IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2),
dated AS (
  SELECT s.*, coalesce(h.category, p.category) AS category
  FROM fact s ASOF LEFT JOIN history h ON s.product_id = h.product_id AND s.date >= h.d
  LEFT JOIN core_products p ON s.product_id = p.product_id)
SELECT category, date_trunc('month', date)::DATE AS month, CAST(sum(price * quantity) AS DECIMAL(31,2)) AS revenue,
       count(*)::BIGINT AS transactions
FROM dated WHERE category IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
"""
