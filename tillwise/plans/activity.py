"""What each customer bought per category and month: the sums that most dashboard marts are made of.

Sales are grouped once for all marts.  Different customers of a category are then the
rows of its customers, and changes of a load can be added to and taken off the stored sums.

A transaction is nearly always one sale.  So sales are counted, and the few whose transaction id is
missing or occurs again are looked at apart, to take off what they count too much.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import is_online, line_amount, month_start, ratio
from tillwise.operators.membership import mark_among
from tillwise.plans.marts import with_category
from tillwise.sources.store import stored_once

KEYS = ("customer_id", "category", "month")
COUNTS = ("online_sales", "store_sales", "online_priced", "store_priced", "surplus")
REVENUES = ("online_revenue", "store_revenue")
SUMS = (*COUNTS, *REVENUES)


def repeated_sales(sales: DataFrame) -> DataFrame:
    """The sales whose transaction id is missing or occurs again, and perhaps a few others."""
    number, weight = F.xxhash64("transaction_id"), F.when(F.col("transaction_id").isNull(), 2).otherwise(1)
    counted = sales.groupBy(number.alias("_id")).agg(F.sum(weight).alias("_weight"))
    repeated = stored_once(counted.where("_weight > 1").select("_id"), "repeated")
    return mark_among(sales.withColumn("_id", number), repeated, "_id", "_repeated").where("_repeated").select(*sales.columns)


def _online() -> Column:
    return F.coalesce(is_online(), F.lit(False))


def signed(sales: DataFrame, products: DataFrame, sign: int = 1) -> DataFrame:
    """Rows for ``summed`` that add the ``sales`` of ``products``, or take them off if ``sign`` is -1."""
    amount = line_amount() if sign > 0 else -line_amount()
    return with_category(sales, products).select(
        "customer_id", "category", month_start("date").alias("month"), _online().alias("_online"), F.lit(sign).alias("_sign"),
        amount.alias("_amount"), F.lit(0).cast("long").alias("_surplus"))


def surplus(repeated: DataFrame, products: DataFrame, sign: int = 1) -> DataFrame:
    """Rows for ``summed`` with how many more sales than transactions there are, from the ``repeated_sales`` of all ``products``."""
    rows = with_category(repeated, products).groupBy("customer_id", "category", month_start("date").alias("month")).agg(
        (sign * (F.count(F.lit(1)) - F.count_distinct("transaction_id"))).alias("_surplus")).where("_surplus <> 0")
    return rows.withColumns({"_online": F.lit(False), "_sign": F.lit(0), "_amount": F.lit(None).cast("decimal(21,2)")})


def summed(rows: DataFrame) -> DataFrame:
    """One row per customer, category and month with the sums of all marts; revenue is 0 where nothing is priced."""
    online, sign, priced = F.col("_online"), F.col("_sign"), F.col("_amount").isNotNull()

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, sign).otherwise(0))

    def revenue(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_amount"))), F.lit(0)).cast("decimal(31,2)")

    return rows.groupBy(*KEYS).agg(
        count(online).alias("online_sales"), count(~online).alias("store_sales"),
        count(online & priced).alias("online_priced"), count(~online & priced).alias("store_priced"),
        F.sum("_surplus").alias("surplus"), revenue(online).alias("online_revenue"), revenue(~online).alias("store_revenue"))


def sales_count() -> Column:
    return F.col("online_sales") + F.col("store_sales")


def total_revenue() -> Column:
    """Revenue over both channels, NULL where nothing is priced."""
    return F.when(F.col("online_priced") + F.col("store_priced") > 0, F.col("online_revenue") + F.col("store_revenue")).cast("decimal(31,2)")


def merged(stored: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``stored`` sums that ``changes`` (from ``summed``) don't touch, and the touched ones as they are afterwards.

    Touched rows also have ``old_sales``, ``old_spent`` and ``old_transactions``, and no sales are left in some of them.
    """
    key = F.xxhash64(*KEYS)
    marked = mark_among(stored.withColumn("_key", key), changes.select(key.alias("_key")), "_key", "_touched")
    both = marked.where("_touched").select(*KEYS, *SUMS, F.lit(True).alias("_old")).unionByName(
        changes.select(*KEYS, *SUMS, F.lit(False).alias("_old")))

    def old(value: Column) -> Column:
        return F.sum(F.when(F.col("_old"), value))

    touched = both.groupBy(*KEYS).agg(
        *(F.sum(c).alias(c) for c in COUNTS), *(F.sum(c).cast("decimal(31,2)").alias(c) for c in REVENUES), old(sales_count()).alias("old_sales"),
        old(total_revenue()).alias("old_spent"), old(sales_count() - F.col("surplus")).alias("old_transactions"))
    return marked.where("not _touched").select(*KEYS, *SUMS), stored_once(touched, "touched")


def customer_category_activity(activity: DataFrame) -> DataFrame:
    """The mart of spend and transactions per known customer, category and month."""
    return activity.where(F.col("customer_id").isNotNull()).select(
        *KEYS, total_revenue().alias("total_spent"), (sales_count() - F.col("surplus")).alias("transactions_count"))


def category_marts(activity: DataFrame, repeated: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The three marts by category and month, from whole groups of ``activity``."""
    known = F.col("customer_id").isNotNull()
    totals = activity.groupBy("category", "month").agg(
        *(F.sum(c).alias(c) for c in COUNTS if c != "surplus"), *(F.sum(c).cast("decimal(31,2)").alias(c) for c in REVENUES),
        F.count("customer_id").alias("customers"), F.count_if(known & (F.col("online_sales") > 0)).alias("online_customers"),
        F.count_if(known & (F.col("store_sales") > 0)).alias("store_customers"))
    online, number = _online(), F.col("transaction_id")
    repeats = with_category(repeated, products).groupBy(F.col("category").alias("_category"), month_start("date").alias("_month")).agg(
        (F.count(F.lit(1)) - F.count_distinct(number)).alias("surplus"),
        (F.count_if(online) - F.count_distinct(F.when(online, number))).alias("online_surplus"),
        (F.count_if(~online) - F.count_distinct(F.when(~online, number))).alias("store_surplus"))
    same = F.col("category").eqNullSafe(F.col("_category")) & F.col("month").eqNullSafe(F.col("_month"))
    totals = stored_once(totals.join(repeats, same, "left").drop("_category", "_month").fillna(0, ["surplus", "online_surplus", "store_surplus"]), "totals")

    def channel(name: str, prefix: str) -> DataFrame:
        of = lambda c: F.col(f"{prefix}_{c}")
        return totals.where(of("sales") > 0).select(
            F.lit(name).alias("sales_channel"), "category", "month", (of("sales") - of("surplus")).alias("transactions"),
            F.when(of("priced") > 0, of("revenue")).alias("revenue"), of("customers").alias("unique_customers"))

    return {
        "monthly_category_revenue": totals.select("category", "month", total_revenue().alias("revenue"), sales_count().alias("transactions")),
        "monthly_average_check": totals.select(
            "month", "category", ratio(total_revenue(), sales_count() - F.col("surplus")).alias("avg_check"),
            ratio(total_revenue(), F.col("customers")).alias("avg_customer_value"), F.col("customers").alias("unique_customers")),
        "sales_channel_summary": reduce(DataFrame.unionByName, (channel("online", "online"), channel("in-store", "store"))),
    }
