"""Marts kept up to date by changing only what a load touched.

A load changes a mart's group if it adds a sale to it, or moves a product, with all its past
sales, into or out of its category.  All other groups are taken over.

Beside the marts, a run stores the sums of each customer by category and month.  These are exact, so a
load adds its sales to them, and takes sales of moved products off.  Touched groups of the marts are
computed anew from the sums, since different customers can be fewer afterwards.

Two marts describe customers over their whole history.  For them the marts are stored
with ``customers``: the few sales of each customer that decide the figures.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import ONLINE_METHODS, is_online, month_start
from tillwise.operators.rules import FACT_COLUMNS
from tillwise.plans import marts
from tillwise.plans.activity import (
    category_marts, customer_category_activity, merged, repeated_sales, sales_count, signed, summed, surplus, total_revenue,
)
from tillwise.plans.core import build_products, max_sale_id, new_fact_rows, pending, upsert_products
from tillwise.plans.marts import DEFAULT_AS_OF, MART_NAMES
from tillwise.sources.store import Run, default_root, new_run_id, path_exists, stored_once
from tillwise.sources.tables import read_table

MART_KEYS = {
    "monthly_category_revenue": ("category", "month"), "monthly_average_check": ("category", "month"), "cohort_retention": ("cohort",),
    "sales_channel_summary": ("sales_channel", "category", "month"),
    "omnichannel_customers": ("customer_type",), "payment_method_summary": ("payment_method", "month"),
}
CHANGES = "mart string, rows bigint, inserted_rows bigint, updated_rows bigint, deleted_rows bigint"


def telling_sales(sales: DataFrame) -> DataFrame:
    """Of each customer's sales, the first and last that were paid online, in a store, or in an unknown way.

    Cohorts and channel types come out the same from these as from all sales.  One method stands for all of its channel.
    """
    ends = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id", is_online().alias("_online")).agg(
        F.min("date").alias("_first"), F.max("date").alias("_last"))
    method = F.when(F.col("_online"), ONLINE_METHODS[0]).when(~F.col("_online"), "cash")
    return ends.select("customer_id", method.alias("payment_method"), F.explode(F.array_distinct(F.array("_first", "_last"))).alias("date"))


def write_activity(run: Run, sales: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write and return the sums of all ``sales`` per customer, category and month, and the sales with repeated ids."""
    repeated = run.write(repeated_sales(sales), "repeated_sales")
    return run.write(summed(signed(sales, products).unionByName(surplus(repeated, products))), "activity"), repeated


def write_marts(run: Run, sales: DataFrame, products: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> None:
    """Write the seven marts into ``run``, with what ``update_marts`` needs beside them."""
    sales = sales.select(*FACT_COLUMNS)
    customers = run.write(telling_sales(sales), "customers")
    activity, repeated = write_activity(run, sales, products)
    built = {
        **category_marts(activity, repeated, products),
        "customer_category_activity": customer_category_activity(activity),
        "cohort_retention": marts.cohort_retention(customers, as_of),
        "omnichannel_customers": marts.omnichannel_customers(customers),
        "payment_method_summary": marts.payment_method_summary(sales),
    }
    for name in MART_NAMES:
        run.write(built[name], name)


def count_changes(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> tuple[int, int, int]:
    """How many rows of ``new`` are not in ``old``, differ from it, or are missing, by ``keys``."""
    values = F.struct(*(c for c in new.columns if c not in keys))
    both = new.select(*keys, values.alias("_new")).join(old.select(*keys, values.alias("_old")), list(keys), "full")
    is_new, is_gone = F.col("_old").isNull(), F.col("_new").isNull()
    return tuple(both.agg(F.count_if(is_new), F.count_if(~is_new & ~is_gone & (F.col("_old") != F.col("_new"))), F.count_if(is_gone)).first())


def count_activity_changes(touched: DataFrame) -> tuple[int, int, int]:
    """``count_changes`` of the customer mart, from the ``touched`` rows of ``merged``."""
    is_new, is_gone = F.col("old_sales").isNull(), sales_count() == 0
    same = total_revenue().eqNullSafe(F.col("old_spent")) & (sales_count() - F.col("surplus") == F.col("old_transactions"))
    return tuple(touched.where(F.col("customer_id").isNotNull()).agg(
        F.count_if(is_new & ~is_gone), F.count_if(~is_new & ~is_gone & ~same), F.count_if(~is_new & is_gone)).first())


def update_marts(run: Run, before: Run, stored: DataFrame, added: DataFrame, products_before: DataFrame, products: DataFrame,
                 as_of: _dt.date | str = DEFAULT_AS_OF) -> list[tuple[str, int, int, int, int]]:
    """Write the marts of ``before`` into ``run`` as they are after a load, and return what changed in each.

    ``stored`` sales and ``products_before`` are those that the marts were made from, ``added`` the
    load's new sales, none of them with a stored transaction id, and ``products`` the dimension after it.
    """
    stored, added = stored.select(*FACT_COLUMNS), added.select(*FACT_COLUMNS)
    if path_exists(run.spark, before.path("activity")):
        activity, repeated = before.read("activity"), before.read("repeated_sales")
    else:  # marts stored before there were such sums
        activity, repeated = write_activity(before, stored, products_before)
    repeated = run.write(repeated, "repeated_sales")
    earlier, later = (p.select("product_id", "category") for p in (products_before, products))
    left, entered = stored_once(earlier.exceptAll(later), "left"), stored_once(later.exceptAll(earlier), "entered")
    parts = (signed(stored, left, -1), signed(stored, entered), signed(added, products), surplus(repeated, products_before, -1), surplus(repeated, products))
    changes = stored_once(summed(reduce(DataFrame.unionByName, parts)), "changes")
    kept, touched = merged(activity, changes)
    activity = run.write(kept.unionByName(touched.where(sales_count() > 0).select(*kept.columns)), "activity")

    groups = stored_once(changes.select("category", "month").where(F.col("category").isNotNull()).distinct(), "groups")
    by_category = category_marts(activity.join(groups, ["category", "month"], "left_semi"), repeated, products)
    payments = stored_once(
        added.select("payment_method", month_start("date").alias("month")).where(F.col("payment_method").isNotNull()).distinct(), "payments")
    paid = stored.unionByName(added).withColumn("month", month_start("date")).join(payments, payments.columns, "left_semi")
    customers = run.write(telling_sales(before.read("customers").unionByName(added.select("customer_id", "payment_method", "date"))), "customers")
    rebuilt = {
        **{name: (groups, mart) for name, mart in by_category.items()},
        "cohort_retention": (None, marts.cohort_retention(customers, as_of)),
        "omnichannel_customers": (None, marts.omnichannel_customers(customers)),
        "payment_method_summary": (payments, marts.payment_method_summary(paid)),
    }
    counts = []
    for name in MART_NAMES:
        if name == "customer_category_activity":
            rows = run.write(customer_category_activity(activity), name).count()
            counts.append((name, rows, *count_activity_changes(touched)))
            continue
        renewed, mart = rebuilt[name]
        old = before.read(name)
        new = stored_once(mart.select(*old.columns), name)
        kept = old.limit(0) if renewed is None else old.join(renewed, renewed.columns, "left_anti").select(*old.columns)
        replaced = old if renewed is None else old.join(renewed, renewed.columns, "left_semi")
        rows = run.write(kept.unionByName(new), name).count()
        counts.append((name, rows, *count_changes(replaced, new, MART_KEYS[name])))
    return counts


def marts_incremental_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the marts of the core tables, merge the pending staged rows, and update the marts; one row of changes per mart."""
    root = root or f"{default_root(spark)}/marts_incremental_refresh/{new_run_id()}"
    staged, sales, products = (read_table(spark, data_dir, t) for t in ("staged_sales", "core_sales", "core_products"))
    before = Run.start(spark, root, "marts")
    write_marts(before, sales, products)
    before.publish()
    added, _ = new_fact_rows(staged, sales, max_sale_id(sales))
    after = upsert_products(products, build_products(pending(staged)).select("product_id", "category"))
    run = Run.start(spark, root, "marts")
    changes = update_marts(run, before, sales, stored_once(added, "added"), products, stored_once(after, "products"))
    run.publish()
    return spark.createDataFrame(changes, CHANGES)
