"""Customers and totals for any cut of the sales: spans of months, and every level of the dashboard's dimensions.

Different customers can't be added up from finer figures.  For spans of months, they are
numbered, and each month stores a bit field per category in which a customer's bit is
set.  A span is the union of its months' fields, so no sale is read again, and a new
month, or late sales of an old one, only add fields.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import line_amount, month_start, sales_channel
from tillwise.operators.ordering import sequence_ids
from tillwise.plans.marts import with_category
from tillwise.sources.store import Run, default_root, latest_published, new_run_id, read_published
from tillwise.sources.tables import read_table

#: Customers in one bit field, as Spark's bitmap functions deal them.
FIELD_CUSTOMERS = 1 << 15
LEVELS = ("category", "month", "sales_channel", "payment_method")


def add_customer_months(spark: SparkSession, sales: DataFrame, products: DataFrame, root: str | None = None) -> Run:
    """Add the customers of ``sales`` to the monthly summaries stored below ``root``, and publish both together.

    ``customers`` numbers every customer from 1, and ``months`` has the bit fields: ``category`` (of all
    categories together where ``overall``), ``month``, ``field`` and ``members``.  Only ``sales`` are read, so pass
    the new ones; passing some again changes nothing.  A sale counts for its product's category at the time of this call.
    """
    run = Run.start(spark, root, "customer_months")
    last = latest_published(spark, run.job_root)
    known = with_category(sales, products).select("customer_id", "category", month_start("date").alias("month")).distinct()
    people = known.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    if last:
        before = read_published(spark, last, "customers")
        people = people.join(before, "customer_id", "left_anti")
        run.append(sequence_ids(people, ["customer_id"], "number", before.count() + 1), before, "customers")
    else:
        run.write(sequence_ids(people, ["customer_id"], "number"), "customers")
    numbered = known.join(run.read("customers"), "customer_id", "left")
    parts = numbered.withColumn("overall", F.lit(False)).unionByName(
        numbered.select("customer_id", F.lit(None).cast("string").alias("category"), "month", "number", F.lit(True).alias("overall")))
    # Months in which only unknown customers bought have an empty field.
    fields = parts.groupBy("overall", "category", "month", F.coalesce(F.bitmap_bucket_number("number"), F.lit(1)).alias("field")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members"))
    if last:
        run.append(fields, read_published(spark, last, "months"), "months")
    else:
        run.write(fields, "months")
    run.publish()
    return run


def customers_in_spans(months: DataFrame) -> DataFrame:
    """Different customers for every span of months and category, and overall, from stored ``months``."""
    first, last = months.agg(F.min("month"), F.max("month")).first()
    calendar = [] if first is None else pd.date_range(first, last, freq="MS").date.tolist()
    places = {month: i for i, month in enumerate(calendar)}
    starts, ends = np.triu_indices(len(calendar))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros((len(calendar), FIELD_CUSTOMERS // 64), dtype=np.uint64)
        for month, members in zip(rows["month"], rows["members"]):
            held[places[month]] |= np.frombuffer(members, dtype=np.uint64)
        found = [np.bitwise_count(np.bitwise_or.accumulate(held[start:])).sum(axis=1) for start in range(len(calendar))]
        return pd.DataFrame({"overall": rows["overall"].iloc[0], "category": rows["category"].iloc[0], "first": starts, "last": ends,
                             "n": np.concatenate(found).astype(np.int64)})

    # A group has one field for each month, or a few where late sales were added.
    counts = months.groupBy("overall", "category", "field").applyInPandas(count, "overall boolean, category string, first int, last int, n long")
    dates = F.array([F.lit(month) for month in calendar]) if calendar else F.array().cast("array<date>")
    return counts.groupBy("overall", "category", "first", "last").agg(F.sum("n").alias("unique_customers")).select(
        "category", F.get(dates, "first").alias("first_month"), F.get(dates, "last").alias("last_month"), "unique_customers")


def customers_by_period(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Summarize all sales by month, and answer every span of months from the summaries."""
    root = root or f"{default_root(spark)}/customers_by_period/{new_run_id()}"
    run = add_customer_months(spark, read_table(spark, data_dir, "core_sales"), read_table(spark, data_dir, "core_products"), root)
    return customers_in_spans(run.read("months"))


def every_level(rows: DataFrame, measures: list[Column]) -> DataFrame:
    """``measures`` at every level of ``LEVELS``, with the name of the ``level``; dimensions outside it are NULL."""
    name = F.array_join(F.array_compact(F.array(*(F.when(F.grouping(x) == 0, x) for x in LEVELS))), ",")
    return rows.cube(*LEVELS).agg(name.alias("level"), *measures)


def _level_key(level: Column, values: dict[str, Column]) -> Column:
    """A hash for one combination of values at a level; dimensions outside the level are not in ``values`` or NULL."""
    known = [values.get(x, F.lit(None)) for x in LEVELS]
    return F.xxhash64(level, *(part for value in known for part in (value.isNull(), value)))


def different_at_every_level(rows: DataFrame, member: str, name: str) -> DataFrame:
    """How many different values ``member`` has for each combination (``key``) at every level, NULL aside.

    All cells of one value are brought together once, and its combinations at each level follow from
    them, so rows are not repeated for the levels before they are shuffled.
    """
    def at(level: tuple[str, ...]) -> Column:
        return F.transform("cells", lambda cell: _level_key(F.lit(",".join(level)), {x: cell[x] for x in level}))

    held = rows.where(F.col(member).isNotNull()).groupBy(member).agg(F.collect_set(F.struct(*LEVELS)).alias("cells"))
    levels = [at(level) for n in range(len(LEVELS) + 1) for level in combinations(LEVELS, n)]
    return held.select(F.explode(F.flatten(F.array(*map(F.array_distinct, levels)))).alias("key")).groupBy("key").agg(F.count("*").alias(name))


def subtotals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Transactions, revenue and different customers at all 16 levels of category, month, channel and payment method.

    Revenue adds up, and so do transactions whose rows agree in all four dimensions, so both are
    summed once and only those few sums are repeated for the levels.  Other transactions, and
    customers, are counted from the cells that each has.
    """
    cells = with_category(sales, products).withColumns({"month": month_start("date"), "sales_channel": sales_channel()})
    cell = F.struct(*LEVELS)
    spread = F.min(cell) != F.max(cell)
    ids = cells.groupBy("transaction_id").agg(F.min(cell).alias("cell"), spread.alias("several"))
    alone = ids.where(~F.col("several")).groupBy("cell").agg(F.count("transaction_id").alias("n")).select("cell.*", "n")
    several = cells.join(ids.where("several"), "transaction_id", "left_semi").select(*LEVELS, "transaction_id")
    money = cells.groupBy(*LEVELS).agg(F.sum(line_amount()).alias("money"))
    parts = {
        "revenue": every_level(money, [F.sum("money").cast("decimal(31,2)").alias("revenue")]),
        "alone": every_level(alone, [F.sum("n").alias("alone")]),
        "several": different_at_every_level(several, "transaction_id", "several"),
        "people": different_at_every_level(cells, "customer_id", "unique_customers"),
    }
    keys = ("level", *LEVELS)
    same = [F.col(f"revenue.{k}").eqNullSafe(F.col(f"alone.{k}")) for k in keys]
    joined = parts["revenue"].alias("revenue").join(parts["alone"].alias("alone"), reduce(and_, same), "left").select("revenue.*", "alone")
    joined = joined.withColumn("key", _level_key(F.col("level"), {x: F.col(x) for x in LEVELS}))
    joined = joined.join(parts["several"], "key", "left").join(parts["people"], "key", "left")
    transactions = F.coalesce("alone", F.lit(0)) + F.coalesce("several", F.lit(0))
    return joined.select(*keys, transactions.cast("long").alias("transactions"), "revenue",
                         F.coalesce("unique_customers", F.lit(0)).alias("unique_customers"))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of all sales at every level that the dashboard can drill down to."""
    return subtotals(read_table(spark, data_dir, "core_sales"), read_table(spark, data_dir, "core_products"))


# ---- expected-result SQL (DuckDB, over the tables as views under their names) ---------------------

CUSTOMERS_BY_PERIOD_SQL = """
WITH j AS (SELECT p.category, date_trunc('month', s.date)::DATE AS month, s.customer_id
           FROM core_sales s JOIN core_products p ON s.product_id = p.product_id),
m AS (SELECT unnest(generate_series((SELECT min(month) FROM j), (SELECT max(month) FROM j), INTERVAL 1 MONTH))::DATE AS month),
c AS (SELECT DISTINCT category, false AS overall FROM j UNION ALL SELECT NULL, true WHERE EXISTS (FROM j))
SELECT c.category, a.month AS first_month, b.month AS last_month, count(DISTINCT j.customer_id)::BIGINT AS unique_customers
FROM c CROSS JOIN m a JOIN m b ON a.month <= b.month
LEFT JOIN j ON j.month BETWEEN a.month AND b.month AND (c.overall OR j.category = c.category)
GROUP BY c.overall, 1, 2, 3
"""

_LEVEL_SETS = ", ".join(f"({', '.join(level)})" for n in range(5) for level in combinations(LEVELS, n))

SALES_SUBTOTALS_SQL = f"""
WITH j AS (SELECT p.category, date_trunc('month', s.date)::DATE AS month, s.payment_method, s.transaction_id, s.customer_id,
                  CASE WHEN s.payment_method IN ('online', 'card', 'digital') THEN 'online' ELSE 'in-store' END AS sales_channel,
                  s.price * s.quantity AS money
           FROM core_sales s JOIN core_products p ON s.product_id = p.product_id)
SELECT concat_ws(',', CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(sales_channel) = 0 THEN 'sales_channel' END,
                 CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END) AS level,
       category, month, sales_channel, payment_method, count(DISTINCT transaction_id)::BIGINT AS transactions,
       CAST(sum(money) AS DECIMAL(31,2)) AS revenue, count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM j GROUP BY GROUPING SETS ({_LEVEL_SETS})
"""
