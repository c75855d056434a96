"""Approximate reports and sampling for fast dashboard refreshes at scale.

Every estimator here is a mergeable sketch with partial aggregation, so its
memory per group is fixed whatever the group's size:

* distinct customers: HyperLogLog sketches built per (product, month) and
  unioned per (category, month) after the dimension join, so the join sees
  one sketch per product and month instead of every sale;
* medians and quantiles: Greenwald-Khanna summaries (``percentile_approx``)
  with a rank error of 1/10000 of the group size;
* heavy hitters: a frequent-items sketch of fixed size;
* the stratified sample: a seeded hash of the sale id compared with the
  sampling rate, so it needs no shuffle and draws the same rows on every run
  and any partitioning.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import line_amount, month_start
from tillwise.plans.marts import with_category
from tillwise.sources.tables import read_table

QUANTILE_ACCURACY = 10000
HLL_LG_K = 14


def _core(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "core_sales"), read_table(spark, data_dir, "core_products")


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per (category, month) from unioned HyperLogLog sketches."""
    sales, products = _core(spark, data_dir)
    sketches = (sales.where(F.col("product_id").isNotNull())
                .groupBy("product_id", month_start("date").alias("month"))
                .agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("_sketch")))
    return (with_category(sketches, products)
            .groupBy("category", "month")
            .agg(F.hll_union_agg("_sketch").alias("_sketch"))
            .select("category", "month", F.hll_sketch_estimate("_sketch").cast("double").alias("customers_est")))


def approx_product_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median unit price per product from a quantile summary."""
    sales = read_table(spark, data_dir, "core_sales").where(
        F.col("product_id").isNotNull() & F.col("price").isNotNull())
    return (sales.groupBy("product_id")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.percentile_approx("price", 0.5, QUANTILE_ACCURACY).cast("decimal(10,2)").alias("approx_median")))


def approx_top_products(spark: SparkSession, data_dir: str, threshold: float = 0.005) -> DataFrame:
    """Products holding at least ``threshold`` of all sale rows with a product, in one pass.

    The sketch follows so many products that it overstates a count by less than a tenth of the threshold.  So no
    product above it is missed, and none is listed that holds less than nine tenths of it.
    """
    sales = read_table(spark, data_dir, "core_sales").where(F.col("product_id").isNotNull())
    most, followed = ceil(1.2 / threshold), ceil(35 / threshold)
    found = sales.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(product_id, {most}, {followed})").alias("top"))
    return found.select("total", F.inline("top").alias("product_id", "est_rows")).where(
        F.col("est_rows") >= threshold * F.col("total")).select("product_id", "est_rows")


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per category."""
    sales, products = _core(spark, data_dir)
    lines = (with_category(sales.where(F.col("price").isNotNull() & F.col("quantity").isNotNull()), products)
             .withColumn("amount", line_amount()))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = lines.groupBy("category").agg(F.count(F.lit(1)).cast("long").alias("lines"), q.alias("_q"))
    return agg.select("category", "lines",
                      *[F.col("_q")[i].cast("decimal(31,2)").alias(name)
                        for i, name in enumerate(("q50", "q90", "q99"))])


def stratified_sales_sample(spark: SparkSession, data_dir: str, rate: float = 0.05, seed: int = 17) -> DataFrame:
    """A reproducible sample of sales stratified by (category, month).

    Each sale is kept when a seeded hash of its sale id, read as a number in
    [0, 1), falls below ``rate``; the draw is independent in every stratum and
    identical on every run and partitioning.  The sale with the lowest number of a
    stratum is always kept, so that small strata are present.  ``stratum_rows`` and ``weight``
    (stratum rows per sampled row) come from partial counts per stratum, so
    estimates from the sample can be scaled back to totals.
    """
    sales, products = _core(spark, data_dir)
    u = (F.abs(F.xxhash64(F.col("sale_id"), F.lit(seed))) % F.lit(1_000_000)) / F.lit(1_000_000.0)
    rows = with_category(sales, products).withColumns({"month": month_start("date"), "_draw": F.struct(u.alias("u"), "sale_id")})
    low = F.col("_draw.u") < F.lit(rate)
    strata = rows.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("stratum_rows"), F.min("_draw").alias("_first"), F.greatest(F.count_if(low), F.lit(1)).alias("_sampled"))
    return (rows.join(strata, ["category", "month"]).where(low | (F.col("_draw") == F.col("_first")))
            .select("category", "month", "sale_id", "transaction_id", "date", "product_id", "price",
                    "quantity", "customer_id", "payment_method",
                    F.col("stratum_rows").cast("long"),
                    (F.col("stratum_rows") / F.col("_sampled")).alias("weight")))
