"""Products and customers that are recorded under several spellings.

A code is letters and a number (``SKU-100489``, ``CUST_00004231``).  Neighbouring numbers
are different products or customers, so spellings only belong together if their numbers agree.
Letters typed for similar digits, separators and leading zeros don't count in a number.  The letters
before it may differ in case and by two edits.

All sales are first counted per spelling, so that frequent codes shrink before anything is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import clear_null_tokens
from tillwise.sources.tables import read_table

LETTER_EDITS = 2


def several_spellings(codes: DataFrame) -> DataFrame:
    """``kind``, ``code``, ``spelling`` and ``rows`` of each spelling that differs from the usual one, ``code``.

    ``codes`` has ``kind``, ``spelling`` and ``rows``.  The usual spelling is the one on most rows, of equal ones
    the first by text.  Codes without a digit are left out; the first digit of a code has to be right.
    """
    text = F.upper("spelling")
    number = F.translate(F.regexp_extract(text, r"[0-9].*$", 0), "OIL", "011")
    counted = codes.groupBy("kind", "spelling").agg(F.sum("rows").alias("rows")).where(F.col("spelling").rlike("[0-9]")).select(
        "kind", "spelling", "rows", F.regexp_replace(F.regexp_replace(number, "[^0-9A-Z]", ""), "^0+(?=.)", "").alias("number"),
        F.regexp_replace(F.regexp_extract(text, r"^[^0-9]*", 0), r"[^\p{L}]", "").alias("letters"))
    usual = counted.groupBy("kind", "number").agg(
        F.min_by(F.struct("spelling", "letters"), F.struct(-F.col("rows"), "spelling")).alias("usual"), F.count("*").alias("n")).where("n > 1")
    return counted.join(usual, ["kind", "number"]).where(
        (F.col("spelling") != F.col("usual.spelling")) & (F.levenshtein("letters", "usual.letters") <= LETTER_EDITS)).select(
        "kind", F.col("usual.spelling").alias("code"), "spelling", "rows")


def misspelled_products_and_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings in the feed and the core tables that stand for a product or customer with another usual spelling."""
    feed, sales, products = (read_table(spark, data_dir, t) for t in ("retail_feed", "core_sales", "core_products"))
    recorded = [("product", feed, "item"), ("product", sales, "product_id"), ("product", products, "product_id"),
                ("customer", feed, "customer_id"), ("customer", sales, "customer_id")]
    counts = [table.groupBy(clear_null_tokens(F.col(name)).alias("spelling")).agg(F.count("*").alias("rows")).select(F.lit(kind).alias("kind"), "spelling", "rows")
              for kind, table, name in recorded]
    codes = counts[0]
    for more in counts[1:]:
        codes = codes.unionByName(more)
    return several_spellings(codes)
