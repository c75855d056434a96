"""Typing staged text and checking it against the sales fact's rules.

Staged rows are text.  ``type_staged`` adds the typed fact columns next to a
``violations`` array of ``(rule, raw_value)`` structs, all as column
expressions over one scan.  A row is valid when the array is empty.  NULL
price or quantity is allowed; the checks mirror the fact table's NOT NULL and
CHECK constraints plus the casts that would otherwise abort a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    MONEY, STAGED_NUMBER_PATTERN, empty_to_null, is_number, parse_date, parse_number,
)

# Rule names, in the order they are checked.
RULES: tuple[str, ...] = (
    "transaction_id_missing", "date_missing", "date_invalid", "price_invalid",
    "price_not_positive", "price_too_large", "quantity_invalid", "quantity_not_positive",
)

PRICE_LIMIT = 100000000  # smallest price that no longer fits decimal(10,2)

FACT_COLUMNS: tuple[str, ...] = (
    "sale_id", "transaction_id", "date", "product_id", "price", "quantity", "customer_id", "payment_method",
)


def _violation(rule: str, hit: Column, raw: Column | None) -> Column:
    """An array of one violation, or an empty one."""
    raw_value = raw if raw is not None else F.lit(None).cast("string")
    none = F.array().cast("array<struct<rule: string, raw_value: string>>")
    return F.when(hit, F.array(F.struct(F.lit(rule).alias("rule"), raw_value.alias("raw_value")))).otherwise(none)


def type_staged(df: DataFrame) -> DataFrame:
    """Add typed ``t_date``, ``t_price``, ``t_quantity`` and the ``violations`` array.

    Without lambda functions Spark compiles all of it, and parses each text once for all columns.
    """
    txn, date, price, qty = (F.col(c) for c in ("transaction_id", "date", "price", "quantity"))
    parsed = df.withColumns({
        "t_date": parse_date(date), "_price_is_num": is_number(price, STAGED_NUMBER_PATTERN), "_price": parse_number(price, STAGED_NUMBER_PATTERN),
        "_qty_is_num": is_number(qty, STAGED_NUMBER_PATTERN), "_qty": parse_number(qty, STAGED_NUMBER_PATTERN)})
    price_is_num, qty_is_num, qty_num = (F.col(c) for c in ("_price_is_num", "_qty_is_num", "_qty"))
    price_cents = F.round("_price", 2)
    # Beyond 20 digits the decimal is NULL; the sign and the fraction then come from the text.
    price_sign = F.coalesce(price_cents.cast("double"), price.try_cast("double"))
    qty_sign = F.coalesce(qty_num.cast("double"), qty.try_cast("double"))
    qty_whole = qty_is_num & F.coalesce(qty_num == F.floor(qty_num), ~qty.rlike(r"^[^eE.]*\.[0-9]*[1-9][0-9]*\z"))
    checks = [
        _violation("transaction_id_missing", txn.isNull(), None),
        _violation("date_missing", date.isNull(), None),
        _violation("date_invalid", date.isNotNull() & F.col("t_date").isNull(), date),
        _violation("price_invalid", price.isNotNull() & ~price_is_num, price),
        _violation("price_not_positive", price_is_num & (price_sign <= 0), price),
        _violation("price_too_large", price_is_num & (price_sign >= PRICE_LIMIT), price),
        _violation("quantity_invalid", qty.isNotNull() & ~qty_whole, qty),
        _violation("quantity_not_positive", qty_whole & (qty_sign <= 0), qty),
    ]
    return (
        parsed.withColumns({"t_price": price_cents.try_cast(MONEY), "t_quantity": F.when(qty_whole, qty_num.try_cast("int")), "violations": F.concat(*checks)})
        .drop("_price_is_num", "_price", "_qty_is_num", "_qty")
    )


def is_valid() -> Column:
    return F.size("violations") == 0


def violation_rows(typed: DataFrame) -> DataFrame:
    """One row per (load_id, rule) violated."""
    return (
        typed.where(~is_valid())
        .select("load_id", F.explode("violations").alias("v"))
        .select("load_id", F.col("v.rule").alias("rule"), F.col("v.raw_value").alias("raw_value"))
    )


def fact_projection(typed: DataFrame, sale_id: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """The sales fact columns from typed staged rows, plus any ``keep`` columns."""
    return typed.select(
        sale_id.cast("long").alias("sale_id"),
        "transaction_id",
        F.col("t_date").alias("date"),
        "product_id",
        F.col("t_price").alias("price"),
        F.col("t_quantity").alias("quantity"),
        empty_to_null("customer_id").alias("customer_id"),
        empty_to_null("payment_method").alias("payment_method"),
        *keep,
    )


def legacy_price(c: Column) -> Column:
    """The legacy loader's price: keep digits and '.', read, round half-up to cents."""
    stripped = F.regexp_replace(c, r"[^0-9.]", "")
    readable = stripped.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(readable, F.round(stripped.try_cast("decimal(38,18)"), 2).try_cast(MONEY))


def legacy_quantity(c: Column) -> Column:
    """The legacy loader's quantity: delete every non-digit and read an integer ('4.0' is 40)."""
    stripped = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(stripped) > 0, stripped.try_cast("int"))
