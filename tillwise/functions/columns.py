"""Column expressions shared by every job.

Each function returns a native Spark ``Column`` so the whole pipeline stays
inside whole-stage code generation: no Python runs per row.  All parsing is
done with ``try_*`` forms so results never depend on ANSI mode, and nothing
here reads the session time zone.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in the raw feed: six explicit tokens plus the
# thirteen that common CSV readers treat as missing by default.  Matching is
# exact: case-sensitive and untrimmed.
NULL_TOKENS: tuple[str, ...] = (
    "", "NULL", "N/A", "NaN", "nan", "None",
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "NA", "n/a", "null",
)

# Payment methods that count as the online channel (exact, case-sensitive).
ONLINE_METHODS: tuple[str, ...] = ("online", "card", "digital")

# A number in the feed: optional sign, digits, optional point with fraction,
# optional exponent.  Anything else ('$7.00', '7,50', '3 pcs', 'free') is not.
FEED_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A number in staged text: as above but the only sign allowed is a minus.
STAGED_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Accepted date shapes: y-M-d and M/d/y with a four-digit year.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Wide decimal used while parsing so that rounding happens exactly once.
PARSE_DECIMAL = "decimal(38,18)"
MONEY = "decimal(10,2)"
REPAIRED_PRICE = "decimal(18,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clear_null_tokens(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the text equals one of ``tokens`` exactly, else the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def is_null_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    return _col(c).isin(list(tokens))


def is_number(c: Column | str, pattern: str = FEED_NUMBER_PATTERN) -> Column:
    """True when the whole text is a plain number; NULL input gives false."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def parse_number(c: Column | str, pattern: str = FEED_NUMBER_PATTERN) -> Column:
    """The exact decimal value of a numeric text, NULL for anything else and for numbers of more than 20 digits."""
    c = _col(c)
    return F.when(is_number(c, pattern), c.try_cast(PARSE_DECIMAL))


def parse_date(c: Column | str) -> Column:
    """A real calendar day written as y-M-d or M/d/y (4-digit year), else NULL."""
    c = _col(c)
    return (F.when(c.rlike(YMD_PATTERN), F.try_to_date(c, "yyyy-M-d"))
             .when(c.rlike(MDY_PATTERN), F.try_to_date(c, "M/d/yyyy")))


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def empty_to_null(c: Column | str) -> Column:
    return F.nullif(_col(c), F.lit(""))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")


def line_amount(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Exact price x quantity; NULL when either factor is NULL."""
    return _col(price) * _col(quantity)


def is_online(c: Column | str = "payment_method", methods: Iterable[str] = ONLINE_METHODS) -> Column:
    """Payment-based online flag; NULL method gives NULL."""
    return _col(c).isin(list(methods))


def sales_channel(c: Column | str = "payment_method", methods: Iterable[str] = ONLINE_METHODS) -> Column:
    """'online' for the online methods, 'in-store' for anything else, NULL included."""
    return F.when(is_online(c, methods), F.lit("online")).otherwise(F.lit("in-store"))


def customer_type(online: Column | str, offline: Column | str) -> Column:
    online, offline = _col(online), _col(offline)
    return (F.when(online & offline, F.lit("omnichannel"))
             .when(online, F.lit("online-only"))
             .when(offline, F.lit("offline-only"))
             .otherwise(F.lit("unknown")))


def rounded_percent(part: Column, whole: Column, digits: int, to_type: str) -> Column:
    """ROUND(100 * part / whole, digits) in exact decimal arithmetic; NULL on a zero whole."""
    num = part.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    return F.round(F.try_divide(num, whole.cast("decimal(20,0)")), digits).try_cast(to_type)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when either is NULL or den is zero."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def percent_change(new: Column, old: Column) -> Column:
    """100 * (new - old) / old as a double; NULL when either is NULL or old is 0."""
    return F.try_divide((new - old).cast("double") * F.lit(100.0),
                        F.nullif(old.cast("double"), F.lit(0.0)))


def as_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def as_timestamp(value: str | _dt.datetime) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(value)


def date_lit(value: str | _dt.date) -> Column:
    return F.lit(as_date(value))


def timestamp_lit(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).try_cast("timestamp_ntz")
