"""Lenient text-to-value conversions.

Raw records carry numbers and dates as free text. These expressions turn bad
values into NULL instead of failing, independent of the session's ANSI
setting, and stay inside generated code (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number, optionally followed by a fractional part that is dropped.
INT_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# Decimal number with an optional exponent; no currency signs, no NaN.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Year, year-month or year-month-day (one or two digit month and day),
# the last optionally followed by 'T' or a space and a time.
DATE_TEXT = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([T ].*)?)?)?$"
WHITE_SPACE = " \t\n\v\f\r"


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    Every number and date of a record passes here, and a regular expression would take longer than the JSON parse.
    """
    return F.btrim(col, F.lit(WHITE_SPACE))


def lenient_int(col: Column, dtype: str = "int") -> Column:
    """Text to integer: '3', ' 3 ', '+3', '3.0' and '2.7' (truncated) parse;
    junk, exponents and values outside the type's range give NULL."""
    t = trim_ws(col.cast("string"))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(INT_TEXT), whole.try_cast(dtype))


def lenient_double(col: Column) -> Column:
    """Text to double: decimal numbers with optional exponent; junk such as
    '$4.50', empty text and NaN give NULL."""
    t = trim_ws(col.cast("string"))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def lenient_date(col: Column) -> Column:
    """Text to calendar date.

    Accepts 'yyyy-m-d' (with an optional time after 'T' or a space),
    'yyyy-mm' (first of the month) and 'yyyy' (1 January), for years 0001 to
    9999. Dates that do not exist, slashes and other orders give NULL. No
    time zone is applied.
    """
    t = trim_ws(col.cast("string"))
    return F.when(t.rlike(DATE_TEXT) & ~t.startswith("0000"), t.try_cast("date"))


def lenient_whole_long(col: Column) -> Column:
    """Double to bigint when it holds a whole finite number, else NULL."""
    d = col.cast("double")
    ok = (~F.isnan(d)) & (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18))
    return F.when(ok, d.try_cast("bigint"))


def json_scalar_text(col: Column) -> Column:
    """Text of a JSON scalar as written: bare NaN and Infinity tokens lose
    the quotes the JSON reader puts around them."""
    return F.when(
        col.rlike(r'^"(NaN|[+-]?Infinity|[+-]?INF)"$'),
        F.regexp_replace(col, '"', ""),
    ).otherwise(col)
