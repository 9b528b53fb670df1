"""Repeatable sums of money and measurements.

A plain double sum depends on the order in which partitions are combined, so
two runs over the same data can differ in the last digits. Summing as a
decimal with six fractional digits is exact and order-independent; the result
is returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

SUM_TYPE = "decimal(38,6)"
# Amounts up to this size are summed exactly; a decimal sum holds 1e17 of them.
EXACT_LIMIT = 1e15


def exact_sum(col: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum of a double column, computed exactly at six decimals; over a window if given.

    Amounts beyond ``EXACT_LIMIT``, infinities and NaN are added as doubles, so
    they show in the result as in any other sum.
    """
    c = F.col(col) if isinstance(col, str) else col
    fits = c.between(-EXACT_LIMIT, EXACT_LIMIT)
    exact, rest = F.sum(F.when(fits, c).cast(SUM_TYPE)), F.sum(F.when(~fits, c.cast("double")))
    if window is not None:
        exact, rest = exact.over(window), rest.over(window)
    exact = exact.cast("double")
    return F.coalesce(exact + rest, exact, rest)


def exact_avg(col: Column | str) -> Column:
    """Mean of the non-null values, from the exact sum."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum(c) / F.count(c)
