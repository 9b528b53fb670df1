"""Partition keys for table layouts.

Each function returns a column to partition a table on: a time grain of a
timestamp, a bucket of an integer range, or the arrival day of a row. They
are plain expressions, so the write that uses them needs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeprep.session import utc_date

NULL_BUCKET = "__NULL__"
OUT_OF_RANGE_BUCKET = "__UNPARTITIONED__"


def time_grain(col: Column, grain: str) -> Column:
    """The day, month or year of a timestamp as a date (first day of the
    period), on the value's own clock."""
    grain = grain.lower()
    if grain == "day":
        return F.to_date(col)
    if grain in ("month", "year"):
        return F.trunc(F.to_date(col), grain)
    raise ValueError(f"unsupported grain {grain!r}")


def integer_range_bucket(col: Column, start: int, end: int, step: int) -> Column:
    """Bucket of an integer: ``start + floor((x - start) / step) * step`` as
    text for ``start <= x < end``; NULL and other values get buckets of
    their own."""
    if step <= 0 or end <= start:
        raise ValueError("need step > 0 and end > start")
    x = col.cast("bigint")
    lower = F.lit(start) + F.floor((x - F.lit(start)) / F.lit(step)) * F.lit(step)
    return (
        F.when(x.isNull(), F.lit(NULL_BUCKET))
        .when((x >= start) & (x < end), lower.cast("bigint").cast("string"))
        .otherwise(F.lit(OUT_OF_RANGE_BUCKET))
    )


def arrival_day(col: Column) -> Column:
    """UTC calendar date of an arrival instant."""
    return utc_date(col)
