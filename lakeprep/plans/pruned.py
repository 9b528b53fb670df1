"""Pruned reads of the trips table: a pickup window and a set of zones.

The window is turned into the pickup months it overlaps, a predicate on the
partition column, so only those partitions are listed and read; the pickup
and zone predicates are pushed into the Parquet scan, where the per-file and
per-row-group statistics of the zone-sorted files skip most blocks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.plans.trips import month_range, read_table_form


def _instant(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def window_months(start: str, end: str) -> list[str]:
    """Pickup months overlapping ``[start, end)`` (wall-clock text)."""
    last = _instant(end) - dt.timedelta(microseconds=1)
    return month_range(start[:7], last.strftime("%Y-%m"))


def read_window(
    spark: SparkSession,
    table_path: str,
    schema: Sequence[tuple[str, str]],
    start: str,
    end: str,
    pickup_zones: Sequence[int],
) -> DataFrame:
    """Rows of the trips table with pickup in ``[start, end)`` and pickup zone
    in ``pickup_zones``, including rows delivered by other months' extracts."""
    table = read_table_form(spark, table_path, schema)
    pickup = F.col("tpep_pickup_datetime")
    return table.where(
        F.col("pickup_month").isin(window_months(start, end))
        & (pickup >= F.lit(_instant(start)))
        & (pickup < F.lit(_instant(end)))
        & F.col("PULocationID").isin(list(pickup_zones))
    )
