"""Places of rows in an order, found without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.tables import stored


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``n``, each row's place in its group by ``order``, from 0.

    Tasks take ranges of (group, order), so a large group is spread over many of
    them; a row's place is its place in its range plus the rows of the ranges
    before. Group columns must not be null. Rows equal in ``order`` are numbered
    in any order.
    """
    ranges = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    placed = stored(ranges.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "placed")
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("part", *group).agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("size"))
    starts = starts.select("part", *group, (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("start")).alias("shift"))
    return placed.join(starts, ["part", *group]).withColumn("n", F.col("at") + F.col("shift")).drop("part", "at", "shift")
