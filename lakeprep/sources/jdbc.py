"""Import the result of a query sent to an outside relational database.

The query runs in the database; Spark reads its result over JDBC, split into
``num_partitions`` parallel reads on a numeric, date or timestamp column,
and exposes it as a temporary view for joins with local tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def import_query(
    spark: SparkSession,
    url: str,
    query: str,
    view_name: str,
    partition_column: str | None = None,
    lower_bound: object = None,
    upper_bound: object = None,
    num_partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``query`` from the database at ``url`` into view ``view_name``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    df.createOrReplaceTempView(view_name)
    return df
