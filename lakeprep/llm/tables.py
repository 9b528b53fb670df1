"""Intermediate tables of corpus jobs."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from lakeprep.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the run's shared folder and read it back.

    Cuts the lineage: a lost executor costs a read of this table, not the
    steps before it.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps that are over.

    It deletes them when the driver collects garbage, which may be long after a large step.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
