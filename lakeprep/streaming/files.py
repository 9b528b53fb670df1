"""Streaming reads of a landing folder: each arriving file is read once.

Files are picked up oldest first by modification time, at most
``max_files`` per micro-batch, and the checkpoint records which files were
read, so a restarted query reads no file twice and skips none. A file is
always read whole within one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader


def landed_files(
    spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """A streaming DataFrame over the files landing in ``folder``."""
    return _reader(spark, max_files).schema(schema).format(fmt).load(folder)


def _reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    # A file counts as new however old it is; by default, files a week older than the newest are skipped.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", str(max_files)) if max_files else reader


def landed_lines(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame of the lines (``line``) of the text files landing in ``folder``."""
    return _reader(spark, max_files).option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


def landed_names(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame of the names (``name``) of the files landing in ``folder``, whose contents are not read."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = _reader(spark, max_files).format("binaryFile").schema(schema).load(folder)
    return files.select(F.col("_metadata.file_name").alias("name"))


def run_available(query_builder, checkpoint: str) -> None:
    """Start a stream on everything available now, wait for it, and stop."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
