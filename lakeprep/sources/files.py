"""Readers for raw landed files.

They produce the line and row tables the jobs take, with each row's file
name and landing time (the file's modification time) taken from Spark's file
metadata column:

- ``read_lines``: one row per line of every file, with a position that orders
  the lines of a file; ``read_text_lines`` numbers them from 1 instead;
- ``read_csv_by_header``: CSV files whose columns differ in order and number,
  each read by its own header;
- ``read_extracts``: CSV extracts that share one header, plain or gzip, picked
  by month from their names.

Large uncompressed files are split over tasks.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER_READERS = 16
# A table of this many file headers is small enough to send to every task.
MOST_SHARED_HEADERS = 100_000


def read_lines(spark: SparkSession, path: str, suffix: str | None = None, line_col: str = "line") -> DataFrame:
    """Every line of the files under ``path`` as (file_name, line_no,
    landed_at, line).

    ``line_no`` is the offset of the part of the file that a task read and the
    line's place in that task, which puts the lines of a file in order without
    reading a file whole. With ``suffix``, only file names ending with it
    (case-sensitive) are read. Lines end at line feeds; a carriage return before
    one is kept.
    """
    reader = spark.read.option("lineSep", "\n")
    if suffix:
        reader = reader.option("pathGlobFilter", f"*{suffix}")
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    return reader.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        place.alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias(line_col),
    )


def read_text_lines(spark: SparkSession, path: str, suffix: str | None = None, line_col: str = "line") -> DataFrame:
    """The lines of ``read_lines`` with their 1-based number as ``line_no``.

    The lines of each part of a file are counted first, so the files are read
    twice; jobs that only need the order of lines take ``read_lines``.
    """
    lines = read_lines(spark, path, suffix, line_col).select("*", "line_no.*").drop("line_no")
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    shifts = parts.select("file_name", "block", (before - F.col("first") + 1).alias("shift"))
    numbered = lines.join(shifts, ["file_name", "block"])
    return numbered.select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "landed_at", line_col)


def read_sale_files(spark: SparkSession, path: str, suffix: str | None = ".json") -> DataFrame:
    """JSON Lines sale files as the line table of the retail job."""
    return read_text_lines(spark, path, suffix, line_col="record")


def read_headers(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """The column names in the first line of each CSV file, decompressed by its
    extension. Only the start of each file is read; an empty file has no names."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header(path: str) -> list[str]:
        file = jvm.org.apache.hadoop.fs.Path(path)
        stream = file.getFileSystem(conf).open(file)
        try:
            codec = codecs.getCodec(file)
            text = codec.createInputStream(stream) if codec else stream
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
        finally:
            stream.close()
        return next(csv.reader([line.removeprefix("\ufeff")]), []) if line else []

    with ThreadPoolExecutor(HEADER_READERS) as readers:
        return list(readers.map(header, paths))


def read_csv_by_header(spark: SparkSession, folder: str, names: Sequence[str], columns: Sequence[str] = ()) -> DataFrame:
    """The CSV files ``names`` in ``folder`` as text columns, with ``source_file``
    and ``landed_at``.

    Each value goes to the column that its own file's header names, so files may
    differ in the order and number of columns. The result has ``columns`` and then
    any others that a header names. A column that a file lacks is null, and so is an
    empty field. All files are read in one scan, however many
    headers there are: a small table holds where each file keeps each column.
    """
    paths = [f"{folder.rstrip('/')}/{name}" for name in names]
    headers = read_headers(spark, paths)
    width = max(map(len, headers), default=0)
    columns = list(dict.fromkeys([*columns, *(name for header in headers for name in header)]))
    if not width:
        fields = [T.StructField(c, T.StringType()) for c in (*columns, "source_file")]
        return spark.createDataFrame([], T.StructType([*fields, T.StructField("landed_at", T.TimestampType())]))
    places = [[header.index(c) if c in header else None for c in columns] for header in headers]
    layout = spark.createDataFrame(pa.table({"source_file": pa.array(names, pa.string()), "places": pa.array(places, pa.list_(pa.int32()))}))
    if len(names) <= MOST_SHARED_HEADERS:
        layout = F.broadcast(layout)
    fields = [f"field{i}" for i in range(width)]
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    rows = spark.read.schema(schema).option("header", "true").option("escape", '"').option("mode", "PERMISSIVE").csv(paths)
    rows = rows.select(
        F.array(*fields).alias("fields"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    ).join(layout, "source_file")
    # One expression for all columns: one for each would make the generated code too long for Java to compile.
    texts = F.transform("places", lambda place: F.nullif(F.get("fields", place), F.lit("")))
    rows = rows.select(texts.alias("texts"), "source_file", "landed_at")
    return rows.select(*(F.get("texts", F.lit(i)).alias(c) for i, c in enumerate(columns)), "source_file", "landed_at")


def month_glob(prefix: str, months: Sequence[str] | None) -> str:
    """File-name glob for extracts of the given 'yyyy-MM' months."""
    if not months:
        return f"{prefix}*"
    return f"{prefix}{{{','.join(months)}}}_*"


def read_extracts(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | None = None,
    months: Sequence[str] | None = None,
    prefix: str = "yellow_tripdata_",
) -> DataFrame:
    """Rows of the accepted extracts (``.csv`` or ``.csv.gz``) in ``folder``
    for ``months`` (all when None), with ``source_file`` and ``landed_at``.

    With no ``schema`` every column is read as text, to be conformed later;
    other names are left out (see ``list_files`` to report them).
    """
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", month_glob(prefix, months))
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(folder)
    accepted = F.col("_metadata.file_name").endswith(".csv") | F.col("_metadata.file_name").endswith(".csv.gz")
    return df.where(accepted).select(
        "*",
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly in ``folder``."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isFile())
