"""Merge the small files of a partitioned table into few sorted ones.

Streams and late loads leave each partition with a file or more per load. A
compaction writes the partition's rows anew beside the table, sorted and in files of about the
target size, and then overwrites the partition from that copy. If it is stopped, either the partition is
still as it was, or the copy is whole and the next run overwrites from it again.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TARGET_BYTES = 128 << 20
COPIES = "_compactions"
PARTITIONS_AT_ONCE = 16


class _Table:
    """The files of a table folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def entries(self, sub: str) -> list:
        folder = self.at(f"{self.path}/{sub}")
        return list(self.fs.listStatus(folder)) if self.fs.exists(folder) else []

    def partitions(self, depth: int, sub: str = "") -> Iterator[tuple[str, list[int]]]:
        """Each partition's folder below the table and the sizes of its data files."""
        entries = [e for e in self.entries(sub) if not e.getPath().getName().startswith(("_", "."))]
        if depth == 0:
            yield sub.strip("/"), [e.getLen() for e in entries]
            return
        for entry in entries:
            yield from self.partitions(depth - 1, f"{sub}/{entry.getPath().getName()}")

    def marked(self, name: str) -> bool:
        return self.fs.exists(self.at(f"{self.path}/{name}"))

    def mark(self, name: str) -> None:
        self.fs.create(self.at(f"{self.path}/{name}")).close()


def _settled(part: str, sizes: list[int]) -> str:
    """The mark of a compacted partition, which no longer fits once files come or go."""
    return f"{part}/_compacted-{len(sizes)}-{sum(sizes)}"


def _in_order(spark: SparkSession, folder: str, keys: Sequence[str]) -> bool:
    """Whether the files of a partition are sorted by ``keys`` and do not overlap. Reads only the keys."""
    file = F.col("_metadata.file_path").alias("file")
    rows = spark.read.parquet(folder).select(file, F.struct(*keys).alias("key"), F.monotonically_increasing_id().alias("row"))
    # A file has about the target size, so its keys fit in one task.
    before = F.lag("key").over(Window.partitionBy("file").orderBy("row"))
    steps = rows.withColumn("falls", F.coalesce(before > F.col("key"), F.lit(False)))
    files = steps.groupBy("file").agg(F.max("falls").alias("falls"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("low", "high").collect()
    return not any(f["falls"] for f in files) and all(a["high"] <= b["low"] for a, b in pairwise(files))


def compact(spark: SparkSession, path: str, partition_cols: Sequence[str], sort_cols: Sequence[str], target_bytes: int = TARGET_BYTES) -> list[str]:
    """Compact the partitions that have too many files or unsorted ones.

    A partition below ``target_bytes`` ends as one file, a larger one as files of about that size, each
    with its own range of ``sort_cols``. Returns the partitions rewritten. Nothing else may write to the table meanwhile.
    """
    table = _Table(spark, path)
    for entry in table.entries(COPIES):
        copy = f"{COPIES}/{entry.getPath().getName()}"
        if table.marked(f"{copy}/_written") and not table.marked(f"{copy}/_done"):
            _overwrite(spark, table, copy, partition_cols, sort_cols)

    def rewrite(part: str, sizes: list[int]) -> bool:
        files = max(1, math.ceil(sum(sizes) / target_bytes))
        if not sizes or table.marked(_settled(part, sizes)) or (len(sizes) <= files and _in_order(spark, f"{table.path}/{part}", sort_cols)):
            return False
        copy = f"{COPIES}/{uuid.uuid4().hex[:12]}"
        rows = spark.read.parquet(f"{table.path}/{part}")
        _sorted_files(rows, files, sort_cols).write.parquet(f"{table.path}/{copy}/{part}")
        table.mark(f"{copy}/_written")
        _overwrite(spark, table, copy, partition_cols, sort_cols)
        # The copy was made above, by this run.
        table.fs.delete(table.at(f"{table.path}/{copy}"), True)
        return True

    # A partition has few files and so few tasks; several at a time keep the cores busy.
    found = list(table.partitions(len(partition_cols)))
    with ThreadPoolExecutor(PARTITIONS_AT_ONCE) as workers:
        rewritten = list(workers.map(lambda entry: rewrite(*entry), found))
    return [part for (part, _), done in zip(found, rewritten, strict=True) if done]


def _sorted_files(rows: DataFrame, files: int, sort_cols: Sequence[str]) -> DataFrame:
    spread = rows.coalesce(1) if files == 1 else rows.repartitionByRange(files, *sort_cols)
    return spread.sortWithinPartitions(*sort_cols)


def _overwrite(spark: SparkSession, table: _Table, copy: str, partition_cols: Sequence[str], sort_cols: Sequence[str]) -> None:
    """Put the rows of a whole copy in place of their partition, in as many files."""
    for part, sizes in _Table(spark, f"{table.path}/{copy}").partitions(len(partition_cols)):
        rows = spark.read.parquet(f"{table.path}/{copy}/{part}")
        _sorted_files(rows, len(sizes), sort_cols).write.mode("overwrite").parquet(f"{table.path}/{part}")
        now = [e.getLen() for e in table.entries(part) if not e.getPath().getName().startswith(("_", "."))]
        table.mark(_settled(part, now))
    table.mark(f"{copy}/_done")
