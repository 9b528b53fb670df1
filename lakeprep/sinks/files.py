"""File sinks: Parquet datasets, whole or partitioned, and quarantine folders.

Writers take the target path from the caller and only ever replace what the
write mode says: ``overwrite`` replaces the dataset, ``dynamic`` replaces
only the partitions present in the new rows, ``append`` adds files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``keys`` and sort each partition by them.

    A hash of the whole row is the last range key, so even a single hot key
    (one zone pair holding a large share of the rows) is split over many
    tasks; the hash is deterministic, so a retried task gets the same rows,
    and every task's output stays sorted by ``keys``.
    """
    salt = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.repartitionByRange(*[F.col(k) for k in keys], salt).sortWithinPartitions(*keys)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as one Parquet dataset (Snappy) at ``path``."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)
    return path


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    mode: str = "dynamic",
    sort_cols: Sequence[str] = (),
) -> str:
    """Write ``df`` partitioned by ``partition_cols``.

    ``mode="dynamic"`` overwrites only the partitions that receive rows and
    leaves every other partition alone; ``"append"`` and ``"overwrite"`` are
    the plain writer modes. With ``sort_cols``, rows are range-partitioned
    and sorted by (partition columns, sort columns) before the write, so each
    output file covers a narrow key range that its Parquet statistics record.
    Without them, the rows of a partition are brought together, so that it gets
    a few files however many tasks the input has.
    """
    if sort_cols:
        df = sorted_ranges(df, [*partition_cols, *sort_cols])
    else:
        df = df.hint("rebalance", *partition_cols)
    writer = df.write.option("compression", "snappy").partitionBy(*partition_cols)
    if mode == "dynamic":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode).option("partitionOverwriteMode", "static")
    writer.parquet(path)
    return path
