"""Partitioned tables owned per load, and catalog registration.

A table loaded month by month is laid out as ``<owner>=<value>/<sub>=...``:
every load owns the folder of its owner value (for trips, the source month
of the extracts). Replacing a load rewrites exactly that owner's partitions,
also removing partitions the new rows no longer reach, and never touches
another owner's rows, even when both hold rows of the same sub-partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.session import path_exists
from lakeprep.sinks.files import write_partitioned


def _quote(v: str) -> str:
    return v.replace("'", "''")


def replace_owned(
    df: DataFrame,
    path: str,
    owner: str,
    subs: Sequence[str],
    sort_cols: Sequence[str] = (),
    owners: Sequence[str] = (),
) -> dict[str, list[str]]:
    """Write the rows of ``owners`` into a table partitioned by ``(owner, *subs)``,
    in place of what the table held of them.

    Owners that the table does not hold yet are written in one pass. The folder
    of each other owner is overwritten whole, so partitions that its new rows no longer
    reach are gone. Rows of no named owner are not written. A reload that is
    stopped leaves its owner incomplete until it is run again; other owners are never touched.
    With ``sort_cols``, rows are range partitioned and sorted within each partition, so that each
    file covers a narrow key range. Returns the owners added and replaced.
    """
    spark = df.sparkSession
    known = [o for o in owners if path_exists(spark, f"{path.rstrip('/')}/{owner}={o}")]
    added = [o for o in owners if o not in known]
    if added:
        write_partitioned(df.where(F.col(owner).isin(added)), path, [owner, *subs], "dynamic", sort_cols)
    for one in known:
        rows = df.where(F.col(owner) == one).drop(owner)
        write_partitioned(rows, f"{path.rstrip('/')}/{owner}={one}", subs, "overwrite", sort_cols)
    return {"added": added, "replaced": known}


def append_once(df: DataFrame, path: str, partition_cols: Sequence[str], load: str, sort_cols: Sequence[str] = ()) -> None:
    """Append ``df`` to a partitioned table, once for each name ``load``.

    The rows are first written whole to a folder of the load inside the table, which
    readers skip, and then their files are moved into the partitions. A load that was
    stopped while writing is written anew; one that was stopped while moving
    goes on with the files that are left, and one that was finished changes nothing.
    Each file is sorted by ``sort_cols``. The input is worked out once, without the sampling that
    ranges over all files would take; a compaction puts files in order among each other.
    """
    spark = df.sparkSession
    staged = f"{path.rstrip('/')}/_loads/{load}"
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path
    fs = at(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = at(f"{staged}/_written")
    if not fs.exists(written):
        rows = df.hint("rebalance", *partition_cols).sortWithinPartitions(*partition_cols, *sort_cols)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_cols).parquet(staged)
        fs.create(written).close()

    def move(source: str, target: str) -> None:
        for status in fs.listStatus(at(source)):
            name = status.getPath().getName()
            if status.isDirectory():
                move(f"{source}/{name}", f"{target}/{name}")
            elif not name.startswith(("_", ".")):
                fs.mkdirs(at(target))
                if not fs.rename(status.getPath(), at(f"{target}/{name}")):
                    raise OSError(f"could not move {source}/{name} to {target}")

    move(staged, path.rstrip("/"))


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog namespace when it does not exist."""
    loc = f" LOCATION '{_quote(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def register_table(spark: SparkSession, table: str, path: str, partitioned: bool = True) -> None:
    """Expose a Parquet table folder in the catalog as an external table and
    pick up its partitions. An existing entry of the same name that points
    elsewhere is replaced; dropping an external table's entry leaves its
    files alone."""
    if spark.catalog.tableExists(table):
        location = (
            spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
            .where("col_name = 'Location'")
            .select("data_type")
            .first()
        )
        if location is None or location[0].rstrip("/") != path.rstrip("/"):
            spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{_quote(path)}'")
    if partitioned:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
