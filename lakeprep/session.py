"""Session-level helpers: scratch locations, table access, time handling."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables of a run.

    This is the session's checkpoint directory (``spark.checkpoint.dir``),
    which on a cluster names storage every executor can reach. Only a
    local-mode session without that setting gets a fresh local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for job outputs"
            )
        root = tempfile.mkdtemp(prefix="lakeprep-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def observation(label: str) -> Observation:
    """An ``Observation`` with a name unique to this call, so metrics of
    queries running at the same time in one session never mix."""
    return Observation(f"{label}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def wall_clock_micros(ts_ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock ``timestamp_ntz``.

    Built from the value's date and time fields only, so no time zone (and
    no daylight-saving gap or overlap) can shift it.
    """
    days = F.datediff(F.to_date(ts_ntz), F.lit("1970-01-01").cast("date")).cast("bigint")
    whole = days * 86_400 + F.hour(ts_ntz) * 3_600 + F.minute(ts_ntz) * 60
    seconds = F.extract(F.lit("SECOND"), ts_ntz)
    return whole * 1_000_000 + (seconds * 1_000_000).cast("bigint")


def wall_clock_as_utc(spark: SparkSession, ts_ntz: Column) -> Column:
    """Turn a wall-clock ``timestamp_ntz`` into the instant it names in UTC.

    The written clock time is kept when the result is shown in UTC, whatever
    the session time zone.
    """
    return F.timestamp_micros(wall_clock_micros(ts_ntz))


def wall_clock_month(ts_ntz: Column) -> Column:
    """The 'yyyy-MM' month of a wall-clock ``timestamp_ntz``; NULL for NULL."""
    return F.when(ts_ntz.isNotNull(), F.format_string("%04d-%02d", F.year(ts_ntz), F.month(ts_ntz)))


def wall_clock_hour(ts_ntz: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` truncated to its hour."""
    return F.make_timestamp_ntz(
        F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz), F.lit(0), F.lit(0)
    )


def run_instant(spark: SparkSession) -> Column:
    """One fixed instant for a whole run, taken once on the driver.

    Using a literal instead of ``current_timestamp()`` keeps every output of a
    multi-write job stamped with the same value.
    """
    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
