"""Trip extracts as a stream: the partitioned trips table and live hourly
pickup counts.

Ingest: each micro-batch of newly landed extract files is split into
accepted and rejected extracts. Accepted rows are conformed to the declared
schema and appended to the trips table under the name of their batch, so a late
extract of a loaded month is added to it, and a batch that is replayed after
a failure adds nothing twice. Rejected extracts are reported in a table of their own.
Extracts may land as tables of rows or as the CSV files themselves, whose columns
then go by their own headers.

Hourly counts: a stateful aggregation per (pickup hour, pickup zone) with no
watermark, so a row arriving weeks late still updates its hour. Each batch
writes the new counts of the keys that it changed to a partition of its own;
the newest count of each key is the current one. A replayed batch writes its
partition anew and touches no other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.money import exact_sum
from lakeprep.operators.trips import PICKUP, is_accepted, source_month
from lakeprep.plans.trips import TABLE_PARTS, TABLE_SORT, month_of, read_extract_files, read_table_form, report_rejected, to_table_form
from lakeprep.session import wall_clock_hour
from lakeprep.sinks.files import write_parquet
from lakeprep.sinks.tables import append_once
from lakeprep.streaming.files import landed_files, landed_names, run_available

HOUR_COUNTS = "pickup_hour timestamp_ntz, PULocationID long, trips long, total_sum double"


def append_extracts(rows: DataFrame, schema: Sequence[tuple[str, str]], table_path: str, load: str) -> None:
    """Append the rows of accepted extracts to the trips table, once for each ``load``."""
    tagged = rows.withColumn("source_month", source_month())
    append_once(to_table_form(rows.sparkSession, tagged, schema), table_path, TABLE_PARTS, load, TABLE_SORT)


def ingest_batch(batch: DataFrame, schema: Sequence[tuple[str, str]], table_path: str, rejected_path: str, load: str) -> None:
    """Load one batch of extract rows into the trips table."""
    rejected = batch.where(~is_accepted()).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    write_parquet(rejected, f"{rejected_path}/load={load}")
    append_extracts(batch.where(is_accepted()), schema, table_path, load)


def ingest_files(
    spark: SparkSession, folder: str, names: Sequence[str], schema: Sequence[tuple[str, str]], table_path: str, rejected_path: str, load: str
) -> None:
    """Load one batch of CSV files into the trips table."""
    accepted = [name for name in names if month_of(name)]
    report_rejected(spark, [name for name in names if name not in accepted], f"{rejected_path}/load={load}")
    if accepted:
        append_extracts(read_extract_files(spark, folder, accepted, schema), schema, table_path, load)


def run_trip_ingest_stream(
    spark: SparkSession,
    landing: str,
    raw_schema: T.StructType,
    schema: Sequence[tuple[str, str]],
    table_path: str,
    rejected_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Load every extract landed so far; returns the table in table form."""
    stream = landed_files(spark, landing, raw_schema, max_files)
    writer = stream.writeStream.foreachBatch(lambda b, i: ingest_batch(b, schema, table_path, rejected_path, f"batch-{i}"))
    run_available(writer, checkpoint)
    return read_table_form(spark, table_path, schema)


def run_trip_file_stream(
    spark: SparkSession,
    landing: str,
    schema: Sequence[tuple[str, str]],
    table_path: str,
    rejected_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Load every CSV extract that landed so far; returns the table in table form.

    The stream only keeps account of the files; each batch then reads its own by their headers.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        names = sorted(row["name"] for row in batch.collect())
        ingest_files(spark, landing, names, schema, table_path, rejected_path, f"batch-{batch_id}")

    run_available(landed_names(spark, landing, max_files).writeStream.foreachBatch(load), checkpoint)
    return read_table_form(spark, table_path, schema)


def current_hours(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest counts of each (pickup hour, zone) that the batches wrote."""
    written = spark.read.schema(f"{HOUR_COUNTS}, batch long").parquet(out_path)
    newest = F.max(F.struct("batch", "trips", "total_sum")).alias("newest")
    return written.groupBy("pickup_hour", "PULocationID").agg(newest).select("pickup_hour", "PULocationID", "newest.trips", "newest.total_sum")


def run_hourly_zone_stream(
    spark: SparkSession,
    landing: str,
    raw_schema: T.StructType,
    out_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Keep per-(pickup hour, zone) trips and revenue current; returns the
    current counts."""
    rows = landed_files(spark, landing, raw_schema, max_files).where(is_accepted())
    hour = wall_clock_hour(F.col(PICKUP))
    counts = rows.groupBy(hour.alias("pickup_hour"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").alias("_total"),
    )
    updates = counts.select(
        "pickup_hour", "PULocationID", "trips", F.col("_total").cast("double").alias("total_sum")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, f"{out_path}/batch={batch_id}")

    run_available(updates.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return current_hours(spark, out_path)
