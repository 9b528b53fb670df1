"""Restartable backfills: trips catch-up and retail month rebuilds.

A catch-up reads which months are done from a run log, lands every
pending month in one pass, then loads each and records its success. Loads
replace a month's own partitions, so a run stopped before it logged its
months simply loads them again on restart: every month ends loaded once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.plans import retail
from lakeprep.plans.trips import land, landed_months, load_months, month_range, read_table_form, to_table_form, trips_schema
from lakeprep.session import observation, path_exists
from lakeprep.sinks.files import write_parquet, write_partitioned

RUN_LOG_COLUMNS = ("run_id", "logical_month", "try_number", "state", "started_at", "ended_at")


def catch_up(
    trips: DataFrame,
    schema_rows: DataFrame,
    runs: DataFrame,
    folder: str,
    first: str,
    last: str,
) -> DataFrame:
    """Ingest the months of ``first..last`` without a successful run.

    ``runs`` seeds the run log kept at ``<folder>/run_log`` on the first
    call; later calls read the log they extended. The extracts of all pending
    months are landed in one pass; each month is then loaded and logged by itself, so a
    restart goes on after the last one finished. Months whose extracts
    have not arrived stay pending. Returns the rows loaded.
    """
    spark = trips.sparkSession
    log_path, lake, table = f"{folder}/run_log", f"{folder}/lake", f"{folder}/trips"
    if not path_exists(spark, log_path):
        write_parquet(runs.select(*RUN_LOG_COLUMNS), log_path)
    log = spark.read.schema(runs.select(*RUN_LOG_COLUMNS).schema).parquet(log_path)
    succeeded = F.max(F.col("state") == "success").alias("done")
    known = {r["logical_month"]: r for r in log.groupBy("logical_month").agg(succeeded, F.max("try_number").alias("tries"), F.max("run_id").alias("run_id")).collect()}
    pending = [m for m in month_range(first, last) if m not in known or not known[m]["done"]]
    run_id = max((r["run_id"] for r in known.values()), default=0)
    schema = trips_schema(schema_rows)
    if pending:
        land(trips, lake, pending)
    arrived = landed_months(spark, lake, pending)
    for run_id, month in enumerate(arrived, run_id + 1):
        started = dt.datetime.now(dt.timezone.utc)
        load_months(spark, schema_rows, lake, table, [month])
        tries = known[month]["tries"] if month in known else 0
        run = (run_id, month, tries + 1, "success", started, dt.datetime.now(dt.timezone.utc))
        spark.createDataFrame([run], log.schema).write.mode("append").parquet(log_path)
    if not arrived:
        return to_table_form(spark, trips.limit(0).withColumn("source_month", F.lit("")), schema)
    return read_table_form(spark, table, schema).where(F.col("source_month").isin(arrived))


def rebuild_sales_months(lines: DataFrame, table_path: str, first: str | None, last: str | None) -> DataFrame:
    """Rebuild the month-partitioned cleaned sales table for ``first..last``.

    Cleaning and dedup run over all lines, so a month's rows are the same
    whichever range is rebuilt. Months of the range that receive rows are
    overwritten in one dynamic-overwrite write; months of the range left
    without rows are replaced by an empty dataset; other months stay. With
    no range, every month is written. Returns the rows of the range.
    """
    spark = lines.sparkSession
    cleaned = retail.clean_records(retail.parse_sale_lines(lines)).select(
        *retail.SALE_FIELDS, F.date_format("sale_date", "yyyy-MM").alias("month")
    )
    months = month_range(first, last) if first and last else None
    if months is not None:
        cleaned = cleaned.where(F.col("month").isin(months))
    seen = observation("months")
    write_partitioned(cleaned.observe(seen, F.collect_set("month").alias("months")), table_path, ["month"])
    written = set(seen.get.get("months") or [])
    for m in months or []:
        if m not in written:
            write_parquet(cleaned.limit(0).drop("month"), f"{table_path}/month={m}")
    out = spark.read.parquet(table_path).withColumn("month", F.col("month").cast("string"))
    out = out.select(*retail.SALE_FIELDS, "month")
    return out.where(F.col("month").isin(months)) if months is not None else out
