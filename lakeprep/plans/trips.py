"""Monthly trip ingest: land extracts in the lake, load the trips table.

The lake is laid out by source year and month; the trips table by source
month and pickup month, sorted by pickup zone then drop-off zone within each
partition. A trip whose pickup lies outside its extract's month keeps its
source month, so every load owns its own partitions: reloading a month
replaces that month's rows and nothing else. Many months are handled in one
job, one pass over the extracts.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators.schema import declared_fields, from_text, struct_type, warehouse_schema
from lakeprep.operators.trips import ACCEPTED_SUFFIXES, SOURCE_MONTH_PATTERN, conform, is_accepted, pickup_month, source_month
from lakeprep.session import path_exists
from lakeprep.sinks.files import write_parquet, write_partitioned
from lakeprep.sinks.tables import ensure_namespace, register_table, replace_owned
from lakeprep.sources.files import list_files, read_csv_by_header

log = logging.getLogger(__name__)

TABLE_SORT = ("PULocationID", "DOLocationID")
TABLE_PARTS = ("source_month", "pickup_month")
LAKE_PARTS = ("source_year", "source_month")


def trips_schema(schema_rows: DataFrame) -> list[tuple[str, str]]:
    """The declared trips fields with their Spark types."""
    return warehouse_schema(declared_fields(schema_rows, "trips"))


def month_range(first: str, last: str) -> list[str]:
    """The 'yyyy-MM' months from ``first`` to ``last``, inclusive."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def extracts_of(trips: DataFrame, months: Sequence[str] | None) -> DataFrame:
    """All rows tagged with their source month, restricted to ``months``."""
    tagged = trips.withColumn("source_month", source_month())
    if months is not None:
        tagged = tagged.where(F.col("source_month").isin(list(months)))
    return tagged


def rejected_extracts(trips: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Extracts of the months that are not accepted, with their row counts."""
    return (
        extracts_of(trips, months)
        .where(~is_accepted())
        .groupBy("source_file", "source_month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def land(trips: DataFrame, lake_path: str, months: Sequence[str] | None = None) -> None:
    """Write accepted rows under ``source_year=YYYY/source_month=YYYY-MM``,
    replacing the folders of the months landed and no others."""
    rows = extracts_of(trips, months).where(is_accepted()).withColumn("source_year", F.substring("source_month", 1, 4))
    write_partitioned(rows, lake_path, list(LAKE_PARTS), mode="dynamic")


def landed_months(spark: SparkSession, lake_path: str, months: Sequence[str]) -> list[str]:
    """Those of ``months`` that the lake holds."""
    return [m for m in months if path_exists(spark, f"{lake_path}/source_year={m[:4]}/source_month={m}")]


def read_lake(spark: SparkSession, lake_path: str, months: Sequence[str] | None = None) -> DataFrame:
    """Landed rows, partition-pruned to ``months``."""
    df = spark.read.parquet(lake_path).withColumn("source_month", F.col("source_month").cast("string"))
    df = df.withColumn("source_year", F.col("source_year").cast("string"))
    if months is not None:
        df = df.where(F.col("source_month").isin(list(months)))
    return df


def to_table_form(spark: SparkSession, landed: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Landed rows in table form: declared fields, pickup_month, source_month."""
    names = [n for n, _ in schema]
    with_keys = landed.withColumn("pickup_month", pickup_month())
    conformed = conform(spark, with_keys, list(schema) + [("pickup_month", "string"), ("source_month", "string")])
    return conformed.select(*names, "pickup_month", "source_month")


def read_table_form(spark: SparkSession, table_path: str, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """The trips table with partition columns as text, in table column order."""
    form = struct_type([*schema, ("pickup_month", "string"), ("source_month", "string")])
    return spark.read.schema(form).parquet(table_path).select(*form.fieldNames())


@dataclass
class IngestResult:
    """The months loaded, the table that lists the rejected extracts, and the months added and replaced."""

    months: list[str]
    rejected_path: str
    partitions: dict[str, list[str]]


def load_months(spark: SparkSession, schema_rows: DataFrame, lake_path: str, table_path: str, months: Sequence[str]) -> dict[str, list[str]]:
    """Load landed months into the trips table, in place of their earlier loads."""
    landed = landed_months(spark, lake_path, months)
    if not landed:
        return {"added": [], "replaced": []}
    rows = to_table_form(spark, read_lake(spark, lake_path, landed), trips_schema(schema_rows))
    return replace_owned(rows, table_path, TABLE_PARTS[0], TABLE_PARTS[1:], TABLE_SORT, landed)


def ingest_months(
    trips: DataFrame,
    schema_rows: DataFrame,
    out_dir: str,
    months: Sequence[str],
    namespace: str,
    table: str,
) -> IngestResult:
    """Ingest source months: list rejected extracts in ``<out_dir>/rejected``,
    land accepted rows in ``<out_dir>/lake``, then load them from there into the table at
    ``<out_dir>/trips``, replacing each month's earlier load. A month without
    extracts loads nothing.

    The catalog namespace is created when absent, at ``<out_dir>/catalog``, and the table
    is registered in it.
    """
    write_parquet(rejected_extracts(trips, months), f"{out_dir}/rejected")
    return _land_and_load(trips, schema_rows, out_dir, months, namespace, table)


def _land_and_load(trips: DataFrame, schema_rows: DataFrame, out_dir: str, months: Sequence[str], namespace: str, table: str) -> IngestResult:
    spark = trips.sparkSession
    land(trips, f"{out_dir}/lake", months)
    ensure_namespace(spark, namespace, f"{out_dir}/catalog")
    partitions = load_months(spark, schema_rows, f"{out_dir}/lake", f"{out_dir}/trips", months)
    if partitions["added"] or partitions["replaced"]:
        register_table(spark, f"`{namespace}`.`{table}`", f"{out_dir}/trips")
    return IngestResult(list(months), f"{out_dir}/rejected", partitions)


def month_of(name: str) -> str | None:
    """The source month that an extract's name gives, if the extract is accepted."""
    month = re.search(SOURCE_MONTH_PATTERN, name)
    return month[1] if month and name.endswith(ACCEPTED_SUFFIXES) else None


def read_extract_files(spark: SparkSession, folder: str, names: Sequence[str], schema: Sequence[tuple[str, str]]) -> DataFrame:
    """The CSV extracts ``names`` as typed rows, each value by its own file's header.

    Columns that the schema does not declare stay text.
    """
    return from_text(read_csv_by_header(spark, folder, names, [n for n, _ in schema]), schema)


def report_rejected(spark: SparkSession, names: Sequence[str], path: str) -> None:
    """Write the names of extracts that load nothing to the table at ``path``."""
    for name in names:
        log.warning("rejected extract %s", name)
    write_parquet(spark.createDataFrame([(name,) for name in names], "source_file string"), path)


def ingest_folder(
    spark: SparkSession,
    folder: str,
    schema_rows: DataFrame,
    out_dir: str,
    namespace: str,
    table: str,
) -> IngestResult:
    """Load every CSV extract of ``folder`` into the lake and the trips table.

    Files may differ in the order and number of their columns. Files with another extension
    or without a month in their name load nothing and are listed in ``<out_dir>/rejected``. The
    months that the folder holds replace their earlier loads, so a rerun
    gives the same table.
    """
    months = {name: month_of(name) for name in list_files(spark, folder)}
    report_rejected(spark, [name for name, month in months.items() if month is None], f"{out_dir}/rejected")
    accepted = {name: month for name, month in months.items() if month is not None}
    rows = read_extract_files(spark, folder, list(accepted), trips_schema(schema_rows))
    return _land_and_load(rows, schema_rows, out_dir, sorted(set(accepted.values())), namespace, table)


def append_year_to_date(
    trips: DataFrame, schema_rows: DataFrame, table_path: str, month: str
) -> DataFrame:
    """The plain append load of one month's run: every accepted extract of
    the month's year up to the month is appended again, without dedup.
    Returns the rows this run appended."""
    spark = trips.sparkSession
    schema = trips_schema(schema_rows)
    year = month[:4]
    rows = (
        trips.where(is_accepted())
        .withColumn("source_month", source_month())
        .where(F.col("source_month").startswith(year) & (F.col("source_month") <= month))
    )
    conformed = conform(spark, rows, list(schema) + [("source_month", "string")])
    run_id = f"{month}-{uuid.uuid4().hex[:12]}"
    (
        conformed.withColumn("load_run", F.lit(run_id))
        .write.mode("append")
        .option("compression", "snappy")
        .partitionBy("load_run")
        .parquet(table_path)
    )
    return (
        spark.read.parquet(table_path)
        .where(F.col("load_run").cast("string") == run_id)
        .select(*[n for n, _ in schema], F.col("source_month").cast("string").alias("source_month"))
    )
