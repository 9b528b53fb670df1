"""Trip runs over a folder of input tables.

Each function takes a session and the folder holding ``trip_records``,
``taxi_zones``, ``declared_fields`` and ``ingest_runs`` (Parquet) and returns
its result as a DataFrame. Runs that write tables put them in a fresh folder
under the session's shared root and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.operators import layout
from lakeprep.operators import trips as ops
from lakeprep.operators.schema import compare_columns, declared_fields
from lakeprep.plans import trips as plan
from lakeprep.plans.curated import curate_trips
from lakeprep.plans.fares import evaluate_month
from lakeprep.session import read_table, run_folder
from lakeprep.sinks.files import write_partitioned

# Actual column types that satisfy each declared trips type.
DECLARED_MATCHES = {
    "INTEGER": ("bigint",),
    "FLOAT": ("double",),
    "STRING": ("string",),
    "TIMESTAMP": ("timestamp", "timestamp_ntz"),
    "DATE": ("date",),
}


def trip_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trip_records")


def zones(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "taxi_zones")


def schema_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "declared_fields")


def declared_schema_check(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trip columns against the declared trips schema."""
    fields = declared_fields(schema_rows(spark, tables), "trips")
    rows = compare_columns(trip_rows(spark, tables), fields, DECLARED_MATCHES)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("field_name", "declared_type", "actual_type", "status")])
    return spark.createDataFrame(rows, schema)


def trips_monthly_zone_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return ops.monthly_zone_revenue(trip_rows(spark, tables))


def trips_top_pickup_zones(spark: SparkSession, tables: str) -> DataFrame:
    return ops.top_pickup_zones(trip_rows(spark, tables), zones(spark, tables))


def trips_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.daily_counts(trip_rows(spark, tables))


def trips_hourly_profile(spark: SparkSession, tables: str) -> DataFrame:
    return ops.hourly_profile(trip_rows(spark, tables))


def trips_borough_flows(spark: SparkSession, tables: str) -> DataFrame:
    return ops.borough_flows(trip_rows(spark, tables), zones(spark, tables))


def trips_payment_mix(spark: SparkSession, tables: str) -> DataFrame:
    return ops.payment_mix(trip_rows(spark, tables))


def trips_tip_rate_by_zone(spark: SparkSession, tables: str) -> DataFrame:
    return ops.tip_rate_by_zone(trip_rows(spark, tables))


def trips_duration_speed_stats(spark: SparkSession, tables: str) -> DataFrame:
    return ops.duration_speed_stats(trip_rows(spark, tables))


def trips_top_routes(spark: SparkSession, tables: str) -> DataFrame:
    return ops.top_routes(trip_rows(spark, tables))


def trips_zone_pair_daily(spark: SparkSession, tables: str) -> DataFrame:
    return ops.zone_pair_daily(trip_rows(spark, tables))


def trips_vendor_monthly(spark: SparkSession, tables: str) -> DataFrame:
    return ops.vendor_monthly(trip_rows(spark, tables))


def trips_fare_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return ops.fare_quantiles(trip_rows(spark, tables))


def trips_distinct_routes_approx(spark: SparkSession, tables: str) -> DataFrame:
    return ops.distinct_routes_estimate(trip_rows(spark, tables))


def trips_stray_rows(spark: SparkSession, tables: str) -> DataFrame:
    return ops.stray_rows(trip_rows(spark, tables))


def trips_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return ops.exact_duplicates(trip_rows(spark, tables))


def trips_dedup_rows(spark: SparkSession, tables: str) -> DataFrame:
    return ops.dedup_rows(trip_rows(spark, tables))


def trips_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    return ops.quality_report(trip_rows(spark, tables), zones(spark, tables))


def trips_file_profile(spark: SparkSession, tables: str) -> DataFrame:
    return ops.file_profile(trip_rows(spark, tables))


def trips_late_extracts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.late_extracts(trip_rows(spark, tables))


def trips_month_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return ops.month_inventory(trip_rows(spark, tables), read_table(spark, tables, "ingest_runs"))


def trips_schema_conform(spark: SparkSession, tables: str) -> DataFrame:
    """Raw trips on the declared 18-field schema."""
    return ops.conform(spark, trip_rows(spark, tables), plan.trips_schema(schema_rows(spark, tables)))


def trips_period_scan(spark: SparkSession, tables: str, months: Sequence[str] = ("2023-12", "2024-01")) -> DataFrame:
    """Raw rows of accepted extracts of the chosen source months."""
    rows = ops.with_source_month(ops.accepted(trip_rows(spark, tables)))
    return rows.where(F.col("source_month").isin(list(months)))


def trips_year_scan(spark: SparkSession, tables: str, year: str = "2024") -> DataFrame:
    """Raw rows of accepted extracts whose source month is in ``year``."""
    rows = ops.with_source_month(ops.accepted(trip_rows(spark, tables)))
    return rows.where(F.col("source_month").startswith(f"{year}-"))


def _accepted_conformed(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted rows on the declared schema, with the pickup month taken
    from the raw wall clock."""
    rows = ops.accepted(trip_rows(spark, tables)).withColumn("pickup_month", ops.pickup_month())
    schema = plan.trips_schema(schema_rows(spark, tables)) + [("pickup_month", "string")]
    return ops.conform(spark, rows, schema)


def _partition_counts(spark: SparkSession, path: str, col: str, dtype: str) -> DataFrame:
    return (
        spark.read.parquet(path)
        .groupBy(F.col(col).cast(dtype).alias(col))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def trips_month_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Write conformed trips partitioned by pickup month; rows per partition."""
    rows = _accepted_conformed(spark, tables)
    path = write_partitioned(rows, f"{run_folder(spark, 'trips-by-month')}/trips", ["pickup_month"], mode="overwrite")
    return _partition_counts(spark, path, "pickup_month", "string")


def trips_cluster_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Write trips by pickup month, sorted by pickup then drop-off zone."""
    rows = _accepted_conformed(spark, tables)
    path = write_partitioned(
        rows,
        f"{run_folder(spark, 'trips-clustered')}/trips",
        ["pickup_month"],
        mode="overwrite",
        sort_cols=list(plan.TABLE_SORT),
    )
    return (
        spark.read.parquet(path)
        .groupBy(F.col("pickup_month").cast("string").alias("pickup_month"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def time_partition_layout(spark: SparkSession, tables: str, column: str = ops.PICKUP, grain: str = "day") -> DataFrame:
    """Write trips partitioned by the pickup day; rows per partition."""
    rows = ops.accepted(trip_rows(spark, tables)).withColumn("pickup_day", layout.time_grain(F.col(column), grain))
    path = write_partitioned(rows, f"{run_folder(spark, 'trips-by-day')}/trips", ["pickup_day"], mode="overwrite")
    return _partition_counts(spark, path, "pickup_day", "date")


def integer_range_partition(
    spark: SparkSession, tables: str, column: str = "PULocationID", start: int = 1, end: int = 251, step: int = 50
) -> DataFrame:
    """Write trips partitioned by integer-range bucket; rows per bucket."""
    rows = ops.accepted(trip_rows(spark, tables)).withColumn(
        "bucket", layout.integer_range_bucket(F.col(column), start, end, step)
    )
    path = write_partitioned(rows, f"{run_folder(spark, 'trips-by-range')}/trips", ["bucket"], mode="overwrite")
    return (
        spark.read.option("basePath", path)
        .schema(rows.schema)
        .parquet(path)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def ingestion_time_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Write trips partitioned by the UTC day their extract arrived."""
    rows = ops.accepted(trip_rows(spark, tables)).withColumn("ingest_day", layout.arrival_day(F.col("landed_at")))
    path = write_partitioned(rows, f"{run_folder(spark, 'trips-by-arrival')}/trips", ["ingest_day"], mode="overwrite")
    return _partition_counts(spark, path, "ingest_day", "date")


def trips_lake_landing(spark: SparkSession, tables: str, lake: str | None = None) -> DataFrame:
    """Land every accepted month in the lake (replacing the folders of the
    months landed) and report each source year and month folder."""
    trips = trip_rows(spark, tables)
    lake = lake or f"{run_folder(spark, 'trips-lake')}/lake"
    plan.land(trips, lake)
    per_file = plan.read_lake(spark, lake).groupBy("source_year", "source_month", "source_file").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return per_file.groupBy("source_year", "source_month").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("files")
    )


def trips_parquet_convert(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each accepted extract to its own Parquet output; report every file."""
    trips = trip_rows(spark, tables)
    out = f"{run_folder(spark, 'trips-converted')}/extracts"
    write_partitioned(ops.accepted(trips), out, ["source_file"], mode="overwrite")
    return trips.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).select(
        "source_file", ops.source_month().alias("source_month"), "rows", ops.is_accepted().alias("accepted")
    )


# Catalog namespace the runs register their trips tables in.
NAMESPACE = "lakeprep_runs"


def _ingest(spark: SparkSession, tables: str, months: Sequence[str], folder: str | None = None) -> str:
    """Ingest months under ``folder`` (a new one by default); returns the folder."""
    folder = folder or run_folder(spark, "trips-ingest")
    name = "trips_" + folder.rstrip("/").rsplit("-", 1)[-1]
    plan.ingest_months(trip_rows(spark, tables), schema_rows(spark, tables), folder, months, NAMESPACE, name)
    return folder


def _all_months(spark: SparkSession, tables: str) -> list[str]:
    rows = trip_rows(spark, tables).select(ops.source_month().alias("m")).where(F.col("m").isNotNull()).distinct()
    return sorted(r["m"] for r in rows.collect())


def trips_month_ingest(
    spark: SparkSession, tables: str, month: str = "2024-02", folder: str | None = None
) -> DataFrame:
    """Ingest one source month into the lake and trips table under
    ``folder`` (a new one by default) and return that month's table rows."""
    folder = _ingest(spark, tables, [month], folder)
    schema = plan.trips_schema(schema_rows(spark, tables))
    return plan.read_table_form(spark, f"{folder}/trips", schema).where(F.col("source_month") == month)


def trips_dynamic_overwrite(spark: SparkSession, tables: str, month: str = "2024-01") -> DataFrame:
    """Load every accepted month, reload ``month``, return the whole table."""
    folder = _ingest(spark, tables, _all_months(spark, tables))
    _ingest(spark, tables, [month], folder)
    schema = plan.trips_schema(schema_rows(spark, tables))
    return plan.read_table_form(spark, f"{folder}/trips", schema)


def trips_append_load(spark: SparkSession, tables: str, month: str = "2024-02") -> DataFrame:
    """The plain append load of one month's run; returns the appended rows."""
    path = f"{run_folder(spark, 'trips-append')}/trips"
    return plan.append_year_to_date(trip_rows(spark, tables), schema_rows(spark, tables), path, month)


def trips_pruned_read(spark: SparkSession, tables: str) -> DataFrame:
    """Build the trips table, then read one pickup week for two zones."""
    from lakeprep.plans.pruned import read_window

    folder = _ingest(spark, tables, _all_months(spark, tables))
    schema = plan.trips_schema(schema_rows(spark, tables))
    return read_window(spark, f"{folder}/trips", schema, "2024-01-01 00:00:00", "2024-01-08 00:00:00", [132, 138])


def trips_backfill_catchup(
    spark: SparkSession, tables: str, first: str = "2023-10", last: str = "2024-03"
) -> DataFrame:
    """Ingest every month of the range without a successful run."""
    from lakeprep.plans.backfill import catch_up

    folder = run_folder(spark, "trips-backfill")
    return catch_up(
        trip_rows(spark, tables),
        schema_rows(spark, tables),
        read_table(spark, tables, "ingest_runs"),
        folder,
        first,
        last,
    )


def trips_curated_load(spark: SparkSession, tables: str) -> DataFrame:
    """The trips table for analysts; impossible trips go to a quarantine table."""
    schema = plan.trips_schema(schema_rows(spark, tables))
    return curate_trips(trip_rows(spark, tables), zones(spark, tables), schema, run_folder(spark, "trips-curated"))


def trips_peak_in_progress(spark: SparkSession, tables: str) -> DataFrame:
    """The most trips under way at once in each hour."""
    return ops.peak_in_progress(trips_curated_load(spark, tables))


def trips_fare_estimate(spark: SparkSession, tables: str, month: str = "2024-03") -> DataFrame:
    """Fares quoted for the trips of ``month`` by a model of the months before."""
    return evaluate_month(spark, trips_curated_load(spark, tables), month, run_folder(spark, "fares"))
