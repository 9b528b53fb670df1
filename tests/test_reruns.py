"""Reruns and restarts leave tables as a single run would."""

import oracle
from lakeprep.jobs import retail, retail_sql, trips, trips_sql
from lakeprep.plans import trips as trip_plan
from lakeprep.session import read_table, run_folder


def test_month_ingest_rerun_replaces_the_month(spark, sf001):
    folder = run_folder(spark, "test-ingest")
    first = oracle.spark_rows(trips.trips_month_ingest(spark, sf001, "2024-02", folder))
    trips.trips_month_ingest(spark, sf001, "2024-01", folder)
    again = trips.trips_month_ingest(spark, sf001, "2024-02", folder)
    assert oracle.diff(oracle.spark_rows(again), first) == ""
    schema = trip_plan.trips_schema(read_table(spark, sf001, "declared_fields"))
    table = trip_plan.read_table_form(spark, f"{folder}/trips", schema)
    months = {r["source_month"] for r in table.select("source_month").distinct().collect()}
    assert months == {"2024-01", "2024-02"}
    _, expected = oracle.duckdb_rows(sf001, trips_sql.TRIPS_MONTH_INGEST)
    assert oracle.diff(first, expected) == ""


def test_lake_landing_again_replaces_the_month(spark, sf001):
    lake = f"{run_folder(spark, 'test-lake')}/lake"
    once = oracle.spark_rows(trips.trips_lake_landing(spark, sf001, lake))
    trip_plan.land(trips.trip_rows(spark, sf001), lake, ["2024-01"])
    twice = oracle.spark_rows(trips.trips_lake_landing(spark, sf001, lake))
    assert oracle.diff(once, twice) == ""


def test_backfill_restart_loads_each_month_once(spark, sf001):
    from lakeprep.plans.backfill import catch_up

    folder = run_folder(spark, "test-backfill")
    args = (
        trips.trip_rows(spark, sf001),
        trips.schema_rows(spark, sf001),
        read_table(spark, sf001, "ingest_runs"),
        folder,
    )
    part = catch_up(*args, "2023-10", "2024-01")
    assert {r["source_month"] for r in part.select("source_month").distinct().collect()} == {"2024-01"}
    rest = catch_up(*args, "2023-10", "2024-03")
    assert {r["source_month"] for r in rest.select("source_month").distinct().collect()} == {"2024-03"}
    assert catch_up(*args, "2023-10", "2024-03").count() == 0
    schema = trip_plan.trips_schema(read_table(spark, sf001, "declared_fields"))
    table = trip_plan.read_table_form(spark, f"{folder}/trips", schema)
    _, expected = oracle.duckdb_rows(sf001, trips_sql.TRIPS_BACKFILL_CATCHUP)
    assert oracle.diff(oracle.spark_rows(table), expected) == ""


def test_month_rebuild_is_idempotent_and_leaves_other_months(spark, sf001):
    from lakeprep.plans.backfill import rebuild_sales_months

    path = f"{run_folder(spark, 'test-rebuild')}/cleaned"
    lines = retail.sale_lines(spark, sf001)
    rebuild_sales_months(lines, path, None, None)
    before = oracle.spark_rows(spark.read.parquet(path))
    rebuild_sales_months(lines, path, "2024-01", "2024-02")
    rebuild_sales_months(lines, path, "2024-01", "2024-02")
    after = oracle.spark_rows(spark.read.parquet(path))
    assert oracle.diff(before, after) == ""
    assert len(after) == len(oracle.duckdb_rows(sf001, retail_sql.CLEANED_SALES)[1])


def test_incremental_merge_rerun_is_stable(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from lakeprep.plans.incremental import DailyRevenueStore

    lines = retail.sale_lines(spark, sf001)
    cut = F.lit(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    store = DailyRevenueStore(spark, run_folder(spark, "test-incremental"))
    store.merge(lines.where(F.col("landed_at") < cut), tag="old")
    store.merge(lines.where(F.col("landed_at") >= cut), tag="new")
    once = oracle.spark_rows(store.daily_revenue())
    store.merge(lines.where(F.col("landed_at") >= cut), tag="new")
    assert oracle.diff(oracle.spark_rows(store.daily_revenue()), once) == ""
    _, expected = oracle.duckdb_rows(sf001, retail_sql.DAILY_REVENUE)
    assert oracle.diff(once, expected) == ""


def test_ingest_reports_rejected_extracts(spark, sf001):
    folder = run_folder(spark, "test-rejected")
    result = trip_plan.ingest_months(
        trips.trip_rows(spark, sf001), trips.schema_rows(spark, sf001), folder, ["2024-02"], "lakeprep_test", "trips_rejected"
    )
    _, expected = oracle.duckdb_rows(
        sf001,
        f"SELECT DISTINCT source_file, {trips_sql.SOURCE_MONTH} FROM trip_records "
        f"WHERE NOT {trips_sql.ACCEPTED} AND {trips_sql.SOURCE_MONTH} = '2024-02'",
    )
    rejected = spark.read.parquet(result.rejected_path).select("source_file", "source_month")
    assert sorted(oracle.spark_rows(rejected)) == sorted(expected) and expected


def test_ingest_registers_catalog_table(spark, sf001):
    folder = run_folder(spark, "test-catalog")
    trip_plan.ingest_months(
        trips.trip_rows(spark, sf001), trips.schema_rows(spark, sf001), folder, ["2024-01"],
        namespace="lakeprep_test", table="trips_cat",
    )
    assert spark.catalog.databaseExists("lakeprep_test")
    n = spark.table("lakeprep_test.trips_cat").where("source_month = '2024-01'").count()
    assert n == spark.read.parquet(f"{folder}/trips").count() and n > 0
    other = run_folder(spark, "test-catalog")
    trip_plan.ingest_months(
        trips.trip_rows(spark, sf001), trips.schema_rows(spark, sf001), other, ["2024-02"],
        namespace="lakeprep_test", table="trips_cat",
    )
    months = {r[0] for r in spark.table("lakeprep_test.trips_cat").select("source_month").distinct().collect()}
    assert months == {"2024-02"}
    assert spark.read.parquet(f"{folder}/trips").count() == n
