"""Trip runs against independent DuckDB formulations over the same tables."""

import math

import pytest

import oracle
from lakeprep.jobs import trips, trips_sql

NAMES = [
    "declared_schema_check", "trips_monthly_zone_revenue", "trips_top_pickup_zones",
    "trips_daily_counts", "trips_hourly_profile", "trips_borough_flows", "trips_payment_mix",
    "trips_tip_rate_by_zone", "trips_duration_speed_stats", "trips_top_routes",
    "trips_vendor_monthly", "trips_stray_rows", "trips_exact_duplicates", "trips_dedup_rows",
    "trips_quality_report", "trips_file_profile", "trips_late_extracts", "trips_month_inventory",
    "trips_schema_conform", "trips_period_scan", "trips_year_scan", "trips_month_partition",
    "trips_cluster_layout", "time_partition_layout", "integer_range_partition",
    "ingestion_time_partition", "trips_lake_landing", "trips_parquet_convert",
    "trips_month_ingest", "trips_dynamic_overwrite", "trips_append_load", "trips_pruned_read",
    "trips_backfill_catchup", "trips_zone_pair_daily",
    "trips_curated_load", "trips_peak_in_progress",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    df = getattr(trips, name)(spark, folder)
    cols, expected = oracle.duckdb_rows(folder, getattr(trips_sql, name.upper()))
    assert df.columns == cols
    assert oracle.diff(oracle.spark_rows(df), expected) == ""


def _month_totals(folder):
    _, rows = oracle.duckdb_rows(
        folder,
        f"SELECT {trips_sql.PICKUP_MONTH}, list(total_amount ORDER BY total_amount), "
        f"count(DISTINCT PULocationID * 1000000 + DOLocationID) FROM {trips_sql.ACC} GROUP BY 1",
    )
    return {m: (vals, routes) for m, vals, routes in rows}


def test_fare_quantiles_are_values_near_the_exact_rank(spark, sf001):
    exact = _month_totals(sf001)
    got = trips.trips_fare_quantiles(spark, sf001).collect()
    assert {r["pickup_month"] for r in got} == set(exact)
    for r in got:
        vals, _ = exact[r["pickup_month"]]
        n = len(vals)
        assert r["trips"] == n
        for q, v in ((0.5, r["p50_total"]), (0.9, r["p90_total"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, "quantile must be a value of the month"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_distinct_routes_estimate_within_five_percent(spark, sf001):
    exact = _month_totals(sf001)
    for r in trips.trips_distinct_routes_approx(spark, sf001).collect():
        vals, routes = exact[r["pickup_month"]]
        assert r["trips"] == len(vals)
        assert abs(r["routes_est"] - routes) <= 0.05 * routes
