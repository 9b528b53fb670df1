"""Physical plans: pruning, pushdown, map-side aggregation, group limits."""

from lakeprep.jobs import employees, trips
from lakeprep.operators import trips as ops
from lakeprep.plans import trips as trip_plan
from lakeprep.plans.pruned import read_window, window_months
from lakeprep.session import run_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_months():
    assert window_months("2024-01-01 00:00:00", "2024-01-08 00:00:00") == ["2024-01"]
    assert window_months("2023-12-30 00:00:00", "2024-02-01 00:00:00") == ["2023-12", "2024-01"]


def test_pruned_read_prunes_partitions_and_pushes_filters(spark, sf001):
    folder = run_folder(spark, "test-pruned")
    trip_plan.ingest_months(
        trips.trip_rows(spark, sf001), trips.schema_rows(spark, sf001), folder, ["2023-12", "2024-01", "2024-02"], "lakeprep_test", "trips_plans"
    )
    schema = trip_plan.trips_schema(trips.schema_rows(spark, sf001))
    df = read_window(spark, f"{folder}/trips", schema, "2024-01-01 00:00:00", "2024-01-08 00:00:00", [132, 138])
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [" in plan and "pickup_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "PULocationID" in pushed and "tpep_pickup_datetime" in pushed
    assert "2024-01" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_clustered_files_cover_narrow_zone_ranges(spark, sf001):
    import pyarrow.parquet as pq

    folder = run_folder(spark, "test-cluster")
    trip_plan.ingest_months(
        trips.trip_rows(spark, sf001), trips.schema_rows(spark, sf001), folder, ["2024-01"], "lakeprep_test", "trips_plans"
    )
    files = spark.read.parquet(f"{folder}/trips").inputFiles()
    for f in files:
        pf = pq.ParquetFile(f.replace("file://", "").replace("file:", ""))
        zones = pf.read(columns=["PULocationID", "DOLocationID"]).to_pandas()
        pairs = list(zip(zones.PULocationID, zones.DOLocationID))
        assert pairs == sorted(pairs)
        stats = pf.metadata.row_group(0).column(pf.schema_arrow.names.index("PULocationID")).statistics
        assert stats is not None and stats.has_min_max


def test_top_k_uses_group_limit_and_broadcast_lookup(spark, sf001):
    plan = _plan(ops.top_pickup_zones(trips.trip_rows(spark, sf001), trips.zones(spark, sf001)))
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    plan = _plan(ops.top_routes(trips.trip_rows(spark, sf001)))
    assert "WindowGroupLimit" in plan


def test_reports_prune_columns_and_aggregate_map_side(spark, sf001):
    df = ops.monthly_zone_revenue(trips.trip_rows(spark, sf001))
    plan = _plan(df)
    read_schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "airport_fee" not in read_schema and "tip_amount" not in read_schema
    assert "partial_sum" in plan or "partial_count" in plan


def test_employee_loads_use_no_python(spark, sf001):
    for df in (
        employees.employees_line_load(spark, sf001),
        employees.employees_quoted_load(spark, sf001),
        employees.employee_record_json(spark, sf001),
    ):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_wall_clock_helpers_ignore_session_time_zone(spark):
    from pyspark.sql import functions as F

    from lakeprep.session import wall_clock_as_utc, wall_clock_hour, wall_clock_micros, wall_clock_month

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist in New York; the wall clock must survive anyway.
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:15.123456' AS t")
        r = df.select(
            wall_clock_micros(F.col("t")).alias("m"),
            F.unix_micros(wall_clock_as_utc(spark, F.col("t"))).alias("u"),
            wall_clock_month(F.col("t")).alias("mo"),
            wall_clock_hour(F.col("t")).cast("string").alias("h"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r["m"] == 1710037815123456 == r["u"]
    assert r["mo"] == "2024-03" and r["h"] == "2024-03-10 02:00:00"


def test_hot_sort_key_is_split_over_tasks(spark):
    from pyspark.sql import functions as F

    from lakeprep.sinks.files import sorted_ranges

    # A third of the rows share one key; the others spread over many keys.
    hot = spark.range(30_000).select(F.lit(132).alias("zone"), F.col("id"))
    rest = spark.range(60_000).select((F.col("id") % 200).alias("zone"), F.col("id"))
    # Tiny inputs are merged into one partition by adaptive execution; turn
    # that off to see how the rows are split.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = sorted_ranges(hot.unionByName(rest), ["zone"])
        tagged = df.withColumn("p", F.spark_partition_id())
        sizes = tagged.groupBy("p").count().collect()
        hot_parts = tagged.where("zone = 132").select("p").distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert hot_parts > 1
    assert max(r["count"] for r in sizes) < 30_000
