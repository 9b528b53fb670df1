"""Taxi-trip extracts: acceptance, schema conformance and reports.

Rows arrive as landed from monthly CSV extracts, each row naming its
``source_file`` (``yellow_tripdata_YYYY-MM_NNNN`` plus an extension). Only
extracts whose name ends with ``.csv`` or ``.csv.gz`` are accepted; aborted
uploads and other names are reported and load nothing.

Reports are grouped aggregations with map-side combine, so a hot pickup zone
(an airport holds about a tenth of all trips) is pre-aggregated in every task
before the shuffle. Top-k reports filter a ``rank()`` window, which Spark
plans as a per-partition group limit ahead of the final exchange. Zone names
come from a small fixed lookup that is broadcast after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions.money import SUM_TYPE, exact_avg, exact_sum
from lakeprep.operators.schema import convert
from lakeprep.session import wall_clock_as_utc, wall_clock_micros, wall_clock_month

ACCEPTED_SUFFIXES = (".csv", ".csv.gz")
SOURCE_MONTH_PATTERN = r"yellow_tripdata_([0-9]{4}-[0-9]{2})"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
UNKNOWN_ZONES = (264, 265)
# A lookup side is broadcast only when it has at most this many rows.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def is_accepted(file_col: str = "source_file") -> Column:
    """True for extracts named ``*.csv`` or ``*.csv.gz`` (case-sensitive)."""
    c = F.col(file_col)
    return c.endswith(ACCEPTED_SUFFIXES[0]) | c.endswith(ACCEPTED_SUFFIXES[1])


def source_month(file_col: str = "source_file") -> Column:
    """The 'yyyy-MM' after 'yellow_tripdata_' in the extract name, else NULL."""
    m = F.regexp_extract(F.col(file_col), SOURCE_MONTH_PATTERN, 1)
    return F.when(m != "", m)


def pickup_month(col: str = PICKUP) -> Column:
    """The pickup wall clock as 'yyyy-MM'."""
    return wall_clock_month(F.col(col))


def accepted(trips: DataFrame) -> DataFrame:
    """Rows of accepted extracts, repeats kept."""
    return trips.where(is_accepted())


def with_source_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn("source_month", source_month())


def duration_micros() -> Column:
    """Dropoff minus pickup in microseconds, on the wall clock."""
    return wall_clock_micros(F.col(DROPOFF)) - wall_clock_micros(F.col(PICKUP))


def conform(spark: SparkSession, trips: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Force rows onto a declared schema, in declared order.

    Whole-number doubles become bigint (fractions and non-finite values give
    NULL); wall-clock timestamps are read as UTC so the written clock time is
    kept; undeclared columns are dropped.
    """
    types = {f.name: f.dataType for f in trips.schema.fields}
    cols = []
    for name, target in schema:
        if name not in types:
            raise ValueError(f"declared column {name!r} missing from trips")
        c = F.col(name)
        if target == "timestamp" and types[name].simpleString() == "timestamp_ntz":
            cols.append(wall_clock_as_utc(spark, c).alias(name))
        else:
            cols.append(convert(c, types[name], target).alias(name))
    return trips.select(*cols)


def monthly_zone_revenue(trips: DataFrame) -> DataFrame:
    return accepted(trips).groupBy(pickup_month().alias("pickup_month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("fare_amount").alias("fare_sum"),
        exact_sum("total_amount").alias("total_sum"),
        exact_avg("trip_distance").alias("avg_distance"),
    )


def top_pickup_zones(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` busiest pickup zones per month, ties at the boundary kept."""
    counts = accepted(trips).groupBy(pickup_month().alias("pickup_month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )
    w = Window.partitionBy("pickup_month").orderBy(F.col("trips").desc())
    ranked = counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top_n)
    z = zones.select(F.col("LocationID").alias("PULocationID"), "Zone", "Borough")
    return ranked.join(z, "PULocationID", "left").select(
        "pickup_month", "PULocationID", "Zone", "Borough", "trips", F.col("rank").cast("int")
    )


def daily_counts(trips: DataFrame) -> DataFrame:
    return (
        accepted(trips)
        .groupBy(F.to_date(F.col(PICKUP)).alias("pickup_day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            exact_sum("passenger_count").cast("bigint").alias("passengers"),
            exact_sum("total_amount").alias("_total"),
        )
        .select(
            "pickup_day",
            "trips",
            "passengers",
            F.col("_total").cast("double").alias("total_sum"),
            (F.col("_total").cast("double") / F.col("trips")).alias("avg_total"),
        )
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean duration by (weekday 1 = Monday .. 7, hour)."""
    d = duration_micros()
    positive = F.when(d > 0, d)
    return (
        accepted(trips)
        .groupBy(
            (F.weekday(F.col(PICKUP)) + 1).cast("int").alias("weekday"),
            F.hour(F.col(PICKUP)).cast("int").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(positive).alias("_micros"),
            F.count(positive).alias("_n"),
        )
        .select(
            "weekday",
            "hour",
            "trips",
            F.when(F.col("_n") > 0, F.col("_micros") / F.col("_n") / MICROS_PER_MINUTE).alias("avg_minutes"),
        )
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue between pickup and drop-off boroughs.

    Trips are first aggregated per zone pair, so the borough lookup joins a
    table of at most one row per pair instead of every trip.
    """
    pairs = accepted(trips).groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum("total_amount").alias("_total")
    )
    z = zones.select("LocationID", "Borough")
    pu = z.select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("pu_borough"))
    do = z.select(F.col("LocationID").alias("DOLocationID"), F.col("Borough").alias("do_borough"))
    joined = pairs.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
    return joined.groupBy("pu_borough", "do_borough").agg(
        F.sum("_n").cast("bigint").alias("trips"), exact_sum("_total").alias("total_sum")
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    per = accepted(trips).groupBy(pickup_month().alias("pickup_month"), "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("total_sum")
    )
    month_total = F.sum("trips").over(Window.partitionBy("pickup_month"))
    return per.select(
        "pickup_month", "payment_type", "trips", (F.col("trips") / month_total).alias("share"), "total_sum"
    )


def tip_rate_by_zone(trips: DataFrame) -> DataFrame:
    card = accepted(trips).where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    return card.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("tip_amount").alias("tip_sum"),
        exact_sum("fare_amount").alias("fare_sum"),
    ).withColumn("tip_rate", F.col("tip_sum") / F.col("fare_sum"))


def duration_speed_stats(trips: DataFrame, max_miles: float = 100.0) -> DataFrame:
    """Mean duration and speed per pickup month over plausible trips."""
    d = duration_micros()
    ok = (d > 0) & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= max_miles)
    agg = (
        accepted(trips)
        .groupBy(pickup_month().alias("pickup_month"))
        .agg(
            F.count(F.when(ok, 1)).alias("trips"),
            F.sum(F.when(ok, d)).alias("_micros"),
            exact_sum(F.when(ok, F.col("trip_distance"))).alias("_miles"),
            F.count(F.when(~ok, 1)).alias("excluded"),
        )
        .where(F.col("trips") > 0)
    )
    return agg.select(
        "pickup_month",
        "trips",
        (F.col("_micros") / F.col("trips") / MICROS_PER_MINUTE).alias("avg_minutes"),
        (F.col("_miles").cast("double") / (F.col("_micros") / MICROS_PER_HOUR)).alias("avg_mph"),
        "excluded",
    )


def top_routes(trips: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` most frequent (pickup, drop-off) zone pairs, ties kept."""
    pairs = accepted(trips).groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), exact_avg("total_amount").alias("avg_total")
    )
    w = Window.orderBy(F.col("trips").desc())
    return pairs.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top_n)


def zone_pair_daily(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup day and zone pair."""
    return accepted(trips).groupBy(
        F.to_date(F.col(PICKUP)).alias("pickup_day"), "PULocationID", "DOLocationID"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").alias("total_sum"),
        exact_avg("trip_distance").alias("avg_distance"),
    )


def vendor_monthly(trips: DataFrame) -> DataFrame:
    return accepted(trips).groupBy(pickup_month().alias("pickup_month"), "VendorID").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("total_amount").alias("total_sum"),
        exact_avg("trip_distance").alias("avg_distance"),
    )


def fare_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of total_amount per month.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches across tasks; each result is a value of the group within
    1/``accuracy`` of the exact rank.
    """
    return (
        accepted(trips)
        .groupBy(pickup_month().alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx("total_amount", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("pickup_month", "trips", F.col("_q")[0].alias("p50_total"), F.col("_q")[1].alias("p90_total"))
    )


def distinct_routes_estimate(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    route = F.col("PULocationID") * F.lit(1_000_000) + F.col("DOLocationID")
    return accepted(trips).groupBy(pickup_month().alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(route, rsd=rsd).cast("double").alias("routes_est"),
    )


def stray_rows(trips: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from their extract's month."""
    tagged = accepted(trips).select(source_month().alias("source_month"), pickup_month().alias("pickup_month"))
    return (
        tagged.where(~F.col("source_month").eqNullSafe(F.col("pickup_month")))
        .groupBy("source_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def exact_duplicates(trips: DataFrame) -> DataFrame:
    """Per extract, rows, distinct rows and surplus copies, where any."""
    copies = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_file = copies.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_file.withColumn("surplus", F.col("rows") - F.col("distinct_rows")).where(F.col("surplus") > 0)


def dedup_rows(trips: DataFrame) -> DataFrame:
    """Each distinct row of the accepted extracts once (NULLs equal)."""
    return accepted(trips).distinct()


QUALITY_RULES = (
    "stray_month",
    "ends_before_start",
    "zero_duration",
    "zero_distance",
    "long_distance",
    "negative_total",
    "total_mismatch",
    "unknown_zone",
    "no_vendor",
)
# Components that add up to total_amount; NULL counts as 0.
TOTAL_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def quality_report(trips: DataFrame, zones: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows failing each rule per accepted source month; every rule is listed."""
    known = zones.select("LocationID").where(~F.col("LocationID").isin(*UNKNOWN_ZONES)).distinct()
    pu = known.select(F.col("LocationID").alias("PULocationID"), F.lit(True).alias("_pu_known"))
    do = known.select(F.col("LocationID").alias("DOLocationID"), F.lit(True).alias("_do_known"))
    rows = (
        accepted(trips)
        .join(pu, "PULocationID", "left")
        .join(do, "DOLocationID", "left")
        .withColumn("source_month", source_month())
    )
    d = duration_micros()
    parts = sum(
        (F.coalesce(F.col(c).cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)) for c in TOTAL_COMPONENTS[1:]),
        F.coalesce(F.col(TOTAL_COMPONENTS[0]).cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)),
    )
    mismatch = F.abs(F.col("total_amount").cast(SUM_TYPE) - parts) > F.lit(tolerance).cast(SUM_TYPE)
    checks = {
        "stray_month": ~F.col("source_month").eqNullSafe(pickup_month()),
        "ends_before_start": d < 0,
        "zero_duration": d == 0,
        "zero_distance": F.col("trip_distance") <= 0,
        "long_distance": F.col("trip_distance") > 1000,
        "negative_total": F.col("total_amount") < 0,
        "total_mismatch": mismatch,
        "unknown_zone": F.col("_pu_known").isNull() | F.col("_do_known").isNull(),
        "no_vendor": F.col("VendorID").isNull(),
    }
    per_month = rows.groupBy("source_month").agg(
        *[F.count(F.when(checks[r], 1)).alias(r) for r in QUALITY_RULES]
    )
    return per_month.unpivot("source_month", list(QUALITY_RULES), "rule", "rows")


def file_profile(trips: DataFrame) -> DataFrame:
    """Rows, non-null counts and null share per (extract, column)."""
    cols = trips.columns
    per_file = trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)]
    )
    long = per_file.select(
        "source_file",
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn_{i}").alias("non_null")) for i, c in enumerate(cols)])
        ).alias("_c"),
    )
    return long.select(
        "source_file",
        F.col("_c.column_name").alias("column_name"),
        F.col("_rows").alias("rows"),
        F.col("_c.non_null").alias("non_null"),
        ((F.col("_rows") - F.col("_c.non_null")) / F.col("_rows")).alias("null_share"),
    )


def scheduled_landing(month_col: Column) -> Column:
    """06:00 UTC on the 2nd day of the month after a 'yyyy-MM' month."""
    first_next = F.add_months(F.try_to_date(F.concat(month_col, F.lit("-01")), "yyyy-MM-dd"), 1)
    day = F.unix_date(F.date_add(first_next, 1)).cast("bigint")
    return F.timestamp_micros(day * F.lit(86_400_000_000) + F.lit(6 * MICROS_PER_HOUR))


def late_extracts(trips: DataFrame, grace_hours: int = 24) -> DataFrame:
    """Extracts whose first row landed more than ``grace_hours`` after schedule."""
    per_file = trips.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")
    ).withColumn("source_month", source_month())
    sched = scheduled_landing(F.col("source_month"))
    late_micros = F.unix_micros(F.col("landed_at")) - F.unix_micros(sched)
    return per_file.where(late_micros > grace_hours * MICROS_PER_HOUR).select(
        "source_file",
        "source_month",
        "landed_at",
        F.floor(late_micros / F.lit(86_400_000_000)).cast("int").alias("days_late"),
        "rows",
    )


def month_inventory(trips: DataFrame, runs: DataFrame) -> DataFrame:
    """Per source month: accepted and rejected extracts, rows, landing span,
    and whether a successful run exists.

    Rows are first reduced to one row per extract (combined map-side), so
    the per-month counts of distinct files work on a table of file names.
    """
    per_file = (
        trips.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min("landed_at").alias("_first"),
            F.max("landed_at").alias("_last"),
        )
        .withColumn("source_month", source_month())
        .where(F.col("source_month").isNotNull())
    )
    ok = is_accepted()
    landed = per_file.groupBy("source_month").agg(
        F.count(F.when(ok, 1)).alias("accepted_files"),
        F.count(F.when(~ok, 1)).alias("rejected_files"),
        F.coalesce(F.sum(F.when(ok, F.col("_rows"))), F.lit(0)).alias("rows"),
        F.min("_first").alias("first_landed_at"),
        F.max("_last").alias("last_landed_at"),
    )
    done = runs.groupBy(F.col("logical_month").alias("source_month")).agg(
        F.max(F.col("state") == "success").alias("done")
    )
    return landed.join(done, "source_month", "full").select(
        "source_month",
        F.coalesce("accepted_files", F.lit(0)).cast("bigint").alias("accepted_files"),
        F.coalesce("rejected_files", F.lit(0)).cast("bigint").alias("rejected_files"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "first_landed_at",
        "last_landed_at",
        F.coalesce("done", F.lit(False)).alias("done"),
    )


def peak_in_progress(trips: DataFrame) -> DataFrame:
    """The most trips under way at one instant of each hour in which a trip begins.

    ``trips`` are curated trips, with their times as instants. A trip is under way
    from its pickup up to, but not at, its dropoff. Starts and ends are first added up per instant.
    How many trips an hour begins with comes from the hours' totals, one row an hour; the
    rest is worked out hour by hour.
    """
    hour = F.timestamp_micros(F.floor(F.unix_micros("at") / MICROS_PER_HOUR) * MICROS_PER_HOUR)
    changes = trips.select(F.explode(F.array(F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change")), F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change")))).alias("c")).select("c.*")
    starts = F.count(F.when(F.col("change") > 0, 1)).alias("started")
    instants = changes.groupBy("at").agg(F.sum("change").alias("change"), starts).withColumn("pickup_hour", hour)
    earlier = Window.orderBy("pickup_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("pickup_hour").agg(F.sum("change").alias("net"), F.sum("started").alias("trips_started"))
    hours = hours.withColumn("before", F.coalesce(F.sum("net").over(earlier), F.lit(0))).where("trips_started > 0")
    # The hour's first instant counts even if nothing changes then.
    opened = hours.select(F.col("pickup_hour").alias("at"), F.col("before").alias("change"), "pickup_hour")
    steps = instants.join(hours.select("pickup_hour"), "pickup_hour", "left_semi").select("at", "change", "pickup_hour").unionByName(opened)
    merged = steps.groupBy("pickup_hour", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("pickup_hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = merged.select("pickup_hour", "at", F.sum("change").over(so_far).alias("under_way"))
    peaks = levels.groupBy("pickup_hour").agg(F.min(F.struct((-F.col("under_way")).alias("fewer"), "at")).alias("peak"))
    return hours.join(peaks, "pickup_hour").select("pickup_hour", "trips_started", (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.at").alias("peak_at"))
