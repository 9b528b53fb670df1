"""Quote a fare before the trip, from what like trips cost before.

The model is a small table: the median fare per rate code and distance. Where few
trips are alike, a wider group answers: first the whole mile of the rate code, then the mile, then all trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators.trips import PICKUP
from lakeprep.sinks.files import write_parquet

# Groups from narrow to wide: parts of a mile, whether the rate code counts, and the trips that a group needs.
GROUPS = ((2, True, 200), (1, True, 8), (1, False, 1), (0, False, 1))
MEDIAN_ACCURACY = 10_000
QUOTED = (PICKUP, "PULocationID", "DOLocationID", "trip_distance", "passenger_count", "VendorID", "RatecodeID", "fare_amount")
MODEL = "level int, rate long, distance long, fare double, trips long"


def _group(parts: int, by_rate: bool) -> tuple[Column, Column]:
    rate = F.coalesce("RatecodeID", F.lit(-1)) if by_rate else F.lit(0)
    return rate.cast("bigint").alias("rate"), F.floor(F.col("trip_distance") * parts).cast("bigint").alias("distance")


def train_fares(trips: DataFrame, path: str) -> None:
    """Learn fares from ``trips`` and write the model to ``path``."""
    levels = [F.struct(F.lit(level).alias("level"), *_group(parts, by_rate)) for level, (parts, by_rate, _) in enumerate(GROUPS)]
    grouped = trips.select("fare_amount", F.explode(F.array(*levels)).alias("group")).groupBy("group.level", "group.rate", "group.distance")
    model = grouped.agg(F.percentile_approx("fare_amount", 0.5, MEDIAN_ACCURACY).alias("fare"), F.count(F.lit(1)).alias("trips"))
    enough = F.array(*[F.lit(needed) for *_, needed in GROUPS])
    write_parquet(model.where(F.col("trips") >= F.get(enough, "level")), path)


def quote_fares(trips: DataFrame, path: str) -> DataFrame:
    """Add ``estimated_fare`` by the model at ``path``; 0 if it learned from no trips."""
    model = trips.sparkSession.read.schema(MODEL).parquet(path)
    quotes = []
    for level, (parts, by_rate, _) in enumerate(GROUPS):
        rate, distance = _group(parts, by_rate)
        fares = model.where(F.col("level") == level).select(F.col("rate").alias("_rate"), F.col("distance").alias("_distance"), F.col("fare").alias(f"_fare{level}"))
        trips = trips.join(fares, (rate == F.col("_rate")) & (distance == F.col("_distance")), "left").drop("_rate", "_distance")
        quotes.append(F.col(f"_fare{level}"))
    return trips.withColumn("estimated_fare", F.coalesce(*quotes, F.lit(0.0))).drop(*[f"_fare{level}" for level in range(len(GROUPS))])


def evaluate_month(spark: SparkSession, curated: DataFrame, month: str, out_dir: str) -> DataFrame:
    """Train on the trips picked up before ``month``, quote those of the month, and log the error.

    Trips without a finite fare above 0 are left out. Writes ``<out_dir>/model``, ``<out_dir>/quotes`` and
    appends the run's parameters and mean error to ``<out_dir>/runs``; returns the quotes.
    """
    fare = F.col("fare_amount")
    paid = curated.where((fare > 0) & (fare < float("inf"))).select(*QUOTED)
    start = F.timestamp_micros(F.unix_date(F.lit(f"{month}-01").cast("date")).cast("bigint") * 86_400_000_000)
    end = F.timestamp_micros(F.unix_date(F.add_months(F.lit(f"{month}-01").cast("date"), 1)).cast("bigint") * 86_400_000_000)
    train_fares(paid.where(F.col(PICKUP) < start), f"{out_dir}/model")
    quotes = quote_fares(paid.where((F.col(PICKUP) >= start) & (F.col(PICKUP) < end)), f"{out_dir}/model")
    stored = spark.read.schema(quotes.schema).parquet(write_parquet(quotes, f"{out_dir}/quotes"))
    error = F.avg(F.abs(F.col("estimated_fare") - fare)).alias("mean_abs_error")
    run = stored.agg(F.count(F.lit(1)).alias("trips"), error).select(F.lit(month).alias("test_month"), F.lit(str(GROUPS)).alias("groups"), "trips", "mean_abs_error", F.current_timestamp().alias("finished_at"))
    write_parquet(run, f"{out_dir}/runs", mode="append")
    return stored
