"""Tables fit for analysts: repeats gone, unusable rows set aside with reasons,
one spelling per name, and personal details left out.

Each job writes a curated table and, where rows can be unusable, a quarantine
table with the conditions they fail, so that every input row is in one of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.parsing import trim_ws
from lakeprep.operators import trips as trip_ops
from lakeprep.operators.metrics import product_key
from lakeprep.plans.employees import EMPLOYEE_FIELDS, quoted_split
from lakeprep.sinks.files import write_parquet

MOST_MILES = 100
UNKNOWN = "Unknown"
SALARY_TEXT = "^[0-9]{1,18}$"


def set_aside(rows: DataFrame, conditions: Mapping[str, Column], out_dir: str) -> DataFrame:
    """Write the rows that fail a condition to ``<out_dir>/quarantine``, with the
    names of those they fail as ``failed``; returns the usable rows.

    A condition that is null fails. The rows are worked out once and stored.
    """
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in conditions.items()]))
    spark = rows.sparkSession
    checked = rows.withColumn("failed", failed)
    stored = spark.read.schema(checked.schema).parquet(write_parquet(checked, f"{out_dir}/checked"))
    write_parquet(stored.where(F.size("failed") > 0), f"{out_dir}/quarantine")
    return stored.where(F.size("failed") == 0).drop("failed")


def curate_trips(trips: DataFrame, zones: DataFrame, schema: Sequence[tuple[str, str]], out_dir: str) -> DataFrame:
    """Each distinct trip of the accepted extracts once, with the names of its zones.

    A trip is usable if it ends after it starts and its distance is above 0 and
    at most 100 miles. Writes ``<out_dir>/trips`` and returns it.
    """
    spark = trips.sparkSession
    conditions = {
        "ends_after_start": trip_ops.duration_micros() > 0,
        "distance_above_zero": F.col("trip_distance") > 0,
        "distance_at_most_100": F.col("trip_distance") <= MOST_MILES,
    }
    usable = set_aside(trip_ops.dedup_rows(trips), conditions, out_dir)
    timed = usable.withColumn("duration_minutes", trip_ops.duration_micros() / trip_ops.MICROS_PER_MINUTE)
    for end, zone in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        names = zones.select(F.col("LocationID").alias(zone), F.col("Borough").alias(f"{end}_borough"), F.col("Zone").alias(f"{end}_zone"))
        timed = timed.join(names, zone, "left")
    texts = ("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")
    columns = [*schema, *((name, "string") for name in texts), ("duration_minutes", "double"), ("source_file", "string")]
    curated = trip_ops.conform(spark, timed, columns)
    return spark.read.schema(curated.schema).parquet(write_parquet(curated, f"{out_dir}/trips"))


def _commonest(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """The most frequent non-null ``value`` per key, ties to the smallest text."""
    counts = rows.select(key, value.alias(name)).where(F.col(name).isNotNull()).groupBy(key, name).agg(F.count(F.lit(1)).alias("rows"))
    best = F.min(F.struct((-F.col("rows")).alias("fewer"), name))[name]
    return counts.groupBy(key).agg(best.alias(f"main_{name}"))


def curate_sales(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Usable sales with one name and category per product and one city per store.

    A sale is usable if it has a transaction_id, a date and a price above 0. The
    commonest spelling wins; ``Unknown`` is a store's city only if it has no other.
    Sales without a known product or store keep their own category or city. Writes ``<out_dir>/sales`` and returns it.
    """
    conditions = {
        "has_transaction_id": F.col("transaction_id").isNotNull(),
        "has_date": F.col("sale_date").isNotNull(),
        "price_above_zero": F.col("price_per_unit") > 0,
    }
    usable = set_aside(cleaned.withColumn("product_key", product_key()), conditions, out_dir)
    names = _commonest(usable, "product_key", trim_ws(F.col("product")), "product")
    categories = _commonest(usable.where(~F.col("product_key").isin("", UNKNOWN.lower())), "product_key", F.col("category"), "category")
    cities = _commonest(usable.where(F.col("store_id") != UNKNOWN), "store_id", F.nullif("city", F.lit(UNKNOWN)), "city")
    joined = usable.join(names, "product_key", "left").join(categories, "product_key", "left").join(cities, "store_id", "left")
    own_category = F.col("product_key").isin("", UNKNOWN.lower())
    curated = joined.select(
        "transaction_id",
        "sale_date",
        F.col("main_product").alias("product"),
        F.when(own_category, F.col("category")).otherwise(F.col("main_category")).alias("category"),
        "store_id",
        F.when(F.col("store_id") == UNKNOWN, F.col("city")).otherwise(F.coalesce("main_city", F.lit(UNKNOWN))).alias("city"),
        "sales_rep",
        "quantity",
        "price_per_unit",
        "total_amount",
    )
    return cleaned.sparkSession.read.schema(curated.schema).parquet(write_parquet(curated, f"{out_dir}/sales"))


def deidentify_employees(lines: DataFrame, secret: str, path: str) -> DataFrame:
    """One row per person with job, department and salary, and no way back to the person.

    A person is an email address without regard to case and outer spaces; the latest line counts.
    ``person_id`` is its digest with ``secret``, so that the same person has the same id in every load and
    nobody without the secret can test an address. Lines without an address stay, each by itself.
    Nothing else of a person is written, not even in between.
    """
    field = {name: F.get("_fields", F.lit(i)) for i, name in enumerate(EMPLOYEE_FIELDS)}
    salary = F.when(field["salary"].rlike(SALARY_TEXT), field["salary"].try_cast("bigint")).alias("salary")
    person = F.nullif(F.lower(trim_ws(field["email"])), F.lit("")).alias("person")
    rows = quoted_split(lines).select("landed_at", "file_name", "line_no", person, field["job_title"].alias("job_title"), field["department"].alias("department"), salary)
    kept = ("job_title", "department", "salary")
    latest = rows.where("person IS NOT NULL").groupBy("person").agg(F.max(F.struct("landed_at", "file_name", "line_no", *kept)).alias("latest"))
    known = latest.select(F.sha2(F.concat(F.lit(secret), "person"), 256).alias("person_id"), *[f"latest.{name}" for name in kept])
    unknown = rows.where("person IS NULL").select(F.lit(None).cast("string").alias("person_id"), *kept)
    table = known.unionByName(unknown)
    return lines.sparkSession.read.schema(table.schema).parquet(write_parquet(table, path))
