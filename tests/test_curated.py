"""Curated tables, invalid JSON lines and fare quotes."""

import datetime as dt
import hashlib
import statistics

import pytest
from pyspark.sql import functions as F

import oracle
from lakeprep.jobs import employees, employees_sql, trips
from lakeprep.plans import curated, fares
from lakeprep.plans import retail as retail_plan
from lakeprep.session import read_table, run_folder
from lakeprep.sources.json_lines import classify_lines

# Each line, what kind it is, and the place and quantity of its records.
LINES = [
    ('{"quantity":1},"x":2', "malformed", []),
    ('{"quantity":1}] , [{"quantity":1}', "malformed", []),
    ('[{"quantity":9}] junk', "malformed", []),
    ('[{"quantity":9}],[1]', "malformed", []),
    ('[{"quantity":3},null]', "json", [(0, 3)]),
    ('[1,{"quantity":4},"{x",[{"quantity":5}]]', "json", [(1, 4)]),
    ("[]", "json", []),
    ("[1,2]", "json", []),
    ("{}", "json", [(0, None)]),
    ('  {"quantity": "3.0"} \r', "json", [(0, 3)]),
    ('{"quantity":1e2}', "json", [(0, None)]),
    ('{"note":"at: 1e2, or \\"2e3\\"","quantity":7,"price_per_unit":-2.5E+1}', "json", [(0, 7)]),
    ('{"quantity":7', "malformed", []),
    ("7", "malformed", []),
    ("\t ", "blank", []),
]


def test_lines_that_only_look_like_json(spark):
    landed = dt.datetime(2024, 1, 1)
    rows = [("a", i, landed, line) for i, (line, _, _) in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, landed_at timestamp, record string")
    kinds = [r[0] for r in classify_lines(lines, retail_plan.SALE_FIELDS).orderBy("line_no").select("line_kind").collect()]
    assert kinds == [kind for _, kind, _ in LINES]
    typed = retail_plan.typed_sales(retail_plan.parse_sale_lines(lines))
    got = sorted(map(tuple, typed.select("line_no", "elem", "quantity").collect()), key=str)
    assert got == sorted(((i, *record) for i, (_, _, records) in enumerate(LINES) for record in records), key=str)
    prices = typed.where("line_no = 11").select("price_per_unit").first()
    assert prices[0] == -25.0
    audit = retail_plan.row_audit(lines).first()
    assert (audit["lines_read"], audit["blank_lines"], audit["malformed_lines"], audit["records_parsed"]) == (15, 1, 6, 6)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_employees_without_personal_details(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = employees.employees_deidentified_load(spark, folder)
    cols, expected = oracle.duckdb_rows(folder, employees_sql.EMPLOYEES_DEIDENTIFIED_LOAD)
    assert got.columns == cols
    assert oracle.diff(oracle.spark_rows(got), expected) == ""


def test_one_row_per_person(spark):
    # Made-up employees: one person under two spellings, two rows without an address.
    rows = [
        ("a", 1, 1, "A,B,Old,Ops, Ann@Example.org ,x,1,5,pw"),
        ("a", 2, 2, 'A,B,"New, big",,ann@example.org,x,1,5.5,pw'),
        ("b", 1, 1, "C,D,Cook,Ops,  ,x,1,7,pw"),
        ("b", 2, 1, "C,D,Cook,Ops"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, landed_at int, line string")
    got = curated.deidentify_employees(lines, "s", f"{run_folder(spark, 'test-people')}/people").collect()
    person = hashlib.sha256(b"sann@example.org").hexdigest()
    assert sorted(map(tuple, got), key=str) == sorted([(person, "New, big", None, None), (None, "Cook", "Ops", 7), (None, "Cook", "Ops", None)], key=str)


def test_curated_and_set_aside_trips_are_all_trips(spark, sf001):
    out = run_folder(spark, "test-curated")
    schema = trips.plan.trips_schema(trips.schema_rows(spark, sf001))
    usable = curated.curate_trips(trips.trip_rows(spark, sf001), trips.zones(spark, sf001), schema, out)
    aside = spark.read.parquet(f"{out}/quarantine")
    assert usable.count() + aside.count() == trips.trips_dedup_rows(spark, sf001).count()
    assert aside.where((F.size("failed") == 0) | F.array_contains("failed", "distance_above_zero") & (F.col("trip_distance") > 0)).count() == 0
    reasons = {r[0] for r in aside.select(F.explode("failed")).distinct().collect()}
    assert reasons == {"ends_after_start", "distance_above_zero", "distance_at_most_100"}


def test_curated_and_set_aside_sales_are_all_sales(spark, sf001):
    out = run_folder(spark, "test-curated")
    cleaned = retail_plan.clean_sales(read_table(spark, sf001, "sale_records"))
    assert curated.curate_sales(cleaned, out).count() + spark.read.parquet(f"{out}/quarantine").count() == cleaned.count()


def test_quotes_beat_the_median_of_the_mile(spark, sf001):
    quoted = trips.trips_fare_estimate(spark, sf001).toPandas()
    paid = trips.trips_curated_load(spark, sf001).where("fare_amount > 0").toPandas()
    start, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    earlier = paid[paid.tpep_pickup_datetime < start]
    month = paid[(paid.tpep_pickup_datetime >= start) & (paid.tpep_pickup_datetime < end)]
    assert len(quoted) == len(month) > 0 and quoted.estimated_fare.min() >= 0
    medians = earlier.groupby(earlier.trip_distance // 1).fare_amount.median()
    plain = (month.trip_distance // 1).map(medians).fillna(statistics.median(earlier.fare_amount))
    assert (quoted.estimated_fare - quoted.fare_amount).abs().mean() <= (plain - month.fare_amount).abs().mean()


def test_fares_of_the_month_change_no_quote(spark):
    at = dt.datetime(2024, 1, 5)
    rows = [(at + dt.timedelta(days=40 * (i % 2)), 1, 2, i / 7, None, None, [None, 1, 2][i % 3], 5.0 + i) for i in range(60)]
    columns = f"{fares.PICKUP} timestamp, PULocationID long, DOLocationID long, trip_distance double, passenger_count long, VendorID long, RatecodeID long, fare_amount double"
    quote = lambda table, month: [r[0] for r in fares.evaluate_month(spark, table, month, run_folder(spark, "test-fares")).orderBy("trip_distance").select("estimated_fare").collect()]
    table = spark.createDataFrame(rows, columns)
    changed = table.withColumn("fare_amount", F.when(F.month(fares.PICKUP) == 2, F.col("fare_amount") * 9).otherwise(F.col("fare_amount")))
    assert len(quote(table, "2024-02")) == 30 and quote(table, "2024-02") == quote(changed, "2024-02")
    assert set(quote(table, "2024-01")) == {0.0}
