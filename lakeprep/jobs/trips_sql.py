"""Reference SQL (DuckDB dialect) for the trip runs.

Each constant states, over the raw tables, what the run of the same name in
``lakeprep.jobs.trips`` returns. Runs that write tables are stated by the
rows the written table must hold.
"""

from __future__ import annotations

RAW_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    "source_file", "landed_at",
]
RAW = ", ".join(RAW_COLUMNS)

ACCEPTED = "(suffix(source_file, '.csv') OR suffix(source_file, '.csv.gz'))"
SOURCE_MONTH = "NULLIF(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4}-[0-9]{2})', 1), '')"
PICKUP_MONTH = "strftime(tpep_pickup_datetime, '%Y-%m')"


def _money(x: str) -> str:
    return f"CAST(SUM(CAST({x} AS DECIMAL(38,6))) AS DOUBLE)"


def _mean(x: str) -> str:
    return f"{_money(x)} / count({x})"


def _whole(x: str) -> str:
    return f"CASE WHEN isfinite({x}) AND {x} = floor({x}) THEN CAST({x} AS BIGINT) END"


CONFORMED = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, "
    f"{_whole('passenger_count')} AS passenger_count, trip_distance, "
    f"{_whole('RatecodeID')} AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, "
    "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge"
)

ACC = f"(SELECT * FROM trip_records WHERE {ACCEPTED}) AS t"
DURATION = "date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime)"

DECLARED_SCHEMA_CHECK = """
WITH actual AS (
  SELECT column_name AS field_name,
    CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns WHERE table_name = 'trip_records'),
declared AS (
  SELECT DISTINCT field_name, field_type AS declared_type FROM declared_fields WHERE schema_name = 'trips')
SELECT COALESCE(d.field_name, a.field_name) AS field_name, d.declared_type, a.actual_type,
  CASE WHEN d.field_name IS NULL THEN 'extra' WHEN a.field_name IS NULL THEN 'missing'
       WHEN (d.declared_type = 'INTEGER' AND a.actual_type = 'bigint')
         OR (d.declared_type = 'FLOAT' AND a.actual_type = 'double')
         OR (d.declared_type = 'STRING' AND a.actual_type = 'string')
         OR (d.declared_type = 'TIMESTAMP' AND a.actual_type IN ('timestamp', 'timestamp_ntz'))
         OR (d.declared_type = 'DATE' AND a.actual_type = 'date') THEN 'match'
       ELSE 'cast' END AS status
FROM declared d FULL OUTER JOIN actual a ON d.field_name = a.field_name"""

TRIPS_MONTHLY_ZONE_REVENUE = f"""
SELECT {PICKUP_MONTH} AS pickup_month, PULocationID, count(*) AS trips, {_money('fare_amount')} AS fare_sum,
  {_money('total_amount')} AS total_sum, {_mean('trip_distance')} AS avg_distance
FROM {ACC} GROUP BY 1, 2"""

TRIPS_TOP_PICKUP_ZONES = f"""
WITH c AS (SELECT {PICKUP_MONTH} AS pickup_month, PULocationID, count(*) AS trips FROM {ACC} GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY pickup_month ORDER BY trips DESC) AS INTEGER) AS rank FROM c)
SELECT r.pickup_month, r.PULocationID, z.Zone, z.Borough, r.trips, r.rank
FROM r LEFT JOIN taxi_zones z ON z.LocationID = r.PULocationID WHERE r.rank <= 10"""

TRIPS_DAILY_COUNTS = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, count(*) AS trips,
  CAST(SUM(CAST(passenger_count AS DECIMAL(38,6))) AS BIGINT) AS passengers,
  {_money('total_amount')} AS total_sum, {_money('total_amount')} / count(*) AS avg_total
FROM {ACC} GROUP BY 1"""

TRIPS_HOURLY_PROFILE = f"""
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
  count(*) AS trips,
  CASE WHEN count(CASE WHEN {DURATION} > 0 THEN 1 END) > 0 THEN
    SUM(CASE WHEN {DURATION} > 0 THEN {DURATION} END) / count(CASE WHEN {DURATION} > 0 THEN 1 END) / 60000000.0 END
    AS avg_minutes
FROM {ACC} GROUP BY 1, 2"""

TRIPS_BOROUGH_FLOWS = f"""
SELECT pz.Borough AS pu_borough, dz.Borough AS do_borough, count(*) AS trips, {_money('total_amount')} AS total_sum
FROM {ACC} LEFT JOIN taxi_zones pz ON pz.LocationID = t.PULocationID
  LEFT JOIN taxi_zones dz ON dz.LocationID = t.DOLocationID
GROUP BY 1, 2"""

TRIPS_PAYMENT_MIX = f"""
WITH c AS (SELECT {PICKUP_MONTH} AS pickup_month, payment_type, count(*) AS trips, {_money('total_amount')} AS total_sum
  FROM {ACC} GROUP BY 1, 2)
SELECT pickup_month, payment_type, trips, trips / SUM(trips) OVER (PARTITION BY pickup_month) AS share, total_sum FROM c"""

TRIPS_TIP_RATE_BY_ZONE = f"""
SELECT PULocationID, count(*) AS trips, {_money('tip_amount')} AS tip_sum, {_money('fare_amount')} AS fare_sum,
  {_money('tip_amount')} / {_money('fare_amount')} AS tip_rate
FROM {ACC} WHERE payment_type = 1 AND fare_amount > 0 GROUP BY 1"""

_OK = f"({DURATION} > 0 AND trip_distance > 0 AND trip_distance <= 100)"
TRIPS_DURATION_SPEED_STATS = f"""
SELECT * FROM (
  SELECT {PICKUP_MONTH} AS pickup_month, count(CASE WHEN {_OK} THEN 1 END) AS trips,
    SUM(CASE WHEN {_OK} THEN {DURATION} END) / count(CASE WHEN {_OK} THEN 1 END) / 60000000.0 AS avg_minutes,
    CAST(SUM(CASE WHEN {_OK} THEN CAST(trip_distance AS DECIMAL(38,6)) END) AS DOUBLE)
      / (SUM(CASE WHEN {_OK} THEN {DURATION} END) / 3600000000.0) AS avg_mph,
    count(CASE WHEN NOT {_OK} THEN 1 END) AS excluded
  FROM {ACC} GROUP BY 1) WHERE trips > 0"""

TRIPS_TOP_ROUTES = f"""
SELECT * FROM (
  SELECT PULocationID, DOLocationID, count(*) AS trips, {_mean('total_amount')} AS avg_total,
    CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM {ACC} GROUP BY 1, 2) WHERE rank <= 20"""

TRIPS_VENDOR_MONTHLY = f"""
SELECT {PICKUP_MONTH} AS pickup_month, VendorID, count(*) AS trips, {_money('total_amount')} AS total_sum,
  {_mean('trip_distance')} AS avg_distance
FROM {ACC} GROUP BY 1, 2"""

TRIPS_STRAY_ROWS = f"""
SELECT {SOURCE_MONTH} AS source_month, {PICKUP_MONTH} AS pickup_month, count(*) AS rows
FROM {ACC} WHERE {SOURCE_MONTH} IS DISTINCT FROM {PICKUP_MONTH} GROUP BY 1, 2"""

TRIPS_EXACT_DUPLICATES = f"""
WITH g AS (SELECT {RAW}, count(*) AS n FROM trip_records GROUP BY ALL)
SELECT source_file, CAST(SUM(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(SUM(n) AS BIGINT) - count(*) AS surplus
FROM g GROUP BY source_file HAVING SUM(n) > count(*)"""

TRIPS_DEDUP_ROWS = f"SELECT DISTINCT {RAW} FROM trip_records WHERE {ACCEPTED}"

_COMPONENTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee",
]
_PARTS = " + ".join(f"COALESCE(CAST({c} AS DECIMAL(38,6)), 0)" for c in _COMPONENTS)
_RULES = {
    "stray_month": f"{SOURCE_MONTH} IS DISTINCT FROM {PICKUP_MONTH}",
    "ends_before_start": "tpep_dropoff_datetime < tpep_pickup_datetime",
    "zero_duration": "tpep_dropoff_datetime = tpep_pickup_datetime",
    "zero_distance": "trip_distance <= 0",
    "long_distance": "trip_distance > 1000",
    "negative_total": "total_amount < 0",
    "total_mismatch": f"abs(CAST(total_amount AS DECIMAL(38,6)) - ({_PARTS})) > 0.01",
    "unknown_zone": (
        "PULocationID IN (264, 265) OR DOLocationID IN (264, 265) "
        "OR PULocationID NOT IN (SELECT LocationID FROM taxi_zones) "
        "OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones)"
    ),
    "no_vendor": "VendorID IS NULL",
}
TRIPS_QUALITY_REPORT = "\nUNION ALL\n".join(
    f"SELECT {SOURCE_MONTH} AS source_month, '{rule}' AS rule, count(CASE WHEN {cond} THEN 1 END) AS rows "
    f"FROM {ACC} GROUP BY 1"
    for rule, cond in _RULES.items()
)

TRIPS_FILE_PROFILE = "\nUNION ALL\n".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null, "
    f"(count(*) - count({c})) / count(*) AS null_share FROM trip_records GROUP BY source_file"
    for c in RAW_COLUMNS
)

_SCHED = (
    "CAST(CAST(CAST(sm || '-01' AS DATE) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 6 HOUR AS TIMESTAMP)"
)
TRIPS_LATE_EXTRACTS = f"""
WITH f AS (SELECT source_file, {SOURCE_MONTH} AS sm, min(landed_at) AS landed_at, count(*) AS rows
  FROM trip_records GROUP BY source_file)
SELECT source_file, sm AS source_month, landed_at,
  CAST(floor((epoch_us(landed_at) - epoch_us({_SCHED})) / 86400000000) AS INTEGER) AS days_late, rows
FROM f WHERE epoch_us(landed_at) - epoch_us({_SCHED}) > 86400000000"""

TRIPS_MONTH_INVENTORY = f"""
WITH f AS (
  SELECT {SOURCE_MONTH} AS source_month,
    count(DISTINCT CASE WHEN {ACCEPTED} THEN source_file END) AS accepted_files,
    count(DISTINCT CASE WHEN NOT {ACCEPTED} THEN source_file END) AS rejected_files,
    count(CASE WHEN {ACCEPTED} THEN 1 END) AS rows,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM trip_records WHERE {SOURCE_MONTH} IS NOT NULL GROUP BY 1),
r AS (SELECT logical_month AS source_month, bool_or(state = 'success') AS done FROM ingest_runs GROUP BY 1)
SELECT COALESCE(f.source_month, r.source_month) AS source_month,
  COALESCE(accepted_files, 0) AS accepted_files, COALESCE(rejected_files, 0) AS rejected_files,
  COALESCE(rows, 0) AS rows, first_landed_at, last_landed_at, COALESCE(done, false) AS done
FROM f FULL OUTER JOIN r ON f.source_month = r.source_month"""

TRIPS_SCHEMA_CONFORM = f"SELECT {CONFORMED} FROM trip_records"

TRIPS_PERIOD_SCAN = (
    f"SELECT {RAW}, {SOURCE_MONTH} AS source_month FROM trip_records "
    f"WHERE {ACCEPTED} AND {SOURCE_MONTH} IN ('2023-12', '2024-01')"
)

TRIPS_YEAR_SCAN = (
    f"SELECT {RAW}, {SOURCE_MONTH} AS source_month FROM trip_records "
    f"WHERE {ACCEPTED} AND starts_with({SOURCE_MONTH}, '2024-')"
)

TRIPS_MONTH_PARTITION = f"SELECT {PICKUP_MONTH} AS pickup_month, count(*) AS rows FROM {ACC} GROUP BY 1"

TRIPS_CLUSTER_LAYOUT = (
    f"SELECT {PICKUP_MONTH} AS pickup_month, PULocationID, count(*) AS rows FROM {ACC} GROUP BY 1, 2"
)

TIME_PARTITION_LAYOUT = (
    f"SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, count(*) AS rows FROM {ACC} GROUP BY 1"
)

INTEGER_RANGE_PARTITION = f"""
SELECT CASE WHEN PULocationID IS NULL THEN '__NULL__'
            WHEN PULocationID >= 1 AND PULocationID < 251 THEN CAST(1 + (PULocationID - 1) // 50 * 50 AS VARCHAR)
            ELSE '__UNPARTITIONED__' END AS bucket, count(*) AS rows
FROM {ACC} GROUP BY 1"""

INGESTION_TIME_PARTITION = (
    f"SELECT CAST(timezone('UTC', landed_at) AS DATE) AS ingest_day, count(*) AS rows FROM {ACC} GROUP BY 1"
)

TRIPS_LAKE_LANDING = f"""
SELECT substr({SOURCE_MONTH}, 1, 4) AS source_year, {SOURCE_MONTH} AS source_month, count(*) AS rows,
  count(DISTINCT source_file) AS files
FROM {ACC} GROUP BY 1, 2"""

TRIPS_PARQUET_CONVERT = f"""
SELECT source_file, {SOURCE_MONTH} AS source_month, count(*) AS rows, {ACCEPTED} AS accepted
FROM trip_records GROUP BY source_file"""

_TABLE = f"SELECT {CONFORMED}, {PICKUP_MONTH} AS pickup_month, {SOURCE_MONTH} AS source_month FROM {ACC}"

TRIPS_MONTH_INGEST = f"SELECT * FROM ({_TABLE}) WHERE source_month = '2024-02'"

TRIPS_DYNAMIC_OVERWRITE = f"SELECT * FROM ({_TABLE}) WHERE source_month IS NOT NULL"

TRIPS_APPEND_LOAD = (
    f"SELECT {CONFORMED}, {SOURCE_MONTH} AS source_month FROM {ACC} "
    f"WHERE starts_with({SOURCE_MONTH}, '2024') AND {SOURCE_MONTH} <= '2024-02'"
)

TRIPS_PRUNED_READ = f"""
SELECT * FROM ({_TABLE})
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2024-01-08 00:00:00'
  AND PULocationID IN (132, 138) AND source_month IS NOT NULL"""

TRIPS_BACKFILL_CATCHUP = f"""
WITH months AS (
  SELECT strftime(d, '%Y-%m') AS m FROM range(TIMESTAMP '2023-10-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH) r(d)),
pending AS (
  SELECT m FROM months WHERE m NOT IN (SELECT logical_month FROM ingest_runs WHERE state = 'success'))
SELECT * FROM ({_TABLE}) WHERE source_month IN (SELECT m FROM pending)"""

TRIPS_HOURLY_ZONE_COUNTS = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, PULocationID, count(*) AS trips,
  {_money('total_amount')} AS total_sum
FROM {ACC} GROUP BY 1, 2"""

TRIPS_ZONE_PAIR_DAILY = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, PULocationID, DOLocationID, count(*) AS trips,
  {_money('total_amount')} AS total_sum, {_mean('trip_distance')} AS avg_distance
FROM {ACC} GROUP BY 1, 2, 3"""

_MICROS = "date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime)"

TRIPS_CURATED_LOAD = f"""
SELECT {CONFORMED}, p.Borough AS pickup_borough, p.Zone AS pickup_zone, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone,
  {_MICROS} / 60000000.0 AS duration_minutes, source_file
FROM (SELECT DISTINCT * FROM {ACC}) t
LEFT JOIN taxi_zones p ON p.LocationID = PULocationID LEFT JOIN taxi_zones d ON d.LocationID = DOLocationID
WHERE {_MICROS} > 0 AND trip_distance > 0 AND trip_distance <= 100"""

TRIPS_PEAK_IN_PROGRESS = f"""
WITH t AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM ({TRIPS_CURATED_LOAD})),
hours AS (SELECT date_trunc('hour', a) AS h, count(*) AS started FROM t GROUP BY 1),
moments AS (SELECT h, h AS m FROM hours UNION SELECT date_trunc('hour', a), a FROM t),
changes AS (SELECT m AS moment, h, 0 AS change FROM moments UNION ALL SELECT a, NULL, 1 FROM t UNION ALL SELECT b, NULL, -1 FROM t),
levels AS (SELECT h, moment, SUM(change) OVER (ORDER BY moment RANGE UNBOUNDED PRECEDING) AS n FROM changes),
peaks AS (SELECT h, max(n) AS n, arg_min(moment, (-n, moment)) AS moment FROM levels WHERE h IS NOT NULL GROUP BY h)
SELECT h AS pickup_hour, started AS trips_started, CAST(n AS BIGINT) AS peak_trips, moment AS peak_at FROM hours JOIN peaks USING (h)"""
