"""Reference SQL (DuckDB dialect) for the retail runs.

Each constant states, over the raw ``sale_records`` table, what the run of
the same name in ``lakeprep.jobs.retail`` returns. They are independent
formulations used to test the Spark plans: window functions instead of the
aggregation-based dedup, DuckDB's JSON reader instead of Spark's.
"""

from __future__ import annotations

_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _int(x: str) -> str:
    t = _TRIM.format(x=x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def _double(x: str) -> str:
    t = _TRIM.format(x=x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _date(x: str) -> str:
    t = _TRIM.format(x=x)
    return (
        f"CASE WHEN starts_with({t}, '0000') THEN NULL "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}') THEN TRY_CAST({t} || '-01-01' AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}') THEN TRY_CAST({t} || '-01' AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([T ].*)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1) AS DATE) END"
    )


FIELDS = [
    "transaction_id", "product", "category", "quantity", "price_per_unit",
    "total_amount", "store_id", "city", "sale_date", "sales_rep",
]

LINES_CTE = """
lines AS (
  SELECT file_name, line_no, landed_at, record,
    CASE WHEN regexp_full_match(record, '\\s*') THEN 'blank'
         WHEN json_valid(record) AND NOT regexp_matches(record, ',\\s*[\\]}]')
              AND left(ltrim(record), 1) IN ('{', '[') THEN 'json'
         ELSE 'malformed' END AS kind
  FROM sale_records
)"""

RECORDS_CTE = (
    """
elems AS (
  SELECT file_name, line_no, landed_at, 0 AS elem, CAST(record AS JSON) AS j
  FROM lines WHERE kind = 'json' AND json_type(record) = 'OBJECT'
  UNION ALL
  SELECT file_name, line_no, landed_at, CAST(g.i AS INTEGER) AS elem,
         json_extract(record, '$[' || g.i || ']') AS j
  FROM lines, LATERAL (SELECT unnest(range(CAST(json_array_length(record) AS BIGINT))) AS i) g
  WHERE kind = 'json' AND json_type(record) = 'ARRAY'
),
records AS (
  SELECT file_name, line_no, landed_at, elem, """
    + ",\n         ".join(f"json_extract_string(j, '$.{f}') AS {f}" for f in FIELDS)
    + """
  FROM elems WHERE json_type(j) = 'OBJECT'
)"""
)

TYPED_CTE = f"""
typed AS (
  SELECT file_name, line_no, landed_at, elem,
    {_int('transaction_id')} AS transaction_id,
    product, category,
    {_int('quantity')} AS quantity,
    {_double('price_per_unit')} AS price_per_unit,
    {_double('total_amount')} AS total_amount,
    store_id, city,
    {_date('sale_date')} AS sale_date,
    sales_rep
  FROM records
)"""

FILLED_CTE = """
filled AS (
  SELECT file_name, line_no, landed_at, elem, transaction_id,
    COALESCE(product, 'Unknown') AS product, category,
    COALESCE(quantity, 1) AS quantity,
    CASE WHEN price_per_unit IS NULL OR isnan(price_per_unit) THEN 0.0 ELSE price_per_unit END AS price_per_unit,
    CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0 ELSE total_amount END AS total_amount,
    COALESCE(store_id, 'Unknown') AS store_id,
    COALESCE(city, 'Unknown') AS city,
    sale_date, sales_rep
  FROM typed
)"""

REPAIRED_CTE = """
repaired AS (
  SELECT file_name, line_no, landed_at, elem, transaction_id, product, category, quantity,
    price_per_unit, CAST(quantity AS DOUBLE) * price_per_unit AS total_amount,
    store_id, city, sale_date, sales_rep,
    total_amount IS DISTINCT FROM CAST(quantity AS DOUBLE) * price_per_unit AS repaired
  FROM filled
)"""

DEDUPED_CTE = """
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, file_name, line_no, elem) AS rn,
    count(*) OVER (PARTITION BY transaction_id) AS copies
  FROM repaired
),
deduped AS (SELECT * EXCLUDE (rn, repaired) FROM ranked WHERE rn = 1)"""

CLEANED_CHAIN = ",".join([LINES_CTE, RECORDS_CTE, TYPED_CTE, FILLED_CTE, REPAIRED_CTE, DEDUPED_CTE])
COLS = ", ".join(FIELDS)


def _over_cleaned(select: str) -> str:
    return f"WITH {CLEANED_CHAIN}\n{select}"


def _money(x: str) -> str:
    return f"CAST(SUM(CAST({x} AS DECIMAL(38,6))) AS DOUBLE)"


SALES_JSON_SCAN = (
    f"WITH {LINES_CTE},{RECORDS_CTE}\nSELECT file_name, line_no, elem, {COLS} FROM records"
)

SALES_MALFORMED = f"WITH {LINES_CTE}\nSELECT file_name, line_no, record FROM lines WHERE kind = 'malformed'"

SALES_FILES_BY_EXTENSION = (
    "SELECT file_name, count(*) AS lines FROM sale_records WHERE suffix(file_name, '.json') GROUP BY file_name"
)

SALES_SCHEMA_ENFORCE = (
    f"WITH {LINES_CTE},{RECORDS_CTE},{TYPED_CTE}\nSELECT file_name, line_no, elem, {COLS} FROM typed"
)

SALES_DATE_NORMALISE = (
    f"WITH {LINES_CTE},{RECORDS_CTE}\nSELECT file_name, line_no, elem, sale_date AS sale_date_text, "
    f"{_date('sale_date')} AS sale_date FROM records"
)

SALES_DEFAULT_FILL = (
    f"WITH {LINES_CTE},{RECORDS_CTE},{TYPED_CTE},{FILLED_CTE}\n"
    f"SELECT file_name, line_no, elem, {COLS} FROM filled"
)

SALES_TOTAL_REPAIR = (
    f"WITH {LINES_CTE},{RECORDS_CTE},{TYPED_CTE},{FILLED_CTE},{REPAIRED_CTE}\n"
    f"SELECT file_name, line_no, elem, {COLS}, repaired FROM repaired"
)

SALES_KEY_DEDUP = _over_cleaned(f"SELECT file_name, line_no, elem, {COLS}, copies FROM deduped")

DAILY_REVENUE = _over_cleaned(
    f"SELECT sale_date, {_money('total_amount')} AS daily_revenue FROM deduped GROUP BY sale_date"
)

TOP_PRODUCTS = _over_cleaned(
    f"SELECT product, {_money('total_amount')} AS product_revenue, "
    "CAST(SUM(quantity) AS BIGINT) AS total_units_sold FROM deduped GROUP BY product "
    "ORDER BY product_revenue DESC, product LIMIT 5"
)

STORE_PERFORMANCE = _over_cleaned(
    f"SELECT store_id, city, {_money('total_amount')} AS revenue, count(transaction_id) AS transactions, "
    f"{_money('total_amount')} / count(*) AS avg_order_value FROM deduped GROUP BY store_id, city"
)

MONTHLY_TRENDS = _over_cleaned(
    f"SELECT strftime(sale_date, '%Y-%m') AS month, {_money('total_amount')} AS monthly_revenue "
    "FROM deduped GROUP BY 1"
)

CATEGORY_DAILY_REVENUE = _over_cleaned(
    f"SELECT sale_date, category, {_money('total_amount')} AS revenue, CAST(SUM(quantity) AS BIGINT) AS units, "
    "count(*) AS sales FROM deduped GROUP BY sale_date, category"
)

SALES_REP_PERFORMANCE = _over_cleaned(
    f"SELECT sales_rep, {_money('total_amount')} AS revenue, count(*) AS sales, "
    f"count(DISTINCT store_id) AS stores, {_money('total_amount')} / count(*) AS avg_sale "
    "FROM deduped GROUP BY sales_rep"
)

STORE_MONTHLY_REVENUE = _over_cleaned(
    """, m AS (
  SELECT store_id, strftime(sale_date, '%Y-%m') AS month,
         SUM(CAST(total_amount AS DECIMAL(38,6))) AS rev, count(*) AS sales
  FROM deduped GROUP BY 1, 2)
SELECT store_id, month, CAST(rev AS DOUBLE) AS revenue, sales,
  CASE WHEN SUM(rev) OVER (PARTITION BY store_id) <> 0
       THEN CAST(rev AS DOUBLE) / CAST(SUM(rev) OVER (PARTITION BY store_id) AS DOUBLE) END AS share
FROM m"""
)

SALES_LATE_ARRIVALS = _over_cleaned(
    f"SELECT strftime(sale_date, '%Y-%m') AS month, count(*) AS late_rows, "
    f"{_money('total_amount')} AS late_revenue, max(landed_at) AS latest_landed_at FROM deduped "
    "WHERE sale_date IS NOT NULL AND CAST(timezone('UTC', landed_at) AS DATE) - sale_date > 7 GROUP BY 1"
)

SALES_PRODUCT_VARIANTS = _over_cleaned(
    f"SELECT lower(regexp_replace(product, '^\\s+|\\s+$', '', 'g')) AS product_key, "
    f"count(DISTINCT product) AS spellings, count(*) AS rows, {_money('total_amount')} AS revenue "
    "FROM deduped GROUP BY 1 HAVING count(DISTINCT product) >= 2"
)

SALES_STORE_CITY_CONFLICTS = _over_cleaned(
    """, sc AS (
  SELECT store_id, city, count(*) AS n FROM deduped WHERE store_id <> 'Unknown' GROUP BY 1, 2)
SELECT store_id, count(*) AS cities, CAST(SUM(n) AS BIGINT) AS rows,
       arg_min(city, (-n, city)) AS main_city
FROM sc GROUP BY store_id HAVING count(*) >= 2"""
)

RETAIL_KPI_RECONCILE = _over_cleaned(
    f"""SELECT 'cleaned' AS source, {_money('total_amount')} AS grand_total, count(*) AS rows FROM deduped
UNION ALL SELECT 'daily', {_money('r')}, CAST(SUM(n) AS BIGINT) FROM (
  SELECT SUM(CAST(total_amount AS DECIMAL(38,6))) AS r, count(*) AS n FROM deduped GROUP BY sale_date)
UNION ALL SELECT 'monthly', {_money('r')}, CAST(SUM(n) AS BIGINT) FROM (
  SELECT SUM(CAST(total_amount AS DECIMAL(38,6))) AS r, count(*) AS n FROM deduped GROUP BY strftime(sale_date, '%Y-%m'))
UNION ALL SELECT 'store', {_money('r')}, CAST(SUM(n) AS BIGINT) FROM (
  SELECT SUM(CAST(total_amount AS DECIMAL(38,6))) AS r, count(*) AS n FROM deduped GROUP BY store_id, city)"""
)

SALES_ROW_AUDIT = f"""WITH {CLEANED_CHAIN}
SELECT (SELECT count(*) FROM lines) AS lines_read,
       (SELECT count(*) FROM lines WHERE kind = 'blank') AS blank_lines,
       (SELECT count(*) FROM lines WHERE kind = 'malformed') AS malformed_lines,
       (SELECT count(*) FROM records) AS records_parsed,
       (SELECT count(*) FROM records) - (SELECT count(*) FROM deduped) AS duplicates_removed,
       (SELECT count(*) FROM deduped) AS rows_kept"""

CLEANED_SALES = _over_cleaned(f"SELECT {COLS} FROM deduped")

RETAIL_MONTH_REBUILD = _over_cleaned(
    f"SELECT {COLS}, strftime(sale_date, '%Y-%m') AS month FROM deduped "
    "WHERE strftime(sale_date, '%Y-%m') IN ('2024-01', '2024-02')"
)

_RECORD_FLAGS = f"""
rf AS (
  SELECT r.file_name,
    count(CASE WHEN t.transaction_id IS NULL THEN 1 END) AS no_transaction_id,
    count(CASE WHEN r.quantity IS NOT NULL AND t.quantity IS NULL THEN 1 END) AS bad_quantity,
    count(CASE WHEN r.price_per_unit IS NOT NULL AND t.price_per_unit IS NULL THEN 1 END) AS bad_price,
    count(CASE WHEN r.total_amount IS NOT NULL AND t.total_amount IS NULL THEN 1 END) AS bad_total,
    count(CASE WHEN r.sale_date IS NOT NULL AND t.sale_date IS NULL THEN 1 END) AS bad_date,
    count(CASE WHEN p.repaired THEN 1 END) AS total_repaired
  FROM records r
  JOIN typed t ON t.file_name = r.file_name AND t.line_no = r.line_no AND t.elem = r.elem
  JOIN repaired p ON p.file_name = r.file_name AND p.line_no = r.line_no AND p.elem = r.elem
  GROUP BY r.file_name)"""

SALES_QUALITY_REPORT = f"""WITH {LINES_CTE},{RECORDS_CTE},{TYPED_CTE},{FILLED_CTE},{REPAIRED_CTE},{_RECORD_FLAGS},
lf AS (
  SELECT file_name, count(CASE WHEN kind = 'blank' THEN 1 END) AS blank_line,
    count(CASE WHEN kind = 'malformed' THEN 1 END) AS malformed_line
  FROM lines GROUP BY file_name),
w AS (
  SELECT lf.file_name, blank_line, malformed_line,
    COALESCE(no_transaction_id, 0) AS no_transaction_id, COALESCE(bad_quantity, 0) AS bad_quantity,
    COALESCE(bad_price, 0) AS bad_price, COALESCE(bad_total, 0) AS bad_total,
    COALESCE(bad_date, 0) AS bad_date, COALESCE(total_repaired, 0) AS total_repaired
  FROM lf LEFT JOIN rf ON rf.file_name = lf.file_name)
UNPIVOT w ON blank_line, malformed_line, no_transaction_id, bad_quantity, bad_price, bad_total, bad_date,
  total_repaired INTO NAME rule VALUE rows"""

_MONTH = "strftime(sale_date, '%Y-%m')"
_PRODUCT_KEY = f"lower({_TRIM.format(x='product')})"

MONTHLY_REVENUE_REVISIONS = _over_cleaned(
    f"""SELECT month, landed_month, revenue_added,
  CAST(SUM(CAST(revenue_added AS DECIMAL(38,6))) OVER (PARTITION BY month ORDER BY landed_month) AS DOUBLE) AS revenue_to_date
FROM (SELECT {_MONTH} AS month, strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m') AS landed_month, {_money('total_amount')} AS revenue_added
      FROM deduped GROUP BY 1, 2)"""
)

PRODUCT_DEMAND_FORECAST = _over_cleaned(
    f"""SELECT product_key, units[26] AS last_week_units, level[26] AS forecast_units,
  list_sum([abs(units[k] - level[k - 1]) FOR k IN range(2, 27)]) / 25 AS mean_abs_error
FROM (
  SELECT product_key, units,
    [units[1] * pow(0.7, k - 1) + list_sum([0.3 * units[j] * pow(0.7, k - j) * (j <= k AND j > 1)::INT FOR j IN range(1, 27)]) FOR k IN range(1, 27)] AS level
  FROM (
    SELECT product_key, list(CAST(units AS BIGINT) ORDER BY week) AS units
    FROM (
      SELECT product_key, week, COALESCE(SUM(quantity) FILTER (WHERE date_diff('day', sale_date, DATE '2024-03-31') // 7 = 26 - week), 0) AS units
      FROM (SELECT {_PRODUCT_KEY} AS product_key, quantity, sale_date FROM deduped
            WHERE sale_date BETWEEN DATE '2024-03-31' - 181 AND DATE '2024-03-31'), range(1, 27) r(week)
      GROUP BY product_key, week)
    GROUP BY product_key))"""
)

_VERSION = [f for f in FIELDS if f != "transaction_id"]
_CHANGED = ", ".join(
    f"CASE WHEN count(DISTINCT {f}) + max(CASE WHEN {f} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{f}' END" for f in _VERSION
)

SALES_CONFLICTING_COPIES = _over_cleaned(
    f"""SELECT transaction_id, count(*) AS records, count(DISTINCT ({", ".join(_VERSION)})) AS versions,
  concat_ws(',', {_CHANGED}) AS changed_fields,
  arg_min(total_amount, (landed_at, file_name, line_no, elem)) AS kept_total,
  min(total_amount) AS lowest_total, max(total_amount) AS highest_total
FROM repaired WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING versions > 1"""
)

SALES_CLEANUP_IMPACT = f"""WITH {",".join([LINES_CTE, RECORDS_CTE, TYPED_CTE])},
placed AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, file_name, line_no, elem) = 1 AS kept FROM typed),
judged AS (
  SELECT {_MONTH} AS month, total_amount, kept, COALESCE(quantity, 1) * COALESCE(price_per_unit, 0) AS value,
    CASE WHEN NOT kept AND transaction_id IS NOT NULL THEN 'repeat' WHEN NOT kept THEN 'no_id'
         WHEN price_per_unit IS NULL THEN 'no_price' WHEN quantity IS NULL THEN 'no_quantity' WHEN total_amount IS NULL THEN 'no_total'
         WHEN abs(total_amount - quantity * price_per_unit) > 0.005 THEN 'other_total' ELSE 'none' END AS cause
  FROM placed)
SELECT month, cause, count(*) AS records, {_money('COALESCE(total_amount, 0)')} AS sent_revenue,
  {_money('CASE WHEN kept THEN value ELSE 0 END')} AS kept_revenue
FROM judged GROUP BY month, cause"""

RETAIL_CURATED_LOAD = f"""WITH {CLEANED_CHAIN},
usable AS (SELECT *, {_PRODUCT_KEY} AS key, {_TRIM.format(x='product')} AS name FROM deduped
  WHERE transaction_id IS NOT NULL AND sale_date IS NOT NULL AND price_per_unit > 0),
names AS (SELECT key, arg_min(name, (-n, name)) AS name FROM (SELECT key, name, count(*) AS n FROM usable GROUP BY ALL) GROUP BY key),
kinds AS (SELECT key, arg_min(category, (-n, category)) AS category
  FROM (SELECT key, category, count(*) AS n FROM usable WHERE category IS NOT NULL GROUP BY ALL) GROUP BY key),
towns AS (SELECT store_id, arg_min(city, (-n, city)) AS city
  FROM (SELECT store_id, city, count(*) AS n FROM usable WHERE city <> 'Unknown' GROUP BY ALL) GROUP BY store_id)
SELECT transaction_id, sale_date, n.name AS product,
  CASE WHEN u.key IN ('', 'unknown') THEN u.category ELSE k.category END AS category, u.store_id,
  CASE WHEN u.store_id = 'Unknown' THEN u.city ELSE COALESCE(t.city, 'Unknown') END AS city,
  sales_rep, quantity, price_per_unit, total_amount
FROM usable u LEFT JOIN names n ON u.key = n.key LEFT JOIN kinds k ON u.key = k.key LEFT JOIN towns t ON u.store_id = t.store_id"""
