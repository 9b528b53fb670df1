"""Reference SQL (DuckDB dialect) for the employee runs."""

from __future__ import annotations

FIELDS = [
    "first_name", "last_name", "job_title", "department", "email",
    "address", "phone_number", "salary", "password",
]
COLS = ", ".join(FIELDS)

CLEAN = "SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM employee_lines"
HEADER = "split_part(line, ',', 1) = 'first_name'"

EMPLOYEE_HEADER_FILTER = f"SELECT file_name, line_no, line FROM ({CLEAN}) WHERE NOT {HEADER}"

_POS = ", ".join(f"string_split(line, ',')[{i + 1}] AS {n}" for i, n in enumerate(FIELDS))

EMPLOYEE_POSITIONAL_MAP = (
    f"SELECT file_name, line_no, {_POS}, CAST(len(string_split(line, ',')) AS INTEGER) AS tokens FROM ({CLEAN})"
)

_JSON = "CAST(json_object(" + ", ".join(f"'{n}', {n}" for n in FIELDS) + ") AS VARCHAR)"
_JSON_STRIPPED = (
    # json_object keeps NULL values; the record omits keys of missing tokens
    "regexp_replace(" + _JSON + ", ',?\"[a-z_]+\":null', '', 'g')"
)

EMPLOYEE_RECORD_JSON = (
    f"SELECT file_name, line_no, replace({_JSON_STRIPPED}, '{{,', '{{') AS json "
    f"FROM (SELECT file_name, line_no, {_POS} FROM ({CLEAN}) WHERE NOT {HEADER})"
)

EMPLOYEE_LINE_TRANSFORM = EMPLOYEE_RECORD_JSON

EMPLOYEES_LINE_LOAD = f"SELECT {_POS} FROM ({CLEAN}) WHERE NOT {HEADER}"

EMPLOYEE_SCHEMA_FILE_LOAD = EMPLOYEES_LINE_LOAD

_QUOTED = "regexp_extract_all(line || ',', '(\"(?:[^\"]|\"\")*\"|[^,]*),', 1)"
_UNQUOTE = (
    "CASE WHEN f = '' THEN NULL WHEN regexp_full_match(f, '\"(?s:.*)\"') "
    "THEN replace(f[2:-2], '\"\"', '\"') ELSE f END"
)
QUOTED = f"""
SELECT file_name, line_no, line, list_transform({_QUOTED}, lambda f: {_UNQUOTE}) AS fields
FROM ({CLEAN}) WHERE line <> ''"""
QUOTED_KEPT = f"SELECT * FROM ({QUOTED}) WHERE fields[1] IS NULL OR fields[1] <> 'first_name'"

EMPLOYEES_QUOTED_LOAD = "SELECT " + ", ".join(f"fields[{i + 1}] AS {n}" for i, n in enumerate(FIELDS)) + f" FROM ({QUOTED_KEPT})"

EMPLOYEE_LINE_QUARANTINE = (
    f"SELECT file_name, line_no, line, CAST(len(fields) AS INTEGER) AS fields FROM ({QUOTED_KEPT}) WHERE len(fields) <> 9"
)

EMPLOYEE_LINE_SHAPES = f"""
SELECT CAST(len(string_split(line, ',')) AS INTEGER) AS tokens, count(*) AS lines,
  count(CASE WHEN {HEADER} THEN 1 END) AS header_lines
FROM ({CLEAN}) GROUP BY 1"""

EMPLOYEE_DEPARTMENT_HEADCOUNT = f"""
SELECT department, count(*) AS rows, count(DISTINCT email) AS people, count(*) - count(DISTINCT email) AS repeats
FROM ({EMPLOYEES_QUOTED_LOAD}) GROUP BY department"""

_SALARY = "regexp_replace(salary, '^\\s+|\\s+$', '', 'g')"
_SALARY_NUM = (
    f"CASE WHEN regexp_full_match({_SALARY}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"THEN TRY_CAST({_SALARY} AS DOUBLE) END"
)

EMPLOYEE_SALARY_BY_DEPARTMENT = f"""
SELECT department, count(*) AS rows, count({_SALARY_NUM}) AS salaries,
  count(CASE WHEN salary IS NOT NULL AND {_SALARY_NUM} IS NULL THEN 1 END) AS unparseable,
  min({_SALARY_NUM}) AS min_salary,
  CAST(SUM(CAST({_SALARY_NUM} AS DECIMAL(38,6))) AS DOUBLE) / count({_SALARY_NUM}) AS avg_salary,
  max({_SALARY_NUM}) AS max_salary
FROM ({EMPLOYEES_QUOTED_LOAD}) GROUP BY department"""

_PERSON = "NULLIF(lower(regexp_replace(fields[5], '^\\s+|\\s+$', '', 'g')), '')"
EMPLOYEES_DEIDENTIFIED_LOAD = f"""
WITH people AS (
  SELECT {_PERSON} AS person, fields[3] AS job_title, fields[4] AS department,
    CASE WHEN regexp_full_match(fields[8], '[0-9]{{1,18}}') THEN CAST(fields[8] AS BIGINT) END AS salary, landed_at, file_name, line_no
  FROM ({QUOTED_KEPT}) JOIN (SELECT DISTINCT file_name, line_no, landed_at FROM employee_lines) USING (file_name, line_no))
SELECT sha256('local-test' || person) AS person_id, job_title, department, salary
FROM people QUALIFY person IS NULL OR row_number() OVER (PARTITION BY person ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1"""
