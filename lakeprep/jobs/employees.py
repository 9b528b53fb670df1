"""Employee runs over a folder of input tables.

Each function takes a session and the folder holding ``employee_lines``
(one row per exported text line) and ``declared_fields`` (the declared load
schemas) and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeprep.operators.records import apply_line_function
from lakeprep.plans import employees as plan
from lakeprep.plans.curated import deidentify_employees
from lakeprep.session import read_table, run_folder
from lakeprep.sinks.files import write_parquet


def employee_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "employee_lines")


def schema_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "declared_fields")


def employee_header_filter(spark: SparkSession, tables: str) -> DataFrame:
    return plan.drop_headers(employee_lines(spark, tables)).select("file_name", "line_no", "line")


def employee_positional_map(spark: SparkSession, tables: str) -> DataFrame:
    return plan.positional_map(employee_lines(spark, tables))


def employee_record_json(spark: SparkSession, tables: str) -> DataFrame:
    return plan.record_json(employee_lines(spark, tables))


def employee_line_transform(spark: SparkSession, tables: str, function: str = "positional_json") -> DataFrame:
    """Apply a line function chosen by name; lines it maps to NULL are dropped."""
    return apply_line_function(employee_lines(spark, tables), plan.line_functions(), function)


def employee_schema_file_load(spark: SparkSession, tables: str) -> DataFrame:
    """JSON records loaded under the schema declared for employees."""
    lines = employee_lines(spark, tables)
    return plan.load_json_records(plan.record_json(lines), plan.employees_schema(schema_rows(spark, tables)))


def employees_line_load(spark: SparkSession, tables: str) -> DataFrame:
    """The whole positional job, appended to a table; returns the table."""
    rows = plan.line_load(employee_lines(spark, tables), schema_rows(spark, tables))
    path = write_parquet(rows, f"{run_folder(spark, 'employees')}/employees", mode="append")
    return spark.read.parquet(path)


def employees_quoted_load(spark: SparkSession, tables: str) -> DataFrame:
    """Quote-aware load into the declared employees table; returns the table."""
    rows = plan.quoted_load(employee_lines(spark, tables), schema_rows(spark, tables))
    path = write_parquet(rows, f"{run_folder(spark, 'employees-quoted')}/employees")
    return spark.read.parquet(path)


def employee_line_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Lines without exactly nine quote-aware fields, written apart."""
    bad = plan.quarantine(employee_lines(spark, tables))
    path = write_parquet(bad, f"{run_folder(spark, 'employees-quarantine')}/quarantine")
    return spark.read.parquet(path)


def employee_line_shapes(spark: SparkSession, tables: str) -> DataFrame:
    return plan.line_shapes(employee_lines(spark, tables))


def employee_department_headcount(spark: SparkSession, tables: str) -> DataFrame:
    loaded = plan.quoted_load(employee_lines(spark, tables), schema_rows(spark, tables))
    return plan.department_headcount(loaded)


def employee_salary_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """Salary statistics per department from the quote-aware load."""
    loaded = plan.quoted_load(employee_lines(spark, tables), schema_rows(spark, tables))
    return plan.salary_by_department(loaded)


def employees_deidentified_load(spark: SparkSession, tables: str, secret: str = "local-test") -> DataFrame:
    """The employees table for analysts, one row per person and no personal details."""
    return deidentify_employees(employee_lines(spark, tables), secret, f"{run_folder(spark, 'employees-analysts')}/employees")
