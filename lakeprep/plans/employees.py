"""The employees job: CSV text exports to a table declared by a schema file.

Input is a DataFrame of text lines (``file_name``, ``line_no``,
``landed_at``, ``line``). Two readings are offered:

- positional: split on every comma, as the original line function does,
  so a quoted comma shifts later fields;
- quote-aware: commas inside double quotes stay in their field.

Both are projections only: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.money import exact_avg
from lakeprep.functions.parsing import lenient_double
from lakeprep.operators import records
from lakeprep.operators.schema import declared_fields, enforce, read_schema_file, struct_type, warehouse_schema
from lakeprep.sinks.files import write_parquet
from lakeprep.sources.files import read_lines

# The export's header, which is also the declared field order.
EMPLOYEE_FIELDS = [
    "first_name",
    "last_name",
    "job_title",
    "department",
    "email",
    "address",
    "phone_number",
    "salary",
    "password",
]
HEADER_FIRST = EMPLOYEE_FIELDS[0]
KEYS = ("file_name", "line_no")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines without their trailing carriage return."""
    return lines.withColumn("line", records.strip_cr(F.col("line")))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Every line whose first token is not the header's, blank lines kept."""
    cleaned = clean_lines(lines)
    return cleaned.where(~records.is_header(F.col("line"), HEADER_FIRST))


def positional_map(lines: DataFrame, names: Sequence[str] = EMPLOYEE_FIELDS) -> DataFrame:
    """Each line's comma tokens by position, and the token count."""
    cleaned = clean_lines(lines).withColumn("_tokens", records.comma_tokens(F.col("line")))
    return cleaned.select(
        *KEYS,
        *records.positional(F.col("_tokens"), names),
        F.size("_tokens").cast("int").alias("tokens"),
    )


def record_json(lines: DataFrame, names: Sequence[str] = EMPLOYEE_FIELDS) -> DataFrame:
    """Non-header lines as compact JSON records of their positional tokens."""
    tokens = records.comma_tokens(F.col("line"))
    kept = drop_headers(lines)
    return kept.select(
        *KEYS, records.record_json([F.get(tokens, i) for i in range(len(names))], names).alias("json")
    )


def employees_schema(schema_rows: DataFrame) -> list[tuple[str, str]]:
    """The declared employees fields with their Spark types."""
    return warehouse_schema(declared_fields(schema_rows, "employees"))


def load_json_records(json_records: DataFrame, schema: Sequence[tuple[str, str]], json_col: str = "json") -> DataFrame:
    """Typed rows from JSON records, one column per declared field, matched
    by exact key name; absent keys and values of another type give NULL, undeclared keys are ignored."""
    texts = struct_type([(n, "string") for n, _ in schema])
    parsed = json_records.select(F.from_json(F.col(json_col), texts).alias("_r"))
    return enforce(parsed.select("_r.*"), schema)


def line_load(lines: DataFrame, schema_rows: DataFrame) -> DataFrame:
    """The whole positional job: drop headers, map by position, serialise as
    JSON and load by field name under the declared schema."""
    return load_json_records(record_json(lines), employees_schema(schema_rows))


def load_text_folder(spark: SparkSession, folder: str, schema_file: str, table_path: str) -> DataFrame:
    """Append the lines of all text files in ``folder`` to the table that a
    JSON schema file declares; returns the rows' table.

    Files are read line by line, so a large one is split over tasks. Lines
    become records by position; the schema file decides which of their fields the
    table has, in which order and as which types.
    """
    schema = warehouse_schema(read_schema_file(spark, schema_file))
    write_parquet(text_rows(read_lines(spark, folder), schema), table_path, mode="append")
    return spark.read.schema(struct_type(schema)).parquet(table_path)


def text_rows(lines: DataFrame, schema: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of the declared table from text lines, header lines dropped."""
    return load_json_records(records.apply_line_function(lines, line_functions(), "positional_json", keep=()), schema)


def quoted_split(lines: DataFrame) -> DataFrame:
    """Lines with their quote-aware fields, headers and blank lines dropped."""
    cleaned = clean_lines(lines).where(F.col("line") != "")
    split = cleaned.withColumn("_fields", records.quoted_fields(F.col("line")))
    first = F.get(F.col("_fields"), 0)
    return split.where(first.isNull() | (first != F.lit(HEADER_FIRST)))


def quoted_load(lines: DataFrame, schema_rows: DataFrame) -> DataFrame:
    """Quote-aware rows in the declared schema's order and types."""
    schema = employees_schema(schema_rows)
    split = quoted_split(lines)
    return split.select(
        *[F.get(F.col("_fields"), i).cast(t).alias(n) for i, (n, t) in enumerate(schema)]
    )


def quarantine(lines: DataFrame, expected_fields: int = len(EMPLOYEE_FIELDS)) -> DataFrame:
    """Lines whose quote-aware field count is not ``expected_fields``."""
    split = quoted_split(lines)
    return split.select(*KEYS, "line", F.size("_fields").cast("int").alias("fields")).where(
        F.col("fields") != expected_fields
    )


def line_shapes(lines: DataFrame) -> DataFrame:
    """Lines and header lines per plain comma-token count."""
    cleaned = clean_lines(lines)
    return cleaned.groupBy(F.size(records.comma_tokens(F.col("line"))).cast("int").alias("tokens")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(records.is_header(F.col("line"), HEADER_FIRST), 1)).alias("header_lines"),
    )


def department_headcount(loaded: DataFrame) -> DataFrame:
    """Rows, distinct e-mail addresses and repeats per department."""
    return loaded.groupBy("department").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("email").alias("people")
    ).withColumn("repeats", F.col("rows") - F.col("people"))


def salary_by_department(loaded: DataFrame) -> DataFrame:
    """Salary statistics per department: rows, salaries that read as numbers,
    salaries that do not, and the minimum, mean and maximum of the numbers.
    Money is summed exactly."""
    salary = lenient_double(F.col("salary"))
    return loaded.groupBy("department").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(salary).alias("salaries"),
        F.count(F.when(F.col("salary").isNotNull() & salary.isNull(), 1)).alias("unparseable"),
        F.min(salary).alias("min_salary"),
        exact_avg(salary).alias("avg_salary"),
        F.max(salary).alias("max_salary"),
    )


def line_functions(names: Sequence[str] = EMPLOYEE_FIELDS) -> dict[str, records.LineFunction]:
    """The built-in line functions, by name."""
    return {"positional_json": records.positional_json(names)}
