"""Employee export files as a stream into the employees table.

Each file's lines are turned into rows exactly as the batch job does (drop
headers, map by position, load under the declared schema). The Parquet file
sink commits each micro-batch atomically through its metadata log, so rows
are appended exactly once even when a batch is replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeprep.operators.schema import read_schema_file, struct_type, warehouse_schema
from lakeprep.plans import employees as plan
from lakeprep.streaming.files import landed_files, landed_lines, run_available

EMPLOYEE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def run_employee_stream(
    spark: SparkSession,
    landing: str,
    schema_rows: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Load every export file landed so far; returns the table."""
    lines = landed_files(spark, landing, EMPLOYEE_LINE_SCHEMA, max_files)
    rows = plan.line_load(lines, schema_rows)
    run_available(rows.writeStream.format("parquet").outputMode("append").option("path", table_path), checkpoint)
    return spark.read.parquet(table_path)


def run_employee_text_stream(
    spark: SparkSession, landing: str, schema_file: str, table_path: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Load every text file placed in ``landing`` so far; returns the table.

    The table has the columns that the JSON schema file declares.
    """
    schema = warehouse_schema(read_schema_file(spark, schema_file))
    rows = plan.text_rows(landed_lines(spark, landing, max_files), schema)
    run_available(rows.writeStream.format("parquet").outputMode("append").option("path", table_path), checkpoint)
    return spark.read.schema(struct_type(schema)).parquet(table_path)
