"""The retail job: raw JSON sale lines to a cleaned table and four KPIs.

Input is a DataFrame of landed lines: ``file_name``, ``line_no``,
``landed_at`` and ``record`` (the line's text). The chain is

1. parse each line into records, keeping the ten declared fields as text;
2. convert each field to its declared type (bad values become NULL);
3. fill the fixed defaults;
4. recompute ``total_amount`` as ``quantity * price_per_unit``;
5. keep the earliest received record per ``transaction_id``;
6. stamp one ``ingested_at`` instant for the run.

Steps 1-4 are projections; step 5 is the only shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators import metrics
from lakeprep.operators.cleaning import fill_defaults, keep_first, repair_derived, stamp
from lakeprep.functions.parsing import json_scalar_text, lenient_date, lenient_double, lenient_int
from lakeprep.operators.schema import enforce
from lakeprep.session import observation, run_instant
from lakeprep.sinks.files import write_parquet
from lakeprep.sources.files import read_lines
from lakeprep.sources.json_lines import (
    LINE_BLANK,
    LINE_JSON,
    LINE_MALFORMED,
    classify_lines,
    json_records,
    records_of,
)

log = logging.getLogger(__name__)

# The ten declared sale fields, in declared order, with their cleaned types.
SALES_SCHEMA = [
    ("transaction_id", "int"),
    ("product", "string"),
    ("category", "string"),
    ("quantity", "int"),
    ("price_per_unit", "double"),
    ("total_amount", "double"),
    ("store_id", "string"),
    ("city", "string"),
    ("sale_date", "date"),
    ("sales_rep", "string"),
]
SALE_FIELDS = [n for n, _ in SALES_SCHEMA]

# Defaults for missing values; other fields keep their NULLs.
SALES_DEFAULTS = {
    "quantity": 1,
    "price_per_unit": 0.0,
    "total_amount": 0.0,
    "product": "Unknown",
    "store_id": "Unknown",
    "city": "Unknown",
}

LINEAGE = ["file_name", "line_no", "elem"]
# Which copy of a transaction survives: the earliest received.
SURVIVOR_ORDER = ["landed_at", "file_name", "line_no", "elem"]


def parse_sale_lines(lines: DataFrame) -> DataFrame:
    """Records of the JSON lines: lineage, ``landed_at`` and the ten fields as
    text. Blank and malformed lines give no record."""
    return json_records(lines, SALE_FIELDS, carry=("file_name", "line_no", "landed_at"))


def typed_sales(records: DataFrame) -> DataFrame:
    """Records projected on the declared schema and converted to its types."""
    return enforce(records, SALES_SCHEMA, keep=["file_name", "line_no", "elem", "landed_at"])


def filled_sales(typed: DataFrame) -> DataFrame:
    """Typed records with the fixed defaults filled in."""
    return fill_defaults(typed, SALES_DEFAULTS)


def repaired_sales(filled: DataFrame, flag: str | None = None) -> DataFrame:
    """Records whose total is recomputed as quantity times unit price."""
    expected = F.col("quantity").cast("double") * F.col("price_per_unit")
    return repair_derived(filled, "total_amount", expected, flag=flag)


def deduped_sales(repaired: DataFrame, count_col: str | None = "copies") -> DataFrame:
    """One record per transaction_id, the earliest received; records without
    an id collapse into one row."""
    return keep_first(repaired, ["transaction_id"], SURVIVOR_ORDER, count_col=count_col)


def clean_records(records: DataFrame, columns: Sequence[str] = SALE_FIELDS) -> DataFrame:
    """Steps 2-5 on parsed records, keeping lineage and ``landed_at``.

    Only ``columns`` go through the shuffle of the dedup, so a report names those it needs.
    """
    repaired = repaired_sales(filled_sales(typed_sales(records)))
    needed = [c for c in SALE_FIELDS if c in columns or c == "transaction_id"]
    return deduped_sales(repaired.select(*SURVIVOR_ORDER, *needed), count_col=None)


def cleaned_table(deduped: DataFrame, instant: Column) -> DataFrame:
    """The cleaned sales table: the ten fields and ``ingested_at``."""
    return stamp(deduped.select(*SALE_FIELDS), "ingested_at", instant)


def clean_sales(lines: DataFrame, instant: Column | None = None) -> DataFrame:
    """The whole cleaning chain from raw lines to the cleaned sales table."""
    if instant is None:
        instant = run_instant(lines.sparkSession)
    return cleaned_table(clean_records(parse_sale_lines(lines)), instant)


# Each KPI table: how it is computed, the cleaned columns that it needs, and its order (True: ascending).
KPIS = {
    "daily_revenue": (metrics.daily_revenue, ("sale_date", "total_amount"), {"sale_date": True}),
    "top_products": (metrics.top_products, ("product", "quantity", "total_amount"), {"product_revenue": False, "product": True}),
    "store_performance": (metrics.store_performance, ("store_id", "city", "total_amount"), {"revenue": False, "store_id": True, "city": True}),
    "monthly_trends": (metrics.monthly_trends, ("sale_date", "total_amount"), {"month": True}),
}


def write_kpi(cleaned: DataFrame, name: str, path: str, top_n: int = 5) -> DataFrame:
    """Overwrite one KPI table from cleaned rows; returns the table in its order."""
    compute, _, order = KPIS[name]
    rows = compute(cleaned, top_n) if name == "top_products" else compute(cleaned)
    write_parquet(rows, path)
    return cleaned.sparkSession.read.schema(rows.schema).parquet(path).orderBy(list(order), ascending=list(order.values()))


def row_audit(lines: DataFrame) -> DataFrame:
    """One row of counts: lines read, blank, malformed, records parsed,
    duplicates removed and rows kept."""
    classified = classify_lines(lines, SALE_FIELDS)
    kind = F.col("line_kind")
    exploded = classified.select("line_kind", F.posexplode_outer("_records").alias("elem", "_r"))
    tid = enforce(
        exploded.select("line_kind", "elem", F.col("_r").isNotNull().alias("is_record"), F.col("_r.transaction_id").alias("transaction_id")),
        [("transaction_id", "int")],
        keep=["line_kind", "elem", "is_record"],
    )
    first_of_line = F.col("elem").isNull() | (F.col("elem") == 0)
    is_record = F.col("is_record")
    counts = tid.agg(
        F.count(F.when(first_of_line, 1)).alias("lines_read"),
        F.count(F.when(first_of_line & (kind == LINE_BLANK), 1)).alias("blank_lines"),
        F.count(F.when(first_of_line & (kind == LINE_MALFORMED), 1)).alias("malformed_lines"),
        F.count(F.when(is_record & (kind == LINE_JSON), 1)).alias("records_parsed"),
        F.countDistinct(F.when(is_record, F.col("transaction_id"))).alias("_ids"),
        F.max(F.when(is_record & F.col("transaction_id").isNull(), 1).otherwise(0)).alias("_null_id"),
    )
    kept = (F.col("_ids") + F.col("_null_id")).cast("bigint")
    return counts.select(
        "lines_read",
        "blank_lines",
        "malformed_lines",
        "records_parsed",
        (F.col("records_parsed") - kept).alias("duplicates_removed"),
        kept.alias("rows_kept"),
    )


# Rule names of the sales quality report, in report order.
QUALITY_RULES = (
    "blank_line",
    "malformed_line",
    "no_transaction_id",
    "bad_quantity",
    "bad_price",
    "bad_total",
    "bad_date",
    "total_repaired",
)


def quality_report(lines: DataFrame) -> DataFrame:
    """Rule violations per sale file, every rule listed (0 when none).

    Line rules count blank and malformed lines; record rules count records
    without a usable transaction_id, quantity, price, total or date text
    that does not convert, and totals the repair step changes. One pass:
    lines are exploded with their records and counted per file.
    """
    classified = classify_lines(lines, SALE_FIELDS)
    exploded = classified.select("file_name", "line_kind", F.posexplode_outer("_records").alias("elem", "_r"))
    texts = exploded.select(
        "file_name", "line_kind", "elem", F.col("_r").isNotNull().alias("_record"), *[json_scalar_text(F.col(f"_r.{f}")).alias(f) for f in SALE_FIELDS]
    )
    rec = F.col("_record")

    def fails(field: str, parse) -> Column:
        return rec & F.col(field).isNotNull() & parse(F.col(field)).isNull()

    flags = {
        "bad_quantity": fails("quantity", lenient_int),
        "bad_price": fails("price_per_unit", lenient_double),
        "bad_total": fails("total_amount", lenient_double),
        "bad_date": fails("sale_date", lenient_date),
    }
    flagged = texts.select("*", *[c.alias(f"_{n}") for n, c in flags.items()])
    keep = ["file_name", "line_kind", "elem", "_record", *[f"_{n}" for n in flags]]
    checked = repaired_sales(filled_sales(enforce(flagged, SALES_SCHEMA, keep=keep)), flag="_repaired")
    kind = F.col("line_kind")
    checks = {
        # Such lines hold no records, so each is one row.
        "blank_line": kind == LINE_BLANK,
        "malformed_line": kind == LINE_MALFORMED,
        "no_transaction_id": rec & F.col("transaction_id").isNull(),
        **{n: F.col(f"_{n}") for n in flags},
        "total_repaired": rec & F.col("_repaired"),
    }
    per_file = checked.groupBy("file_name").agg(*[F.count(F.when(checks[r], 1)).alias(r) for r in QUALITY_RULES])
    return per_file.unpivot("file_name", list(QUALITY_RULES), "rule", "rows")


@dataclass
class RetailRun:
    """Outputs of one retail run: where each table went and the row counts."""

    cleaned_path: str
    kpi_paths: dict[str, str]
    counts: dict[str, int] = field(default_factory=dict)


def run_retail_etl(lines: DataFrame, out_dir: str, top_n: int = 5) -> RetailRun:
    """Run the whole retail job and write its five outputs under ``out_dir``.

    The raw lines are read once: the cleaned table is written first, with the
    row counts observed during that write, and the four KPIs are computed
    from the written table. Each output replaces an earlier one of the same
    name; a failure stops the job and leaves outputs already written.
    """
    spark = lines.sparkSession
    instant = run_instant(spark)
    line_obs, record_obs, kept_obs = observation("lines"), observation("records"), observation("kept")
    classified = classify_lines(lines, SALE_FIELDS).observe(
        line_obs,
        F.count(F.lit(1)).alias("lines_read"),
        F.count(F.when(F.col("line_kind") == LINE_BLANK, 1)).alias("blank_lines"),
        F.count(F.when(F.col("line_kind") == LINE_MALFORMED, 1)).alias("malformed_lines"),
    )
    records = records_of(classified, SALE_FIELDS, carry=("file_name", "line_no", "landed_at")).observe(
        record_obs, F.count(F.lit(1)).alias("records_parsed")
    )
    cleaned = cleaned_table(clean_records(records), instant).observe(
        kept_obs, F.count(F.lit(1)).alias("rows_kept")
    )
    cleaned_path = f"{out_dir.rstrip('/')}/cleaned_sales"
    write_parquet(cleaned, cleaned_path)
    counts = {**line_obs.get, **record_obs.get, **kept_obs.get}
    counts["duplicates_removed"] = counts["records_parsed"] - counts["rows_kept"]
    log.info("retail run counts: %s", counts)

    stored = spark.read.parquet(cleaned_path)
    kpi_paths = {}
    for name in KPIS:
        kpi_paths[name] = f"{out_dir.rstrip('/')}/{name}"
        write_kpi(stored, name, kpi_paths[name], top_n)
    return RetailRun(cleaned_path, kpi_paths, counts)


def run_retail_folder(spark: SparkSession, folder: str, out_dir: str, top_n: int = 5) -> RetailRun:
    """Run the whole retail job on the JSON Lines files in ``folder``.

    Every file is read, whatever its extension. Of the records that share a
    transaction_id, the first by the files' modification time, then by name, line and place in
    the line survives. A folder that does not exist is an error.
    """
    return run_retail_etl(read_lines(spark, folder, line_col="record"), out_dir, top_n)
