"""Retail runs over a folder of input tables.

Each function takes a session and the folder holding ``sale_records.parquet``
(one row per landed line) and returns the result as a DataFrame. Runs that
write tables put them in a fresh folder under the session's shared root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators import metrics
from lakeprep.operators import sales_history as history
from lakeprep.plans import retail
from lakeprep.plans.curated import curate_sales
from lakeprep.session import read_table, run_folder, run_instant
from lakeprep.sinks.files import write_parquet
from lakeprep.sources.json_lines import malformed_lines


def sale_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sale_records")


def _cleaned(spark: SparkSession, tables: str) -> DataFrame:
    return retail.clean_sales(sale_lines(spark, tables), run_instant(spark))


def _deduped(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """The cleaned rows with the named columns and their lineage."""
    return retail.clean_records(retail.parse_sale_lines(sale_lines(spark, tables)), columns or retail.SALE_FIELDS)


def _kpi(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Overwrite the KPI table of that name and return it."""
    cleaned = _deduped(spark, tables, *retail.KPIS[name][1])
    return retail.write_kpi(cleaned, name, f"{run_folder(spark, 'retail-kpi')}/{name}")


def sales_json_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Records of the JSON sale lines, the ten declared fields as raw text."""
    return retail.parse_sale_lines(sale_lines(spark, tables)).drop("landed_at")


def sales_malformed_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Sale lines that are not valid JSON, also written to a quarantine folder."""
    bad = malformed_lines(sale_lines(spark, tables), retail.SALE_FIELDS)
    path = write_parquet(bad, f"{run_folder(spark, 'sales-quarantine')}/malformed")
    return spark.read.parquet(path)


def sales_files_by_extension(spark: SparkSession, tables: str, suffix: str = ".json") -> DataFrame:
    """Sale files whose name ends with ``suffix`` (case-sensitive), with line counts."""
    lines = sale_lines(spark, tables)
    return lines.where(F.col("file_name").endswith(suffix)).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines")
    )


def sales_schema_enforce(spark: SparkSession, tables: str) -> DataFrame:
    """Records projected on the declared sales schema and converted to its types."""
    return retail.typed_sales(retail.parse_sale_lines(sale_lines(spark, tables))).drop("landed_at")


def sales_date_normalise(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's sale_date text and the calendar date it names."""
    from lakeprep.functions.parsing import lenient_date

    rec = retail.parse_sale_lines(sale_lines(spark, tables))
    return rec.select(
        "file_name",
        "line_no",
        "elem",
        F.col("sale_date").alias("sale_date_text"),
        lenient_date(F.col("sale_date")).alias("sale_date"),
    )


def sales_default_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Typed records with defaults filled in."""
    typed = retail.typed_sales(retail.parse_sale_lines(sale_lines(spark, tables)))
    return retail.filled_sales(typed).drop("landed_at")


def sales_total_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Records with total_amount recomputed and a flag for changed rows."""
    filled = retail.filled_sales(retail.typed_sales(retail.parse_sale_lines(sale_lines(spark, tables))))
    return retail.repaired_sales(filled, flag="repaired").drop("landed_at")


def sales_key_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One record per transaction_id (the earliest received) with its copy count."""
    rec = retail.parse_sale_lines(sale_lines(spark, tables))
    repaired = retail.repaired_sales(retail.filled_sales(retail.typed_sales(rec)))
    return retail.deduped_sales(repaired, count_col="copies").drop("landed_at")


def retail_clean_sales(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned sales table."""
    return _cleaned(spark, tables)


def sales_ingest_stamp(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaned sales table with its single ingestion instant."""
    return _cleaned(spark, tables)


def daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return _kpi(spark, tables, "daily_revenue")


def top_products(spark: SparkSession, tables: str) -> DataFrame:
    return _kpi(spark, tables, "top_products")


def store_performance(spark: SparkSession, tables: str) -> DataFrame:
    return _kpi(spark, tables, "store_performance")


def monthly_trends(spark: SparkSession, tables: str) -> DataFrame:
    return _kpi(spark, tables, "monthly_trends")


def category_daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.category_daily_revenue(_deduped(spark, tables, "sale_date", "category", "quantity", "total_amount"))


def sales_rep_performance(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.sales_rep_performance(_deduped(spark, tables, "sales_rep", "store_id", "total_amount"))


def store_monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.store_monthly_revenue(_deduped(spark, tables, "store_id", "sale_date", "total_amount"))


def sales_late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.late_arrivals(_deduped(spark, tables, "sale_date", "total_amount"))


def sales_product_variants(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.product_variants(_deduped(spark, tables, "product", "total_amount"))


def sales_store_city_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.store_city_conflicts(_deduped(spark, tables, "store_id", "city"))


def store_distinct_products_approx(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.distinct_products_estimate(_deduped(spark, tables, "store_id", "product"))


def retail_kpi_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Grand totals of the KPIs side by side, from one written cleaned table."""
    path = write_parquet(_cleaned(spark, tables), f"{run_folder(spark, 'retail-reconcile')}/cleaned")
    return metrics.kpi_reconcile(spark.read.parquet(path))


def sales_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rule violations per sale file: bad lines, unusable values, repaired totals."""
    return retail.quality_report(sale_lines(spark, tables))


def sales_row_audit(spark: SparkSession, tables: str) -> DataFrame:
    return retail.row_audit(sale_lines(spark, tables))


def retail_etl_run(spark: SparkSession, tables: str) -> DataFrame:
    """The whole retail job; returns the cleaned table it wrote."""
    run = retail.run_retail_etl(sale_lines(spark, tables), run_folder(spark, "retail-run"))
    return spark.read.parquet(run.cleaned_path)


def retail_month_rebuild(
    spark: SparkSession, tables: str, first: str = "2024-01", last: str = "2024-02"
) -> DataFrame:
    """Rebuild the month-partitioned cleaned table for months first..last.

    The table is first built over all months, then the range is rebuilt in
    place; the rows written by the rebuild are returned.
    """
    from lakeprep.plans.backfill import rebuild_sales_months

    table_path = f"{run_folder(spark, 'retail-months')}/cleaned_by_month"
    lines = sale_lines(spark, tables)
    rebuild_sales_months(lines, table_path, None, None)
    written = rebuild_sales_months(lines, table_path, first, last)
    return written


def daily_revenue_incremental(
    spark: SparkSession, tables: str, cutoff: dt.datetime = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Daily revenue after merging the files landed at or after ``cutoff``
    into tables built from the files landed before it."""
    from lakeprep.plans.incremental import DailyRevenueStore

    lines = sale_lines(spark, tables)
    cut = F.lit(cutoff).cast("timestamp")
    store = DailyRevenueStore(spark, run_folder(spark, "daily-incremental"))
    store.merge(lines.where(F.col("landed_at") < cut))
    store.merge(lines.where(F.col("landed_at") >= cut))
    return store.daily_revenue()


def monthly_revenue_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """How each sale month's revenue grew as later files arrived."""
    return history.monthly_revisions(_deduped(spark, tables, "sale_date", "total_amount"))


def product_demand_forecast(spark: SparkSession, tables: str, last_day: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Weekly units per product to expect after ``last_day``."""
    return history.demand_forecast(_deduped(spark, tables, "product", "quantity", "sale_date"), last_day)


def sales_conflicting_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions that were sent again with different content."""
    typed = retail.typed_sales(retail.parse_sale_lines(sale_lines(spark, tables)))
    return history.conflicting_copies(retail.repaired_sales(retail.filled_sales(typed)), retail.SALE_FIELDS[1:], retail.SURVIVOR_ORDER)


def sales_cleanup_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue as sent and as kept, per month and cause."""
    typed = retail.typed_sales(retail.parse_sale_lines(sale_lines(spark, tables)))
    return history.cleanup_impact(typed, retail.SURVIVOR_ORDER)


def retail_curated_load(spark: SparkSession, tables: str) -> DataFrame:
    """The sales table for analysts; unusable sales go to a quarantine table."""
    return curate_sales(_deduped(spark, tables).drop(*retail.SURVIVOR_ORDER), run_folder(spark, "sales-curated"))
