"""Retail runs against independent DuckDB formulations over the same tables."""

import pytest

import oracle
from lakeprep.jobs import retail, retail_sql

CASES = {
    "sales_json_scan": (retail.sales_json_scan, retail_sql.SALES_JSON_SCAN),
    "sales_malformed_quarantine": (retail.sales_malformed_quarantine, retail_sql.SALES_MALFORMED),
    "sales_files_by_extension": (retail.sales_files_by_extension, retail_sql.SALES_FILES_BY_EXTENSION),
    "sales_schema_enforce": (retail.sales_schema_enforce, retail_sql.SALES_SCHEMA_ENFORCE),
    "sales_date_normalise": (retail.sales_date_normalise, retail_sql.SALES_DATE_NORMALISE),
    "sales_default_fill": (retail.sales_default_fill, retail_sql.SALES_DEFAULT_FILL),
    "sales_total_repair": (retail.sales_total_repair, retail_sql.SALES_TOTAL_REPAIR),
    "sales_key_dedup": (retail.sales_key_dedup, retail_sql.SALES_KEY_DEDUP),
    "daily_revenue": (retail.daily_revenue, retail_sql.DAILY_REVENUE),
    "top_products": (retail.top_products, retail_sql.TOP_PRODUCTS),
    "store_performance": (retail.store_performance, retail_sql.STORE_PERFORMANCE),
    "monthly_trends": (retail.monthly_trends, retail_sql.MONTHLY_TRENDS),
    "category_daily_revenue": (retail.category_daily_revenue, retail_sql.CATEGORY_DAILY_REVENUE),
    "sales_rep_performance": (retail.sales_rep_performance, retail_sql.SALES_REP_PERFORMANCE),
    "store_monthly_revenue": (retail.store_monthly_revenue, retail_sql.STORE_MONTHLY_REVENUE),
    "sales_late_arrivals": (retail.sales_late_arrivals, retail_sql.SALES_LATE_ARRIVALS),
    "sales_product_variants": (retail.sales_product_variants, retail_sql.SALES_PRODUCT_VARIANTS),
    "sales_store_city_conflicts": (retail.sales_store_city_conflicts, retail_sql.SALES_STORE_CITY_CONFLICTS),
    "retail_kpi_reconcile": (retail.retail_kpi_reconcile, retail_sql.RETAIL_KPI_RECONCILE),
    "sales_row_audit": (retail.sales_row_audit, retail_sql.SALES_ROW_AUDIT),
    "sales_quality_report": (retail.sales_quality_report, retail_sql.SALES_QUALITY_REPORT),
    "daily_revenue_incremental": (retail.daily_revenue_incremental, retail_sql.DAILY_REVENUE),
    "retail_month_rebuild": (retail.retail_month_rebuild, retail_sql.RETAIL_MONTH_REBUILD),
    "monthly_revenue_revisions": (retail.monthly_revenue_revisions, retail_sql.MONTHLY_REVENUE_REVISIONS),
    "product_demand_forecast": (retail.product_demand_forecast, retail_sql.PRODUCT_DEMAND_FORECAST),
    "sales_conflicting_copies": (retail.sales_conflicting_copies, retail_sql.SALES_CONFLICTING_COPIES),
    "sales_cleanup_impact": (retail.sales_cleanup_impact, retail_sql.SALES_CLEANUP_IMPACT),
    "retail_curated_load": (retail.retail_curated_load, retail_sql.RETAIL_CURATED_LOAD),
}

CLEANED_COLS = retail_sql.FIELDS


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, expected = oracle.duckdb_rows(folder, sql)
    assert df.columns == cols
    assert oracle.diff(oracle.spark_rows(df), expected) == ""


@pytest.mark.parametrize("job", [retail.retail_clean_sales, retail.sales_ingest_stamp, retail.retail_etl_run])
def test_cleaned_table_matches_reference_sql(spark, sf001, job):
    df = job(spark, sf001)
    assert df.columns == CLEANED_COLS + ["ingested_at"]
    assert df.select("ingested_at").distinct().count() == 1
    _, expected = oracle.duckdb_rows(sf001, retail_sql.CLEANED_SALES)
    assert oracle.diff(oracle.spark_rows(df.drop("ingested_at")), expected) == ""


def test_distinct_products_estimate_within_five_percent(spark, sf001):
    est = {r["store_id"]: r["products_est"] for r in retail.store_distinct_products_approx(spark, sf001).collect()}
    _, exact = oracle.duckdb_rows(
        sf001, retail_sql.CLEANED_SALES.replace(
            f"SELECT {retail_sql.COLS} FROM deduped",
            "SELECT store_id, count(DISTINCT product) FROM deduped GROUP BY store_id",
        )
    )
    assert len(est) == len(exact)
    for store, n in exact:
        assert abs(est[store] - n) <= 0.05 * n
