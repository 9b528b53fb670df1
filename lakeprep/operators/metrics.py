"""Sales reports over a cleaned sales table.

Every report is one grouped aggregation (Spark combines it map-side before
the shuffle) followed, where the report is ordered, by a sort of the small
aggregated result. Money is summed exactly (see ``functions.money``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.money import exact_sum
from lakeprep.functions.parsing import trim_ws
from lakeprep.session import utc_date


def month_of(date_col: str = "sale_date"):
    """The 'yyyy-MM' month of a date; NULL for a NULL date."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def daily_revenue(cleaned: DataFrame) -> DataFrame:
    """Revenue per sale_date, oldest first, the NULL date first."""
    return (
        cleaned.groupBy("sale_date")
        .agg(exact_sum("total_amount").alias("daily_revenue"))
        .orderBy(F.col("sale_date").asc_nulls_first())
    )


def top_products(cleaned: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` products by revenue with units sold; ties at the boundary
    are cut by product name so the result is repeatable."""
    return (
        cleaned.groupBy("product")
        .agg(
            exact_sum("total_amount").alias("product_revenue"),
            F.sum("quantity").cast("bigint").alias("total_units_sold"),
        )
        .orderBy(F.col("product_revenue").desc(), F.col("product").asc_nulls_first())
        .limit(top_n)
    )


def store_performance(cleaned: DataFrame) -> DataFrame:
    """Revenue, transactions with an id, and mean order value over all rows,
    per (store_id, city), highest revenue first."""
    return (
        cleaned.groupBy("store_id", "city")
        .agg(
            exact_sum("total_amount").alias("revenue"),
            F.count("transaction_id").alias("transactions"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .select(
            "store_id",
            "city",
            "revenue",
            "transactions",
            (F.col("revenue") / F.col("_rows")).alias("avg_order_value"),
        )
        .orderBy(F.col("revenue").desc(), "store_id", "city")
    )


def monthly_trends(cleaned: DataFrame) -> DataFrame:
    """Revenue per 'yyyy-MM' month, oldest first, the NULL month first."""
    return (
        cleaned.groupBy(month_of().alias("month"))
        .agg(exact_sum("total_amount").alias("monthly_revenue"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def category_daily_revenue(cleaned: DataFrame) -> DataFrame:
    """Revenue, units and sales per (sale_date, category)."""
    return cleaned.groupBy("sale_date", "category").agg(
        exact_sum("total_amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("sales"),
    )


def sales_rep_performance(cleaned: DataFrame) -> DataFrame:
    """Revenue, sales, distinct stores and mean sale per sales_rep."""
    return cleaned.groupBy("sales_rep").agg(
        exact_sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
        F.countDistinct("store_id").alias("stores"),
    ).select(
        "sales_rep", "revenue", "sales", "stores", (F.col("revenue") / F.col("sales")).alias("avg_sale")
    )


def store_monthly_revenue(cleaned: DataFrame) -> DataFrame:
    """Revenue and sales per (store_id, month) with the month's share of the
    store's revenue; the share is NULL when the store's total is 0."""
    per_month = cleaned.groupBy("store_id", month_of().alias("month")).agg(
        exact_sum("total_amount").alias("_rev"),
        F.count(F.lit(1)).alias("sales"),
    )
    store_total = F.sum("_rev").over(Window.partitionBy("store_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return per_month.select(
        "store_id",
        "month",
        F.col("_rev").alias("revenue"),
        "sales",
        F.when(store_total != 0, F.col("_rev") / store_total).alias("share"),
    )


def late_arrivals(deduped: DataFrame, max_days: int = 7) -> DataFrame:
    """Per sale month, the kept sales whose file landed more than ``max_days``
    after the sale day (UTC calendar date of ``landed_at``)."""
    late = deduped.where(
        F.col("sale_date").isNotNull()
        & (F.datediff(utc_date(F.col("landed_at")), F.col("sale_date")) > max_days)
    )
    return late.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        exact_sum("total_amount").alias("late_revenue"),
        F.max("landed_at").alias("latest_landed_at"),
    )


def product_key(col: str = "product"):
    """Product name without surrounding white space, lower-cased."""
    return F.lower(trim_ws(F.col(col)))


def product_variants(cleaned: DataFrame) -> DataFrame:
    """Product keys spelled two or more ways, with rows and revenue."""
    return (
        cleaned.groupBy(product_key().alias("product_key"))
        .agg(
            F.countDistinct("product").alias("spellings"),
            F.count(F.lit(1)).alias("rows"),
            exact_sum("total_amount").alias("revenue"),
        )
        .where(F.col("spellings") >= 2)
    )


def store_city_conflicts(cleaned: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Stores seen under two or more city values, with the main city (most
    rows, ties to the smallest name)."""
    per_city = (
        cleaned.where(F.col("store_id") != unknown)
        .groupBy("store_id", "city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_city.groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("cities"),
            F.sum("n").cast("bigint").alias("rows"),
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("city").alias("city"))).alias("_main"),
        )
        .where(F.col("cities") >= 2)
        .select("store_id", "cities", "rows", F.col("_main.city").alias("main_city"))
    )


def distinct_products_estimate(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per store (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    return cleaned.groupBy("store_id").agg(
        F.approx_count_distinct("product", rsd=rsd).cast("double").alias("products_est")
    )


def kpi_reconcile(cleaned: DataFrame) -> DataFrame:
    """Grand totals of cleaned, daily, monthly and store revenue side by side,
    with the number of cleaned rows behind them.

    Each total adds up the table that the KPI of that name returns, so a KPI that lost or
    doubled revenue shows as a difference.
    """
    rows = cleaned.agg(F.count(F.lit(1)).alias("rows"))
    totals = {
        "cleaned": (cleaned, "total_amount"),
        "daily": (daily_revenue(cleaned), "daily_revenue"),
        "monthly": (monthly_trends(cleaned), "monthly_revenue"),
        "store": (store_performance(cleaned), "revenue"),
    }
    sums = [kpi.agg(exact_sum(column).alias("grand_total")).select(F.lit(source).alias("source"), "grand_total") for source, (kpi, column) in totals.items()]
    # The count is a single row.
    return reduce(DataFrame.unionByName, sums).join(rows)
