"""Incremental retail loads: merge new sale files into existing tables.

The store keeps the kept record per transaction_id under ``cleaned``, with
its lineage (landed_at, file_name, line_no, elem) and ``ingested_at``. Files are
merged in landing order, so a kept record is always the earliest received one
and a later record with the same id (NULL ids included) never replaces it.

Each merge writes a partition of its own, ``merge=<tag>``, and changes no other.
A replayed merge leaves its own partition out of account and writes it anew,
so a stop at any point loses nothing. The daily revenue table has a
partition per day; a merge rewrites the days that its records touch, from the
kept records, and a replay rewrites the same ones.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.money import exact_sum
from lakeprep.plans import retail
from lakeprep.session import path_exists
from lakeprep.sinks.files import write_parquet, write_partitioned

LINEAGE = ["landed_at", "file_name", "line_no", "elem"]
KEPT = """landed_at timestamp, file_name string, line_no long, elem int, transaction_id int, product string, category string, quantity int,
    price_per_unit double, total_amount double, store_id string, city string, sale_date date, sales_rep string, ingested_at timestamp"""


class DailyRevenueStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.cleaned_path = f"{self.folder}/cleaned"
        self.daily_path = f"{self.folder}/daily_revenue"

    def _kept(self) -> DataFrame:
        # A merge that was stopped in its first write leaves a folder without files, so the schema is stated.
        return self.spark.read.schema(f"{KEPT}, merge string").parquet(self.cleaned_path)

    def merge(self, lines: DataFrame, instant: dt.datetime | None = None, tag: str | None = None) -> None:
        """Merge newly landed sale lines into the store.

        Newly kept rows are stamped ``ingested_at`` = ``instant`` (now when
        not given). ``tag`` names the merge; the same tag replays the same merge.
        """
        tag = tag or f"merge-{uuid.uuid4().hex[:12]}"
        instant = instant or dt.datetime.now(dt.timezone.utc)
        new = (
            retail.clean_records(retail.parse_sale_lines(lines))
            .withColumn("ingested_at", F.lit(instant).cast("timestamp"))
            .select(*LINEAGE, *retail.SALE_FIELDS, "ingested_at")
        )
        if path_exists(self.spark, self.cleaned_path):
            kept = self._kept().where(F.col("merge") != tag).select(F.col("transaction_id").alias("_kept"))
            new = new.join(kept, F.col("transaction_id").eqNullSafe(F.col("_kept")), "left_anti")
        written = write_parquet(new, f"{self.cleaned_path}/merge={tag}")
        touched = self.spark.read.schema(KEPT).parquet(written).select(F.col("sale_date").alias("_day")).distinct()
        rows = self._kept().join(touched, F.col("sale_date").eqNullSafe(F.col("_day")), "left_semi")
        daily = rows.groupBy("sale_date").agg(exact_sum("total_amount").alias("daily_revenue"))
        write_partitioned(daily, self.daily_path, ["sale_date"])

    def cleaned(self) -> DataFrame:
        """The cleaned table: the ten sale fields and ``ingested_at``."""
        return self._kept().select(*retail.SALE_FIELDS, "ingested_at")

    def daily_revenue(self) -> DataFrame:
        """The daily revenue table, oldest day first."""
        daily = self.spark.read.schema("daily_revenue double, sale_date date").parquet(self.daily_path)
        return daily.select("sale_date", "daily_revenue").orderBy(F.col("sale_date").asc_nulls_first())
