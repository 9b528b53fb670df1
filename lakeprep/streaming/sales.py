"""Sale files as a stream: cleaned table and daily revenue kept current.

Each micro-batch of newly landed sale files is merged into a
``DailyRevenueStore``: a record whose transaction_id is already kept never
replaces or repeats it, records without an id keep one row, and only the
days the batch touches are rewritten in the daily revenue table. Late files
update their days however old; nothing is dropped for lateness. The merge is
a function of the committed tables and the batch, so a batch replayed after
a failure leaves the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeprep.plans.incremental import DailyRevenueStore
from lakeprep.streaming.files import landed_files, run_available

SALE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("record", T.StringType()),
    ]
)


def run_sales_stream(
    spark: SparkSession, landing: str, store_folder: str, checkpoint: str, max_files: int | None = None
) -> DailyRevenueStore:
    """Process every sale file landed so far, resuming from ``checkpoint``."""
    store = DailyRevenueStore(spark, store_folder)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, instant=dt.datetime.now(dt.timezone.utc), tag=f"batch-{batch_id}")

    stream = landed_files(spark, landing, SALE_LINE_SCHEMA, max_files)
    run_available(stream.writeStream.foreachBatch(merge_batch), checkpoint)
    return store
