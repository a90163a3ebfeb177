"""Streaming ingest of delivered sales CSV files.

Each delivered file is read whole (one row per file, so line numbers are
known), split into lines and parsed with the same rules as the batch reader.
Each micro-batch logs the latest figure per (make, model, month); reading the
log keeps the latest of those. Invalid lines go to a quarantine file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starforge.plans import sales
from starforge.plans.current import latest_by
from starforge.sources.files import FILE_OPTIONS, FILE_SCHEMA, numbered_lines
from starforge.streaming.registrations import FILES_PER_BATCH, run_stream, start_log

SALES_KEYS = ["make", "model", "month_date"]
DELIVERY_ORDER = ["delivered_at", "file_name", "line_no"]
FIGURES = ["sales", "file_name", "line_no"]


def read_delivery_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream of delivered files as (file_name, line_no, line): file_name is
    the path relative to ``landing``; files are taken oldest first."""
    files = (
        spark.readStream.format("binaryFile").schema(FILE_SCHEMA).options(**FILE_OPTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing)
    )
    return numbered_lines(files, landing)


def start_sales_deliveries(lines: DataFrame, log: str, quarantine: str, checkpoint: str,
                           available_now: bool = True) -> list[StreamingQuery]:
    """Start the restatement of arriving deliveries (log) and their quarantine (file sink)."""
    def reduce(batch: DataFrame) -> DataFrame:
        rows = sales.restated_rows(sales.read_sales_csv(batch))
        return latest_by(rows, SALES_KEYS, DELIVERY_ORDER, [*FIGURES, "delivered_at"])

    rejects = (
        sales.sales_csv_quarantine(lines).writeStream.format("parquet").option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append")
    )
    return [start_log(lines, reduce, log, f"{checkpoint}/restated", available_now), run_stream(rejects, available_now)]


def restated_sales(spark: SparkSession, log: str) -> DataFrame:
    """The merged monthly sales table: the latest delivered figure per key."""
    return latest_by(spark.read.parquet(log), SALES_KEYS, DELIVERY_ORDER, FIGURES)
