"""Structured Streaming jobs over registry rows landing as files.

Exports land as Parquet files (``export_id, exported_at, row_index, cells``),
one or more per export. Every job keeps its progress in a checkpoint folder,
so a stopped job restarted on the same checkpoint neither skips nor repeats
input. No job joins the stream with a list of exports read at its start, so
exports delivered while it runs count like all others.

Keyed results need no streaming state: each micro-batch is reduced to one row
per key and appended to a log, and the log is reduced again when it is read.
Input may therefore arrive in any order and however late. A micro-batch that
is replayed after a stop appends the same rows once more; reading removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions import standard_name, whole_number
from starforge.plans.current import CURRENT_COLUMNS, latest_by
from starforge.plans.registrations import bound_rows, clean_registrations
from starforge.plans.schema import REGISTRATION_WIDTH

ROWS_SCHEMA = "export_id bigint, exported_at timestamp_ntz, row_index int, cells array<string>"
FILES_PER_BATCH = 1000
ROW_ORDER = ["exported_at", "export_id", "row_index"]
PAYLOAD = [c for c in CURRENT_COLUMNS if c != "dol_vehicle_id"]
ROW_ID_COLUMNS = ["export_id", "sid", "dol_vehicle_id", "updated_at"]


def read_registration_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream of registry rows from files landing in ``landing``, oldest
    file first, at most ``files_per_batch`` files per micro-batch."""
    return spark.readStream.schema(ROWS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def run_stream(writer, available_now: bool) -> StreamingQuery:
    """Start a stream, either over what has landed so far or without end."""
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_registration_ingest(rows: DataFrame, silver_path: str, quarantine_path: str,
                              checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Bind and clean arriving rows into ``silver_path`` and send rows of the
    wrong width to ``quarantine_path``. Both sinks are Parquet file sinks,
    which commit each micro-batch exactly once against their checkpoints."""
    outputs = {
        "silver": (clean_registrations(bound_rows(rows)), silver_path),
        "quarantine": (
            rows.where(F.size("cells") != REGISTRATION_WIDTH).select(
                "export_id", "row_index", F.size("cells").alias("cell_count"), "cells"),
            quarantine_path,
        ),
    }
    return [
        run_stream(
            output.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append"),
            available_now,
        )
        for name, (output, path) in outputs.items()
    ]


def start_log(rows: DataFrame, reduce: Callable[[DataFrame], DataFrame], log: str, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
    """Append ``reduce(batch)`` of every micro-batch to ``log``, with its batch_id."""
    def append(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(log)

    # An empty first part gives the log its schema before any input arrives.
    append(rows.sparkSession.createDataFrame([], rows.schema), -1)
    return run_stream(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append), available_now)


def _timed(rows: DataFrame) -> DataFrame:
    """Silver registrations of landed rows with exported_at and updated_at."""
    times = rows.select("export_id", "exported_at", "row_index", "cells")
    return clean_registrations(bound_rows(times, keep=["export_id", "row_index", "exported_at"]), keep=["updated_at", "exported_at"])


def start_current_registrations(rows: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log each micro-batch's latest row per vehicle; see ``read_current``."""
    def reduce(batch: DataFrame) -> DataFrame:
        rows = _timed(batch).where(F.col("dol_vehicle_id").isNotNull()).withColumn("updated_at", whole_number("updated_at"))
        return latest_by(rows, "dol_vehicle_id", ROW_ORDER, [*PAYLOAD, "row_index"])

    return start_log(rows, reduce, log, checkpoint, available_now)


def read_current(spark: SparkSession, log: str) -> DataFrame:
    """One current row per vehicle: that of the latest (exported_at,
    export_id), then greatest row_index, among all logged rows."""
    return latest_by(spark.read.parquet(log), "dol_vehicle_id", ROW_ORDER, PAYLOAD)


def start_county_daily_updates(rows: DataFrame, log: str, checkpoint: str, allowed_lateness: str = "30 days",
                               available_now: bool = True) -> StreamingQuery:
    """Log each micro-batch's registration updates per county and UTC day.

    The watermark tells monitoring how far event time has come. Nothing is
    dropped behind it, because counts are added up on reading and not held as
    windows in the stream."""
    events = (
        bound_rows(rows)
        .select(F.timestamp_seconds(whole_number("updated_at")).alias("event_time"), "county")
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", allowed_lateness)
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    days = F.floor(F.unix_seconds("event_time") / 86400)

    def reduce(batch: DataFrame) -> DataFrame:
        counts = batch.groupBy(days.alias("day"), "county").agg(F.count("*").alias("updates"))
        return counts.select(F.timestamp_add("DAY", F.col("day").cast("int"), epoch).alias("window_start"), "county", "updates")

    return start_log(events, reduce, log, checkpoint, available_now)


def county_daily_updates(spark: SparkSession, log: str) -> DataFrame:
    """Counts per standard county and day over all micro-batches."""
    return (
        spark.read.parquet(log).distinct()
        .select(standard_name("county").alias("county"), "window_start", "updates")
        .groupBy("county", "window_start")
        .agg(F.sum("updates").cast("bigint").alias("updates"))
    )


def start_dedup_row_ids(rows: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log one row for every (export_id, sid) of a micro-batch; see ``read_row_ids``."""
    def reduce(batch: DataFrame) -> DataFrame:
        known = bound_rows(batch).where(F.col("sid").isNotNull())
        return known.dropDuplicates(["export_id", "sid"]).select(*ROW_ID_COLUMNS)

    return start_log(rows, reduce, log, checkpoint, available_now)


def read_row_ids(spark: SparkSession, log: str) -> DataFrame:
    """One row for every distinct (export_id, sid) of all micro-batches."""
    return spark.read.parquet(log).dropDuplicates(["export_id", "sid"]).select(*ROW_ID_COLUMNS)
