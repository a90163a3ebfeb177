"""Warehouse loads: full refresh, staging areas, incremental ingest, JDBC."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.jobs import common as C
from starforge.jobs.registry import STAR_TABLES, note_source, star_orphans
from starforge.operators.quality import assert_passed, check_orphans
from starforge.plans import calendar, current, descriptors, registrations, sales, star
from starforge.plans.schema import LOCATION_ATTRIBUTES, MAKE_MODEL_ATTRIBUTES, REGISTRATION_COLUMNS, REGISTRATION_WIDTH
from starforge.sources.jdbc import read_jdbc, write_jdbc
from starforge.sources.loads import LoadedTables
from starforge.sources.tables import LAYERS, create_layers, drop_name, path_exists, table_path, write_table

CALENDAR_DAYS = 3654


def refresh_warehouse(spark: SparkSession, data_dir: str,
                      start: str = star.CALENDAR_START, end: str = star.CALENDAR_END,
                      expected_days: int | None = CALENDAR_DAYS) -> DataFrame:
    """Full refresh: calendars, registrations, descriptors and sales into
    bronze, silver and gold, then one row per stored table with its count.

    Every input is resolved (schemas read, plans analysed) before the first
    write, and every write replaces its table, so a rerun - also after a
    stop part-way - leaves the same tables and nothing appended twice.
    """
    create_layers(spark, LAYERS)

    days = calendar.dim_day(spark, start, end)
    weeks = calendar.dim_week(days, "calendar")
    months = calendar.dim_month(days)
    rows = C.registration_rows(spark, data_dir)
    bound = registrations.bound_rows(rows)
    catalog = descriptors.column_catalog(C.export_columns(spark, data_dir))
    sales_csv = sales.read_sales_csv(C.sales_csv_lines(spark, data_dir))
    wide = C.sales_wide(spark, data_dir)
    # Analyse every input plan (and so read every input schema) before writing.
    resolved = [df.schema for df in (days, weeks, months, bound, catalog, sales_csv, wide)]
    if not all(resolved):
        raise ValueError("an input has an empty schema")

    counts: list[tuple[str, str, int]] = []

    def store(df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write a table; its rows are counted on the way."""
        seen = Observation()
        table = write_table(df.observe(seen, F.count("*").alias("rows")), layer, name)
        counts.append((layer, name, seen.get.get("rows", 0)))
        return table

    b_day = store(days, "bronze", "day")
    if expected_days is not None and counts[-1][2] != expected_days:
        raise AssertionError(f"the calendar has {counts[-1][2]} days instead of {expected_days}")
    b_week = store(weeks, "bronze", "week")
    b_month = store(months, "bronze", "month")
    b_reg = store(bound, "bronze", "ev_registration")
    store(catalog, "bronze", "column_catalog")
    store(sales_csv, "bronze", "sales_csv")

    store(b_day, "silver", "day")
    store(calendar.silver_week(b_week), "silver", "week")
    store(calendar.silver_month(b_month), "silver", "month")
    clean = store(registrations.clean_registrations(b_reg), "silver", "ev_registration")
    store(sales.unpivot_monthly_sales(wide), "silver", "sales")

    g_loc = store(star.dim_location(clean), "gold", "dim_location")
    store(star.dim_car(clean), "gold", "dim_car")
    store(star.dim_address(clean), "gold", "dim_address")
    g_mm = store(star.dim_make_model(clean), "gold", "dim_make_model")
    fact = store(star.fact_registration(registrations.clean_registrations(b_reg, keep=["updated_at"])),
                 "gold", "fact_registration")

    note_source(spark, data_dir, *STAR_TABLES)
    assert_passed(star_orphans({"fact_registration": fact, "dim_location": g_loc, "dim_make_model": g_mm}))

    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


def run_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of bronze, silver and gold; one row per stored table with its count."""
    return refresh_warehouse(spark, data_dir)


# --- JSON export files ----------------------------------------------------------

def read_export_files(spark: SparkSession, folder: str, exports: DataFrame) -> DataFrame:
    """Rows of every export file under ``folder`` with the export id of the
    file, matched through the export list's ``file_name`` (the path relative
    to the folder)."""
    from starforge.sources.envelope import read_envelope_rows, relative_to

    rows = read_envelope_rows(spark, folder).withColumn("file_name", relative_to(F.col("source_file"), folder))
    lookup = exports.select("export_id", "file_name")
    return rows.join(lookup, "file_name").select("export_id", "file_name", "row_index", "cells")


def ingest_export_files(spark: SparkSession, folder: str, exports: DataFrame) -> DataFrame:
    """Bind the positional rows of every export file to the 28 named
    columns, store them as bronze.ev_registration and store elements of any
    other width, with their file and position, as
    bronze.ev_registration_rejects. Returns the bound rows (export_id and
    the 28 columns) from the stored table, which also keeps each row's
    position as row_index, like the full refresh."""
    rows = read_export_files(spark, folder, exports)
    rejects = rows.where(F.size("cells") != REGISTRATION_WIDTH).select(
        "export_id", "file_name", "row_index", F.size("cells").alias("cell_count"), "cells"
    )
    write_table(rejects, "bronze", "ev_registration_rejects")
    bound = registrations.bound_rows(rows, keep=["export_id", "row_index"])
    return write_table(bound, "bronze", "ev_registration").drop("row_index")


def ingest_large_export(spark: SparkSession, path: str) -> DataFrame:
    """Bind the rows of JSON documents that may be larger than any worker's
    memory to the 28 named columns. They are stored as bronze.large_export,
    elements of another width as bronze.large_export_rejects. Returns the
    columns of the stored rows, which also keep file and position."""
    from starforge.sources.large_envelope import read_large_envelopes

    rows = read_large_envelopes(spark, path)
    rejects = rows.where(F.size("cells") != REGISTRATION_WIDTH).withColumn("cell_count", F.size("cells"))
    write_table(rejects, "bronze", "large_export_rejects")
    bound = registrations.bound_rows(rows, keep=["source_file", "row_index"])
    return write_table(bound, "bronze", "large_export").drop("source_file", "row_index")


def read_export_descriptors(spark: SparkSession, folder: str, exports: DataFrame) -> DataFrame:
    """Column descriptors of every export file with the file's export id."""
    from starforge.sources.envelope import read_envelope_columns, relative_to

    cols = read_envelope_columns(spark, folder).withColumn("file_name", relative_to(F.col("source_file"), folder))
    lookup = exports.select("export_id", "file_name")
    return cols.join(lookup, "file_name").drop("file_name", "source_file").select(
        "export_id", *[c for c in cols.columns if c not in ("file_name", "source_file")]
    )


# --- staging areas ---------------------------------------------------------------

STAGING_COLUMNS = ["batch_id", "row_index", "sid", "dol_vehicle_id", "updated_at"]


def staged_rows(rows: DataFrame) -> DataFrame:
    """Bound export rows with their batch id (the export id)."""
    bound = registrations.bound_rows(rows)
    return bound.select(F.col("export_id").alias("batch_id"), "row_index", *[f"`{c}`" for c in REGISTRATION_COLUMNS])


STAGED_SCHEMA = ", ".join(["row_index int", *(f"`{c}` string" for c in REGISTRATION_COLUMNS), "batch_id bigint"])


def staging_area(spark: SparkSession, layer: str, name: str) -> LoadedTables:
    """The staged loads, each counted once its batches are logged."""
    schema = lambda ddl: spark.createDataFrame([], ddl).schema
    return LoadedTables(spark, table_path(spark, layer, name), {"batches": schema(STAGED_SCHEMA)}, schema("batch_id bigint"))


def stage_batches(rows: DataFrame, layer: str = "staging", name: str = "ev_registration_batches") -> DataFrame:
    """Persistent staging: each export is kept as a batch of its own. A load
    adds its batches beside the earlier ones; ``read_batches`` takes each
    batch from the latest load that holds it, so a reload replaces only its
    own batches and nothing is deleted. A load that stops before all its
    batches are written hides none of the earlier ones."""
    spark = rows.sparkSession
    area = staging_area(spark, layer, name)
    load_id = area.new_load()
    written = area.write("batches", staged_rows(rows).hint("rebalance", "batch_id"), load_id, partition_by="batch_id")
    area.record(written.select("batch_id").distinct(), load_id)
    return read_batches(spark, layer, name)


def read_batches(spark: SparkSession, layer: str = "staging", name: str = "ev_registration_batches") -> DataFrame:
    """All staged batches, each from its latest load; a filter on batch_id prunes the files."""
    area = staging_area(spark, layer, name)
    latest = area.log().groupBy("batch_id").agg(F.max("load_id").alias("load_id"))
    return area.read("batches").join(latest, ["batch_id", "load_id"], "left_semi").drop("load_id")


def run_stage_export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistent staging of every export as its own batch; returns the staging area."""
    name = f"ev_registration_batches_{C.source_key(data_dir)}"
    staged = stage_batches(C.registration_rows(spark, data_dir), name=name)
    return staged.select(*STAGING_COLUMNS)


def transient_refresh(rows: DataFrame, exports: DataFrame, layer: str = "staging",
                      name: str = "ev_registration_transient") -> DataFrame:
    """Transient staging: each load replaces the table, so after loading the
    exports in order it holds the most recent export only. Loading just that
    export gives the same end state without rewriting the others."""
    last = current.latest_exports(exports, 1).select("export_id")
    # One row, so broadcasting it is always safe.
    latest_rows = rows.join(F.broadcast(last), "export_id", "left_semi")
    return write_table(staged_rows(latest_rows), layer, name)


def run_transient_staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transient staging holding only the most recent export."""
    staged = transient_refresh(C.registration_rows(spark, data_dir), C.registration_exports(spark, data_dir),
                               name=f"ev_registration_transient_{C.source_key(data_dir)}")
    return staged.select(*STAGING_COLUMNS)


# --- incremental ingest with a load log ---------------------------------------------

LOG_SCHEMA = "export_id bigint, exported_at timestamp_ntz, rows_loaded bigint, rows_rejected bigint, load_id string"


def read_load_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per export loaded so far, from storage, where every process finds it."""
    log = f"{path}/log"
    return spark.read.schema(LOG_SCHEMA).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], LOG_SCHEMA)


def write_load(rows: DataFrame, path: str, load_id: str) -> None:
    """Store the bound rows of one load; they count once the log names it."""
    registrations.bound_rows(rows, keep=["export_id", "row_index"]).write.parquet(f"{path}/rows/load_id={load_id}")


def resume_ingest(spark: SparkSession, rows: DataFrame, exports: DataFrame, path: str, name: str = "ev_registration") -> DataFrame:
    """Load every export that the log under ``path`` doesn't record yet.

    The rows are written first, then one file of the log records the load.
    That file is the commit: rows of a load that stopped before it are never
    read, and the next run loads their exports anew. bronze.<name> shows the
    rows of all recorded loads. Returns the log.
    """
    done = read_load_log(spark, path).select("export_id")
    pending = exports.select("export_id", "exported_at").join(done, "export_id", "left_anti")
    if pending.take(1):
        load_id = uuid.uuid4().hex
        todo = rows.join(pending.select("export_id"), "export_id", "left_semi")
        write_load(todo, path, load_id)
        bound = F.size("cells") == REGISTRATION_WIDTH
        widths = todo.groupBy("export_id").agg(F.count_if(bound).alias("loaded"), F.count_if(~bound).alias("rejected"))
        entries = pending.join(widths, "export_id", "left").select(
            "export_id", "exported_at",
            F.coalesce("loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
            F.lit(load_id).alias("load_id"),
        )
        entries.coalesce(1).write.mode("append").parquet(f"{path}/log")
    if path_exists(spark, f"{path}/rows"):
        create_layers(spark, ["bronze"])
        drop_name(spark, f"bronze.{name}")
        recorded = f"SELECT load_id FROM parquet.`{path}/log`"
        spark.sql(f"CREATE VIEW bronze.{name} AS SELECT * FROM parquet.`{path}/rows` WHERE load_id IN ({recorded})")
    return read_load_log(spark, path)


def run_resume_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports not yet recorded in the load log; returns the log."""
    path = f"{table_path(spark, 'bronze', 'ev_registration_loads')}/{C.source_key(data_dir)}"
    log = resume_ingest(spark, C.registration_rows(spark, data_dir), C.registration_exports(spark, data_dir), path)
    return log.select("export_id", "exported_at", "rows_loaded", "rows_rejected")


# --- relational warehouse -----------------------------------------------------------

def derby_url(name: str = "starforge") -> str:
    """In-process Derby database, visible to this JVM only."""
    return f"jdbc:derby:memory:{name};create=true"


DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def load_warehouse_jdbc(fact: DataFrame, url: str, table: str = "FACT_REGISTRATION",
                        properties: dict[str, str] | None = None, split_by: str | None = None) -> DataFrame:
    """Replace a relational table and read it back, in ranges of ``split_by`` where given."""
    write_jdbc(fact, url, table, mode="overwrite", properties=properties)
    return read_jdbc(fact.sparkSession, url, table, properties=properties, split_by=split_by)


def run_load_warehouse_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table into a relational database over JDBC and read it back."""
    fact = star.fact_registration(C.clean(spark, data_dir, keep=["updated_at"]))
    return load_warehouse_jdbc(fact, derby_url(), "FACT_REGISTRATION", DERBY, "export_id").select(*fact.columns)


def load_star_jdbc(clean_with_updated: DataFrame, url: str, properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Replace the fact table and its location, make-and-model and day
    dimensions in a relational database, read them back and verify that no
    fact key is missing from its dimension."""
    days = calendar.dim_day(clean_with_updated.sparkSession, star.CALENDAR_START, star.CALENDAR_END)
    loaded = {
        name: load_warehouse_jdbc(table, url, name.upper(), properties, split_by)
        for name, table, split_by in (
            ("dim_location", star.dim_location(clean_with_updated), None),
            ("dim_make_model", star.dim_make_model(clean_with_updated), None),
            ("dim_day", days.select("date_key", F.col("date").alias("update_date")), None),
            ("fact_registration", star.fact_registration(clean_with_updated), "export_id"),
        )
    }
    assert_passed(star_orphans(loaded))
    dated = loaded["fact_registration"].where("date_key IS NOT NULL")
    assert_passed(check_orphans(dated, loaded["dim_day"], "date_key", "day"))
    return loaded


def run_load_star_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts and dimensions into a relational database over JDBC; returns
    the loaded tables joined on their keys, one row per fact row."""
    loaded = load_star_jdbc(C.clean(spark, data_dir, keep=["updated_at"]), derby_url("starforge_star"), DERBY)
    joined = (
        loaded["fact_registration"]
        .join(loaded["dim_location"], "location_key")
        .join(loaded["dim_make_model"], "make_model_key")
        .join(loaded["dim_day"], "date_key", "left")
    )
    return joined.select(
        "export_id", "row_index", "dol_vehicle_id", "update_date", *MAKE_MODEL_ATTRIBUTES, *LOCATION_ATTRIBUTES,
        "electric_range", "base_msrp",
    )
