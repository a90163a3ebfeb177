"""Loads that add new exports to stored tables and can stop at any point.

Each function takes the exports that its log doesn't record yet, some at a
time. Every load reads what is stored, so loads grow with it: the stored
tables are then read a few times in all, however many exports there are.
Running a function again, or restarting it after a stop, leaves the same
tables and the same log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.functions import surrogate_key
from starforge.jobs import common as C
from starforge.plans import current, star
from starforge.plans.schema import LOCATION_ATTRIBUTES, MAKE_MODEL_ATTRIBUTES
from starforge.sources.loads import LoadedTables
from starforge.sources.tables import table_path

EXPORTS_PER_LOAD = 100
STAR_LOG = "export_id bigint, exported_at timestamp_ntz, fact_rows bigint, new_locations bigint, new_make_models bigint"
HISTORY_LOG = "export_id bigint, exported_at timestamp_ntz, late boolean, added_versions bigint, changed_vehicles bigint"
_DIMENSIONS = {
    "dim_location": ("location_key", LOCATION_ATTRIBUTES, "new_locations"),
    "dim_make_model": ("make_model_key", MAKE_MODEL_ATTRIBUTES, "new_make_models"),
}


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def pending_exports(tables: LoadedTables, exports: DataFrame, order: list[str], most: int) -> Iterator[list[tuple[int, dt.datetime]]]:
    """(export_id, exported_at) of the exports not recorded yet, at most ``most``
    at a time, or as many as are recorded where that is more; the caller
    records each list before it takes the next."""
    while True:
        recorded = tables.log().select("export_id")
        left = exports.select("export_id", "exported_at").join(recorded, "export_id", "left_anti")
        found = [tuple(r) for r in left.orderBy(*order).limit(max(most, recorded.count())).collect()]
        if not found:
            return
        yield found


def _entries(spark: SparkSession, pending: list[tuple[int, dt.datetime]]) -> DataFrame:
    return spark.createDataFrame(pending, "export_id bigint, exported_at timestamp_ntz")


def rows_of(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows of these exports, a list that is small enough to broadcast."""
    return rows.join(F.broadcast(entries.select("export_id")), "export_id", "left_semi")


def _with_counts(entries: DataFrame, counts: list[DataFrame], names: list[str]) -> DataFrame:
    """Log entries with counts per export, 0 where there is none."""
    for count in counts:
        entries = entries.join(count, "export_id", "left")
    return entries.fillna(0, names)


def star_tables(spark: SparkSession, path: str, clean_with_updated: DataFrame) -> LoadedTables:
    """The star's tables under ``path``; dimension rows have the export that brought them."""
    schemas = {"fact_registration": star.fact_registration(clean_with_updated).schema}
    schemas |= {name: first_seen(clean_with_updated, key, columns, _entries(spark, [])).schema for name, (key, columns, _) in _DIMENSIONS.items()}
    return LoadedTables(spark, path, schemas, _schema(spark, STAR_LOG))


def first_seen(clean: DataFrame, key: str, columns: list[str], entries: DataFrame) -> DataFrame:
    """Distinct attribute tuples with their key and the first of these exports that has them."""
    times = entries.groupBy("export_id").agg(F.min("exported_at").alias("exported_at"))
    first = F.min(F.struct(*current.EXPORT_ORDER)).getField("export_id")
    found = clean.join(F.broadcast(times), "export_id").groupBy(*columns).agg(first.alias("export_id"))
    return found.select(surrogate_key(*columns).alias(key), *columns, "export_id")


def load_star(clean_with_updated: DataFrame, exports: DataFrame, path: str, exports_per_load: int = EXPORTS_PER_LOAD) -> LoadedTables:
    """Add every new export's facts to the star under ``path``, and the
    dimension rows that it doesn't hold yet.

    Exports are loaded in order of (exported_at, export_id). One that arrives
    after later ones were loaded counts as new only what none of them had.
    """
    tables = star_tables(clean_with_updated.sparkSession, path, clean_with_updated)
    for pending in pending_exports(tables, exports, current.EXPORT_ORDER, exports_per_load):
        load_id, entries = tables.new_load(), _entries(clean_with_updated.sparkSession, pending)
        rows = rows_of(clean_with_updated, entries)
        facts = tables.write("fact_registration", star.fact_registration(rows), load_id)
        counts = [facts.groupBy("export_id").agg(F.count("*").alias("fact_rows"))]
        for name, (key, columns, count) in _DIMENSIONS.items():
            new = first_seen(rows, key, columns, entries).join(tables.read(name).select(key), key, "left_anti")
            counts.append(tables.write(name, new, load_id).groupBy("export_id").agg(F.count("*").alias(count)))
        tables.record(_with_counts(entries, counts, ["fact_rows", "new_locations", "new_make_models"]), load_id)
    return tables


def run_load_star_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new exports to the stored star; returns the load log with each
    export's fact rows and new dimension rows. The star can be queried as
    gold.loaded_fact_registration, gold.loaded_dim_location and
    gold.loaded_dim_make_model."""
    path = f"{table_path(spark, 'gold', 'star_loads')}/{C.source_key(data_dir)}"
    tables = load_star(C.clean(spark, data_dir, keep=["updated_at"]), C.registration_exports(spark, data_dir), path)
    log = tables.log().drop("load_id")
    if log.take(1):
        for name in ("fact_registration", *_DIMENSIONS):
            tables.show(name, "gold", f"loaded_{name}")
    return log


def history_tables(spark: SparkSession, path: str, clean_timed: DataFrame) -> LoadedTables:
    states = current.vehicle_states(clean_timed)
    schemas = {"states": states.schema, "versions": current.history_of_states(states).schema}
    return LoadedTables(spark, path, schemas, _schema(spark, HISTORY_LOG))


def load_history(clean_timed: DataFrame, exports: DataFrame, path: str, exports_per_load: int = EXPORTS_PER_LOAD) -> LoadedTables:
    """Bring the vehicle history under ``path`` up to date with new exports.

    Exports arrive in order of export_id. One cut before exports that are
    stored already may split or re-date versions of the past, so each load
    writes the whole history of the vehicles in its exports, from their stored
    states, and leaves all other vehicles alone. ``stored_history`` reads it.
    """
    tables = history_tables(clean_timed.sparkSession, path, clean_timed)
    latest = tables.log().agg(F.max("exported_at")).first()[0]
    for pending in pending_exports(tables, exports, ["export_id"], exports_per_load):
        load_id, entries = tables.new_load(), []
        for export_id, exported_at in pending:
            entries.append((export_id, exported_at, latest is not None and latest > exported_at))
            latest = max(latest or exported_at, exported_at)
        frame = clean_timed.sparkSession.createDataFrame(entries, "export_id bigint, exported_at timestamp_ntz, late boolean")
        new = tables.write("states", current.vehicle_states(rows_of(clean_timed, frame)), load_id)
        touched = new.select("dol_vehicle_id").distinct()
        known = tables.read("states").drop("load_id").join(touched, "dol_vehicle_id", "left_semi")
        states = known.withColumn("arriving", F.lit(False)).unionByName(new.withColumn("arriving", F.lit(True)))
        tables.write("versions", current.history_of_states(states), load_id)
        changes = current.version_changes(states)
        tables.record(_with_counts(frame, [changes], ["added_versions", "changed_vehicles"]), load_id)
    return tables


def stored_history(tables: LoadedTables) -> DataFrame:
    """The history as of the last recorded load: each vehicle's versions from
    the latest load that touched it."""
    versions = tables.read("versions")
    latest = versions.groupBy("dol_vehicle_id").agg(F.max("load_id").alias("load_id"))
    return versions.join(latest, ["dol_vehicle_id", "load_id"], "left_semi").select(*current.HISTORY_COLUMNS)


def run_load_history_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new exports to the stored vehicle history, late ones in their place;
    returns the load log with what each export changed."""
    path = f"{table_path(spark, 'silver', 'history_loads')}/{C.source_key(data_dir)}"
    return load_history(C.clean_timed(spark, data_dir), C.registration_exports(spark, data_dir), path).log().drop("load_id")
