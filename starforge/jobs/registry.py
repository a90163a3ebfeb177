"""Jobs over registry exports. Each ``run_*`` function takes the Spark
session and the folder holding the raw tables and returns a DataFrame;
jobs that maintain a warehouse table store it and return a scan of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import epoch_seconds_to_date
from starforge.jobs import common as C
from starforge.operators.graph import ensure_checkpoint_dir
from starforge.operators.keys import minimal_keys
from starforge.operators.spelling import close_names
from starforge.plans import current, descriptors, fleet, registrations, star
from starforge.plans.schema import ADDRESS_ATTRIBUTES, LOCATION_ATTRIBUTES, REGISTRATION_WIDTH
from starforge.sources.tables import read_table, write_table

CALENDAR_START, CALENDAR_END = star.CALENDAR_START, star.CALENDAR_END
STAR_TABLES = ("dim_location", "dim_make_model", "fact_registration")


# --- silver registrations and row audits -----------------------------------

def run_clean_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver registrations, stored as silver.ev_registration."""
    return write_table(C.clean(spark, data_dir), "silver", "ev_registration")


def run_preview_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten silver registrations by (export_id, row_index)."""
    return registrations.preview(C.clean(spark, data_dir), ["export_id", "row_index"], 10)


def run_export_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose value count is not 28, stored as bronze.ev_registration_width_rejects."""
    rejects = registrations.width_violations(C.registration_rows(spark, data_dir))
    return write_table(rejects, "bronze", "ev_registration_width_rejects")


def run_duplicate_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry row ids stored more than once within one export."""
    return registrations.duplicate_row_ids(C.bound(spark, data_dir))


def run_registration_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and distinct values, lengths and the most frequent value of every raw column."""
    return registrations.column_profile(C.registration_rows(spark, data_dir))


def run_drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows with exact repeats removed, any width."""
    return registrations.drop_duplicate_rows(C.registration_rows(spark, data_dir))


def run_numeric_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw text of the four integer columns with its parsed value and frequency."""
    return registrations.numeric_cell_audit(C.bound(spark, data_dir))


def run_utility_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw utility list with its first two entries, piece count and frequency."""
    return registrations.utility_split_audit(C.bound(spark, data_dir))


def run_vin_model_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIN prefixes recorded for more than one make and model."""
    return registrations.vin_model_conflicts(C.clean(spark, data_dir))


def run_place_name_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard (county, city) names with the raw variants and rows mapping to each."""
    return fleet.place_name_standardization(C.clean(spark, data_dir))


def export_row_audit(rows: DataFrame, exports: DataFrame, columns: DataFrame) -> DataFrame:
    """Per export: stored, bindable, distinct and repeated rows, distinct and
    repeated registry row ids, and descriptors. Stored copies of one position
    are identical, so rows collapse to one per position first."""
    positions = rows.groupBy("export_id", "row_index").agg(
        F.count("*").alias("copies"),
        F.first(F.size("cells")).alias("width"),
        F.first(F.get(F.col("cells"), 0)).alias("sid"),
    )
    is_bound = F.col("width") == REGISTRATION_WIDTH
    per_export = positions.groupBy("export_id").agg(
        F.sum("copies").alias("stored_rows"),
        F.sum(F.when(is_bound, F.col("copies")).otherwise(0)).alias("bound_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct(F.when(is_bound, F.col("sid"))).alias("distinct_sids"),
        F.count(F.when(is_bound & F.col("sid").isNotNull(), 1)).alias("sid_positions"),
    )
    described = columns.groupBy("export_id").agg(F.count("*").alias("descriptors"))
    joined = exports.select("export_id", "exported_at").join(per_export, "export_id", "left").join(
        described, "export_id", "left"
    )

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return joined.select(
        "export_id", "exported_at",
        z("stored_rows").alias("stored_rows"),
        z("bound_rows").alias("bound_rows"),
        z("distinct_rows").alias("distinct_rows"),
        (z("stored_rows") - z("distinct_rows")).alias("repeated_rows"),
        z("distinct_sids").alias("distinct_sids"),
        (z("sid_positions") - z("distinct_sids")).alias("duplicate_sid_rows"),
        z("descriptors").alias("descriptors"),
    )


def run_export_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: stored, bindable, distinct and repeated rows and row ids, and descriptors."""
    return export_row_audit(
        C.registration_rows(spark, data_dir), C.registration_exports(spark, data_dir), C.export_columns(spark, data_dir)
    )


def registrations_per_update_day(clean_with_updated: DataFrame, days: DataFrame) -> DataFrame:
    """Rows updated on each calendar day, zero-filled over the day table."""
    counts = (
        clean_with_updated.select(epoch_seconds_to_date("updated_at").alias("date"))
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count("*").alias("updated_rows"))
    )
    return days.select("date", "day_name", "day_of_week", "is_weekend").join(counts, "date", "left").select(
        "date", "day_name", "day_of_week", "is_weekend",
        F.coalesce("updated_rows", F.lit(0)).cast("bigint").alias("updated_rows"),
    )


def updates_per_calendar_week(clean_with_updated: DataFrame, weeks: DataFrame) -> DataFrame:
    """Rows updated in each week of the week table (calendar year and ISO
    week number, as the warehouse's week dimension groups days), zero-filled,
    with the week's first date."""
    from starforge.functions import dates as D

    day = epoch_seconds_to_date("updated_at")
    counts = (
        clean_with_updated.select(D.year_number(day).alias("year"), D.week_of_year(day).alias("week_of_year"))
        .where(F.col("year").isNotNull())
        .groupBy("year", "week_of_year")
        .agg(F.count("*").alias("updated_rows"))
    )
    return weeks.select("year", "week_of_year", F.col("date").alias("week_start")).join(
        counts, ["year", "week_of_year"], "left"
    ).select(
        "year", "week_of_year", "week_start", F.coalesce("updated_rows", F.lit(0)).cast("bigint").alias("updated_rows")
    )


def run_misspelled_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of standard city names one or two edits apart, with the rows of each."""
    cities = fleet.standardized_counts(C.clean(spark, data_dir), ["city"], [], {"rows": F.count("*")}).where("city != ''")
    pairs = close_names(cities.select(F.col("city").alias("name")))
    side = lambda name, rows: cities.select(F.col("city").alias(name), F.col("rows").alias(rows))
    return pairs.join(side("a", "rows_a"), "a").join(side("b", "rows_b"), "b").select(F.col("a").alias("city_a"), F.col("b").alias("city_b"), "distance", "rows_a", "rows_b")


# --- dimensions and star schema ---------------------------------------------

def _store_dimensions(clean: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_location": write_table(star.dim_location(clean), "gold", "dim_location"),
        "dim_make_model": write_table(star.dim_make_model(clean), "gold", "dim_make_model"),
    }


def run_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension, stored with its key as gold.dim_location."""
    stored = write_table(star.dim_location(C.clean(spark, data_dir)), "gold", "dim_location")
    note_source(spark, data_dir, "dim_location")
    return stored.select(*LOCATION_ATTRIBUTES)


def run_dim_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car dimension (distinct vehicle attributes including the vehicle id), stored as gold.dim_car."""
    return write_table(star.dim_car(C.clean(spark, data_dir)), "gold", "dim_car")


def run_dim_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address dimension (distinct county, city, state, postal code), stored as gold.dim_address."""
    return write_table(star.dim_address(C.clean(spark, data_dir)), "gold", "dim_address")


def run_dim_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make-and-model dimension with its surrogate key, stored as gold.dim_make_model."""
    stored = write_table(star.dim_make_model(C.clean(spark, data_dir)), "gold", "dim_make_model")
    note_source(spark, data_dir, "dim_make_model")
    return stored


def run_discover_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies a row of the location or car dimension."""
    clean = C.clean(spark, data_dir)
    tables = {"location": star.distinct_rows(clean, LOCATION_ATTRIBUTES), "car": star.dim_car(clean)}
    ensure_checkpoint_dir(spark)
    found = [(name, ",".join(key), len(key)) for name, table in tables.items() for key in minimal_keys(table.checkpoint())]
    return spark.createDataFrame(found, "dimension string, key_columns string, column_count int")


_SOURCES: dict[tuple[str, str], str] = {}


def note_source(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Remember from which folder this session last wrote these gold tables."""
    _SOURCES.update({(spark.sparkContext.applicationId, name): data_dir for name in names})


# --- current state, history and fleet reports --------------------------------

def run_upsert_current_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per vehicle over all exports, the latest snapshot winning,
    stored as silver.current_registration. The winning row does not depend on
    the order in which exports arrive, and a run that stops part-way leaves
    the previous table in place."""
    return write_table(C.current(spark, data_dir), "silver", "current_registration")


def is_draft() -> F.Column:
    """Whether an export was published under a draft view."""
    return F.col("view_id").endswith("-draft")


def run_withdraw_draft_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take draft exports back out of silver.current_registration; returns the
    vehicles they had last changed, with what the other exports say of them."""
    before = run_upsert_current_registrations(spark, data_dir)
    drafts = C.registration_exports(spark, data_dir).where(is_draft()).select("export_id")
    if not drafts.take(1):
        return current.withdrawal_report(before, before, drafts)
    after = write_table(current.withdraw_exports(before, C.clean_timed(spark, data_dir), drafts), "silver", "current_registration")
    return current.withdrawal_report(before, after, drafts)


def run_registration_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of every vehicle over all exports, stored as
    silver.registration_history."""
    return write_table(current.registration_history(C.clean_timed(spark, data_dir)), "silver", "registration_history")


AS_OF = dt.datetime(2025, 1, 1)


def run_registration_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's version as known at 2025-01-01, from the exports cut by then."""
    return current.state_as_of(C.clean_timed(spark, data_dir), AS_OF).select(
        "dol_vehicle_id", "version_no", "valid_from", "export_id",
        "county", "city", "make", "model", "electric_range", "electric_utility_0",
    )


def run_export_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles added, removed or changed between the two most recent exports."""
    return current.snapshot_diff(C.clean_timed(spark, data_dir), C.registration_exports(spark, data_dir))


def run_county_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles that moved from each county to each other one."""
    return fleet.county_moves(C.clean_timed(spark, data_dir))


def run_monthly_fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet at the end of each month per county and vehicle type, stored as gold.fact_fleet_month."""
    exports = C.registration_exports(spark, data_dir)
    return write_table(fleet.monthly_fleet_snapshot(C.clean_timed(spark, data_dir), exports, CALENDAR_START, CALENDAR_END), "gold", "fact_fleet_month")


def run_vehicles_per_export_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: vehicles carried, first-time vehicles and the running fleet."""
    exports = C.registration_exports(spark, data_dir)
    timed = current.with_export_time(C.bound(spark, data_dir), exports)
    return fleet.vehicles_per_export_trend(timed, exports)


def _current_report(report, columns: list[str]):
    """Job running ``report`` over current vehicles carrying ``columns``."""
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(C.current(spark, data_dir, columns))
    run.__doc__ = report.__doc__
    return run


run_vehicles_by_county_and_type = _current_report(
    fleet.vehicles_by_county_and_type, ["county", "electric_vehicle_type"])
run_vehicles_by_make_model_year = _current_report(
    fleet.vehicles_by_make_model_year, ["make", "model", "model_year"])
run_top_models_per_county = _current_report(fleet.top_models_per_county, ["county", "make", "model"])
run_electric_range_by_make_year = _current_report(
    fleet.electric_range_by_make_year, ["make", "model_year", "electric_range"])
run_msrp_percentiles_by_make = _current_report(fleet.msrp_percentiles_by_make, ["make", "base_msrp"])
run_vehicles_by_primary_utility = _current_report(
    fleet.vehicles_by_primary_utility, ["electric_utility_0", "electric_utility_1"])
run_district_type_pivot = _current_report(
    fleet.district_type_pivot, ["legislative_district", "electric_vehicle_type"])
run_vehicle_location_grid = _current_report(fleet.vehicle_location_grid, ["vehicle_location"])
run_eligibility_share_by_model_year = _current_report(
    fleet.eligibility_share_by_model_year, ["model_year", "clean_alternative_fuel_vehicle_eligibility"])
run_county_make_rollup = _current_report(fleet.county_make_rollup, ["county", "make"])


def run_fleet_growth_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly new vehicles and running fleet per make over 2020-2030."""
    vehicles = fleet.vehicle_make_and_first_month(C.clean_timed(spark, data_dir, keep=("created_at",)))
    return fleet.fleet_growth_by_make(vehicles, CALENDAR_START, CALENDAR_END)


def run_make_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each make's share and rank among new vehicles per month."""
    return fleet.make_share_by_month(run_fleet_growth_by_make(spark, data_dir))


# --- export descriptors -------------------------------------------------------

def run_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat data dictionary of the export descriptors, stored as bronze.column_catalog."""
    catalog = descriptors.column_catalog(C.export_columns(spark, data_dir))
    return write_table(catalog, "bronze", "column_catalog")


def run_snake_case_descriptor_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export descriptors with snake_case column names."""
    from starforge.operators.reshape import snake_case_columns

    return snake_case_columns(C.export_columns(spark, data_dir))


def run_flatten_descriptor_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export descriptors with nested fields lifted to top-level columns."""
    from starforge.operators.reshape import flatten_structs

    return flatten_structs(C.export_columns(spark, data_dir))


def run_export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export's descriptor fields checked against the layout most exports share."""
    return descriptors.export_schema_drift(C.registration_exports(spark, data_dir), C.export_columns(spark, data_dir))

