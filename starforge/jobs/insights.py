"""Jobs for estimates, samples, learned models and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs import common as C
from starforge.jobs.sales import monthly
from starforge.plans import estimates, identity, learning


def run_approx_distinct_vehicles_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per standard county (mergeable HyperLogLog sketches)."""
    return estimates.approx_distinct_vehicles_by_county(C.bound(spark, data_dir))


def run_approx_range_quantiles_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of known electric ranges per make."""
    return estimates.approx_range_quantiles_by_make(C.current(spark, data_dir, ["make", "electric_range"]))


def run_frequent_vin_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIN prefixes holding at least one percent of the registry rows, with their counts."""
    return estimates.frequent_vin_prefixes(C.bound(spark, data_dir))


def run_sample_registrations_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable one-percent sample of silver registrations, stratified by standard county."""
    return estimates.sample_registrations_by_county(C.clean(spark, data_dir))


def run_impute_electric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted electric range for vehicles whose range is not researched, and for held-out vehicles."""
    return learning.impute_electric_range(C.current(spark, data_dir, learning.FEATURE_COLUMNS))


def run_classify_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted battery-electric or plug-in hybrid type for held-out vehicles, next to the true type."""
    return learning.classify_vehicle_type(C.current(spark, data_dir, learning.FEATURE_COLUMNS))


def run_charging_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of current vehicle locations, to place charging capacity."""
    return learning.charging_demand_clusters(C.current(spark, data_dir, ["vehicle_location"]))


def run_forecast_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month unit forecast per make from the restated monthly sales."""
    return learning.forecast_monthly_units(monthly(spark, data_dir))


def run_vehicle_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle ids grouped with every id linked to them through shared registry row ids."""
    return identity.vehicle_identity_clusters(C.bound(spark, data_dir))


def run_vehicle_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per real vehicle, re-titled and re-keyed registrations merged."""
    return identity.vehicle_master_records(C.bound(spark, data_dir), C.clean_timed(spark, data_dir))
