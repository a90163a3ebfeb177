"""Column layouts of the vehicle registry and the sales files."""

from __future__ import annotations

# Positional layout of one registry data row, positions 0 to 27.
REGISTRATION_COLUMNS = [
    "sid", "id", "position", "created_at", "created_meta", "updated_at", "updated_meta", "meta",
    "vin", "county", "city", "state", "postal_code", "model_year", "make", "model",
    "electric_vehicle_type", "clean_alternative_fuel_vehicle_eligibility", "electric_range",
    "base_msrp", "legislative_district", "dol_vehicle_id", "vehicle_location", "electric_utility",
    "2020_census_tract", "counties", "congressional_districts", "legislative_district_boundary",
]
REGISTRATION_WIDTH = len(REGISTRATION_COLUMNS)

# The first eight positions are registry bookkeeping, dropped from silver.
SYSTEM_COLUMNS = REGISTRATION_COLUMNS[:8]

# Columns silver reads as integers.
INTEGER_COLUMNS = ["electric_range", "base_msrp", "congressional_districts", "legislative_district_boundary"]

# Silver registration columns after export_id and row_index, in order.
CLEAN_COLUMNS = [
    "vin", "county", "city", "state", "postal_code", "model_year", "make", "model",
    "electric_vehicle_type", "clean_alternative_fuel_vehicle_eligibility", "electric_range",
    "base_msrp", "legislative_district", "dol_vehicle_id", "vehicle_location",
    "electric_utility_0", "electric_utility_1", "2020_census_tract", "counties",
    "congressional_districts", "legislative_district_boundary",
]

# A vehicle's attributes: every silver column except its identity and position.
VEHICLE_ATTRIBUTES = [c for c in CLEAN_COLUMNS if c != "dol_vehicle_id"]

LOCATION_ATTRIBUTES = [
    "county", "city", "state", "postal_code", "counties", "congressional_districts",
    "legislative_district", "vehicle_location",
]
ADDRESS_ATTRIBUTES = ["county", "city", "state", "postal_code"]
MAKE_MODEL_ATTRIBUTES = ["make", "model"]
CAR_ATTRIBUTES = [
    "make", "model", "model_year", "electric_vehicle_type",
    "clean_alternative_fuel_vehicle_eligibility", "electric_range", "base_msrp", "vin",
    "dol_vehicle_id",
]

# Declared schema of one export column descriptor.
DESCRIPTOR_SCHEMA = (
    "id string, name string, dataTypeName string, description string, fieldName string, "
    "position string, flags array<string>, renderTypeName string, tableColumnId string, "
    "computationStrategy struct<source_columns: array<string>, type: string, "
    "parameters: struct<region: string, primary_key: string>>, "
    "format struct<align: string>"
)

# Declared schema of a delivered sales CSV row.
SALES_CSV_SCHEMA = "make string, model string, logo string, date string, sales string"
SALES_CSV_COLUMNS = ["make", "model", "logo", "date", "sales"]
