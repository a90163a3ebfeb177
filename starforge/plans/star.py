"""Dimensions and the registration star schema.

Dimensions are distinct attribute combinations (NULL equal to NULL) with a
content-derived surrogate key. Because the key is a hash of the attributes,
the fact table computes its foreign keys from its own columns: loading the
fact needs no join against the dimensions, and the dimensions and fact can
be built in parallel from the same silver scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import epoch_seconds_to_date, split_multivalue, standard_name, surrogate_key, trimmed
from starforge.plans.current import latest_by
from starforge.plans.schema import (
    ADDRESS_ATTRIBUTES,
    CAR_ATTRIBUTES,
    LOCATION_ATTRIBUTES,
    MAKE_MODEL_ATTRIBUTES,
)

CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-01-01"


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct projection; NULLs compare equal. Spark plans it as a
    partial + final aggregation, so repeats collapse before the shuffle."""
    return df.select(*[F.col(f"`{c}`") for c in cols]).distinct()


def keyed_dimension(df: DataFrame, cols: list[str], key_name: str) -> DataFrame:
    """Distinct attribute tuples with their surrogate key in front."""
    return distinct_rows(df, cols).select(surrogate_key(*[F.col(f"`{c}`") for c in cols]).alias(key_name), *cols)


def dim_location(clean: DataFrame) -> DataFrame:
    """Location dimension with ``location_key``."""
    return keyed_dimension(clean, LOCATION_ATTRIBUTES, "location_key")


def dim_make_model(clean: DataFrame) -> DataFrame:
    """Make-and-model dimension with ``make_model_key``."""
    return keyed_dimension(clean, MAKE_MODEL_ATTRIBUTES, "make_model_key")


def dim_address(clean: DataFrame) -> DataFrame:
    """Distinct county, city, state and postal code."""
    return distinct_rows(clean, ADDRESS_ATTRIBUTES)


def dim_car(clean: DataFrame) -> DataFrame:
    """Distinct vehicle attribute combinations including the vehicle id, so
    about one row per vehicle state (large; never broadcast)."""
    return distinct_rows(clean, CAR_ATTRIBUTES)


def fact_registration(clean_with_updated: DataFrame,
                      start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One fact row per silver registration, repeats included.

    ``clean_with_updated`` is silver registrations carrying the raw
    ``updated_at`` text. ``date_key`` is the yyyyMMdd of its UTC date, NULL
    when it is not whole epoch seconds or falls outside the calendar range.
    """
    day = epoch_seconds_to_date("updated_at")
    in_range = day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return clean_with_updated.select(
        "export_id",
        "row_index",
        "dol_vehicle_id",
        surrogate_key(*LOCATION_ATTRIBUTES).alias("location_key"),
        surrogate_key(*MAKE_MODEL_ATTRIBUTES).alias("make_model_key"),
        F.when(in_range, F.date_format(day, "yyyyMMdd").cast("int")).alias("date_key"),
        "electric_range",
        "base_msrp",
    )


def utility_bridge(timed: DataFrame) -> DataFrame:
    """One row per current vehicle and electric utility, with a weight that
    shares the vehicle equally among its utilities.

    ``timed`` is silver rows with exported_at and the raw ``electric_utility``
    list. A vehicle without any utility has one row with a NULL one, so that
    the weights always add up to the fleet.
    """
    rows = timed.where("dol_vehicle_id IS NOT NULL")
    latest = latest_by(rows, "dol_vehicle_id", ["exported_at", "export_id", "row_index"], ["electric_utility"])
    named = F.filter(F.transform(split_multivalue("electric_utility"), trimmed), lambda name: name != "")
    listed = latest.select("dol_vehicle_id", F.array_distinct(F.coalesce(named, F.array().cast("array<string>"))).alias("utilities"))
    weight = F.lit(1.0) / F.greatest(F.size("utilities"), F.lit(1))
    bridge = listed.select("dol_vehicle_id", weight.alias("weight"), F.explode_outer("utilities").alias("utility"))
    return bridge.select("dol_vehicle_id", surrogate_key("utility").alias("utility_key"), "utility", "weight")


def conformed_make_models(sources: dict[str, DataFrame]) -> DataFrame:
    """Every spelling of a make and model in each source (name to rows with
    make and model), its standard form, that form's key and its number of rows.

    Spellings are counted before they are standardised, once each. Rows
    without a make and total lines are left out.
    """
    counted = [
        rows.groupBy("make", "model").agg(F.count("*").alias("rows")).select(F.lit(name).alias("source"), "make", "model", "rows")
        for name, rows in sources.items()
    ]
    spelled = counted[0]
    for more in counted[1:]:
        spelled = spelled.unionByName(more)
    standard = spelled.select("*", standard_name("make").alias("make_std"), standard_name("model").alias("model_std"))
    kept = standard.where("make_std NOT IN ('', 'TOTAL')")
    return kept.select("source", "make", "model", "make_std", "model_std", surrogate_key("make_std", "model_std").alias("make_model_key"), "rows")


def with_shared(spellings: DataFrame, source: str) -> DataFrame:
    """Conformed spellings with ``shared``: whether both ``source`` and another
    source have the standard make and model."""
    own = F.col("source") == source
    found = spellings.groupBy("make_model_key").agg((F.bool_or(own) & F.bool_or(~own)).alias("shared"))
    return spellings.join(found, "make_model_key").select(
        "source", "make", "model", "make_std", "model_std", "make_model_key", "shared", "rows"
    )
