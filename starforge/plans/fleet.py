"""Reports over the current vehicle fleet and its registration timeline.

Reports that standardise place names first count by the raw name, then
standardise the (few) distinct raw names and re-aggregate, so the Python
normalisation step sees aggregated rows rather than every vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import (
    seconds_to_timestamp,
    floor_to_tenth,
    lenient_int,
    point_lat_text,
    point_lon_text,
    standard_name,
    trimmed,
    trimmed_upper,
    whole_number,
)
from starforge.operators.running import running_sum
from starforge.plans.current import EXPORT_ORDER, latest_by


def standardized_counts(df: DataFrame, name_cols: list[str], other: list[str],
                        measures: dict[str, F.Column]) -> DataFrame:
    """Pre-aggregate additive ``measures`` by the raw ``name_cols`` and the
    ``other`` keys, standardise each distinct raw name, then sum again by
    the standard names (which keep the raw columns' names)."""
    pre = df.groupBy(*name_cols, *other).agg(*[m.alias(n) for n, m in measures.items()])
    std = pre.select(
        *[standard_name(c).alias(c) for c in name_cols], *other, *measures
    )
    return std.groupBy(*name_cols, *other).agg(*[F.sum(n).cast("bigint").alias(n) for n in measures])


def vehicles_by_county_and_type(current: DataFrame) -> DataFrame:
    """Current vehicles per standard county and electric vehicle type."""
    return standardized_counts(
        current, ["county"], ["electric_vehicle_type"], {"vehicles": F.count("*")}
    ).select("county", "electric_vehicle_type", "vehicles")


def with_standard_county(rows: DataFrame) -> DataFrame:
    """``rows`` with the standard form of each county, found once per spelling."""
    names = rows.select("county").distinct().select(F.col("county").alias("spelling"), standard_name("county").alias("standard"))
    joined = rows.join(names, F.col("county").eqNullSafe(F.col("spelling")), "left")
    return joined.select(*(F.col("standard").alias("county") if c == "county" else f"`{c}`" for c in rows.columns))


def county_moves(clean_timed: DataFrame) -> DataFrame:
    """How often vehicles moved from one standard county to another, and how
    many vehicles did, between neighbouring exports that know their county."""
    named = clean_timed.where("dol_vehicle_id IS NOT NULL")
    states = latest_by(named, ["dol_vehicle_id", *EXPORT_ORDER], ["row_index"], ["county"])
    known = with_standard_county(states).where("county != ''")
    order = Window.partitionBy("dol_vehicle_id").orderBy(*EXPORT_ORDER)
    moves = known.select("dol_vehicle_id", F.lag("county").over(order).alias("from_county"), F.col("county").alias("to_county"))
    return moves.where("from_county != to_county").groupBy("from_county", "to_county").agg(
        F.count("*").alias("moves"), F.count_distinct("dol_vehicle_id").alias("vehicles")
    )


def monthly_fleet_snapshot(clean_timed: DataFrame, exports: DataFrame, start: str, end: str) -> DataFrame:
    """Vehicles per month, standard county and type, as known at each month's end.

    A vehicle counts once in the month that first shows it in a county and
    type, and is taken off there when a later month shows another. Running
    sums of these changes are the fleet, so no month repeats all vehicles.
    """
    month = F.greatest(F.trunc("exported_at", "month"), F.lit(start).cast("date")).alias("month_date")
    groups = ["county", "electric_vehicle_type"]
    rows = clean_timed.where("dol_vehicle_id IS NOT NULL").where(F.trunc("exported_at", "month") <= F.lit(end).cast("date"))
    latest = latest_by(rows.select("dol_vehicle_id", month, *EXPORT_ORDER, "row_index", *groups), ["dol_vehicle_id", "month_date"], [*EXPORT_ORDER, "row_index"], groups)
    state = F.struct(*groups)
    before = F.lag(state).over(Window.partitionBy("dol_vehicle_id").orderBy("month_date"))
    changes = with_standard_county(latest).select("month_date", state.alias("state"), before.alias("before")).where(~F.col("state").eqNullSafe(F.col("before")))
    each = F.array(F.struct(F.col("state"), F.lit(1).alias("change")), F.struct(F.col("before").alias("state"), F.lit(-1).alias("change")))
    changed = changes.select("month_date", F.explode(each).alias("x")).where("x.state IS NOT NULL").groupBy("month_date", "x.state").agg(F.sum("x.change").alias("change"))
    # A group's months run from its first change to the month of the latest export.
    last = exports.agg(F.least(F.trunc(F.max("exported_at"), "month"), F.lit(end).cast("date"))).first()[0]
    of_state = Window.partitionBy("state").orderBy("month_date")
    until = F.coalesce(F.add_months(F.lead("month_date").over(of_state), -1), F.lit(last))
    runs = changed.where(F.col("month_date") <= F.lit(last)).select("state", F.sum("change").over(of_state).alias("vehicles"), F.sequence("month_date", until, F.expr("INTERVAL 1 MONTH")).alias("months"))
    return runs.where("vehicles > 0").select(F.explode("months").alias("month_date"), "state.*", "vehicles")


def place_name_standardization(clean: DataFrame) -> DataFrame:
    """Distinct standard (county, city) pairs with the number of raw variants
    and of rows mapping to each."""
    raw = clean.groupBy("county", "city").agg(F.count("*").alias("rows"))
    std = raw.select(
        standard_name("county").alias("county_std"), standard_name("city").alias("city_std"), "rows"
    )
    return std.groupBy("county_std", "city_std").agg(
        F.count("*").alias("variants"), F.sum("rows").cast("bigint").alias("rows")
    )


def vehicles_by_make_model_year(current: DataFrame) -> DataFrame:
    """Current vehicles per make (trimmed, upper-cased), model and model year."""
    return current.groupBy(
        trimmed_upper("make").alias("make"), "model", lenient_int("model_year").alias("model_year")
    ).agg(F.count("*").alias("vehicles"))


def top_models_per_county(current: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most registered (make, model) per standard county; ties at
    the cut are all kept (rank is 1 + models with more vehicles)."""
    rows = current.where(F.col("county").isNotNull() & F.col("make").isNotNull() & F.col("model").isNotNull())
    counts = standardized_counts(
        rows.withColumn("make", trimmed_upper("make")),
        ["county"],
        ["make", "model"],
        {"vehicles": F.count("*")},
    )
    ranked = counts.withColumn(
        "rank", F.rank().over(Window.partitionBy("county").orderBy(F.desc("vehicles"))).cast("int")
    )
    return ranked.where(F.col("rank") <= top).select("county", "make", "model", "vehicles", "rank")


def electric_range_by_make_year(current: DataFrame) -> DataFrame:
    """Range statistics per make and model year over vehicles with a known range."""
    rows = current.where(F.col("electric_range") > 0)
    return rows.groupBy(
        trimmed_upper("make").alias("make"), lenient_int("model_year").alias("model_year")
    ).agg(
        F.count("*").alias("vehicles"),
        F.min("electric_range").alias("min_range"),
        F.max("electric_range").alias("max_range"),
        F.avg("electric_range").alias("avg_range"),
    )


def msrp_percentiles_by_make(current: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation). Spark's exact
    percentile keeps a count per distinct value, so memory follows the number
    of distinct prices per make, not the number of vehicles."""
    rows = current.where(F.col("base_msrp") > 0)
    return rows.groupBy(trimmed_upper("make").alias("make")).agg(
        F.count("*").alias("vehicles"),
        F.percentile("base_msrp", 0.5).cast("double").alias("median_msrp"),
        F.percentile("base_msrp", 0.9).cast("double").alias("p90_msrp"),
    )


def vehicles_by_primary_utility(current: DataFrame) -> DataFrame:
    """Current vehicles per primary utility, and how many also name a second one."""
    secondary = F.col("electric_utility_1").isNotNull() & (F.col("electric_utility_1") != "")
    return current.groupBy("electric_utility_0").agg(
        F.count("*").alias("vehicles"), F.count(F.when(secondary, 1)).alias("with_secondary")
    )


def district_type_pivot(current: DataFrame) -> DataFrame:
    """Battery, plug-in hybrid and other vehicles per legislative district."""
    t = F.col("electric_vehicle_type")
    bev = F.coalesce(t.endswith("(BEV)"), F.lit(False))
    phev = F.coalesce(t.endswith("(PHEV)"), F.lit(False))
    return current.groupBy(trimmed("legislative_district").alias("legislative_district")).agg(
        F.count(F.when(bev, 1)).alias("bev_vehicles"),
        F.count(F.when(phev, 1)).alias("phev_vehicles"),
        F.count(F.when(~bev & ~phev, 1)).alias("other_vehicles"),
        F.count("*").alias("total_vehicles"),
    )


def vehicle_location_grid(current: DataFrame) -> DataFrame:
    """Vehicles per 0.1-degree cell, rounding the point's decimal text down."""
    lon, lat = point_lon_text("vehicle_location"), point_lat_text("vehicle_location")
    cells = current.select(floor_to_tenth(lon).alias("lon_cell"), floor_to_tenth(lat).alias("lat_cell"))
    return (
        cells.where(F.col("lon_cell").isNotNull() & F.col("lat_cell").isNotNull())
        .groupBy("lon_cell", "lat_cell")
        .agg(F.count("*").alias("vehicles"))
    )


def eligibility_share_by_model_year(current: DataFrame) -> DataFrame:
    """Share of each clean-fuel eligibility category within each model year."""
    counts = current.groupBy(
        lenient_int("model_year").alias("model_year"),
        F.col("clean_alternative_fuel_vehicle_eligibility").alias("eligibility"),
    ).agg(F.count("*").alias("vehicles"))
    per_year = Window.partitionBy("model_year")
    return counts.withColumn("share", F.col("vehicles") / F.sum("vehicles").over(per_year))


def county_make_rollup(current: DataFrame) -> DataFrame:
    """Counts per (county, make), per county, per make and in total. A NULL
    county or make inside a grouped level is a group of its own; the level
    label comes from grouping_id, not from NULL tests."""
    pre = standardized_counts(
        current.withColumn("make", trimmed_upper("make")),
        ["county"],
        ["make"],
        {"vehicles": F.count("*")},
    )
    level = (
        F.when(F.grouping_id() == 0, F.lit("county_make"))
        .when(F.grouping_id() == 1, F.lit("county"))
        .when(F.grouping_id() == 2, F.lit("make"))
        .otherwise(F.lit("total"))
    )
    return pre.cube("county", "make").agg(
        level.alias("level"), F.sum("vehicles").cast("bigint").alias("vehicles")
    ).select("level", "county", "make", "vehicles")


def first_registrations(bound: DataFrame) -> DataFrame:
    """Per vehicle id, the earliest created_at (whole epoch seconds) over its
    rows; vehicles without any valid created_at are dropped."""
    rows = bound.where(F.col("dol_vehicle_id").isNotNull()).select(
        "dol_vehicle_id", whole_number("created_at").alias("created")
    )
    first = rows.groupBy("dol_vehicle_id").agg(F.min("created").alias("created"))
    return first.where(F.col("created").isNotNull()).select(
        "dol_vehicle_id",
        F.trunc(F.to_date(seconds_to_timestamp(F.col("created"))), "MM").alias("month_date"),
    )


def monthly_new_vehicles(first: DataFrame, months: DataFrame) -> DataFrame:
    """New vehicles per calendar month of ``months`` (zero-filled) with a
    running total."""
    counts = first.groupBy("month_date").agg(F.count("*").alias("new_vehicles"))
    filled = months.select(F.col("date").alias("month_date")).join(counts, "month_date", "left").select(
        "month_date", F.coalesce("new_vehicles", F.lit(0)).cast("bigint").alias("new_vehicles")
    )
    return running_sum(filled, [], ["month_date"], "new_vehicles", "cumulative_vehicles")


def vehicle_make_and_first_month(clean_timed: DataFrame) -> DataFrame:
    """Per vehicle, in one aggregation: the make of its current row (latest
    export, then greatest row_index; trimmed and upper-cased) and the month
    of its earliest whole-second created_at (NULL when it has none)."""
    rows = clean_timed.where(F.col("dol_vehicle_id").isNotNull())
    per_vehicle = rows.groupBy("dol_vehicle_id").agg(
        F.max_by(trimmed_upper("make"), F.struct("exported_at", "export_id", "row_index")).alias("make"),
        F.min(whole_number("created_at")).alias("created"),
    )
    month = F.trunc(F.to_date(seconds_to_timestamp(F.col("created"))), "MM")
    return per_vehicle.select("dol_vehicle_id", "make", month.alias("month_date"))


def fleet_growth_by_make(vehicles: DataFrame, start: str, end: str) -> DataFrame:
    """Monthly new vehicles and running fleet per make over the months of
    [start, end]. ``vehicles`` holds (dol_vehicle_id, make, month_date). A
    make is listed when one of its vehicles falls in range; its month grid is
    generated per make (no cross join)."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    counts = (
        vehicles.where(F.col("month_date").between(lo, hi))
        .groupBy("make", "month_date")
        .agg(F.count("*").alias("new_vehicles"))
    )
    grid = counts.select("make").distinct().select(
        "make", F.explode(F.sequence(F.trunc(lo, "MM"), hi, F.expr("INTERVAL 1 MONTH"))).alias("month_date")
    )
    found = counts.select(F.col("make").alias("c_make"), F.col("month_date").alias("c_month"), "new_vehicles")
    on = F.col("make").eqNullSafe(F.col("c_make")) & (F.col("month_date") == F.col("c_month"))
    filled = grid.join(found, on, "left").select(
        "make", "month_date", F.coalesce("new_vehicles", F.lit(0)).cast("bigint").alias("new_vehicles")
    )
    by_make = Window.partitionBy("make").orderBy("month_date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("cumulative_vehicles", F.sum("new_vehicles").over(by_make).cast("bigint"))


def make_share_by_month(growth: DataFrame) -> DataFrame:
    """Each make's share of, and rank among, new vehicles per month."""
    rows = growth.where(F.col("new_vehicles") > 0)
    per_month = Window.partitionBy("month_date")
    return rows.select(
        "make", "month_date", "new_vehicles",
        (F.col("new_vehicles") / F.sum("new_vehicles").over(per_month)).alias("share"),
        F.rank().over(per_month.orderBy(F.desc("new_vehicles"))).cast("int").alias("rank_in_month"),
    )


def vehicles_per_export_trend(bound_timed: DataFrame, exports: DataFrame) -> DataFrame:
    """Per export: vehicles carried, first-time vehicles, returning vehicles
    and the running number of distinct vehicles so far."""
    pairs = bound_timed.where(F.col("dol_vehicle_id").isNotNull()).select(
        "dol_vehicle_id", "export_id", "exported_at"
    ).distinct()
    per_export = pairs.groupBy("export_id").agg(F.count("*").alias("vehicles"))
    first_seen = pairs.groupBy("dol_vehicle_id").agg(
        F.min(F.struct("exported_at", "export_id")).getField("export_id").alias("export_id")
    )
    new = first_seen.groupBy("export_id").agg(F.count("*").alias("new_vehicles"))
    rows = (
        exports.select("export_id", "exported_at")
        .join(per_export, "export_id", "left")
        .join(new, "export_id", "left")
        .select(
            "export_id", "exported_at",
            F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"),
            F.coalesce("new_vehicles", F.lit(0)).cast("bigint").alias("new_vehicles"),
        )
        .withColumn("returning_vehicles", F.col("vehicles") - F.col("new_vehicles"))
    )
    return running_sum(rows, [], ["exported_at", "export_id"], "new_vehicles", "cumulative_vehicles")
