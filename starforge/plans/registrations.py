"""Registry rows: positional binding, silver cleansing and row-level audits.

A registry export delivers each data row as a positional list of 28 text
values. Binding names the positions; cleansing drops bookkeeping columns,
reads four columns as integers and splits the utility list. All of it is
one projection over the scan, so it runs in a single stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import element_or_null, lenient_int, piece_count, split_multivalue
from starforge.plans.schema import (
    CLEAN_COLUMNS,
    INTEGER_COLUMNS,
    REGISTRATION_COLUMNS,
    REGISTRATION_WIDTH,
)


def bound_rows(rows: DataFrame, cells: str = "cells", keep: list[str] | None = None) -> DataFrame:
    """Rows whose value list holds exactly 28 elements, one named string
    column per position. ``keep`` columns (default export_id, row_index)
    are carried in front."""
    keep = ["export_id", "row_index"] if keep is None else keep
    arr = F.col(cells)
    return rows.where(F.size(arr) == REGISTRATION_WIDTH).select(
        *keep, *[element_or_null(arr, i).alias(name) for i, name in enumerate(REGISTRATION_COLUMNS)]
    )


def width_violations(rows: DataFrame, cells: str = "cells") -> DataFrame:
    """Quarantine report: one row per distinct (export_id, row_index) whose
    value list is not 28 long, with its length and how often it is stored."""
    return (
        rows.where(F.size(cells) != REGISTRATION_WIDTH)
        .groupBy("export_id", "row_index")
        .agg(F.first(F.size(cells)).cast("int").alias("cell_count"), F.count("*").alias("copies"))
    )


def clean_expressions() -> dict[str, F.Column]:
    """Silver column expressions over bound registry columns."""
    utility = split_multivalue("electric_utility")
    exprs: dict[str, F.Column] = {}
    for name in CLEAN_COLUMNS:
        if name in INTEGER_COLUMNS:
            exprs[name] = lenient_int(name)
        elif name == "electric_utility_0":
            exprs[name] = element_or_null(utility, 0)
        elif name == "electric_utility_1":
            exprs[name] = element_or_null(utility, 1)
        else:
            exprs[name] = F.col(f"`{name}`")
    return exprs


def clean_registrations(bound: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Silver registrations: export_id, row_index and 21 typed columns.

    Every bound row is kept, repeats included. ``keep`` adds extra bound
    columns (for example ``updated_at``) after the silver ones.
    """
    exprs = clean_expressions()
    return bound.select(
        "export_id", "row_index",
        *[e.alias(n) for n, e in exprs.items()],
        *[F.col(f"`{k}`") for k in (keep or [])],
    )


def duplicate_row_ids(bound: DataFrame) -> DataFrame:
    """Registry row ids (sid) stored more than once within one export."""
    return (
        bound.where(F.col("sid").isNotNull())
        .groupBy("export_id", "sid")
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def numeric_cell_audit(bound: DataFrame) -> DataFrame:
    """Each distinct raw text of the four integer columns with its parsed
    value and frequency. Rows are counted per raw text first; the parse then
    runs once per distinct text."""
    stacked = bound.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in INTEGER_COLUMNS])
        ).alias("cell")
    ).select("cell.*")
    counted = stacked.groupBy("column_name", "raw_value").agg(F.count("*").alias("rows"))
    return counted.select("column_name", "raw_value", lenient_int("raw_value").alias("parsed"), "rows")


def column_profile(rows: DataFrame) -> DataFrame:
    """Missing and distinct values, text lengths and the most frequent value
    of each of the 28 positions, over rows of that width.

    Equal values are counted before they are shuffled, so a very frequent one
    fills no task. Among equally frequent values the smallest is named.
    """
    spark = rows.sparkSession
    cells = rows.where(F.size("cells") == REGISTRATION_WIDTH).select(F.posexplode("cells").alias("position", "value"))
    counts = cells.groupBy("position", "value").agg(F.count("*").alias("n"))
    known, length = F.col("value").isNotNull(), F.char_length("value")
    profile = counts.groupBy("position").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~known, F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value"))).alias("top"),
    )
    names = spark.createDataFrame(list(enumerate(REGISTRATION_COLUMNS)), "position int, column_name string")
    number = lambda c: F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)).cast("bigint")
    return names.join(profile, "position", "left").select(
        "position", "column_name", number("rows").alias("rows"), number("nulls").alias("nulls"), number("distinct_values").alias("distinct_values"),
        "min_length", "max_length", F.col("top.value").alias("top_value"), number(-F.col("top.n")).alias("top_count"),
    )


def utility_split_audit(bound: DataFrame) -> DataFrame:
    """Each distinct raw utility list with its first two entries, its piece
    count and how many rows hold it."""
    counted = bound.groupBy(F.col("electric_utility").alias("raw_value")).agg(F.count("*").alias("rows"))
    parts = split_multivalue("raw_value")
    return counted.select(
        "raw_value",
        element_or_null(parts, 0).alias("utility_0"),
        element_or_null(parts, 1).alias("utility_1"),
        piece_count("raw_value").cast("int").alias("pieces"),
        "rows",
    )


def vin_model_conflicts(clean: DataFrame) -> DataFrame:
    """VIN prefixes recorded for more than one (make, model), with the number
    of such pairs and of distinct vehicles."""
    rows = clean.where(F.col("vin").isNotNull() & F.col("make").isNotNull() & F.col("model").isNotNull())
    rows = rows.select("vin", F.upper(F.trim("make")).alias("make"), "model", "dol_vehicle_id")
    return (
        rows.groupBy("vin")
        .agg(
            F.count_distinct("make", "model").alias("make_models"),
            F.count_distinct("dol_vehicle_id").alias("vehicles"),
        )
        .where(F.col("make_models") >= 2)
    )


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """One row per distinct (export_id, row_index, cells), any width."""
    return rows.select("export_id", "row_index", "cells").dropDuplicates()


def preview(df: DataFrame, order_by: list[str], n: int = 10) -> DataFrame:
    """First ``n`` rows in a repeatable order (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n)
