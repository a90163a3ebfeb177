"""Export column descriptors: data dictionary and layout validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.reshape import explode_arrays, flatten_structs, snake_case_columns

CATALOG_COLUMNS = [
    "export_id", "id", "name", "data_type_name", "field_name", "position", "flags",
    "render_type_name", "table_column_id", "source_columns", "type", "region", "primary_key",
    "description", "align",
]


def column_catalog(descriptors: DataFrame) -> DataFrame:
    """Flat data dictionary: nested fields lifted to their leaf names, names
    snake-cased, then flags and source columns exploded (a cross product; a
    NULL or empty list counts as one NULL element)."""
    flat = snake_case_columns(flatten_structs(descriptors))
    return explode_arrays(flat, ["flags", "source_columns"]).select(*CATALOG_COLUMNS)


def export_schema_drift(exports: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Compare each export's descriptor field names with the layout shared by
    most exports: fields present in more than half of all exports.

    The expected layout is a scalar subquery: one aggregated value bounded by
    the number of distinct field names.
    """
    n_exports = exports.select(F.count("*")).scalar()
    per_field = descriptors.select("export_id", "fieldName").distinct().groupBy("fieldName").agg(
        F.count("*").alias("exports")
    )
    expected = (
        per_field.where(F.col("exports") * 2 > n_exports)
        .select(F.coalesce(F.array_sort(F.collect_set("fieldName")), F.array().cast("array<string>")))
        .scalar()
    )
    per_export = descriptors.groupBy("export_id").agg(
        F.count("*").alias("descriptors"), F.array_sort(F.collect_set("fieldName")).alias("fields")
    )
    rows = exports.select("export_id").join(per_export, "export_id", "left").withColumn("expected", expected)
    fields = F.coalesce(F.col("fields"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(F.col("expected"), fields))
    unexpected = F.array_sort(F.array_except(fields, F.col("expected")))
    return rows.select(
        "export_id",
        F.coalesce("descriptors", F.lit(0)).cast("bigint").alias("descriptors"),
        missing.alias("missing"),
        unexpected.alias("unexpected"),
        (
            (F.size(missing) == 0)
            & (F.size(unexpected) == 0)
            & (F.coalesce("descriptors", F.lit(0)) == F.size("expected"))
        ).alias("matches"),
    )
