"""Self-describing JSON export envelopes.

An export file is one JSON object: ``meta.view.columns`` lists the column
descriptors and ``data`` holds the rows as positional lists of values. The
folder is read by Spark's JSON source with a declared schema (never
inferred), one file per task; ``data`` is then exploded on the executors, so
no export passes through the driver. Scale comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.schema import DESCRIPTOR_SCHEMA

ROWS_SCHEMA = "data array<array<string>>"
COLUMNS_SCHEMA = f"meta struct<view: struct<columns: array<struct<{DESCRIPTOR_SCHEMA}>>>>"


def _reader(spark: SparkSession, schema: str):
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.json")
    )


def source_path() -> F.Column:
    """Path of the file a row came from, without a ``file:`` scheme."""
    return F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?", "")


def read_envelope_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of every file's ``data`` array: the file path,
    the element's position and its values as ``cells``."""
    df = _reader(spark, ROWS_SCHEMA).json(path)
    return df.select(source_path().alias("source_file"), F.posexplode("data").alias("row_index", "cells"))


def read_envelope_columns(spark: SparkSession, path: str) -> DataFrame:
    """One row per column descriptor of every file, with the file path."""
    df = _reader(spark, COLUMNS_SCHEMA).json(path)
    return df.select(source_path().alias("source_file"), F.inline("meta.view.columns"))


def relative_to(path: F.Column, root: str) -> F.Column:
    """``path`` with the folder ``root`` (and a ``file:`` scheme) removed."""
    prefix = root.rstrip("/") + "/"
    escaped = "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in prefix)
    return F.regexp_replace(F.regexp_replace(path, r"^file:(//)?", ""), f"^{escaped}", "")
