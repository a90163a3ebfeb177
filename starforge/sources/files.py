"""Delivered CSV files, read whole so that every line has its number.

A record never spans lines. Each file must fit in the memory of one task;
deliveries are monthly sheets of a few hundred lines, and their number is free.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


def _without_scheme(path: str) -> str:
    return re.sub("^file:(//)?", "", path)


def numbered_lines(files: DataFrame, folder: str) -> DataFrame:
    """(file_name, line_no, line) of files scanned in binary form; file_name
    is the path relative to ``folder``."""
    root = _without_scheme(folder).rstrip("/") + "/"
    path = F.regexp_replace("path", "^file:(//)?", "")
    name = F.when(F.startswith(path, F.lit(root)), F.substring(path, F.lit(len(root) + 1), F.length(path))).otherwise(path)
    lines = F.split(F.decode("content", "UTF-8"), "\n", -1)
    return files.select(name.alias("file_name"), F.posexplode(lines).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of delivered CSV files: a trailing carriage return removed,
    blank lines and line 1 skipped, which is the header and may begin with a
    byte-order mark. Elsewhere that character is data."""
    text = F.regexp_replace("line", "\r$", "")
    return (
        lines.select("file_name", "line_no", F.col("line").alias("raw_line"), text.alias("text"))
        .where((F.col("line_no") != 1) & (F.col("text") != ""))
    )


def csv_fields(line: Column, schema: str) -> Column:
    """Parse one CSV line into a struct of the declared schema.

    Commas inside double quotes do not split, a doubled quote stands for one
    quote, empty fields are NULL, values are not trimmed; short lines are
    padded with NULL and extra fields dropped.
    """
    return F.from_csv(
        line,
        schema,
        {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "nullValue": "",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    )


def parse_csv(lines: DataFrame, schema: str) -> DataFrame:
    """Data lines bound by position to the declared schema, after file_name and line_no."""
    rows = data_lines(lines).select("file_name", "line_no", csv_fields(F.col("text"), schema).alias("fields"))
    return rows.select("file_name", "line_no", "fields.*")


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Every data row of the CSV files under ``folder``, with a declared
    schema (never inferred), its file's relative path and its line number."""
    files = spark.read.format("binaryFile").schema(FILE_SCHEMA).options(**FILE_OPTIONS).load(folder)
    return parse_csv(numbered_lines(files, folder), schema)
