"""Shared loaders for the jobs: each reads the raw tables from a data folder
and applies the standard binding and cleansing steps lazily, so every job
plans from the scans and Catalyst prunes columns down to what it uses."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.current import current_registrations, with_export_time
from starforge.plans.registrations import bound_rows, clean_registrations
from starforge.sources.tables import read_input


def registration_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "registration_rows")


def registration_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "registration_exports")


def export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "export_columns")


def sales_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sales_csv_lines")


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sales_wide")


def bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows with 28 values, bound to named columns."""
    return bound_rows(registration_rows(spark, data_dir))


def clean(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Silver registrations (optionally with extra raw columns)."""
    return clean_registrations(bound(spark, data_dir), keep=keep)


def clean_timed(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("updated_at",)) -> DataFrame:
    """Silver registrations with exported_at and raw text columns ``keep``
    (the updated_at text by default)."""
    return with_export_time(clean(spark, data_dir, keep=list(keep)), registration_exports(spark, data_dir))


def current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One current row per vehicle, latest export winning, carrying only
    ``columns`` (all when None) besides the vehicle id."""
    return current_registrations(clean_timed(spark, data_dir), columns)


def source_key(data_dir: str) -> str:
    """Short stable name of a source folder, used to keep the state of
    incremental and staging loads of different sources apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
