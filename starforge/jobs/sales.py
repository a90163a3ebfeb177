"""Jobs over the sales deliveries and the wide sales sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs import common as C
from starforge.plans import calendar, sales, star
from starforge.plans.schema import SALES_CSV_SCHEMA
from starforge.sources.files import read_csv
from starforge.sources.tables import write_table

SALES_CALENDAR_START, SALES_CALENDAR_END = "2012-01-01", "2019-12-31"


def sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows of the delivered CSV files."""
    return sales.read_sales_csv(C.sales_csv_lines(spark, data_dir))


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restated monthly sales: the latest delivery's figure per make, model and month."""
    return sales.latest_restated_sales(sales_rows(spark, data_dir))


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per make and month from the restated sales."""
    return sales.monthly_sales_by_make(latest(spark, data_dir))


def run_read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed CSV sales rows, stored as bronze.sales_csv."""
    return write_table(sales_rows(spark, data_dir), "bronze", "sales_csv")


def run_parse_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct month label of the deliveries with the month it names."""
    return sales.parse_month_labels(sales_rows(spark, data_dir))


def run_latest_restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restated monthly sales, stored as silver.sales_monthly."""
    return write_table(latest(spark, data_dir), "silver", "sales_monthly")


def ingest_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """All data rows of the delivered CSV files under a folder."""
    return read_csv(spark, folder, SALES_CSV_SCHEMA).drop("line_no")


def run_build_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restated monthly sales as gold.fact_sales, stored with a make-and-model
    dimension and a month calendar for its keys; returns the fact table."""
    restated = run_latest_restated_sales(spark, data_dir)
    write_table(star.dim_make_model(restated), "gold", "dim_sales_make_model")
    write_table(sales.sales_months(restated), "gold", "dim_sales_month")
    return write_table(sales.fact_sales(restated), "gold", "fact_sales")


def run_sales_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected CSV lines with their reason, stored as bronze.sales_csv_rejects."""
    return write_table(sales.sales_csv_quarantine(C.sales_csv_lines(spark, data_dir)), "bronze", "sales_csv_rejects")


def run_monthly_sales_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and models selling per make and month."""
    return monthly(spark, data_dir)


def run_unpivot_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide sheet as typed monthly rows, stored as silver.sales."""
    return write_table(sales.unpivot_monthly_sales(C.sales_wide(spark, data_dir)), "silver", "sales")


def run_sales_wide_long_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make, model and month keys where the wide sheet and the CSV deliveries disagree."""
    long = sales.unpivot_monthly_sales(C.sales_wide(spark, data_dir))
    return sales.sales_wide_long_reconcile(long, latest(spark, data_dir))


def run_sales_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of monthly units per make."""
    return sales.sales_yoy_growth(monthly(spark, data_dir))


def run_sales_rolling_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per model over each month and the two before it."""
    return sales.sales_rolling_3m(latest(spark, data_dir))


def run_quarterly_sales_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per make and calendar quarter, through a month calendar of 2012-2019."""
    months = calendar.dim_month(calendar.dim_day(spark, SALES_CALENDAR_START, SALES_CALENDAR_END))
    return sales.quarterly_sales_by_make(monthly(spark, data_dir), months)


def run_sales_by_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per make with its units in each year 2012-2019."""
    return sales.sales_by_year_pivot(monthly(spark, data_dir))


def run_top_models_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling models of each year, ties kept."""
    return sales.top_models_per_year(latest(spark, data_dir)).select("year", "make", "model", "units", "rank")


def run_sales_vs_registrations_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold next to vehicles registered per make."""
    long = sales.unpivot_monthly_sales(C.sales_wide(spark, data_dir))
    return sales.sales_vs_registrations_by_make(long, C.current(spark, data_dir, ["make"]))


def run_conform_make_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of makes and models in registrations and sales with its
    shared key, stored as gold.make_model_spelling beside the dimension
    gold.dim_shared_make_model; returns the spellings."""
    sources = {
        "registrations": C.clean(spark, data_dir),
        "sales_csv": sales_rows(spark, data_dir),
        "sales_wide": C.sales_wide(spark, data_dir),
    }
    spellings = write_table(star.conformed_make_models(sources), "gold", "make_model_spelling")
    write_table(star.distinct_rows(spellings, ["make_model_key", "make_std", "model_std"]), "gold", "dim_shared_make_model")
    return star.with_shared(spellings, "registrations")
