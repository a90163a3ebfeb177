"""Monthly sales: CSV deliveries, the wide spreadsheet and their reports.

CSV deliveries restate the last three months in every file, so the sales
history is an upsert: for each (make, model, month) the figure of the
latest delivery wins. That upsert is an aggregation with ``max_by`` over
the delivery order, which Spark pre-aggregates on the map side.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import date_key, lenient_int, parse_month_label, surrogate_key, trimmed_upper
from starforge.plans import calendar
from starforge.plans.schema import SALES_CSV_COLUMNS, SALES_CSV_SCHEMA
from starforge.sources.files import csv_fields, data_lines, parse_csv

# Quoted CSV field: quotes open it at its start only; doubled quotes inside.
_QUOTED = r'(?<![^,])(?:"[^"]*+")++'


def csv_field_count(line: F.Column) -> F.Column:
    """Number of CSV fields: commas outside quoted sections, plus one."""
    unquoted = F.regexp_replace(line, _QUOTED, "")
    return F.size(F.split(unquoted, ",", -1))


def read_sales_csv(lines: DataFrame) -> DataFrame:
    """Sales rows of the CSV deliveries, bound by position to the declared
    schema (make, model, logo, date, sales, all strings)."""
    return parse_csv(lines, SALES_CSV_SCHEMA)


def parse_month_labels(sales_rows: DataFrame) -> DataFrame:
    """Each distinct non-NULL label text with the month it names."""
    labels = sales_rows.where(F.col("date").isNotNull()).select(F.col("date").alias("label")).distinct()
    return labels.select("label", parse_month_label("label").alias("month_date"))


def delivery_time(file_name: F.Column) -> F.Column:
    """The 14-digit yyyyMMddHHmmss delivery stamp of a file name."""
    stamp = F.regexp_extract(file_name, r"([0-9]{14})", 1)
    return F.to_timestamp_ntz(F.when(stamp != "", stamp), F.lit("yyyyMMddHHmmss"))


def restated_rows(sales_rows: DataFrame) -> DataFrame:
    """Valid sales rows, typed: make trimmed and upper-cased, month parsed,
    sales read as an integer, delivery time from the file name."""
    make = F.trim("make")
    rows = sales_rows.select(
        "file_name", "line_no", trimmed_upper("make").alias("make"), "model",
        parse_month_label("date").alias("month_date"), lenient_int("sales").alias("sales"),
        delivery_time(F.col("file_name")).alias("delivered_at"),
        make.alias("__make"),
    )
    return rows.where(
        F.col("month_date").isNotNull()
        & F.col("__make").isNotNull()
        & (F.col("__make") != "")
        & (F.lower(F.col("__make")) != "total")
    ).drop("__make")


def latest_restated_sales(sales_rows: DataFrame) -> DataFrame:
    """Per (make, model, month) the row of the latest delivery; ties go to the
    greater file name, then the greater line number."""
    rows = restated_rows(sales_rows)
    latest = F.max_by(
        F.struct("sales", "file_name", "line_no"), F.struct("delivered_at", "file_name", "line_no")
    ).alias("r")
    return rows.groupBy("make", "model", "month_date").agg(latest).select(
        "make", "model", "month_date", "r.sales", "r.file_name", "r.line_no"
    )


def fact_sales(latest: DataFrame) -> DataFrame:
    """One fact row per restated sales row, keyed to make-and-model and month."""
    return latest.select(
        surrogate_key("make", "model").alias("make_model_key"), date_key("month_date").alias("date_key"), "sales"
    )


def sales_months(latest: DataFrame) -> DataFrame:
    """Month calendar from the earliest to the latest month sold, without gaps."""
    first, last = latest.agg(F.min("month_date"), F.max("month_date")).first()
    days = calendar.dim_day(latest.sparkSession, first or "2000-01-02", last or "2000-01-01")
    return calendar.dim_month(days)


def sales_csv_quarantine(lines: DataFrame) -> DataFrame:
    """Data lines failing validation, with the first reason that applies."""
    rows = data_lines(lines)
    f = csv_fields(F.col("text"), SALES_CSV_SCHEMA)
    make, date, sales = f.getField("make"), f.getField("date"), f.getField("sales")
    reason = (
        F.when(csv_field_count(F.col("text")) != len(SALES_CSV_COLUMNS), F.lit("field_count"))
        .when(F.trim(make).isNull() | (F.trim(make) == ""), F.lit("missing_make"))
        .when(parse_month_label(date).isNull(), F.lit("bad_label"))
        .when(sales.isNotNull() & lenient_int(sales).isNull(), F.lit("bad_sales"))
    )
    return rows.select("file_name", "line_no", reason.alias("reason"), F.col("raw_line").alias("line")).where(
        F.col("reason").isNotNull()
    )


def monthly_sales_by_make(latest: DataFrame) -> DataFrame:
    """Units (sum of known sales) and selling models per make and month."""
    return latest.groupBy("make", "month_date").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("units"),
        F.count_distinct(F.when(F.col("sales").isNotNull(), F.col("model"))).alias("models"),
    )


_MONTH_COLUMN = re.compile(r"^m([0-9]{4})_([0-9]{2})$")


def month_columns(wide: DataFrame) -> list[str]:
    """Columns of the wide sheet that name a month (mYYYY_MM)."""
    return [c for c in wide.columns if _MONTH_COLUMN.match(c)]


def unpivot_monthly_sales(wide: DataFrame) -> DataFrame:
    """One typed row per sheet row and month column, NULL cells kept."""
    months = month_columns(wide)
    long = wide.unpivot(["make", "model", "logo"], months, "month_column", "cell")
    parts = F.regexp_extract("month_column", _MONTH_COLUMN.pattern, 1), F.regexp_extract(
        "month_column", _MONTH_COLUMN.pattern, 2
    )
    return long.select(
        "make", "model", "logo",
        F.make_date(parts[0].cast("int"), parts[1].cast("int"), F.lit(1)).alias("date"),
        lenient_int("cell").alias("sales"),
    )


def wide_sales_by_key(long: DataFrame) -> DataFrame:
    """Sheet figures keyed by (make, model, month): make trimmed and
    upper-cased, the 'TOTAL' row and rows without make or model dropped,
    repeated keys resolved to the greatest figure."""
    rows = long.select(trimmed_upper("make").alias("make"), "model", F.col("date").alias("month_date"), "sales")
    rows = rows.where(F.col("make").isNotNull() & F.col("model").isNotNull() & (F.col("make") != "TOTAL"))
    return rows.groupBy("make", "model", "month_date").agg(F.max("sales").alias("wide_sales"))


def sales_wide_long_reconcile(long: DataFrame, latest: DataFrame) -> DataFrame:
    """Keys where the wide sheet and the restated CSV sales disagree, with both values."""
    wide = wide_sales_by_key(long).withColumn("__w", F.lit(True))
    csv = latest.select("make", "model", "month_date", F.col("sales").alias("csv_sales"), F.lit(True).alias("__c"))
    both = wide.join(csv, ["make", "model", "month_date"], "full_outer")
    status = (
        F.when(F.col("__c").isNull(), F.lit("only_wide"))
        .when(F.col("__w").isNull(), F.lit("only_csv"))
        .when(~F.col("wide_sales").eqNullSafe(F.col("csv_sales")), F.lit("different"))
    )
    return both.select(
        "make", "model", "month_date", status.alias("status"), "wide_sales", "csv_sales"
    ).where(F.col("status").isNotNull())


def sales_yoy_growth(monthly: DataFrame) -> DataFrame:
    """Units next to the same make's units twelve months earlier, and the growth."""
    prev = monthly.select(
        "make", F.add_months("month_date", 12).alias("month_date"), F.col("units").alias("units_prev_year")
    )
    joined = monthly.join(prev, ["make", "month_date"], "left")
    growth = F.when(F.col("units_prev_year") != 0, F.col("units") / F.col("units_prev_year") - 1)
    return joined.select("make", "month_date", "units", "units_prev_year", growth.alias("growth"))


def sales_rolling_3m(latest: DataFrame) -> DataFrame:
    """Units of each model over its month and the two calendar months before."""
    month_no = F.year("month_date") * 12 + F.month("month_date")
    rows = latest.withColumn("__m", month_no)
    w = Window.partitionBy("make", "model").orderBy("__m").rangeBetween(-2, 0)
    return rows.select(
        "make", "model", "month_date",
        F.coalesce(F.sum("sales").over(w), F.lit(0)).cast("bigint").alias("units_3m"),
        F.count("*").over(w).cast("int").alias("months_3m"),
    )


def quarterly_sales_by_make(monthly: DataFrame, months: DataFrame) -> DataFrame:
    """Units and months per make and calendar quarter of the month calendar."""
    cal = months.select(F.col("date").alias("month_date"), "year", "quarter")
    # The month calendar has one row per month of the range: a bounded lookup.
    joined = monthly.join(F.broadcast(cal), "month_date")
    return joined.groupBy("make", "year", "quarter").agg(
        F.sum("units").cast("bigint").alias("units"), F.count("*").alias("months")
    )


def sales_by_year_pivot(monthly: DataFrame, first_year: int = 2012, last_year: int = 2019) -> DataFrame:
    """Units per make in each year of the range, NULL for years without months."""
    year = F.year("month_date")
    return monthly.groupBy("make").agg(
        *[F.sum(F.when(year == y, F.col("units"))).cast("bigint").alias(f"units_{y}")
          for y in range(first_year, last_year + 1)]
    )


def top_models_per_year(latest: DataFrame, top: int = 5) -> DataFrame:
    """Models ranked by yearly units; those ranked within ``top`` (ties kept)."""
    units = latest.groupBy(F.year("month_date").alias("year"), "make", "model").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("units")
    )
    ranked = units.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy(F.desc("units"))).cast("int"))
    return ranked.where(F.col("rank") <= top)


def sales_vs_registrations_by_make(long: DataFrame, current: DataFrame) -> DataFrame:
    """Units sold per make (wide sheet) next to vehicles registered per make."""
    sold = (
        long.select(trimmed_upper("make").alias("make"), "sales")
        .where(F.col("make") != "TOTAL")
        .groupBy("make")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("units_sold"))
    )
    registered = (
        current.select(trimmed_upper("make").alias("make"))
        .where(F.col("make").isNotNull())
        .groupBy("make")
        .agg(F.count("*").alias("vehicles"))
    )
    both = sold.join(registered, "make", "full_outer")
    return both.select(
        "make", "units_sold",
        F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"),
        F.when(F.col("units_sold") != 0, F.coalesce("vehicles", F.lit(0)) / F.col("units_sold")).alias("ratio"),
    )
