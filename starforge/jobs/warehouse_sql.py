"""Reference SQL (DuckDB dialect) for the full warehouse refresh: one row per
stored table with the row count of the job that defines it."""

from __future__ import annotations

from starforge.jobs import registry_sql as R
from starforge.jobs import sales_sql as S

_DAYS = "range(DATE '2020-01-01', DATE '2030-01-02', INTERVAL 1 DAY) t(d)"


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


_COUNTS = [
    ("bronze", "day", f"(SELECT count(*) FROM {_DAYS})"),
    ("bronze", "week", f"(SELECT count(DISTINCT (year(d), weekofyear(d))) FROM {_DAYS})"),
    ("bronze", "month", f"(SELECT count(*) FROM {_DAYS} WHERE day(d) = 1)"),
    ("bronze", "ev_registration", "(SELECT count(*) FROM registration_rows WHERE len(cells) = 28)"),
    ("bronze", "column_catalog", _count(R.COLUMN_CATALOG_SQL)),
    ("bronze", "sales_csv", _count(S.READ_SALES_CSV_SQL)),
    ("silver", "day", f"(SELECT count(*) FROM {_DAYS})"),
    ("silver", "week", f"(SELECT count(DISTINCT (year(d), weekofyear(d))) FROM {_DAYS})"),
    ("silver", "month", f"(SELECT count(*) FROM {_DAYS} WHERE day(d) = 1)"),
    ("silver", "ev_registration", "(SELECT count(*) FROM registration_rows WHERE len(cells) = 28)"),
    ("silver", "sales", _count(S.UNPIVOT_MONTHLY_SALES_SQL)),
    ("gold", "dim_location", _count(R.DIM_LOCATION_SQL)),
    ("gold", "dim_car", _count(R.DIM_CAR_SQL)),
    ("gold", "dim_address", _count(R.DIM_ADDRESS_SQL)),
    ("gold", "dim_make_model", _count(R.DIM_MAKE_MODEL_SQL)),
    ("gold", "fact_registration", _count(R.BUILD_STAR_SCHEMA_SQL)),
]

REFRESH_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, CAST({count} AS BIGINT) AS row_count"
    for layer, name, count in _COUNTS
)
