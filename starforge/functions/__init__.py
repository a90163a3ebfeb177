"""Column-level functions: number and date parsing, text, keys, geometry."""

from starforge.functions.dates import (
    date_key,
    day_name,
    day_of_month,
    day_of_week,
    day_of_year,
    day_suffix,
    first_day_of_month,
    is_weekend,
    iso_week_year,
    last_day_of_month,
    month_name,
    month_number,
    parse_month_label,
    quarter_number,
    week_of_month,
    week_of_year,
    year_number,
)
from starforge.functions.geo import floor_to_tenth, point_lat_text, point_lon_text
from starforge.functions.numbers import (
    epoch_seconds_to_date,
    lenient_int,
    seconds_to_timestamp,
    whole_number,
)
from starforge.functions.text import (
    case_when,
    element_or_null,
    piece_count,
    snake_case,
    split_multivalue,
    standard_name,
    trimmed,
    trimmed_upper,
)

__all__ = [
    "date_key", "day_name", "day_of_month", "day_of_week", "day_of_year", "day_suffix",
    "first_day_of_month", "is_weekend", "iso_week_year", "last_day_of_month", "month_name",
    "month_number", "parse_month_label", "quarter_number",
    "week_of_month", "week_of_year", "year_number", "floor_to_tenth", "point_lat_text",
    "point_lon_text", "epoch_seconds_to_date",
    "lenient_int", "seconds_to_timestamp", "whole_number", "element_or_null", "piece_count", "snake_case",
    "split_multivalue", "standard_name", "trimmed", "trimmed_upper", "case_when",
]
