"""Parsing of 'POINT (lon lat)' location text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
POINT_PATTERN = rf"^\s*POINT\s*\(\s*({_NUM})\s+({_NUM})\s*\)\s*$"


def point_lon_text(c: Column | str) -> Column:
    """Longitude text of a well-formed point, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(POINT_PATTERN), F.regexp_extract(c, POINT_PATTERN, 1))


def point_lat_text(c: Column | str) -> Column:
    """Latitude text of a well-formed point, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(POINT_PATTERN), F.regexp_extract(c, POINT_PATTERN, 3))


def floor_to_tenth(text: Column) -> Column:
    """Round decimal text down (toward minus infinity) to one decimal place,
    exactly, as decimal(6,1)."""
    exact = text.try_cast("decimal(38,18)")
    return (F.floor(exact * 10) / 10).try_cast("decimal(6,1)")
