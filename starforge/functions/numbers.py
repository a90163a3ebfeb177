"""Lenient number parsing for text cells.

Registry exports deliver every value as text. These helpers turn such text
into integers with the rules the warehouse uses everywhere, as plain Spark
column expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or decimal number, optionally signed, after surrounding spaces are removed.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# A whole number, optionally signed.
WHOLE_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Read text as a 32-bit integer, truncating any fraction toward zero.

    '12' -> 12, ' 12 ' -> 12, '12.7' -> 12, '-3.9' -> -3, '.5' -> 0.
    Malformed text ('n/a', '1e2', '', '1,204'), NULL and values outside the
    32-bit range give NULL.
    """
    t = F.trim(_col(c))
    int_part = F.regexp_extract(t, r"^[+-]?[0-9]+", 0)
    return (
        F.when(~t.rlike(DECIMAL_TEXT), F.lit(None).cast("int"))
        .when(t.rlike(r"^[+-]?[.]"), F.lit(0))
        .otherwise(int_part.try_cast("int"))
    )


def whole_number(c: Column | str) -> Column:
    """Read text as a 64-bit whole number after trimming spaces, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_TEXT), t.try_cast("bigint"))


def seconds_to_timestamp(secs: Column) -> Column:
    """Epoch seconds (a number) as a UTC timestamp without time zone, NULL
    outside the years 1-9999."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(secs.between(-62135596800, 253402300799), F.timestamp_add("SECOND", secs, epoch))


def epoch_seconds_to_date(c: Column | str) -> Column:
    """UTC calendar date of whole epoch seconds held as text, else NULL."""
    secs = whole_number(c)
    return F.when(
        secs.between(-62135596800, 253402300799),
        F.date_add(F.lit("1970-01-01").cast("date"), F.floor(secs / 86400).cast("int")),
    )
