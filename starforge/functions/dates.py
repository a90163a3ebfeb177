"""Calendar attributes of a date column, and month-label parsing.

Every function takes and returns a Column and uses only Spark built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Integer yyyyMMdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_month(d: Column | str) -> Column:
    return F.dayofmonth(_col(d))


def day_suffix(d: Column | str) -> Column:
    """English ordinal suffix of the day of month."""
    dom = F.dayofmonth(_col(d))
    return (
        F.when(dom.isin(1, 21, 31), F.lit("st"))
        .when(dom.isin(2, 22), F.lit("nd"))
        .when(dom.isin(3, 23), F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def day_name(d: Column | str) -> Column:
    """Full English weekday name."""
    return F.date_format(_col(d), "EEEE")


def day_of_week(d: Column | str) -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_col(d))


def is_weekend(d: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.dayofweek(_col(d)).isin(1, 7).cast("int")


def week_of_year(d: Column | str) -> Column:
    """ISO week number, weeks starting on Monday."""
    return F.weekofyear(_col(d))


def iso_week_year(d: Column | str) -> Column:
    """The year an ISO week belongs to."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d))


def month_number(d: Column | str) -> Column:
    return F.month(_col(d))


def month_name(d: Column | str) -> Column:
    """Full English month name."""
    return F.date_format(_col(d), "MMMM")


def quarter_number(d: Column | str) -> Column:
    return F.quarter(_col(d))


def year_number(d: Column | str) -> Column:
    return F.year(_col(d))


def day_of_year(d: Column | str) -> Column:
    return F.dayofyear(_col(d))


def week_of_month(d: Column | str) -> Column:
    """Day of month over seven, rounded up (1-5), as a bigint."""
    return F.ceil(F.dayofmonth(_col(d)) / 7).cast("bigint")


def first_day_of_month(d: Column | str) -> Column:
    return F.trunc(_col(d), "MM")


def last_day_of_month(d: Column | str) -> Column:
    return F.last_day(_col(d))


# Month abbreviations of the sales files: English three-letter names and the
# French abbreviations, each listed January to December.
ENGLISH_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
FRENCH_MONTHS = ["janv", "févr", "mars", "avr", "mai", "juin", "juil", "août", "sept", "oct", "nov", "déc"]


def _month_lookup(names: list[str]) -> Column:
    pairs = []
    for i, name in enumerate(names, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def parse_month_label(s: Column | str) -> Column:
    """First day of the month a sales label names, else NULL.

    Accepted, after trimming and ignoring case: 'Feb 2012' (English
    three-letter month, one space, four-digit year) and 'sept-19' (French
    abbreviation, hyphen, two-digit year meaning 20yy).
    """
    t = F.lower(F.trim(_col(s)))
    en = F.regexp_extract(t, r"^([a-z]{3}) ([0-9]{4})$", 1)
    en_year = F.regexp_extract(t, r"^([a-z]{3}) ([0-9]{4})$", 2)
    fr = F.regexp_extract(t, r"^(\p{L}+)-([0-9]{2})$", 1)
    fr_year = F.regexp_extract(t, r"^(\p{L}+)-([0-9]{2})$", 2)
    en_month = F.element_at(_month_lookup(ENGLISH_MONTHS), F.when(en != "", en))
    fr_month = F.element_at(_month_lookup(FRENCH_MONTHS), F.when(fr != "", fr))
    return (
        F.when(en_month.isNotNull(), F.make_date(en_year.cast("int"), en_month, F.lit(1)))
        .when(fr_month.isNotNull(), F.make_date(fr_year.cast("int") + 2000, fr_month, F.lit(1)))
    )
