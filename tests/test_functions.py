import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions import (
    epoch_seconds_to_date,
    floor_to_tenth,
    lenient_int,
    parse_month_label,
    piece_count,
    point_lat_text,
    point_lon_text,
    snake_case,
    split_multivalue,
    standard_name,
    whole_number,
)
from starforge.functions.text import standard_name_py


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")


LENIENT = [
    ("12", 12), (" 12 ", 12), ("12.7", 12), ("-3.9", -3), (".5", 0), ("-.5", 0), ("+7", 7), ("12.", 12),
    ("1e2", None), ("x", None), ("n/a", None), ("1,204", None), ("3000000000", None), ("-2147483648", -2147483648),
    ("2147483647", 2147483647), ("2147483648", None), ("", None), (None, None), ("007", 7), ("1.2e5", None),
]


def test_lenient_int(spark):
    df = one_column(spark, [v for v, _ in LENIENT])
    got = dict(df.select("i", lenient_int("v").alias("n")).collect())
    assert [got[i] for i in range(len(LENIENT))] == [n for _, n in LENIENT]


def test_whole_number(spark):
    values = ["1700000000", " 42 ", "1.5", "", None, "-3", "x1"]
    got = dict(one_column(spark, values).select("i", whole_number("v")).collect())
    assert [got[i] for i in range(len(values))] == [1700000000, 42, None, None, None, -3, None]


SPLITS = [
    ("A", "A", None, 1), ("A|B", "A", "B", 2), ("A||B", "A", "B", 2), ("A||B|C", "A", "B", 3),
    ("A|||B", "A", "", 3), ("A|", "A", "", 2), ("", "", None, 1), (None, None, None, 0),
]


def test_split_multivalue(spark):
    df = one_column(spark, [s for s, *_ in SPLITS])
    parts = split_multivalue("v")
    rows = df.select("i", F.get(parts, 0), F.get(parts, 1), piece_count("v")).orderBy("i").collect()
    assert [tuple(r)[1:] for r in rows] == [tuple(x[1:]) for x in SPLITS]


LABELS = [
    ("janv-12", dt.date(2012, 1, 1)), ("Feb 2012", dt.date(2012, 2, 1)), ("sept-19", dt.date(2019, 9, 1)),
    ("févr-15", dt.date(2015, 2, 1)), ("août-18", dt.date(2018, 8, 1)), ("déc-13", dt.date(2013, 12, 1)),
    (" Dec 2019 ", dt.date(2019, 12, 1)), ("MARS-14", dt.date(2014, 3, 1)), ("xx-12", None), ("total", None),
    ("2015-03", None), ("", None), (None, None), ("Sept 2019", None), ("Feb  2012", None),
]


def test_parse_month_label(spark):
    df = one_column(spark, [s for s, _ in LABELS])
    got = dict(df.select("i", parse_month_label("v")).collect())
    assert [got[i] for i in range(len(LABELS))] == [d for _, d in LABELS]


def test_standard_name(spark):
    # Decomposed and composed accents, padding, case and inner white space.
    values = ["Mélisande", "Mélisande", "  mélisande ", "MÉLISANDE", "pine   hollow", None]
    got = dict(one_column(spark, values).select("i", standard_name("v")).collect())
    assert [got[i] for i in range(len(values))] == ["MÉLISANDE"] * 4 + ["PINE HOLLOW", None]
    assert standard_name_py("straße") == "STRASSE"


def test_points_and_grid(spark):
    values = ["POINT (-122.58 47.51)", " POINT(-122.50 47.5) ", "POINT EMPTY", None, "POINT (1 2 3)", "POINT (.5 -0.05)"]
    df = one_column(spark, values)
    rows = df.select("i", floor_to_tenth(point_lon_text("v")), floor_to_tenth(point_lat_text("v"))).orderBy("i").collect()
    as_float = [(None if a is None else float(a), None if b is None else float(b)) for _, a, b in rows]
    assert as_float == [(-122.6, 47.5), (-122.5, 47.5), (None, None), (None, None), (None, None), (0.5, -0.1)]


def test_epoch_seconds_to_date(spark):
    values = ["0", "86399", "86400", "-1", " 1700000000 ", "1.5", None]
    got = dict(one_column(spark, values).select("i", epoch_seconds_to_date("v")).collect())
    expected = [dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1969, 12, 31),
                dt.datetime.fromtimestamp(1700000000, dt.timezone.utc).date(), None, None]
    assert [got[i] for i in range(len(values))] == expected


@pytest.mark.parametrize("name,expected", [
    ("dataTypeName", "data_type_name"), ("computationStrategy", "computation_strategy"), ("id", "id"),
    ("export_id", "export_id"), ("tableColumnId", "table_column_id"), ("field2Name", "field2_name"),
])
def test_snake_case(name, expected):
    assert snake_case(name) == expected
