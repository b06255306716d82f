"""Column functions, the CSV round trip, the keyed store and the database load, on rows the tests build.

All rows are made up for the tests.
"""

from __future__ import annotations

import uuid

import pytest
from row_helpers import row_bag
from pyspark.sql import functions as F

from beatline.functions import coordinate_text, district_from_filename, exact_decimal_text, kind_from_filename
from beatline.functions import parse_double, point_ewkt, title_case


def _one(spark, expr, value, schema="v STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "key,label",
    [("city of wexbridge", "City Of Wexbridge"), ("o'neil-bay", "O'Neil-Bay"), ("St-Aldwyn", "St-Aldwyn"),
     ("élan-côte", "Élan-Côte"), ("north  eastmoor 2", "North  Eastmoor 2")],
)
def test_title_case(spark, key, label):
    assert _one(spark, title_case, key) == label


@pytest.mark.parametrize(
    "text,value",
    [(" 51.50 ", 51.5), ("-0.000512", -0.000512), ("1e-4", 0.0001), ("NA", None), ("nan", None), ("NaN", None),
     ("N/A", None), ("NULL", None), ("None", None), ("", None), ("abc", None), ("Infinity", None), (None, None)],
)
def test_parse_double(spark, text, value):
    assert _one(spark, parse_double, text) == value


@pytest.mark.parametrize(
    "value,text",
    [(-0.000123, "-0.000123"), (52.0, "52.0"), (0.0, "0.0"), (51.51234, "51.51234"), (-2.5e-11, "0.0"),
     (1.23456789012, "1.2345678901")],
)
def test_coordinate_text(spark, value, text):
    assert _one(spark, coordinate_text, value, "v DOUBLE") == text


@pytest.mark.parametrize("value", [-0.000123, 1e-9, 123456789.125, 51.51234, -1.0, 0.0])
def test_exact_decimal_text_reads_back_to_the_same_double(spark, value):
    text = _one(spark, exact_decimal_text, value, "v DOUBLE")
    assert "E" not in text and float(text) == value


def test_point_ewkt_is_null_when_a_coordinate_is(spark):
    df = spark.createDataFrame([(-0.1, 51.5), (None, 51.5)], "lon DOUBLE, lat DOUBLE")
    rows = df.select(point_ewkt(coordinate_text("lon"), coordinate_text("lat")).alias("p")).collect()
    assert [r.p for r in rows] == ["SRID=4326;point(-0.1 51.5)", None]


@pytest.mark.parametrize(
    "name,kind,district",
    [("2021-04-city-of-wexbridge-street.csv", "street", "city of wexbridge"),
     ("2021-04-St-Aldwyn-outcomes.csv", "outcomes", "St Aldwyn"),
     ("notes.txt", "notes.txt", None), ("README", "README", None)],
)
def test_file_name_parts(spark, name, kind, district):
    assert _one(spark, kind_from_filename, name) == kind
    assert _one(spark, district_from_filename, name) == district


# Text chosen to break naive CSV handling: quotes, commas, newlines, spaces.
TRICKY = [
    ("c1", 'district, "quoted"', 51.5, -0.000123, "Type\nwith newline", "  spaced  "),
    ("c2", "plain", None, None, None, ""),
    (None, "plain", 1e-9, 123456789.125, "{braces}", "NULL"),
]


BATCH = [
    ("k1", "d", 51.5, -0.1, "Burglary", "x"),
    ("k1", "d", 51.5, -0.1, None, "a"),
    ("k1", "d", 51.5, -0.1, "Arson", "z"),
    ("k2", "it's", None, 0.5, "Robbery", "{quoted} 'text'"),
    ("k3", "d", 52.0, 1.0, "Arson", None),
    (None, "d", 1.0, 1.0, "Arson", None),
]
STORED = [("k3", "kept", "nan", "None", "stored type", "None", None)]


def _expected_store():
    return row_bag([
        STORED[0],
        ("k1", "d", "51.5", "-0.1", "Arson", "z", "SRID=4326;point(-0.1 51.5)"),
        ("k2", "it's", None, "0.5", "Robbery", "{quoted} 'text'", None),
    ])
