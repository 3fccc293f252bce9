"""Tests for column expressions, using valid and deliberately malformed synthetic strings."""

from __future__ import annotations

import math
import re
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farehouse.functions import lists, times
from farehouse.functions.geo import EARTH_RADIUS_MILES, great_circle_miles
from farehouse.functions.quotes import row_digest
from farehouse.functions.values import parse_as

VALUE_COLUMN = "value"


def evaluate_expression(spark, expression, values, data_type=pa.string()) -> list:
    table = pa.table({VALUE_COLUMN: pa.array(list(values), data_type)})
    return (
        spark.createDataFrame(table).select(expression).toArrow().column(0).to_pylist()
    )


def check(spark, expression, expected: dict, data_type=pa.string()) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, data_type)))
        == expected
    )


def build_unparseable_cases(*texts: str) -> dict:
    return dict.fromkeys([None, "", " ", *texts])


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "int",
            {"7": 7, " +7 ": 7, "947.6": 947, "-0.9": 0, "7.": 7, "0" * 30 + "1": 1}
            | {"-2147483648": -(2**31)}
            | build_unparseable_cases(
                "2147483648", ".5", "1e3", "947||228", "\t7", "7\n", "٣", "None"
            ),
        ),
        (
            "bigint",
            {str(2**63 - 1): 2**63 - 1, "-1.5": -1}
            | build_unparseable_cases(str(2**63), "1L"),
        ),
        (
            "float",
            {
                "5.": 5.0,
                ".5": 0.5,
                " 2.4E+02 ": 240.0,
                "248.6": 248.60000610351562,
                "1e-60": 0.0,
            }
            | build_unparseable_cases(
                "1e39", "NaN", "Infinity", "12d", "0x1p3", "$5", "n/a", "."
            ),
        ),
        (
            "boolean",
            {"True": True, "fAlSe": False}
            | build_unparseable_cases("yes", "1", "t", " true", "falſe"),
        ),
        (
            "date",
            dict.fromkeys(
                ["2024-02-29", " 2024-02-29 ", "2024-02-29T?"], date(2024, 2, 29)
            )
            | {"0001-01-01": date.min, "9999-12-31 23:59": date.max}
            | build_unparseable_cases(
                "2023-02-29", "0000-01-01", "2024-2-29", "2024-02", "02/29/2024"
            ),
        ),
        ("string", {None: None, "": "", " a ": " a "}),
    ],
)
def test_parse_as_returns_typed_value_or_null(spark, data_type, expected):
    check(spark, parse_as(F.col(VALUE_COLUMN), data_type), expected)


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="decimal"):
        parse_as(F.col(VALUE_COLUMN), "decimal")


@examples(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789.+-eE ", max_size=12), min_size=100, max_size=200))
def test_float_parsing_matches_numpy(spark, texts):
    def parse_with_numpy(text: str) -> float | None:
        try:
            with np.errstate(over="ignore"):
                value = float(np.float32(text))
        except ValueError:
            return None
        return value if math.isfinite(value) else None

    assert evaluate_expression(
        spark, parse_as(F.col(VALUE_COLUMN), "float"), texts
    ) == list(map(parse_with_numpy, texts))


@examples(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("a|é ", max_size=8), min_size=50, max_size=100))
def test_delimited_lists_are_split_left_to_right(spark, texts):
    def split_with_python(text: str | None) -> dict:
        elements = text.split("||") if text else []
        first, last = (
            (elements[0] or None, elements[-1] or None) if elements else (None, None)
        )
        return {"all": elements, "length": len(elements), "first": first, "last": last}

    parsed_struct = F.struct(
        lists.read_list(VALUE_COLUMN).alias("all"),
        lists.list_length(VALUE_COLUMN).alias("length"),
        lists.get_first_element(VALUE_COLUMN).alias("first"),
        lists.get_element(lists.read_list(VALUE_COLUMN), -1).alias("last"),
    )
    assert evaluate_expression(spark, parsed_struct, [None, *texts]) == list(
        map(split_with_python, [None, *texts])
    )


def test_format_epoch_seconds_defaults_to_utc_and_supports_years_1_to_9999(spark):
    expected = {
        0: "1970-01-01 00:00:00",
        # This timestamp falls in a DST gap in the session time zone.
        1710037800: "2024-03-10 02:30:00",
        times.START_OF_YEAR_1: "0001-01-01 00:00:00",
        times.END_OF_YEAR_9999: "9999-12-31 23:59:59",
    } | dict.fromkeys(
        [None, times.START_OF_YEAR_1 - 1, times.END_OF_YEAR_9999 + 1, 2**63 - 1]
    )
    check(spark, times.format_epoch_seconds(F.col(VALUE_COLUMN)), expected, pa.int64())


def test_format_epoch_seconds_handles_dst_transition(spark):
    expected = {1710057599: "2024-03-10 01:59:59", 1710057600: "2024-03-10 03:00:00"}
    check(
        spark,
        times.format_epoch_seconds(F.col(VALUE_COLUMN), "America/Chicago"),
        expected,
        pa.int64(),
    )


def test_parses_iso_durations_to_minutes(spark):
    expected = {
        "PT5H20M": 320,
        "P1DT2H": 1560,
        "P2D": 2880,
        "PT9999M": 9999,
        "P1DT7M": 1447,
    }
    expected |= build_unparseable_cases(
        "P", "PT", "pt2h", "PT2H ", "PT10000M", "PT20M5H", "P1M"
    )
    check(spark, times.parse_duration_minutes(F.col(VALUE_COLUMN)), expected)


def test_parse_epoch_millis_requires_milliseconds_and_numeric_offset(spark):
    expected = {"1970-01-01T00:00:01.500-01:00": 3_601_500} | build_unparseable_cases(
        "1970-01-01T00:00:01-01:00",
        "1970-01-01T00:00:01.500Z",
        "1970-02-30T00:00:01.500+00:00",
    )
    check(spark, times.parse_epoch_millis(F.col(VALUE_COLUMN)), expected)


def test_is_iana_zone_accepts_only_exact_zone_names(spark):
    expected = {
        "America/Phoenix": True,
        "UTC": True,
        "+05:00": False,
        "america/phoenix": False,
    }
    check(spark, times.is_iana_zone(spark, F.col(VALUE_COLUMN)), expected)


def test_great_circle_distances(spark):
    def make_point(latitude, longitude):
        return F.expr(f"named_struct('latitude', {latitude}, 'longitude', {longitude})")

    points = [
        make_point(30.0, 40.0),
        make_point(-30.0, -140.0),
        make_point(-60.0, 40.0),
        make_point("null", 0.0),
    ]
    miles = (
        spark.range(1)
        .select(*(great_circle_miles(points[0], point) for point in points))
        .first()
    )
    half_circumference = math.pi * EARTH_RADIUS_MILES
    assert list(miles) == [
        0.0,
        pytest.approx(half_circumference),
        pytest.approx(half_circumference / 2),
        None,
    ]


def test_row_digests_match_only_for_duplicate_rows(spark):
    distinct_pairs = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("null", "ab"),
        ('a","b', ""),
    ]
    rows = [(*pair, fare) for pair in distinct_pairs for fare in (0.0, -0.0)]
    df = spark.createDataFrame(rows, "x string, y string, fare float")
    digests = [row[0].hex() for row in df.select(row_digest(dict(df.dtypes))).collect()]
    assert digests[::2] == digests[1::2]
    assert len(set(digests)) == len(distinct_pairs)
    assert re.fullmatch("[0-9a-f]{64}", digests[0])
