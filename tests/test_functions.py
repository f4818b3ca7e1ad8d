"""Tests for the column expression helpers."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from wardlens.functions.geo import great_circle_km
from wardlens.functions.hashing import stable_randint, stable_id
from wardlens.functions.numeric import (
    constant_array,
    flag,
    percent_change,
    rebase_to_100,
    snap_to_zero,
)
from wardlens.functions.quarters import quarter_label, quarter_start
from wardlens.functions.text import (
    extract_ward,
    decimal_number,
    leading_year,
    signed_number,
    whole_number,
)


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(function, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", function(col("value"))).collect()) == cases

    return assert_cases


def test_whole_number_parses_only_ascii_digits_with_optional_spaces(check):
    invalid_values = [
        None,
        "",
        " ",
        "1,200",
        "47.5",
        "-5",
        "+5",
        "１２",
        "9" * 19,
        "12\n",
        "\t12",
        "　12",
        "1 2",
        "1e3",
    ]
    check(
        whole_number,
        {"7": 7, "  007 ": 7, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid_values)},
    )


def test_signed_numbers(check):
    check(
        signed_number,
        {
            "-5": -5,
            "+5": 5,
            " 12 ": 12,
            "1.0": None,
            "": None,
            "9" * 20: None,
            "-": None,
        },
    )


def test_decimal_number_is_stricter_than_cast(check):
    invalid_values = ["NaN", "Infinity", "1d", "不明", ""]
    check(
        decimal_number,
        {"34.5": 34.5, "-.5": -0.5, "135": 135.0, **dict.fromkeys(invalid_values)},
    )


def test_leading_year(check):
    check(
        leading_year,
        {
            "1998年": 1998,
            "2017_a.csv": 2017,
            "199": 199,
            "昭和50年": None,
            "98年": None,
            None: None,
        },
    )


def test_extract_ward_counts_code_points_and_stops_at_first_suffix(check):
    cases = {
        "大阪府大阪市住之江区1-1": "住之江区",
        "大阪府大阪市北区西区": "北区",
        "𠮷阪府大阪市北区": "北区",
        "大阪府堺市区1": "",
    }
    check(
        lambda address: extract_ward(address, 6),
        {**cases, "北区1-1-1-1南区": None, "番地": None, None: None},
    )


def test_numeric_helpers_handle_nulls_and_zero_denominators(check):
    check(lambda value: flag(value > 1), {2.0: 1, 1.0: 0, None: 0}, "double")
    check(
        lambda value: percent_change(value, lit(3.0)),
        {2.0: 50.0, 0.0: None, None: None},
        "double",
    )
    check(
        lambda value: rebase_to_100(value, value),
        {0.1 + 0.2: 100.0, -7.0: 100.0, 0.0: None},
        "double",
    )
    check(
        lambda value: snap_to_zero(value, 0.01),
        {-0.01: 0.0, 0.02: 0.02, None: None},
        "double",
    )


def test_constant_array_preserves_special_characters_and_precision(spark):
    texts = ['a"b\\', "'", "𠮷\r\n", "", "${x}"]
    numbers = [0.1 + 0.2, -1e300, 5e-324]
    row = (
        spark.range(1)
        .select(constant_array(texts, "string"), constant_array(numbers, "double"))
        .first()
    )
    assert tuple(row) == (texts, numbers)


def test_quarter_start_and_label(check):
    check(
        lambda quarter: quarter_start(lit(2023), quarter),
        {1: date(2023, 1, 1), 4: date(2023, 10, 1)},
        "bigint",
    )
    check(lambda quarter: quarter_label(lit(2014), quarter), {2: "2014Q2"}, "bigint")


@pytest.mark.parametrize(
    ("points", "kilometres"),
    [
        ((0, 0, 1, 0), 111.194927),
        ((34.6, 135.4, 34.6, 135.4), 0),
        ((34.6, 135.4, -34.6, -44.6), math.pi * 6371),
        ((0, 179.5, 0, -179.5), 111.194927),
        ((None, 0, 1, 0), None),
    ],
)
def test_great_circle_distance(spark, points, kilometres):
    distance = great_circle_km(*(lit(degrees).cast("double") for degrees in points))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(kilometres)


def test_stable_randint_draws_are_uniform_and_independent(spark):
    key = stable_id(col("id").cast("string"))
    draws_df = spark.range(20_000).select(
        stable_randint(key, "year", 2026, 2030), stable_randint(key, "quarter", 1, 4)
    )
    counts = Counter(map(tuple, draws_df.collect()))
    assert set(counts) == {
        (year, quarter) for year in range(2026, 2031) for quarter in range(1, 5)
    }
    assert all(880 < count < 1120 for count in counts.values())
