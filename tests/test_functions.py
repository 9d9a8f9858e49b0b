"""Test column expressions against plain Python equivalents or explicit expected values."""

import datetime
import fnmatch
import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from airtally.functions import codes, dates, numbers, text
from tests.support import create_df


@pytest.fixture
def apply(spark):
    def apply_to_values(column_fn, values, sql_type):
        input_df = create_df(spark, [(value,) for value in values], f"value {sql_type}")
        return [row[0] for row in input_df.select(column_fn(col("value"))).collect()]

    return apply_to_values


def test_parse_int_accepts_only_optional_sign_and_ascii_digits(apply):
    valid = {
        "0700": 700,
        "+3": 3,
        "-001": -1,
        "2147483647": 2**31 - 1,
        "0" * 30 + "5": 5,
    }
    invalid = [
        None,
        "",
        "+",
        "2147483648",
        "1.0",
        "1e1",
        "7\t",
        "7\n",
        "07:05",
        "\uff11\uff12",
    ]

    assert apply(numbers.parse_int, valid, "string") == list(valid.values())
    assert set(apply(numbers.parse_int, invalid, "string")) == {None}


def test_parse_decimal_accepts_only_finite_decimal_literals(apply):
    valid = {
        "-5.00": -5.0,
        "+3": 3.0,
        "1.5E1": 15.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e-999": 0.0,
    }
    invalid = [None, "", ".", "1e", "NaN", "Infinity", "inf", "1e999"]
    invalid += ["12,00", "1.5d", "0x1p3", " 1"]

    assert apply(numbers.parse_decimal, valid, "string") == list(valid.values())
    assert set(apply(numbers.parse_decimal, invalid, "string")) == {None}


def test_rounding_matches_exact_arithmetic(apply):
    values = [quarter / 4 for quarter in range(-20, 21)]
    values += [0.49999999999999994, -0.5000000000000001]
    values += [
        2147483646.5,
        2147483647.25,
        2147483647.5,
        -2147483648.5,
        -2147483648.75,
        1e300,
    ]

    def to_int32_or_none(integer):
        return integer if -(2**31) <= integer < 2**31 else None

    half_up = [
        to_int32_or_none(math.floor(Fraction(value) + Fraction(1, 2)))
        for value in values
    ]
    assert apply(numbers.round_half_up, values, "double") == half_up
    half_even = [to_int32_or_none(round(value)) for value in values]
    assert apply(numbers.round_half_even, values, "double") == half_even


def test_two_decimals_matches_printf_rounding(apply):
    values = [step / 200 for step in range(-600, 601)] + [
        -0.001,
        1 / 3,
        1234567.125,
        -1e-12,
    ]

    assert apply(numbers.two_decimals, values, "double") == [
        f"{value:.2f}" for value in values
    ]


def test_full_precision_formatting_round_trips(apply):
    values = [1 / 3, -2 / 7, 1e-7, 123456789.123456789, 5e-324, 1.7976931348623157e308]

    assert (
        apply(lambda v: numbers.parse_decimal(numbers.all_digits(v)), values, "double")
        == values
    )


def test_try_make_date_accepts_only_valid_calendar_dates(spark):
    date_parts = [
        (year, month, day)
        for year in (None, 0, 1, 1582, 1900, 2000, 2007, 2008, 9999, 10000)
        for month in (None, 0, 1, 2, 4, 10, 12, 13)
        for day in (None, -(2**31), 0, 1, 10, 28, 29, 30, 31, 32, 2**31 - 1)
    ]
    input_df = create_df(spark, date_parts, "y int, m int, d int")

    def make_expected_date(year, month, day):
        try:
            return datetime.date(year, month, day)
        except (TypeError, ValueError):
            return None

    actual_rows = input_df.select(
        dates.try_make_date(input_df.y, input_df.m, input_df.d)
    ).collect()
    assert [row[0] for row in actual_rows] == [
        make_expected_date(*parts) for parts in date_parts
    ]


def test_hours_and_minutes_of_departure_times(apply):
    times = [None, -1, 0, 59, 975, 1200, 2359, 2400, 2401, 2**31 - 1]

    assert apply(dates.hour_of_day, times, "int") == [
        None,
        None,
        0,
        0,
        9,
        12,
        23,
        23,
        None,
        None,
    ]
    expected_minutes = [None, None, 0, 59, None, 720, 1439, 1440, None, None]
    assert apply(dates.minute_of_day, times, "int") == expected_minutes


def test_normalize_code_preserves_whitespace_and_normalize_key_trims_it(apply):
    raw_codes = ["qéz", " bos ", "\tx y\r\n", " a\u3000", " ", "", None]

    expected_codes = ["QÉZ", " BOS ", "\tX Y\r\n", " A\u3000", " ", None, None]
    assert apply(codes.normalize_code, raw_codes, "string") == expected_codes
    expected_keys = ["QÉZ", "BOS", "X Y", "A", None, None, None]
    assert apply(codes.normalize_key, raw_codes, "string") == expected_keys


def test_display_code_truncates_at_first_space_placeholder(apply):
    assert apply(codes.display_code, ["N0~(1)~x", "E-1", "~A"], "string") == [
        "N0",
        "E-1",
        "",
    ]


def test_route_keys_round_trip_through_split_and_concat(apply):
    keys = ["BOS_ATL", "X-9_A_B", "BOS", "BOS_", "_ATL"]

    assert (
        apply(lambda key: codes.concat_key(*codes.split_route_key(key)), keys, "string")
        == keys
    )
    destinations = apply(lambda key: codes.split_route_key(key)[1], keys, "string")
    assert destinations == ["ATL", "A_B", None, "", "ATL"]


def test_cleaned_line_preserves_empty_field_positions(apply):
    lines = apply(
        lambda code: text.format_cleaned_line(code, lit(7)),
        ["N0 (1)", "", None],
        "string",
    )

    assert lines == ["N0~(1) 7 ", " 7 ", " 7 "]


@pytest.mark.parametrize("pattern", ["*2008*.txt", "a_?.txt", "100%*", "*\\*"])
def test_glob_matching_agrees_with_fnmatch(apply, pattern):
    names = [
        "2008.txt",
        "a\n2008_1.txt",
        "2008.TXT",
        "2008.txt___1",
        "a_1.txt",
        "ab1.txt",
        "100%",
    ]
    names += ["1000", "back\\slash"]

    actual = apply(lambda name: text.matches_glob(name, pattern), names, "string")
    assert actual == [fnmatch.fnmatchcase(name, pattern) for name in names]
