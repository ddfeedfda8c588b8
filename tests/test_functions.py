"""Tests for timestamp arithmetic, parsing, holidays and weather flags."""

import csv
from datetime import date, datetime

import pytest
from dateutil.easter import easter
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dockhour.functions import clock, parsing
from dockhour.functions.holidays import easter_sunday
from dockhour.functions.numbers import floor_div
from dockhour.functions.weather import weather_flags_bi, weather_flags_ml
from dockhour.literals import literal_table
from tests.building import epoch_seconds


def apply_column_function(spark, function, values, data_type="string"):
    df = literal_table(spark, zip(values), f"value {data_type}")
    return [result for (result,) in df.select(function(col("value"))).collect()]


def check(spark, function, expected, data_type="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, data_type)))
        == expected
    )


def test_parses_whole_numbers(spark):
    valid = {"12": 12, "12.0": 12, "-3.00": -3, "+4": 4, str(2**63 - 1): 2**63 - 1}
    invalid = ["7.5", "12.0000000000000000001", "NA", "", ".", "-", str(2**63), None]
    check(spark, parsing.whole_number, valid | dict.fromkeys(invalid))


def test_parses_finite_numbers(spark):
    invalid = ["1,5", "NaN", "Infinity", "1e999", "1d", "0x10", "", None]
    check(
        spark,
        parsing.finite_number,
        {"1.5": 1.5, "-2": -2, "1e2": 100} | dict.fromkeys(invalid),
    )


def test_parses_calendar_dates(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "20240229", "20240229T230000Z"], date(2024, 2, 29)
    )
    invalid = [
        "20230229",
        "2024-02-29T10:00",
        "2024-2-9",
        "00000101",
        "pending",
        "",
        None,
    ]
    check(spark, parsing.calendar_date, valid | dict.fromkeys(invalid))


def test_parses_iso_minute_timestamps(spark):
    invalid = [
        "2024-01-01T24:00",
        "2024-01-01 10:00",
        "2024-01-01T10:00:00",
        "2024-01-01T10:00Z",
        None,
    ]
    expected = {"2024-03-10T02:30": datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(
        invalid
    )
    check(spark, parsing.iso_minute, expected)


@settings(max_examples=10, deadline=None, database=None)
@given(lines=st.lists(st.text('a1," ', min_size=1), min_size=30))
def test_csv_field_count_matches_csv_module(spark, lines):
    for line, fields in zip(
        lines, apply_column_function(spark, parsing.csv_fields, lines)
    ):
        for field, expected in zip(fields, next(csv.reader([line])), strict=True):
            assert field in (expected, "")


def test_csv_fields_strips_quotes_and_zero_decimals_from_counts(spark):
    line = '1,"a ""b"", c","7.0",12.00,1.05,"",3.0'
    assert apply_column_function(spark, parsing.csv_fields, [line]) == [
        ["1", "", "7", "12", "1.05", "", "3"]
    ]


def test_floor_div_is_exact_for_all_longs(spark):
    values = [-(2**63), -3601, -3600, -1, 0, 3599, 3600, 2**63 - 1]
    assert apply_column_function(
        spark, lambda value: floor_div(value, 3600), values, "long"
    ) == [value // 3600 for value in values]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid", "Asia/Kathmandu"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    dst_gap_time = datetime(2024, 3, 31, 2, 30)
    midnight = clock.timestamp_ntz_literal(datetime(2024, 3, 31))
    check(
        spark,
        clock.floor_hour,
        {dst_gap_time: datetime(2024, 3, 31, 2), None: None},
        "timestamp_ntz",
    )
    check(
        spark,
        lambda end: clock.hours_spanned(midnight, end),
        {datetime(2024, 3, 31, 5): 6},
        "timestamp_ntz",
    )


def test_valid_period_bounds_use_local_time(spark):
    start = epoch_seconds("2018-12-31T23:00")
    end = epoch_seconds("2025-12-31T23:00")
    expected = {start - 1: False, start: True, end - 1: True, end: False}
    check(spark, clock.VALID_PERIOD.contains_epoch, expected, "long")


def test_easter_sunday_matches_dateutil_for_all_gregorian_years(spark):
    years = range(1583, 10_000)
    assert apply_column_function(spark, easter_sunday, years, "int") == [
        easter(year) for year in years
    ]


@pytest.mark.parametrize(
    ("flags", "rain", "heavy", "windy"),
    [
        (weather_flags_bi, (0, 1, 1, 1), (0, 0, 1, 1), (0, 0, 1, 1)),
        (weather_flags_ml, (0, 0, 1, 1), (0, 0, 0, 1), (0, 0, 0, 1)),
    ],
)
def test_weather_flag_thresholds(spark, flags, rain, heavy, windy):
    rows = [(None, None), (0.05, 19.9), (1, 20), (2, 25)]
    weather_df = literal_table(
        spark, rows, "precipitation double, wind_speed_10m double"
    )
    assert list(zip(*weather_df.select(*flags().values()).collect())) == [
        rain,
        heavy,
        windy,
    ]
