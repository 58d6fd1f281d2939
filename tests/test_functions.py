"""Boundary-value tests for column expressions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from reelmart.functions import attributes, dates
from tests.support import create_df

RUN_DATE = date(2025, 2, 28)


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each input to its expected output."""

    def assert_mapping(column_fn, dtype, expected):
        df = create_df(spark, f"value {dtype}", [(value,) for value in expected])
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return assert_mapping


def test_runtime_category(check):
    expected = {0: "Short", 59: "Short", 60: "Feature", 119: "Feature", 120: "Long"}
    check(attributes.runtime_category, "int", {**expected, None: "Unknown"})


def test_age_group_uses_birth_year_only(check):
    groups = {
        "Under 18": (2030, 2008),
        "18-24": (2007, 2001),
        "25-34": (2000, 1991),
        "35-49": (1990, 1976),
        "50+": (1975, 1900),
    }
    expected = {
        date(year, 12, 31): group for group, years in groups.items() for year in years
    }
    check(
        lambda birth_date: attributes.age_group(birth_date, RUN_DATE),
        "date",
        {**expected, None: "50+"},
    )


def test_completed_years_handles_leap_day_and_truncates_toward_zero(check):
    expected = {
        date(2000, 2, 28): 25,
        date(2000, 2, 29): 24,
        date(2025, 3, 1): 0,
        date(2026, 2, 27): 0,
        date(2026, 2, 28): -1,
        date(1, 1, 1): 2024,
        None: None,
    }
    check(
        lambda birth_date: dates.completed_years_since(birth_date, RUN_DATE),
        "date",
        expected,
    )


def test_strip_quotes_preserves_spaces_and_inner_quotes(check):
    expected = {'""a""': "a", ' "a"': ' "a', 'a"b': 'a"b', '"""': "", None: None}
    check(attributes.strip_quotes, "string", expected)


def test_parse_day_never_swaps_day_and_month_or_rolls_over(check):
    valid_cases = dict.fromkeys(
        ["6/4/2014", "06/04/2014", " 2014-06-04  "], date(2014, 6, 4)
    )
    invalid_inputs = [
        *(None, "", "2/29/2025", "25/1/2025", "0/1/2025", "6/4/14", "6/4", "2014-6-4"),
        *("1/1/0000", "6/4/2014\n", "\t6/4/2014", "2014-06-04T00", "٦/٤/2014"),
    ]
    check(dates.parse_day, "string", {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_iso_weeks_at_year_boundary(check):
    days = [
        date(year, 12, 27) + timedelta(n)
        for year in range(2014, 2027)
        for n in range(10)
    ]
    check(dates.iso_week_year, "date", {day: day.isocalendar().year for day in days})
    check(
        dates.week_start, "date", {day: day - timedelta(day.weekday()) for day in days}
    )


@pytest.mark.usefixtures("daylight_saving_zone")
def test_hour_start_preserves_hour_in_session_timezone_dst_gap(check):
    check(
        dates.hour_start,
        "timestamp_ntz",
        {datetime(2025, 3, 9, 2, 30): datetime(2025, 3, 9, 2)},
    )
