"""Test row-level column expressions at their boundary values."""

import datetime as dt
from math import copysign, expm1, inf, nan

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.functions import dates, numeric, stock, text
from shelfcast.session import create_small_df


@pytest.fixture
def x(spark):
    return col("x")


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type="double"):
        df = create_small_df(spark, zip(values), f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_rounds_half_to_even_despite_floating_point_error(apply, x):
    values = [2.675, 2.665, 0.125, 0.125 + 1e-10, 0.125 + 1e-8, -1.005, 1.004, None]
    expected = [2.68, 2.66, 0.12, 0.12, 0.13, -1.0, 1.0, None]
    assert apply(numeric.round_half_even(x), values) == expected
    assert apply(numeric.round_to_units(x), [0.5, 1.5, 12.5, 12.500001]) == [
        0,
        2,
        12,
        13,
    ]


def test_rounding_normalizes_negative_zero(apply, x):
    (zero,) = apply(numeric.round_half_even(x, 1), [-0.04])
    assert copysign(1, zero) == 1
    formatted = text.format_signed_percent(numeric.round_half_even(x, 1))
    assert apply(formatted, [-0.04, 35.0, -7.5, 12345.67]) == [
        "+0.0%",
        "+35.0%",
        "-7.5%",
        "+12345.7%",
    ]


def test_nan_is_treated_as_null(apply, x):
    assert apply(numeric.fill_null(numeric.nan_to_null(x), 7.0), [nan, None, 0.0]) == [
        7.0,
        7.0,
        0.0,
    ]


def test_clamp(apply, x):
    assert apply(numeric.clamp(x, 50.0, 150.0), [0.0, 75.0, 1e9]) == [50.0, 75.0, 150.0]


def test_forecasts_invert_log_transform_and_stay_finite(apply, x):
    round_trip = stock.forecast_units(numeric.to_log_units(x))
    assert apply(round_trip, [0.0, 12.5]) == pytest.approx([0.0, 12.5])
    assert apply(stock.forecast_units(x), [-5.0, None, 50.0]) == [
        0,
        None,
        pytest.approx(expm1(50)),
    ]


@pytest.mark.parametrize("output", [nan, inf, -inf, 1e6])
def test_non_finite_forecast_raises(apply, x, output):
    with pytest.raises(Exception, match="no finite forecast"):
        apply(stock.forecast_units(x), [output])


def test_calendar_uses_iso_weeks_starting_on_monday(apply):
    days = [dt.date(2016, 1, 1), dt.date(2016, 1, 3), dt.date(2013, 12, 30)]
    calendar = dates.calendar_columns("x")
    assert apply(calendar["day_of_week"], days, "date") == [4, 6, 0]
    assert apply(calendar["week_of_year"], days, "date") == [53, 53, 1]
    assert apply(calendar["is_weekend"], days, "date") == [0, 1, 0]


def test_is_payday_handles_leap_years(apply):
    days = [
        dt.date(2016, 2, 15),
        dt.date(2016, 2, 28),
        dt.date(2016, 2, 29),
        dt.date(2017, 2, 28),
    ]
    assert apply(dates.calendar_columns("x")["is_payday"], days, "date") == [1, 0, 1, 1]


def test_title_case_matches_python_str_title(apply, x):
    names = [
        "BAKER'S/2GO",
        "CAFÉ, TÉ,INFUSIÓN ",
        "СОЛЕНЬЯ",
        "ready2eat",
        "  a  b",
        "漢字AB",
        "",
    ]
    assert apply(text.title_case(x), names, "string") == [
        name.title() for name in names
    ]


def test_risk_tier_lower_bounds_are_inclusive(apply, x):
    tiers = apply(stock.risk_tier(x), [0.0, 0.39, 0.4, 0.69, 0.7])
    assert tiers == ["low", "low", "medium", "medium", "high"]


def test_watch_status_bounds_are_inclusive(apply, x):
    statuses = apply(stock.stock_status(x), [0.29, 0.3, 0.7, 0.71])
    assert statuses == ["Safe", "Watch", "Watch", "Restock needed"]


def test_sales_at_threshold_are_not_labelled_as_spike(apply, x):
    label = stock.pressure_label(x, mean=lit(5.0), deviation=lit(1.0))
    assert apply(label, [7.0, 7.0 + 1e-12, 7.001, None]) == [0, 0, 1, 0]
