"""Test oil price and holiday enrichment against hand-computed results."""

from math import nan

from shelfcast.plans import preparation
from tests.helpers import column
from tests.samples import day, write_tables


def make_sales_rows(*offsets):
    return [(offset, day(offset), 1, 1, 1.0, None) for offset in offsets]


def test_forward_fills_prices_and_backfills_leading_nulls(spark, tmp_path):
    prices = [
        (day(offset), price)
        for offset, price in enumerate([None, 50.0, nan, 60.0, None])
    ]
    filled_df = preparation.oil_prices_filled(
        spark, write_tables(tmp_path, oil_prices=prices)
    )
    assert column(filled_df, "dcoilwtico", order="date") == [50, 50, 50, 60, 60]


def test_price_from_date_without_sales_is_not_forward_filled(spark, tmp_path):
    prices = [(day(1), 50.0), (day(2), 60.0)]
    data_dir = write_tables(
        tmp_path, daily_sales=make_sales_rows(0, 1, 3), oil_prices=prices
    )
    assert (
        column(preparation.oil_by_sales_date(spark, data_dir), "dcoilwtico", "date")
        == [50] * 3
    )
    assert column(preparation.lookup_enrich(spark, data_dir), "dcoilwtico") == [
        0,
        50,
        0,
    ]


def test_source_date_is_set_even_when_all_prices_are_missing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, daily_sales=make_sales_rows(0, 1), oil_prices=[(day(0), nan)]
    )
    rows = sorted(preparation.oil_by_sales_date(spark, data_dir).collect())
    assert rows == [(day(0), None, day(0)), (day(1), None, day(0))]


def test_events_count_by_locale_regardless_of_type(spark, tmp_path):
    events = [
        (day(0), "Holiday", "Local", "Zeta", "Founding", True),
        (day(0), "Work Day", "National", None, None, None),
    ]
    holidays_df = preparation.daily_holidays(
        spark, write_tables(tmp_path, holiday_events=events)
    )
    assert holidays_df.collect() == [(day(0), 1, 1, 1, 1, 0, 1)]
