"""Tests that reports on three synthetic sales series match hand-calculated values.

Item 10 sells 60 units a day except on one holiday with a promotion. Item 20 has a restated day, a
return and a date gap, and its store is missing from the stores table. Item 30 is missing from the
products table and has only null unit sales. The overall median of unit sales is 60. The tree
holdout contains IDs 13 to 15, and the online holdout contains IDs 14 and 15.
"""

import datetime as dt
from math import log, nan, sqrt

import pytest

from shelfcast.cli import discover_jobs
from tests.helpers import run_cases
from tests.samples import day, timestamp_at, write_tables


def make_request(request_id, store_nbr, item_nbr, hour=0, holiday=None, inventory=None):
    return (
        request_id,
        timestamp_at(hour),
        store_nbr,
        item_nbr,
        *[None] * 4,
        holiday,
        *[None] * 5,
        inventory,
    )


TABLES = {
    "daily_sales": [
        *((offset + 1, day(offset), 1, 10, 60.0, False) for offset in range(7)),
        (8, day(7), 1, 10, 130.0, True),
        (9, day(8), 1, 10, 60.0, False),
        (10, day(2), 1, 30, None, None),
        (11, day(0), 2, 20, 4.0, False),
        (12, day(0), 2, 20, 6.0, False),
        (13, day(1), 2, 20, -1.0, False),
        (14, day(5), 2, 20, 20.0, True),
        (15, day(6), 2, 20, 2.0, True),
    ],
    "products": [(10, "DAIRY", 1, 1), (20, "TOOLS", 2, 0)],
    "stores": [(1, "Ville", "North", "A", 3)],
    "oil_prices": [(day(0), 50.0), (day(1), None), (day(8), 90.0)],
    "store_traffic": [(day(0), 1, 900.0)] * 2
    + [(day(1), 1, None), (day(0), 2, 2500.0)],
    "holiday_events": [(day(7), "Holiday", "National", None, "Feast", False)] * 2,
    "forecast_requests": [
        *[
            (
                1,
                timestamp_at(0),
                1,
                10,
                day(9),
                True,
                0.0,
                nan,
                1,
                0,
                1,
                2,
                None,
                None,
                50.0,
            )
        ]
        * 2,
        make_request(2, 2, 20),
        make_request(3, 1, 30, inventory=10.0),
        make_request(4, 1, 10, hour=1, holiday=2, inventory=-5.0),
        make_request(5, 1, 10, hour=1, inventory=-5.0),
        make_request(6, 9, 10),
        make_request(7, 1, 99),
        make_request(8, 1, 20),
        make_request(9, 2, 20, hour=1, inventory=500.0),
    ],
}
REQUEST_DATE = dt.date(2020, 4, 1)
REQUEST_INPUTS_SQL = (
    "SELECT request_id, class, dcoilwtico, transactions, local_holiday_count, promo_flag, "
    "is_payday, lag_1, lag_7 FROM {rows} WHERE request_id <= 3"
)
SELECT_ALL_SQL = "SELECT * FROM {rows}"

# Maps each job name to a query over its output, followed by the expected rows.
CASES = {
    "validate-inputs": (
        SELECT_ALL_SQL,
        ("holiday_repeated_row", 2, 1),
        ("oil_null_price", 3, 1),
        ("sales_negative_units", 15, 1),
        ("sales_no_oil", 15, 9),
        ("sales_no_traffic", 15, 11),
        ("sales_null_promotion", 15, 1),
        ("sales_null_units", 15, 1),
        ("sales_repeated_key", 15, 1),
        ("sales_unknown_item", 15, 1),
        ("sales_unknown_store", 15, 5),
        ("traffic_null_count", 4, 1),
        ("traffic_repeated_key", 4, 1),
    ),
    "series-coverage": (
        SELECT_ALL_SQL,
        (1, 10, day(0), day(8), 9, 9, 0, 0, 0, True),
        (1, 30, day(2), day(2), 1, 1, 0, 0, 6, True),
        (2, 20, day(0), day(6), 5, 4, 3, 3, 2, True),
    ),
    "latest-sales-per-day": (
        "SELECT * FROM {rows} WHERE id BETWEEN 10 AND 13",
        (10, day(2), 1, 30, None, False, 1, False),
        (12, day(0), 2, 20, 6, False, 2, True),
        (13, day(1), 2, 20, 0, False, 1, False),
    ),
    "store-assortment": (SELECT_ALL_SQL, (1, 2, [10, 30]), (2, 1, [20])),
    "scaled-numeric-features": (
        "SELECT id, split_name, dcoilwtico, transactions, day_of_month, lag_1, rolling_mean_7 "
        "FROM {rows} WHERE id IN (1, 15)",
        (1, "train", 50 / 90, 900 / 2500, 6 / 14, 0, 0),
        (15, "holdout", 0, 0, 12 / 14, 20 / 130, 7.5 / 70),
    ),
    "naive-backtest-online": (
        SELECT_ALL_SQL,
        (14, 2, 19, sqrt((log(21) ** 2 + log(7) ** 2) / 2), -1),
    ),
    "naive-backtest-tree": (
        "SELECT * EXCEPT (rmsle) FROM {rows}",
        ("lag_1", 15, 3, 3, (6 + 20 + 18) / 3),
        ("lag_7", 15, 3, 3, (60 + 40 + 58) / 3),
        ("rolling_mean_7", 15, 3, 3, (5 + 50 / 3 + 5.5) / 3),
    ),
    "pressure-rule-metrics": (
        SELECT_ALL_SQL,
        ("never", 0, 0, 1, 2, 2 / 3, 0),
        ("previous", 0, 1, 1, 1, 1 / 3, 0),
        ("promotion", 1, 1, 0, 1, 2 / 3, 2 / 3),
    ),
    "baseline-errors-by-segment": (
        "SELECT * FROM {rows} WHERE dimension = 'city' OR dimension || segment = 'promo_flag1'",
        ("city", "Ville", 9, 610 / 9, 140 / 9, 70 / 9, 80 / 9),
        ("city", "unknown", 5, 6.4, 20.4, 53.6, (56 + 54 + 5 + 50 / 3 + 5.5) / 5),
        ("promo_flag", "1", 3, 152 / 3, 36, 56, (70 + 50 / 3 + 5.5) / 3),
    ),
    "best-baseline-per-series": (SELECT_ALL_SQL, (1, 10, 2, 70, 35, 40, 35, "lag_7")),
    "pressure-rates-by-week": (
        SELECT_ALL_SQL,
        (1, day(0), 7, 0, 0, 0, 0),
        (1, day(7), 2, 1, 0.5, 1, 70),
        (2, day(0), 5, 1, 0.2, 1, 50 / 3),
    ),
    "observed-driver-lifts": (
        SELECT_ALL_SQL,
        ("DAIRY", "holiday_flag", 1, 1, 130 / 60, 60 / 68.75, 130 * 68.75 / 3600),
        ("DAIRY", "is_payday", 0, 2, None, 190 / 128.75, None),
        ("DAIRY", "is_weekend", 0, 2, None, 190 / 128.75, None),
        ("DAIRY", "promo_flag", 1, 1, 130 / 60, 60 / 68.75, 130 * 68.75 / 3600),
    ),
    "series-risk-tiers": (
        SELECT_ALL_SQL,
        (1, 10, 7, 1, 1 / 7, "low"),
        (2, 20, 5, 3, 0.6, "medium"),
    ),
    "recursive-baseline-forecast": (
        "SELECT * FROM {rows} WHERE step = 1 OR step = 2 * store_nbr",
        (1, 10, 1, day(9), 70, 70),
        (1, 10, 2, day(10), 500 / 7, 70 + 500 / 7),
        (2, 20, 1, day(9), 6.4, 6.4),
        (2, 20, 4, day(12), 47.2 / 7, 19.2 + 47.2 / 7),
    ),
    "validate-requests": (
        "SELECT * EXCEPT (store_nbr, item_nbr) FROM {rows} WHERE request_id <= 6",
        (1, day(9), True, 0, None, 1, 0, 1, 50, "ok"),
        (2, REQUEST_DATE, False, None, None, 0, 0, 0, 0, "ok"),
        (3, REQUEST_DATE, False, None, None, 0, 0, 0, 10, "ok"),
        (4, REQUEST_DATE, False, None, None, 2, 0, 0, -5, "bad_flag"),
        (5, REQUEST_DATE, False, None, None, 0, 0, 0, -5, "negative_value"),
        (6, REQUEST_DATE, False, None, None, 0, 0, 0, 0, "no_profile"),
    ),
    "unmatched-requests": (
        SELECT_ALL_SQL,
        (3, 1, 30, "no_known_units"),
        (6, 9, 10, "store_never_sold"),
        (7, 1, 99, "item_never_sold"),
        (8, 1, 20, "not_in_assortment"),
    ),
    "request-features-linear": (
        REQUEST_INPUTS_SQL,
        (1, 1, 90, 0, 2, 1, 1, 130, 60),
        (2, 2, 0, 1000, 0, 0, 0, 20, 20),
    ),
    "request-features-tree": (
        REQUEST_INPUTS_SQL,
        (1, 1, 90, 0, 0, 1, 1, 130, 60),
        (2, 2, 50, 1000, 0, 0, 0, 20, 60),
        (3, None, 50, 0, 0, 0, 0, 60, 60),
    ),
    "default-requests": (
        SELECT_ALL_SQL,
        (1, 10, day(9), False, 800, 80, 0, 0, 0, 1220 / 9),
        (1, 30, day(9), False, 800, 60, 0, 0, 0, 50),
        (2, 20, day(9), False, 1000, 60, 0, 0, 0, 50),
    ),
    "store-family-orders": (
        SELECT_ALL_SQL,
        (1, "DAIRY", 1, 1, 108.5, 108.5, 108.5 / 120.5),
        (1, "unknown", 1, 1, 12, 0, 12 / 120.5),
        (2, "TOOLS", 1, 0, 0, 0, None),
    ),
    "urgent-restock-list": (
        SELECT_ALL_SQL,
        (1, 1, 30, 3, 10, 60, 6, 52),
        (1, 2, 10, 1, 50, 70, 1.4, 194.06),
    ),
    "reorder-service-levels": (
        SELECT_ALL_SQL,
        ("DAIRY", 1, 1, 190 - 122, 0.5),
        ("TOOLS", 1, 1, 22 - 11.71, 0.5),
        ("unknown", 1, 0, 0, 1),
    ),
    "demand-range-coverage": (
        SELECT_ALL_SQL,
        (1, 3, 2 / 3, 0, 1 / 3),
        (10, 11, 2 / 11, 8 / 11, 1 / 11),
    ),
}
ARGUMENTS = {"reorder-service-levels": {"periods": 2}}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)

    def run_job(job_name):
        report_df = discover_jobs()[job_name](
            spark, input_dir, **ARGUMENTS.get(job_name, {})
        )
        return sorted(spark.sql(CASES[job_name][0], rows=report_df).collect())

    return run_cases(request, run_job)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_calculated_values(results, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in CASES[name][1:]
    ]
    assert results[name].result() == expected
