"""Test inventory simulation against a Python reference and forecast audits against hand-computed results."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from shelfcast.functions.stock import RESTOCK, SAFE, StockPolicy
from shelfcast.operators.forecast_audit import evaluate_forecasts, summarize_by_horizon
from shelfcast.operators.inventory import build_stock_ledger
from shelfcast.plans.hindsight import simulate_inventory, train_forecast_and_audit
from shelfcast.session import create_small_df
from tests.helpers import run_named_sql
from tests.samples import day, make_sales_series


def simulate_series_inventory(rows: list[dict], lead_time: int, stock: float) -> tuple:
    """Return the inventory summary for one series, given its cleaned rows sorted by date and id."""
    non_null_rows = [row for row in rows if row["unit_sales"] is not None]
    orders = [0.0] * lead_time
    lost_sales = []
    closing_stock = []
    for offset in range((rows[-1]["date"] - rows[0]["date"]).days + 1):
        current_date = rows[0]["date"] + dt.timedelta(offset)
        history = [
            row["unit_sales"] for row in non_null_rows if row["date"] < current_date
        ] or [0]
        stddev = statistics.stdev(history) if len(history) > 1 else 0
        reorder_point = lead_time * statistics.fmean(history) + max(
            2, 1.65 * max(1, stddev)
        )
        stock += orders[-lead_time]
        on_order = sum(orders[len(orders) - lead_time + 1 :])
        orders.append(
            max(0, reorder_point + statistics.fmean(history[-7:]) - stock - on_order)
        )
        demand = sum(
            row["unit_sales"] for row in non_null_rows if row["date"] == current_date
        )
        lost_sales.append(max(demand - stock, 0))
        stock = max(stock - demand, 0)
        closing_stock.append(stock)
    demand = sum(row["unit_sales"] for row in non_null_rows)
    stockouts = sum(x > 1e-6 for x in lost_sales)
    totals = len(closing_stock), demand, sum(orders), sum(lost_sales), stockouts
    return (
        *totals,
        statistics.fmean(closing_stock),
        1 - sum(lost_sales) / demand if demand else None,
    )


@pytest.mark.parametrize(("lead_time", "stock"), [(2, 50.0), (1, 0.0), (4, 10.0)])
def test_inventory_simulation_matches_reference(
    spark, awkward_dir, tmp_path, lead_time, stock
):
    rows_by_series = defaultdict(list)
    cleaned_rows = run_named_sql("cleaned_sales", awkward_dir).to_pylist()
    for row in sorted(cleaned_rows, key=lambda row: (row["date"], row["id"])):
        rows_by_series[row["store_nbr"], row["item_nbr"]].append(row)
    policy = StockPolicy(lead_time)
    summaries = simulate_inventory(
        spark, awkward_dir, tmp_path, policy, stock
    ).collect()
    assert len(summaries) == len(rows_by_series)
    for row in summaries:
        assert row[2:] == pytest.approx(
            simulate_series_inventory(rows_by_series[row[:2]], lead_time, stock)
        )
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == sum(
        row.n_days for row in summaries
    )


def test_order_arrives_after_two_day_lead_time(spark):
    ledger = (
        build_stock_ledger(make_sales_series(spark, [30.0, 30.0, 30.0, 30.0]))
        .orderBy("date")
        .collect()
    )
    assert [row[2:] for row in ledger] == [
        (day(0), 0, 0, 30, 0, 20),
        (day(1), 0, 72, 20, 10, 0),
        (day(2), 0, 20, 0, 30, 0),
        (day(3), 72, 0, 30, 0, 42),
    ]
    with pytest.raises(ValueError, match="whole days"):
        build_stock_ledger(
            make_sales_series(spark, []), StockPolicy(lead_time_days=1.5)
        )


def test_forecast_audit_classifies_all_outcomes(spark):
    correction_df = make_sales_series(spark, [8.0]).selectExpr(
        "id + 9", "* EXCEPT (id)"
    )
    sales_df = make_sales_series(spark, [1.0, 3.0, None]).union(correction_df)
    cases = [
        (0, 5.0, RESTOCK),
        (0, 7.5, SAFE),
        (1, 3.0, RESTOCK),
        (1, 9.0, SAFE),
        (2, 0.0, SAFE),
    ]
    forecasts_df = create_small_df(
        spark,
        [
            (index, 1, 1, day(offset), 6, *rest)
            for index, (offset, *rest) in enumerate(cases)
        ],
        "request_id bigint, store_nbr bigint, item_nbr bigint, date date, predicted_demand bigint, "
        "current_inventory double, status string",
    )
    profiles_df = create_small_df(
        spark, [(1, 1, 2.0)], "store_nbr bigint, item_nbr bigint, lag_1 double"
    )
    audit_df = evaluate_forecasts(forecasts_df, profiles_df, sales_df, next_date=day(1))
    assert [(row.horizon_days, *row[-5:]) for row in sorted(audit_df.collect())] == [
        (0, 8, -2, -6, 3, "caught"),
        (0, 8, -2, -6, 0.5, "missed"),
        (1, 3, 3, -1, 0, "warned_only"),
        (1, 3, 3, -1, 0, "quiet"),
        (2, None, None, None, None, "unknown"),
    ]
    assert sorted(summarize_by_horizon(audit_df).collect()) == [
        (0, 2, 6, 0, 1, 1, 0, 0),
        (1, 3, 1, 0, 0, 0, 1, 1),
        (2, None, None, 1, 0, 0, 0, 0),
    ]
