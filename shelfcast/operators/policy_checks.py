"""Backtests of the fixed stock policy against actual sales."""

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    floor,
    least,
    length,
    lit,
    when,
)

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.numeric import exceeds, to_flag, fill_null, round_to_units
from shelfcast.functions.stock import DEFAULT_POLICY, StockPolicy
from shelfcast.operators.enrich import with_family
from shelfcast.operators.profiles import compute_demand_statistics
from shelfcast.operators.replenishment import demand_range, with_stock_levels
from shelfcast.operators.sales import filter_known_sales

TEST_PERIODS = 14


def compute_service_levels(
    sales: DataFrame,
    products: DataFrame,
    last_date: dt.date | None,
    n_periods: int = TEST_PERIODS,
    policy: StockPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute, per family, how often the reorder point would have covered lead-time demand.

    The holdout consists of ``n_periods`` lead times ending at ``last_date``. Reorder points are
    computed from sales before the holdout, so series that start later are excluded.
    """
    days_back = datediff(lit(last_date).cast("date"), "date")
    period_sales = sales.withColumn(
        "period", floor(days_back / math.ceil(policy.lead_time_days))
    )
    stock_levels = with_stock_levels(
        compute_demand_statistics(period_sales.filter(col("period") >= n_periods)),
        policy,
    )
    holdout_demand = (
        filter_known_sales(period_sales.filter(col("period") < n_periods))
        .groupBy(*SERIES_KEY, "period")
        .agg(F.sum("unit_sales").alias("units"))
    )
    units = col("units")
    reorder_point = col("reorder_point")
    shortage = when(exceeds(units, reorder_point), units - reorder_point)
    series_shortages = (
        stock_levels.join(holdout_demand, SERIES_KEY, "left")
        .groupBy(SERIES_KEY)
        .agg(
            count(shortage).alias("short_periods"), F.sum(shortage).alias("short_units")
        )
    )
    return (
        with_family(series_shortages, products)
        .groupBy("family")
        .agg(
            count("*").alias("n_series"),
            F.sum("short_periods").alias("short_periods"),
            fill_null(F.sum("short_units"), 0.0).alias("short_units"),
            (1 - avg("short_periods") / n_periods).alias("service_level"),
        )
    )


def compute_interval_coverage(df: DataFrame, forecast: str) -> DataFrame:
    """Compute the share of actuals below, within and above the demand range, per forecast bucket.

    ``demand_from`` is the lower bound of an order-of-magnitude bucket: 0, 1, 10, 100 and so on.
    """
    actual = col("unit_sales")
    predicted = col("predicted_demand")
    is_below = actual < col("demand_range_low")
    is_above = actual > col("demand_range_high")
    bucket = least(F.pow(10, length(predicted) - 1).cast("bigint"), predicted)
    return (
        df.filter(actual.isNotNull())
        .withColumn("predicted_demand", round_to_units(col(forecast)))
        .withColumns(demand_range(predicted))
        .groupBy(bucket.alias("demand_from"))
        .agg(
            count("*").alias("n_rows"),
            avg(to_flag(is_below)).alias("share_below"),
            avg(to_flag(~is_below & ~is_above)).alias("share_within"),
            avg(to_flag(is_above)).alias("share_above"),
        )
    )
