"""Evaluation of forecasts against actual sales."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, datediff, lit, max_by, when

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.stock import RESTOCK
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.reshape import alias_columns

OUTCOMES = UNKNOWN, CAUGHT, MISSED, WARNED_ONLY, QUIET = (
    "unknown",
    "caught",
    "missed",
    "warned_only",
    "quiet",
)


def evaluate_forecasts(
    forecasts: DataFrame, profiles: DataFrame, sales: DataFrame, next_date: dt.date
) -> DataFrame:
    """Return each forecast with its actual units, error, naive (lag-1) error and outcome.

    The outcome compares the restock warning with the actual shortage: ``caught`` (true positive),
    ``missed`` (false negative), ``warned_only`` (false positive), ``quiet`` (true negative), or
    ``unknown`` if actual units are missing. Actuals come from the last row to arrive per series and
    date in the cleaned ``sales``. ``next_date`` corresponds to a horizon of one day.
    """
    join_keys = [*SERIES_KEY, "date"]
    min_date, max_date = map(lit, forecasts.agg(F.min("date"), F.max("date")).first())
    grouped_sales = sales.filter(col("date").between(min_date, max_date)).groupBy(
        join_keys
    )
    actuals = grouped_sales.agg(max_by("unit_sales", "id").alias("actual_units"))
    joined = join_lookup(
        join_lookup(forecasts, actuals, join_keys),
        profiles.select(*SERIES_KEY, "lag_1"),
        SERIES_KEY,
    )

    actual = col("actual_units")
    has_warning = col("status") == RESTOCK
    excess_demand = actual - col("current_inventory")
    outcome = (
        when(actual.isNull(), UNKNOWN)
        .when((excess_demand > 0) & has_warning, CAUGHT)
        .when(excess_demand > 0, MISSED)
        .when(has_warning, WARNED_ONLY)
        .otherwise(QUIET)
    )
    metrics = {
        "forecast_error": col("predicted_demand") - actual,
        "naive_error": col("lag_1") - actual,
        "shortage_units": when(excess_demand < 0, 0.0).otherwise(excess_demand),
        "outcome": outcome,
    }
    horizon = (datediff("date", lit(next_date)) + 1).alias("horizon_days")
    forecast_cols = ["current_inventory", "predicted_demand", "status"]
    return joined.select(
        "request_id",
        *join_keys,
        horizon,
        *forecast_cols,
        actual,
        *alias_columns(metrics),
    )


def summarize_by_horizon(evaluations: DataFrame) -> DataFrame:
    """Compute the forecast MAE, naive baseline MAE and outcome counts per horizon."""
    return evaluations.groupBy("horizon_days").agg(
        *(
            avg(F.abs(f"{name}_error")).alias(f"{name}_mae")
            for name in ("forecast", "naive")
        ),
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES),
    )
