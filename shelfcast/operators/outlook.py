"""Recursive multi-step forecasts, where each day's forecast is fed back as history.

Each series is first aggregated to one fixed-size row. Every forecast step is then a projection of
that row, so a longer horizon adds no shuffles.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    array_repeat,
    col,
    collect_list,
    date_add,
    desc,
    get,
    inline,
    lit,
    posexplode,
    reverse,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from shelfcast.columns import HOLIDAY_COLUMNS, LAGS, ROLLING_MEAN_WINDOWS, SERIES_KEY
from shelfcast.functions.numeric import array_sum
from shelfcast.operators.daily import daily_holidays
from shelfcast.operators.features import with_date_features
from shelfcast.operators.history import STD_WINDOW, FeatureExprs
from shelfcast.operators.sales import filter_known_sales, get_latest_date
from shelfcast.operators.segments import BY_DATE

HORIZON_DAYS = 7
ROLLING_MEAN_WINDOW = 7


def forecast_with_rolling_mean(
    sales: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each day as the mean of the series' last seven values, including earlier forecasts."""
    # Spark also applies this per-series limit before the shuffle, so long series do not cause skew.
    recency_window = Window.partitionBy(*reversed(SERIES_KEY)).orderBy(
        *map(desc, BY_DATE)
    )
    recent_df = (
        filter_known_sales(sales)
        .withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= ROLLING_MEAN_WINDOW)
        .groupBy(SERIES_KEY)
        .agg(sort_array(collect_list(struct("age", "unit_sales"))).alias("recent"))
    )
    extended_history = aggregate(
        sequence(lit(1), lit(horizon_days)),
        col("recent.unit_sales").cast("array<double>"),
        lambda acc, _: array_prepend(
            acc, _array_mean(F.slice(acc, 1, ROLLING_MEAN_WINDOW))
        ),
    )
    step = col("index") + 1
    return (
        recent_df.withColumn(
            "forecasts", reverse(F.slice(extended_history, 1, horizon_days))
        )
        .select(
            *SERIES_KEY, "forecasts", posexplode("forecasts").alias("index", "forecast")
        )
        .select(
            *SERIES_KEY,
            step.alias("step"),
            date_add(lit(get_latest_date(sales)).cast("date"), step).alias("date"),
            "forecast",
            array_sum(F.slice("forecasts", 1, step)).alias("cumulative_forecast"),
        )
    )


def forecast_with_model(
    state_df: DataFrame,
    feature_exprs: FeatureExprs,
    predict: Callable[[DataFrame], DataFrame],
    holiday_events: DataFrame,
    last_date: dt.date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each series recursively for ``horizon_days`` with ``predict``, assuming no promotions.

    ``state_df`` holds each series' state and static features.
    """
    dates = [last_date + dt.timedelta(days=step) for step in range(1, horizon_days + 1)]
    holidays_df = daily_holidays(holiday_events).filter(col("date").isin(dates))
    holidays_by_date = {row.date: row.asDict() for row in holidays_df.collect()}
    columns = state_df.columns
    for step, date in enumerate(dates, start=1):
        day_exprs = {
            name: lit(holidays_by_date.get(date, {}).get(name, 0))
            for name in HOLIDAY_COLUMNS
        }
        day_exprs |= {"step": lit(step), "date": lit(date), "onpromotion": lit(False)}
        history_df = state_df.withColumns(
            day_exprs | _statistics_from_state(date.weekday())
        )
        scored_df = predict(with_date_features(history_df).withColumns(feature_exprs))
        result = struct("step", "date", "lag_1", "lag_7", "rolling_mean_7", "forecast")
        columns = [*columns, f"day_{step}"]
        state_df = scored_df.withColumns(
            {columns[-1]: result, **_state_update_exprs(date.weekday())}
        ).select(columns)
    return state_df.select(*SERIES_KEY, inline(array(*columns[-horizon_days:])))


def _array_mean(values: Column) -> Column:
    return try_divide(array_sum(values), F.size(values))


def _statistics_from_state(weekday: int) -> dict[str, Column]:
    """Derive the next row's ``past_*`` statistics from the series state, given that row's ``weekday``."""
    statistics = {f"past_lag_{lag}": get("recent", lag - 1) for lag in LAGS}
    non_null_units = {
        size: array_compact(F.slice("recent", 1, size)) for size in ROLLING_MEAN_WINDOWS
    }
    for size, units in non_null_units.items():
        statistics |= {
            f"past_mean_{size}": _array_mean(units),
            f"past_count_{size}": F.size(units),
        }
    week_units = non_null_units[STD_WINDOW]
    repeated_mean = array_repeat(_array_mean(week_units), F.size(week_units))
    sum_squares = array_sum(
        zip_with(week_units, repeated_mean, lambda units, mean: (units - mean) ** 2)
    )
    return statistics | {
        "past_sample_std": when(
            F.size(week_units) > 1, sqrt(sum_squares / (F.size(week_units) - 1))
        ),
        "past_weekday_mean": try_divide(
            get("weekday_units", weekday), get("weekday_rows", weekday)
        ),
    }


def _state_update_exprs(weekday: int) -> dict[str, Column]:
    """Return expressions that update the state, treating ``forecast`` as units sold on ``weekday``."""

    def increment_weekday_total(totals_column: str, amount: Column) -> Column:
        return transform(
            totals_column,
            lambda total, day: zeroifnull(total)
            + when(day == weekday, amount).otherwise(0),
        )

    return {
        "recent": array_prepend("recent", col("forecast")),
        "weekday_units": increment_weekday_total("weekday_units", col("forecast")),
        "weekday_rows": increment_weekday_total("weekday_rows", lit(1)),
    }
