"""Lag features, rolling statistics and the stock-pressure label for each sales series.

Window frames are row-based, not date-based, and exclude the current row. They produce raw
``past_*`` statistics, which are null when there is too little history. Each of the three feature
sets then imputes those nulls with its own expressions.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    last,
    lead,
    row_number,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from shelfcast.columns import LABEL_COLUMN, LAGS, ROLLING_MEAN_WINDOWS
from shelfcast.functions.numeric import fill_null
from shelfcast.functions.stock import pressure_label
from shelfcast.operators.memory import WEEKDAY_TOTALS, Timeline
from shelfcast.operators.sales import clean_sales, filter_known_sales, median_units
from shelfcast.operators.segments import BY_ARRIVAL, BY_DATE, SEGMENT_KEY, Segments
from shelfcast.session import run_in_parallel

STD_WINDOW = 7
# Avoids division by zero in the momentum ratio after a week without sales.
MOMENTUM_OFFSET = 1e-5

FeatureExprs = dict[str, Column]


def tree_history_exprs(median: float | None) -> FeatureExprs:
    """Return the tree model's history features, imputing lags and means with the global median.

    A rolling mean or standard deviation requires at least two values.
    """
    lags = {f"lag_{lag}": fill_null(f"past_lag_{lag}", median) for lag in LAGS}
    means = {
        f"rolling_mean_{size}": fill_null(_mean_with_min_periods(size), median)
        for size in ROLLING_MEAN_WINDOWS
    }
    return _with_trend_exprs(
        lags | means | {"rolling_std_7": fill_null("past_sample_std", 0.0)}
    )


def online_history_exprs() -> FeatureExprs:
    """Return the online model's history features.

    Missing lags fall back to the most recent value. All features are 0 when there is no history.
    """
    last_value = fill_null("past_lag_1", 0.0)
    lags = {f"lag_{lag}": coalesce(f"past_lag_{lag}", last_value) for lag in LAGS}
    means = {
        f"rolling_mean_{size}": fill_null(f"past_mean_{size}", 0.0)
        for size in ROLLING_MEAN_WINDOWS
    }
    return _with_trend_exprs(
        lags | means | {"rolling_std_7": fill_null("past_population_std", 0.0)}
    )


def basic_history_exprs(median: float | None) -> FeatureExprs:
    """Return the basic history features. Lags fall back to the median and the mean to ``lag_1``."""
    lags = {f"lag_{lag}": fill_null(f"past_lag_{lag}", median) for lag in (1, 7)}
    return lags | {
        "rolling_mean_7": coalesce(_mean_with_min_periods(7), lags["lag_1"]),
        "rolling_std_7": fill_null("past_sample_std", 0.0),
    }


def _mean_with_min_periods(window_size: int) -> Column:
    return when(col(f"past_count_{window_size}") >= 2, col(f"past_mean_{window_size}"))


def _with_trend_exprs(feature_exprs: FeatureExprs) -> FeatureExprs:
    weekly_mean = feature_exprs["rolling_mean_7"]
    return feature_exprs | {
        "diff_lag_1_7": fill_null(col("past_lag_1") - col("past_lag_7"), 0.0),
        "weekday_avg_sales": coalesce("past_weekday_mean", weekly_mean),
        "relative_momentum": feature_exprs["lag_1"] / (weekly_mean + MOMENTUM_OFFSET),
    }


def build_date_timeline(
    sales: DataFrame, median: float | None = None
) -> tuple[Timeline, float | None]:
    """Return a date-ordered timeline of cleaned sales and the median units (computed if omitted)."""
    segments, median = run_in_parallel(
        sales.sparkSession,
        lambda: Segments(clean_sales(sales), BY_DATE),
        lambda: median_units(sales) if median is None else median,
    )
    return Timeline(segments), median


def tree_history(sales: DataFrame, median: float | None = None) -> DataFrame:
    """Add history features in date order. Rows with null units still occupy a window position."""
    timeline, median = build_date_timeline(sales, median)
    return with_history(timeline, tree_history_exprs(median))


def build_basic_history(sales: DataFrame, median: float | None = None) -> DataFrame:
    """Add the four history columns of the basic feature set, in the same way as ``tree_history``."""
    timeline, median = build_date_timeline(sales, median)
    return with_history(timeline, basic_history_exprs(median))


def build_arrival_timeline(sales: DataFrame) -> Timeline:
    """Return an arrival-ordered timeline of the rows with non-null units."""
    return Timeline(Segments(filter_known_sales(sales), BY_ARRIVAL))


def online_history(sales: DataFrame, by_item: bool = False) -> DataFrame:
    """Return rows with non-null units and their history features in arrival order, not date order."""
    return with_history(build_arrival_timeline(sales), online_history_exprs(), by_item)


def with_history(
    timeline: Timeline, feature_exprs: FeatureExprs, by_item: bool = False
) -> DataFrame:
    """Add the ``feature_exprs`` columns, the label, ``previous_risk`` and the ``earlier_rows`` count.

    ``ends_segment`` flags the last row of each segment, which includes the last row of each series.

    All windows share one shuffle of the narrow sales rows, and unused windows are pruned.
    With ``by_item``, that shuffle partitions by item, unless an item is too large for one task.
    A later join to a products table too large to broadcast then avoids shuffling and sorting the
    wide rows.
    """
    partitioned_df = timeline.segments.dealt(timeline.rows(), by_item)
    series_window = Window.partitionBy(*SEGMENT_KEY).orderBy(*timeline.order())
    weekday_window = Window.partitionBy(*SEGMENT_KEY, "weekday").orderBy(
        *timeline.order()
    )
    label = pressure_label(
        col("unit_sales"), col("rolling_mean_7"), col("rolling_std_7")
    )
    is_last = lead("age").over(series_window).isNull()
    sales_columns = [
        name for name in timeline.segments.rows.columns if name != "segment"
    ]
    return (
        partitioned_df.withColumns(
            _history_window_exprs(series_window, weekday_window)
            | {"ends_segment": is_last}
        )
        .withColumns(feature_exprs)
        .withColumn(LABEL_COLUMN, label)
        .withColumn("previous_risk", F.lag(LABEL_COLUMN, 1, 0).over(series_window))
        .filter(col("age") == 0)
        .select(
            *sales_columns,
            *feature_exprs,
            LABEL_COLUMN,
            "previous_risk",
            "earlier_rows",
            "ends_segment",
        )
    )


def with_reverse_row_index(timeline: Timeline) -> DataFrame:
    """Add the columns ``last_row_agg_exprs`` needs, using one sort and no sliding window.

    ``rows_back`` is 0 for the last row of a series. It is null outside the last segment, whose
    placeholder rows already represent the earlier segments.
    """
    ordered_window = Window.partitionBy(*SEGMENT_KEY).orderBy(*timeline.order())
    full_frame = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reverse_index = count("*").over(full_frame) - row_number().over(ordered_window)
    return timeline.segments.dealt(timeline.rows()).withColumns(
        {
            "rows_back": when(timeline.segments.is_last(), reverse_index),
            "last_weekday": last("weekday").over(full_frame),
        }
    )


def last_row_agg_exprs() -> dict[str, Column]:
    """Return aggregate expressions for the ``date`` and ``past_*`` values of a series' last row.

    The input must come from ``with_reverse_row_index``.
    """
    units = col("unit_sales")
    rows_back = col("rows_back")
    recent_units = {
        size: when(rows_back.between(1, size), units)
        for size in (*ROLLING_MEAN_WINDOWS, STD_WINDOW)
    }
    statistics = {
        f"past_lag_{lag}": F.max(when(rows_back == lag, units)) for lag in LAGS
    }
    statistics |= {
        f"past_mean_{size}": avg(recent_units[size]) for size in ROLLING_MEAN_WINDOWS
    }
    is_same_weekday = (rows_back > 0) & col("weekday").eqNullSafe(col("last_weekday"))
    weekday_totals = (
        F.sum(when(is_same_weekday, col(name))) for name in WEEKDAY_TOTALS
    )
    return statistics | {
        "past_population_std": stddev_pop(recent_units[STD_WINDOW]),
        "past_weekday_mean": try_divide(*weekday_totals),
        "date": F.max(when(rows_back == 0, col("date"))),
    }


def _history_window_exprs(
    series_window: WindowSpec, weekday_window: WindowSpec
) -> dict[str, Column]:
    units = col("unit_sales")
    statistics = {
        f"past_lag_{lag}": F.lag(units, lag).over(series_window) for lag in LAGS
    }
    for size in ROLLING_MEAN_WINDOWS:
        frame = series_window.rowsBetween(-size, -1)
        statistics[f"past_mean_{size}"] = avg(units).over(frame)
        statistics[f"past_count_{size}"] = count(units).over(frame)
    std_frame = series_window.rowsBetween(-STD_WINDOW, -1)
    preceding_frame = series_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_weekday_frame = weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    return statistics | {
        "past_sample_std": stddev_samp(units).over(std_frame),
        "past_population_std": stddev_pop(units).over(std_frame),
        "past_weekday_mean": try_divide(
            F.sum("weekday_units").over(preceding_weekday_frame),
            F.sum("weekday_rows").over(preceding_weekday_frame),
        ),
        "earlier_rows": fill_null(F.sum("n_rows").over(preceding_frame), 0),
    }
