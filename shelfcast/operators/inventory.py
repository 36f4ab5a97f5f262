"""Daily inventory simulation of the replenishment policy over historical sales.

Sales are first aggregated to one row per series and day, so the size of a series is bounded by its
date range rather than its row count. Only the stock level, which depends on the previous day, is
computed iteratively in NumPy, vectorized across a batch of series.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    arrow_udf,
    avg,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    desc,
    first,
    flatten,
    last,
    lead,
    lit,
    posexplode,
    reverse,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.numeric import array_sum, clip_lower, fill_null
from shelfcast.functions.stock import DEFAULT_POLICY, StockPolicy
from shelfcast.operators.reshape import alias_columns
from shelfcast.operators.sales import clean_sales, filter_known_sales

STARTING_STOCK = 50.0
# Number of most recent sales rows averaged to estimate demand.
RECENT_SALES_WINDOW = 7
# A day counts as a stockout when lost units exceed this tolerance.
LOST_UNITS_TOLERANCE = 1e-6

_MOVEMENT_COLUMNS = [
    "arrived_units",
    "ordered_units",
    "sold_units",
    "lost_units",
    "closing_stock",
]


def build_stock_ledger(
    sales: DataFrame,
    policy: StockPolicy = DEFAULT_POLICY,
    starting_stock: float = STARTING_STOCK,
) -> DataFrame:
    """Simulate daily units received, ordered, sold and lost from each series' first sale to its last.

    Each day starts by receiving the order placed one lead time earlier. A new order then raises
    the inventory position (on hand plus on order) to the reorder point plus the recent mean, both
    computed from earlier days only. Unmet demand is lost. Quantities are not rounded.
    """
    lead_time = int(policy.lead_time_days)
    if lead_time != policy.lead_time_days or lead_time < 1:
        raise ValueError("A replay needs a lead time of one or more whole days")

    def simulate_movements(demands: pa.Array, targets: pa.Array) -> pa.Array:
        lengths = demands.value_lengths().to_numpy()
        end_offsets = np.cumsum(lengths)
        demand = demands.flatten().to_numpy()
        target = targets.flatten().to_numpy()
        ledger = arrived, ordered, sold, lost, closing = np.zeros(
            (len(_MOVEMENT_COLUMNS), len(demand))
        )
        for day in range(lengths.max()):
            indices = (end_offsets - lengths)[lengths > day] + day
            arrived[indices] = ordered[indices - lead_time] if day >= lead_time else 0
            on_hand = arrived[indices] + (
                closing[indices - 1] if day else starting_stock
            )
            on_order = sum(
                ordered[indices - lag] for lag in range(1, min(lead_time, day + 1))
            )
            ordered[indices] = np.maximum(target[indices] - on_hand - on_order, 0)
            sold[indices] = np.minimum(on_hand, demand[indices])
            lost[indices], closing[indices] = (
                demand[indices] - sold[indices],
                on_hand - sold[indices],
            )
        daily_movements = pa.StructArray.from_arrays(list(ledger), _MOVEMENT_COLUMNS)
        return pa.ListArray.from_arrays(
            pa.array([0, *end_offsets], pa.int32()), daily_movements
        )

    fields = ", ".join(f"{name}: double" for name in _MOVEMENT_COLUMNS)
    movements = arrow_udf(simulate_movements, f"array<struct<{fields}>>")(
        "demands", "targets"
    )
    daily_df = _build_daily_arrays(sales, policy).select(
        *SERIES_KEY, "first_date", posexplode(movements)
    )
    return daily_df.select(
        *SERIES_KEY, date_add("first_date", "pos").alias("date"), "col.*"
    )


def summarize_ledger(ledger: DataFrame) -> DataFrame:
    """Compute the simulated days, unit totals, stockout days, mean stock and fill rate per series."""
    total_demand = F.sum(col("sold_units") + col("lost_units"))
    total_lost = F.sum("lost_units")
    agg_exprs = {
        "n_days": F.count("*").cast("int"),
        "demand_units": total_demand,
        "ordered_units": F.sum("ordered_units"),
        "lost_units": total_lost,
        "stockout_days": count_if(col("lost_units") > LOST_UNITS_TOLERANCE).cast("int"),
        "mean_stock": avg("closing_stock"),
        "fill_rate": 1 - try_divide(total_lost, total_demand),
    }
    return ledger.groupBy(SERIES_KEY).agg(*alias_columns(agg_exprs))


def _aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate units per series and date: count, sum, sum of squared deviations and latest values."""
    daily_key = [*SERIES_KEY, "date"]
    count = F.count("unit_sales")
    agg_exprs = {
        "n": count,
        "demand": fill_null(F.sum("unit_sales"), 0.0),
        "spread": var_pop("unit_sales") * count,
    }
    recency_rank = row_number().over(Window.partitionBy(*daily_key).orderBy(desc("id")))
    latest_df = (
        filter_known_sales(sales)
        .withColumn("back", recency_rank)
        .filter(col("back") <= RECENT_SALES_WINDOW)
    )
    recent_units = sort_array(collect_list(struct("back", "unit_sales")))["unit_sales"]
    recent_df = latest_df.groupBy(daily_key).agg(recent_units.alias("tail"))
    return (
        clean_sales(sales)
        .groupBy(daily_key)
        .agg(*alias_columns(agg_exprs))
        .join(recent_df, daily_key, "left")
    )


def _build_daily_arrays(sales: DataFrame, policy: StockPolicy) -> DataFrame:
    """Build per-series arrays of daily ``demands`` and stock ``targets``, starting at ``first_date``."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    running_frame = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sales_day_window = Window.partitionBy(*SERIES_KEY, col("n") > 0).orderBy("date")
    recent_arrays = collect_list("tail").over(
        sales_day_window.rowsBetween(1 - RECENT_SALES_WINDOW, 0)
    )
    recent_units = F.slice(flatten(reverse(recent_arrays)), 1, RECENT_SALES_WINDOW)

    # Shift by the first day's mean to avoid catastrophic cancellation on large, low-variance sales.
    day_mean = try_divide("demand", "n")
    offset = col("offset")
    running_count = F.sum("n").over(running_frame)
    sum_squares = F.sum(col("spread") + col("n") * offset**2).over(running_frame)
    squared_deviations = sum_squares - try_divide(
        F.sum(col("n") * offset).over(running_frame) ** 2, running_count
    )
    statistics = {
        "avg_daily_units": fill_null(
            try_divide(F.sum("demand").over(running_frame), running_count), 0.0
        ),
        "demand_std": sqrt(
            clip_lower(try_divide(squared_deviations, running_count - 1), 0.0)
        ),
        "expected": fill_null(
            last("recent_mean", ignorenulls=True).over(running_frame), 0.0
        ),
        "days": fill_null(datediff(lead("date").over(date_window), "date"), 1),
    }
    daily_df = (
        _aggregate_daily_sales(sales)
        .withColumn(
            "recent_mean", try_divide(array_sum(recent_units), size(recent_units))
        )
        .withColumn(
            "offset", day_mean - first(day_mean, ignorenulls=True).over(running_frame)
        )
        .withColumns(statistics)
    )

    # Each sales day's target applies from the following day through the next sales day.
    target = policy.levels()["reorder_point"] + col("expected")
    demands = array_prepend(array_repeat(lit(0.0), col("days") - 1), col("demand"))
    interval_arrays = alias_columns(
        {"demands": demands, "targets": array_repeat(target, col("days"))}
    )
    sorted_intervals = sort_array(collect_list(struct("date", *interval_arrays)))
    first_target = max(
        policy.min_safety_stock, policy.service_factor * policy.min_demand_std
    )
    all_demands = flatten(sorted_intervals["demands"])
    all_targets = array_prepend(
        flatten(sorted_intervals["targets"]), float(first_target)
    )
    return daily_df.groupBy(SERIES_KEY).agg(
        F.min("date").alias("first_date"),
        all_demands.alias("demands"),
        F.slice(all_targets, 1, size(all_demands)).alias("targets"),
    )
