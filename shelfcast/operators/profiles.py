"""Series profiles: precomputed store-item features for scoring without reading the sales.

A profile holds lifetime statistics and the *input features* of the series' last row. Its lags
therefore exclude the latest sale, and its weekday mean is for the last row's weekday.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from shelfcast.columns import (
    ATTRIBUTE_COLUMNS,
    HISTORY_COLUMNS,
    LIFETIME_STAT_COLUMNS,
    PROFILE_COLUMNS,
    SALES_COLUMNS,
    SERIES_KEY,
)
from shelfcast.functions.numeric import fill_null
from shelfcast.operators.enrich import (
    with_attributes,
    with_filled_oil_price,
    with_online_attributes,
    with_oil_price,
    with_traffic,
)
from shelfcast.operators.history import (
    build_arrival_timeline,
    with_reverse_row_index,
    last_row_agg_exprs,
    online_history_exprs,
    tree_history,
)
from shelfcast.operators.memory import Timeline
from shelfcast.operators.reshape import alias_columns
from shelfcast.operators.sales import clean_sales, promo_flag
from shelfcast.sources.tables import RetailTables


def _demand_agg_exprs(stddev_expr: Column) -> list[Column]:
    return [
        fill_null(avg("unit_sales"), 0.0).alias("avg_daily_units"),
        fill_null(stddev_expr, 0.0).alias("demand_std"),
    ]


def compute_demand_statistics(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the mean and sample standard deviation of units per series, plus ``extra_aggs``."""
    demand_aggs = _demand_agg_exprs(stddev_samp("unit_sales"))
    return clean_sales(sales).groupBy(SERIES_KEY).agg(*demand_aggs, *extra_aggs)


def _summarize_series(
    history: DataFrame, stddev_expr: Column, traffic: DataFrame | None
) -> DataFrame:
    """Aggregate history features to one row per series, reusing the window partitioning."""
    agg_exprs = [
        *(
            max_by(name, "earlier_rows").alias(name)
            for name in ("date", *HISTORY_COLUMNS)
        ),
        *_demand_agg_exprs(stddev_expr),
        avg(promo_flag()).alias("promo_rate"),
        count("*").alias("n_rows"),
    ]
    if traffic is not None:
        history = with_traffic(history, traffic)
        agg_exprs.append(avg("transactions").alias("avg_transactions"))
    return history.groupBy(SERIES_KEY).agg(*agg_exprs)


def build_tree_summaries(
    sales: DataFrame, traffic: DataFrame | None = None, median: float | None = None
) -> DataFrame:
    """Build the tree profile columns derived from sales and, optionally, traffic."""
    return _summarize_series(
        tree_history(sales, median), stddev_samp("unit_sales"), traffic
    )


def build_online_summaries(
    history: DataFrame | Timeline, traffic: DataFrame | None = None
) -> DataFrame:
    """Build the online profile columns derived from sales and, optionally, traffic.

    ``history`` is either a DataFrame with precomputed history features or a ``Timeline``.
    """
    if isinstance(history, Timeline):
        return _summarize_timeline(history, traffic)
    return _summarize_series(history, stddev_pop("unit_sales"), traffic)


def _summarize_timeline(timeline: Timeline, traffic: DataFrame | None) -> DataFrame:
    """Compute each series' lifetime statistics and last-row history features in one aggregation."""
    df = with_reverse_row_index(timeline)
    is_source_row = col("age") == 0
    units = when(is_source_row, col("unit_sales"))
    lifetime_aggs = {
        "avg_daily_units": avg(units),
        "demand_std": stddev_pop(units),
        "promo_rate": avg(when(is_source_row, promo_flag())),
        "n_rows": count_if(is_source_row),
    }
    if traffic is not None:
        df = with_traffic(df, traffic)
        lifetime_aggs["avg_transactions"] = avg(
            when(is_source_row, col("transactions"))
        )
    per_series = df.groupBy(SERIES_KEY).agg(
        *alias_columns(last_row_agg_exprs() | lifetime_aggs)
    )
    non_empty = per_series.filter(col("n_rows") > 0)
    return non_empty.withColumns(online_history_exprs()).select(
        *SERIES_KEY, "date", *HISTORY_COLUMNS, *lifetime_aggs
    )


def build_tree_profiles(tables: RetailTables, median: float | None = None) -> DataFrame:
    """Build one profile per series for the tree scorer, from the latest row by date."""
    summaries = build_tree_summaries(tables.sales, tables.traffic, median)
    enriched = with_filled_oil_price(summaries, tables.sales, tables.oil)
    return with_attributes(enriched, tables.products, tables.stores).select(
        PROFILE_COLUMNS
    )


def build_profiles_from_features(features: DataFrame) -> DataFrame:
    """Like ``build_tree_profiles``, but reuse stored tree features instead of recomputing windows.

    Spark sorts every input row when selecting the latest struct, so candidates are filtered on
    ``ends_segment`` if that column is present.
    """
    series_key = struct(*SERIES_KEY).alias("series")
    candidates = (
        features.filter("ends_segment")
        if "ends_segment" in features.columns
        else features
    )
    latest_inputs = max_by(
        struct(*ATTRIBUTE_COLUMNS, *HISTORY_COLUMNS, "dcoilwtico"), struct("date", "id")
    )
    latest = (
        candidates.groupBy(SERIES_KEY[::-1])
        .agg(latest_inputs.alias("latest"))
        .select(series_key, "latest")
    )
    lifetime_stats = features.groupBy(SERIES_KEY).agg(
        series_key,
        *_demand_agg_exprs(stddev_samp("unit_sales")),
        avg("promo_flag").alias("promo_rate"),
        avg("transactions").alias("avg_transactions"),
    )
    return lifetime_stats.join(latest, "series").select(
        *SERIES_KEY, "latest.*", *LIFETIME_STAT_COLUMNS
    )


def build_online_profiles(tables: RetailTables) -> DataFrame:
    """Build a linear scorer profile per series with known units, from the last row by arrival."""
    return build_online_profiles_with_counts(
        build_arrival_timeline(tables.sales), tables
    ).select(PROFILE_COLUMNS)


def build_online_profiles_from_rows(df: DataFrame, tables: RetailTables) -> DataFrame:
    """Like ``build_online_profiles``, but reuse stored rows that already have history features."""
    history = df.select(*SALES_COLUMNS, *HISTORY_COLUMNS, "earlier_rows")
    return build_online_profiles_with_counts(history, tables).select(PROFILE_COLUMNS)


def build_online_profiles_with_counts(
    history: DataFrame | Timeline, tables: RetailTables
) -> DataFrame:
    """Build online profiles from ``history``, including each series' row count as ``n_rows``."""
    enriched = with_oil_price(
        build_online_summaries(history, tables.traffic), tables.oil
    )
    return with_online_attributes(enriched, tables.products, tables.stores).select(
        *PROFILE_COLUMNS, "n_rows"
    )


def merge_profile_statistics(
    old_profiles: DataFrame, new_profiles: DataFrame
) -> DataFrame:
    """Merge the lifetime statistics of ``old_profiles`` into ``new_profiles``, weighted by ``n_rows``.

    Variances are pooled from means and standard deviations, which avoids the precision loss of a
    running sum of squares.
    """
    mean_columns = ["avg_daily_units", "promo_rate", "avg_transactions"]
    stat_columns = [*mean_columns, "demand_std", "n_rows"]
    stored_stats = old_profiles.select(
        *SERIES_KEY, struct(*stat_columns).alias("earlier")
    )
    old_stats = {name: fill_null(f"earlier.{name}", 0) for name in stat_columns}
    total_rows = old_stats["n_rows"] + col("n_rows")
    old_weight = old_stats["n_rows"] / total_rows
    new_weight = col("n_rows") / total_rows
    variance = (
        old_weight * old_stats["demand_std"] ** 2
        + new_weight * col("demand_std") ** 2
        + old_weight
        * new_weight
        * (old_stats["avg_daily_units"] - col("avg_daily_units")) ** 2
    )
    updates = {
        name: old_weight * old_stats[name] + new_weight * col(name)
        for name in mean_columns
    }
    updates |= {"demand_std": sqrt(variance), "n_rows": total_rows}
    return (
        new_profiles.join(stored_stats, SERIES_KEY, "left")
        .withColumns(updates)
        .select(new_profiles.columns)
    )
