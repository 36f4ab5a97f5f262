"""Sales cleaning, deduplication and table-level aggregates."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnan, lit, max_by, when

from shelfcast.columns import ROW_KEY, SALES_COLUMNS, SERIES_KEY
from shelfcast.functions.numeric import to_flag, nan_to_null, fill_null
from shelfcast.operators.medians import exact_medians
from shelfcast.operators.ordering import Ranking
from shelfcast.operators.segments import BY_DATE, Segments
from shelfcast.session import compute_num_tasks

# Rows per task for a high-cardinality aggregation, with roughly one group per row.
MIN_GROUPED_ROWS = 10_000
MAX_GROUPED_ROWS = 1_000_000


def clean_sales(sales: DataFrame) -> DataFrame:
    """Clamp net returns to zero and default null promotions to false; missing units stay null."""
    units = col("unit_sales")
    return sales.withColumns(
        {
            "unit_sales": when(units <= 0, 0.0).otherwise(nan_to_null(units)),
            "onpromotion": fill_null("onpromotion", False),
        }
    )


def filter_known_sales(sales: DataFrame) -> DataFrame:
    """Return cleaned sales without null or NaN units; the linear models use only these rows."""
    return clean_sales(
        sales.filter(col("unit_sales").isNotNull() & ~isnan("unit_sales"))
    )


def promo_flag() -> Column:
    """Return ``onpromotion`` as 1 or 0."""
    return to_flag(col("onpromotion"))


def median_units(sales: DataFrame) -> float | None:
    """Return the exact median of the cleaned units, the fallback for series with no history."""
    return exact_medians(clean_sales(sales), ["unit_sales"])["unit_sales"]


def get_latest_date(rows: DataFrame) -> dt.date | None:
    """Return the latest ``date`` of a table, or None if it is empty."""
    return rows.agg(F.max("date")).first()[0]


def next_date(rows: DataFrame) -> dt.date | None:
    """Return the day after the latest ``date`` of a table, or None if it is empty."""
    return rows.agg(date_add(F.max("date"), 1)).first()[0]


def take_first_rows(sales: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows by arrival order, numbered by ``row_position``."""
    return Ranking(sales, ["id"]).head(count)


def limit_by_id(sales: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows by arrival order, using an ``id`` filter that is pushed down."""
    ranking = Ranking(sales, ["id"])
    if not 0 < count < ranking.total:
        return sales.filter(lit(count > 0))
    return sales.filter(col("id") <= ranking.key_at(count).id)


def deduplicate_daily_sales(sales: DataFrame) -> DataFrame:
    """Keep the last row to arrive per date, store and item, flagging restated units.

    Most groups have a single row, so the data is repartitioned into tasks of bounded size before
    aggregating. Skewed series are aggregated separately, without this repartition.
    """
    sales, n_rows = clean_sales(sales), sales.count()
    segments = Segments(sales.dropna(subset=ROW_KEY), BY_DATE)
    num_tasks = compute_num_tasks(
        sales.sparkSession, n_rows, MIN_GROUPED_ROWS, MAX_GROUPED_ROWS
    )
    unskewed = segments.in_short_series(sales) if segments.long_series else sales
    latest = _aggregate_latest_versions(
        unskewed.repartition(num_tasks, "date", *SERIES_KEY)
    )
    if segments.long_series:
        return latest.unionByName(
            _aggregate_latest_versions(segments.in_long_series(sales))
        )
    return latest


def _aggregate_latest_versions(sales: DataFrame) -> DataFrame:
    version_count = F.count("*")
    non_null_count = F.count("unit_sales")
    units_differ = (non_null_count < version_count) | (
        F.min("unit_sales") != F.max("unit_sales")
    )
    return (
        sales.groupBy("date", *SERIES_KEY)
        .agg(
            F.max("id").alias("id"),
            max_by("unit_sales", "id").alias("unit_sales"),
            max_by("onpromotion", "id").alias("onpromotion"),
            version_count.alias("n_versions"),
            ((non_null_count > 0) & units_differ).alias("restated"),
        )
        .select(*SALES_COLUMNS, "n_versions", "restated")
    )
