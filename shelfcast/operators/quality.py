"""Input data quality checks: values the merge would impute or ignore, and series completeness."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lag, lit

from shelfcast.columns import LAGS, SERIES_KEY
from shelfcast.functions.numeric import nan_to_null, fill_null
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.reshape import alias_columns, explode_entries
from shelfcast.operators.sales import get_latest_date
from shelfcast.sources.tables import RetailTables


def run_input_checks(tables: RetailTables) -> DataFrame:
    """Run all input checks and return one row per check with its checked and flagged row counts."""
    duplicate_count = count("*") - 1
    oil_checks = {"oil_null_price": _count_missing("dcoilwtico")}
    traffic_checks = {
        "traffic_null_count": _count_missing("transactions"),
        "traffic_repeated_key": duplicate_count,
    }
    holiday_checks = {"holiday_repeated_row": duplicate_count}
    reports = [
        _run_sales_checks(tables),
        _summarize_checks(
            _aggregate_checks_by_key(tables.oil, ["date"], oil_checks), oil_checks
        ),
        _summarize_checks(
            _aggregate_checks_by_key(
                tables.traffic, ["date", "store_nbr"], traffic_checks
            ),
            traffic_checks,
        ),
        _summarize_checks(
            _aggregate_checks_by_key(
                tables.holidays, tables.holidays.columns, holiday_checks
            ),
            holiday_checks,
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _run_sales_checks(tables: RetailTables) -> DataFrame:
    """Run all sales checks in a single pass, aggregating by date, store and item."""
    count_checks = {
        "sales_null_units": _count_missing("unit_sales"),
        "sales_negative_units": count_if(col("unit_sales") < 0),
        "sales_null_promotion": count_if(col("onpromotion").isNull()),
        "sales_repeated_key": count("*") - 1,
    }
    lookup_checks = {
        "sales_unknown_item": tables.products.select("item_nbr"),
        "sales_unknown_store": tables.stores.select("store_nbr"),
        "sales_no_traffic": tables.traffic.select("date", "store_nbr"),
        "sales_no_oil": tables.oil.select("date"),
    }
    per_key = _aggregate_checks_by_key(
        tables.sales, ["date", *SERIES_KEY], count_checks
    )
    for check, lookup in lookup_checks.items():
        # A key found in the lookup table has no failures; otherwise all of its rows fail.
        joined = join_lookup(
            per_key, lookup.distinct().withColumn(check, lit(0)), lookup.columns
        )
        per_key = joined.withColumn(check, coalesce(check, "n_rows"))
    return _summarize_checks(per_key, [*count_checks, *lookup_checks])


def _count_missing(column: str) -> Column:
    return count_if(nan_to_null(column).isNull())


def _aggregate_checks_by_key(
    df: DataFrame, key: list[str], checks: dict[str, Column]
) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias("n_rows"), *alias_columns(checks))


def _summarize_checks(per_key: DataFrame, check_names: Iterable[str]) -> DataFrame:
    """Sum the per-key failure counts into one row per check."""
    rows_checked = fill_null(F.sum("n_rows"), 0)
    totals = {
        name: {"rows_checked": rows_checked, "rows_flagged": fill_null(F.sum(name), 0)}
        for name in check_names
    }
    return per_key.agg(explode_entries("check_name", totals))


def compute_series_coverage(sales: DataFrame) -> DataFrame:
    """Compute each series' length, gaps and staleness, which matter as lags count rows, not days."""
    # Aggregate to one row per date first, so the date range bounds the window partition size.
    daily_counts = sales.groupBy(*SERIES_KEY, "date").agg(count("*").alias("n_rows"))
    previous_date = lag("date").over(Window.partitionBy(*SERIES_KEY).orderBy("date"))
    latest_date = lit(get_latest_date(sales)).cast("date")
    return (
        daily_counts.withColumn(
            "gap", fill_null(datediff("date", previous_date) - 1, 0)
        )
        .groupBy(SERIES_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_dates"),
            F.sum("gap").cast("int").alias("missing_days"),
            F.max("gap").alias("longest_gap_days"),
            datediff(latest_date, F.max("date")).alias("stale_days"),
            (F.sum("n_rows") <= max(LAGS)).alias("cold_start"),
        )
    )
