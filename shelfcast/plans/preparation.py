"""Validation and joining of the input tables."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.columns import ENRICHED_COLUMNS, SALES_COLUMNS, SERIES_KEY
from shelfcast.functions.dates import calendar_columns
from shelfcast.operators import catalog, daily, enrich, quality
from shelfcast.operators import sales as sales_rows
from shelfcast.session import run_in_parallel
from shelfcast.sources.folders import resolve_output_path
from shelfcast.sources.formats import InputError, read_csv, write_csv
from shelfcast.sources.tables import (
    DAILY_SALES,
    HOLIDAY_EVENTS,
    OIL_PRICES,
    PRODUCTS,
    RetailTables,
)

log = logging.getLogger(__name__)

TRIAL_ROWS = 300_000


def load_inputs(
    spark: SparkSession, data_dir: str, max_rows: int | None = None
) -> RetailTables:
    """Read the six input tables, raising on duplicate keys in products, stores or oil prices.

    ``max_rows`` limits sales to the first rows in arrival order, for a trial run.
    """
    tables = RetailTables.read(spark, data_dir)
    run_in_parallel(
        spark,
        lambda: _require_unique(tables.products, "item_nbr"),
        lambda: _require_unique(tables.stores, "store_nbr"),
        lambda: _require_unique(tables.oil, "date"),
    )
    if max_rows is None:
        return tables
    return replace(tables, sales=sales_rows.limit_by_id(tables.sales, max_rows))


def _require_unique(df: DataFrame, key: str) -> None:
    if duplicate := df.groupBy(key).count().filter(col("count") > 1).first():
        raise InputError(f"{key} {duplicate[key]} is listed {duplicate['count']} times")


def merge_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Join sales to the five lookup tables and publish as CSV, sorted by date, store and item."""
    path = resolve_output_path(spark, output_dir, "merged_sales")
    merged_df = enrich.merge_tables(
        load_inputs(spark, data_dir, max_rows), ["date", *SERIES_KEY, "id"]
    )
    row_count = write_csv(merged_df, path)
    log.info("Wrote %d merged rows to %s", row_count, path)
    return read_csv(spark, path, merged_df.schema)


def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to the lookup tables, using the online trainer's defaults for unmatched keys."""
    tables = RetailTables.read(spark, data_dir)
    return enrich.enrich_online(sales_rows.clean_sales(tables.sales), tables).select(
        ENRICHED_COLUMNS
    )


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicate keys and unmatched join keys that the merge would hide."""
    return quality.run_input_checks(RetailTables.read(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the length, date gaps and staleness of each series."""
    return quality.compute_series_coverage(DAILY_SALES.read(spark, data_dir))


def latest_sales_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent and restated sales, keeping the latest row per date, store and item."""
    return sales_rows.deduplicate_daily_sales(DAILY_SALES.read(spark, data_dir))


def first_sales_rows(
    spark: SparkSession, data_dir: str, count: int = TRIAL_ROWS
) -> DataFrame:
    """Return the first ``count`` sales by arrival, cleaned and numbered as in a trial run."""
    first_rows_df = sales_rows.take_first_rows(DAILY_SALES.read(spark, data_dir), count)
    return sales_rows.clean_sales(first_rows_df).select("row_position", *SALES_COLUMNS)


def median_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, non-null count and exact median of unit sales."""
    sales = DAILY_SALES.read(spark, data_dir)
    return sales_rows.clean_sales(sales).agg(
        F.count("*").alias("n_rows"),
        F.count("unit_sales").alias("n_values"),
        lit(sales_rows.median_units(sales)).cast("double").alias("median_units"),
    )


def daily_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event calendar to one row of holiday features per date."""
    return daily.daily_holidays(HOLIDAY_EVENTS.read(spark, data_dir))


def oil_prices_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing oil prices and backward-fill any leading gap."""
    return daily.fill_oil_prices(OIL_PRICES.read(spark, data_dir))


def oil_by_sales_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oil price that the merge uses for each sales date, and the price's source date."""
    sales = DAILY_SALES.read(spark, data_dir)
    oil = OIL_PRICES.read(spark, data_dir)
    return daily.fill_oil_prices_on_sales_dates(sales, oil)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features for every sales date."""
    dates_df = DAILY_SALES.read(spark, data_dir).select("date").distinct()
    return dates_df.withColumns(calendar_columns())


def store_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items available for planning in each store."""
    return catalog.store_assortment(DAILY_SALES.read(spark, data_dir))


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product family and display label of every item with sales."""
    return catalog.item_catalog(
        DAILY_SALES.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )
