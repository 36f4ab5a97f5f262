"""Enrichment of sales with products, stores, oil prices, traffic and holidays.

Unmatched lookups are handled in two ways. Batch enrichment, used by the tree models, leaves numeric
attributes null and fills oil prices from other dates. Online enrichment, used by the linear models,
depends only on the current row and uses fixed defaults, so it also works on streams.

Products, stores and traffic are unbounded in size, so their joins have no broadcast hint. Spark
broadcasts them when they are small and otherwise uses a shuffle join that splits skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import HOLIDAY_COLUMNS, MERGED_COLUMNS, STRING_COLUMNS
from shelfcast.functions.numeric import nan_to_null, fill_null
from shelfcast.functions.text import fill_unknown
from shelfcast.operators.daily import (
    fill_oil_prices_on_sales_dates,
    daily_holidays,
    fill_oil_prices,
    join_by_date,
)
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.sales import clean_sales, promo_flag
from shelfcast.sources.tables import RetailTables

# Online enrichment defaults for items or stores missing from the dimension tables.
ATTRIBUTE_DEFAULTS = {"class": -1, "perishable": 0, "cluster": -1}


def with_family(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the item's ``family`` ('unknown' if missing), ``class`` and ``perishable``."""
    return df.join(products, "item_nbr", "left").withColumn(
        "family", fill_unknown("family")
    )


def with_attributes(
    df: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the seven item and store attributes. Missing strings become 'unknown'; numbers stay null.

    If ``partition_cols`` is given, rows are range-partitioned after the join with products, the
    only lookup table that is usually too large to broadcast.
    """
    df = df.join(products, "item_nbr", "left")
    if partition_cols:
        df = df.repartitionByRange(*partition_cols)
    df = df.join(stores.withColumnRenamed("type", "store_type"), "store_nbr", "left")
    return df.withColumns({name: fill_unknown(name) for name in STRING_COLUMNS})


def with_online_attributes(
    df: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add the seven item and store attributes, filling nulls with defaults."""
    return with_attributes(df, products, stores).fillna(ATTRIBUTE_DEFAULTS)


def with_traffic(df: DataFrame, traffic: DataFrame) -> DataFrame:
    """Add daily store ``transactions``, 0 if missing. Traffic is deduplicated by taking the max."""
    join_keys = ["date", "store_nbr"]
    daily = traffic.groupBy(join_keys).agg(
        F.max(nan_to_null("transactions")).alias("transactions")
    )
    return join_lookup(df, daily, join_keys).withColumn(
        "transactions", fill_null("transactions", 0.0)
    )


def with_holidays(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add the six holiday features, defaulting to 0 on dates without events."""
    return join_by_date(df, daily_holidays(events)).fillna(0, HOLIDAY_COLUMNS)


def with_filled_oil_price(df: DataFrame, sales: DataFrame, oil: DataFrame) -> DataFrame:
    """Add ``dcoilwtico``, forward- and backward-filled over ``sales`` dates without a quote."""
    return join_by_date(
        df, fill_oil_prices_on_sales_dates(sales, oil).drop("source_date")
    )


def with_oil_price(df: DataFrame, oil: DataFrame) -> DataFrame:
    """Add ``dcoilwtico`` by exact date match, defaulting to 0 for dates not in ``oil``."""
    joined = join_by_date(df, fill_oil_prices(oil).drop("price_date"))
    return joined.withColumn("dcoilwtico", fill_null("dcoilwtico", 0.0))


def enrich_batch(
    df: DataFrame, tables: RetailTables, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add all lookup columns to rows from ``tables.sales`` using the batch enrichment rules."""
    df = with_attributes(df, tables.products, tables.stores, partition_cols)
    df = with_filled_oil_price(
        with_traffic(df, tables.traffic), tables.sales, tables.oil
    )
    return with_holidays(df, tables.holidays)


def enrich_online(df: DataFrame, tables: RetailTables) -> DataFrame:
    """Add ``promo_flag`` and all lookup columns to a table or stream using the online rules."""
    df = with_online_attributes(df, tables.products, tables.stores)
    df = with_oil_price(with_traffic(df, tables.traffic), tables.oil)
    return with_holidays(df, tables.holidays).withColumn("promo_flag", promo_flag())


def merge_tables(tables: RetailTables, sort_cols: Sequence[str] = ()) -> DataFrame:
    """Clean the sales and join all lookup tables, producing one row per sales row.

    The range shuffle for ``sort_cols`` runs early, while rows are narrow. Broadcast joins preserve
    the partitioning, so the final sort needs no additional shuffle.
    """
    merged = enrich_batch(clean_sales(tables.sales), tables, sort_cols).select(
        MERGED_COLUMNS
    )
    return merged.orderBy(*sort_cols) if sort_cols else merged
