"""Catalog of the stores and items available for planning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, sort_array

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.text import item_label
from shelfcast.operators.enrich import with_family


def distinct_series(df: DataFrame) -> DataFrame:
    """Return the distinct store-item pairs in a sales or profile table."""
    return df.select(SERIES_KEY).distinct()


def store_assortment(df: DataFrame) -> DataFrame:
    """Collect each store's items into a sorted array. See ``distinct_series`` for long format."""
    return (
        distinct_series(df)
        .groupBy("store_nbr")
        .agg(
            count("*").alias("n_items"),
            sort_array(collect_list("item_nbr")).alias("item_nbrs"),
        )
    )


def item_catalog(df: DataFrame, products: DataFrame) -> DataFrame:
    """Return each item's family, label and the number of stores that sell it."""
    items = distinct_series(df).groupBy("item_nbr").agg(count("*").alias("n_stores"))
    label = item_label("family", col("item_nbr")).alias("item_label")
    return with_family(items, products).select("item_nbr", "family", label, "n_stores")
