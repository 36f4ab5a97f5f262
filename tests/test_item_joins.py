"""Tests that sales history is joined to products without an extra shuffle."""

import re

import pytest
from pyspark.sql.functions import col, expr

from shelfcast.columns import FEATURE_COLUMNS
from shelfcast.operators.datasets import build_tree_dataset
from shelfcast.operators.segments import BY_ARRIVAL, Segments
from shelfcast.sources.tables import RetailTables
from tests.helpers import assert_same_rows, get_executed_plan, settings, run_named_sql
from tests.test_scaling import NO_BROADCAST_CONF


def count_item_shuffles(df) -> int:
    return len(
        re.findall(r"\bExchange hashpartitioning\(item_nbr", get_executed_plan(df))
    )


def test_tree_inputs_shuffle_sales_and_products_once_each(spark, awkward_dir):
    with settings(spark, NO_BROADCAST_CONF):
        features_df = build_tree_dataset(
            RetailTables.read(spark, awkward_dir)
        ).rows.select(FEATURE_COLUMNS)
        assert count_item_shuffles(features_df) == 2
        assert_same_rows(features_df, run_named_sql("features_tree", awkward_dir))


@pytest.mark.parametrize(
    ("item", "small"), [("id", True), ("if(id % 3 = 0, 0, id)", False)]
)
def test_detects_item_skew_across_stores(spark, tiny_ranges, item, small):
    sales = spark.range(3000).withColumns(
        {"store_nbr": col("id"), "item_nbr": expr(item)}
    )
    segments = Segments(sales, BY_ARRIVAL)
    assert not segments.long_series and segments.items_are_small() == small
