"""Tests that the merged table is sorted without shuffling most of its lookup columns."""

import pytest

from shelfcast.columns import SERIES_KEY
from shelfcast.operators.enrich import merge_tables
from shelfcast.sources.tables import RetailTables
from tests.helpers import assert_same_rows, get_executed_plan, settings
from tests.test_scaling import NO_BROADCAST_CONF

SORT_COLUMNS = ["date", *SERIES_KEY, "id"]


def test_range_partitioning_precedes_store_and_date_joins(spark, awkward_dir):
    plan = get_executed_plan(
        merge_tables(RetailTables.read(spark, awkward_dir), SORT_COLUMNS)
    )
    post_shuffle_plan, _ = plan.split("Exchange rangepartitioning")
    assert post_shuffle_plan.count("BroadcastHashJoin") == 4


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST_CONF])
def test_output_is_sorted_regardless_of_join_strategy(spark, awkward_dir, joins):
    tables = RetailTables.read(spark, awkward_dir)
    with settings(spark, joins):
        ordered = merge_tables(tables, SORT_COLUMNS).toArrow()
    assert_same_rows(ordered, merge_tables(tables))
    assert ordered["id"].equals(
        ordered.sort_by([(name, "ascending") for name in SORT_COLUMNS])["id"]
    )
