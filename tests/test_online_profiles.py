"""Tests that online profiles cover the full history without a per-row sliding window."""

import pytest
from pyspark.sql.functions import col, median

from shelfcast.operators.history import (
    build_arrival_timeline,
    online_history_exprs,
    with_history,
)
from shelfcast.operators.memory import Timeline
from shelfcast.operators.profiles import (
    build_online_profiles_with_counts,
    build_online_profiles,
)
from shelfcast.sources.folders import stage
from shelfcast.sources.tables import RetailTables
from tests.helpers import (
    TINY_RANGE_CONF,
    assert_same_rows,
    get_executed_plan,
    settings,
    run_named_sql,
)


@pytest.mark.parametrize("ranges", [{}, TINY_RANGE_CONF])
def test_resumed_timeline_profiles_match_windowed_history_profiles(
    spark, awkward_dir, ranges
):
    tables = RetailTables.read(spark, awkward_dir)
    is_early = col("id") < tables.sales.agg(median("id")).first()[0]
    state_df = stage(
        build_arrival_timeline(tables.sales.filter(is_early)).memory_after(), "memory"
    )
    with settings(spark, ranges):
        timeline = Timeline(
            build_arrival_timeline(tables.sales.filter(~is_early)).segments, state_df
        )
    assert bool(timeline.segments.long_series) == bool(ranges)
    profiles = build_online_profiles_with_counts(timeline, tables)
    assert_same_rows(
        profiles,
        build_online_profiles_with_counts(
            with_history(timeline, online_history_exprs()), tables
        ),
    )
    assert "lag(" not in get_executed_plan(profiles)


def test_online_profiles_sort_sales_once(spark, awkward_dir):
    profiles = build_online_profiles(RetailTables.read(spark, awkward_dir))
    assert_same_rows(profiles, run_named_sql("profiles_online", awkward_dir))
    assert get_executed_plan(profiles).count("Sort [item_nbr") == 1
