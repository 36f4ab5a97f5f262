"""Tests for the query plan properties needed to scale to large and skewed inputs."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, when

from shelfcast.operators.history import tree_history
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.segments import BY_ARRIVAL, BY_DATE, SEGMENT_KEY, Segments
from shelfcast.plans import baselines, features, planning, preparation
from shelfcast.sources.folders import get_shared_folder, stage
from shelfcast.sources.tables import DAILY_SALES
from tests.helpers import assert_same_rows, get_executed_plan, settings, run_named_sql
from tests.samples import LONG_SERIES

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("order", [BY_DATE, BY_ARRIVAL])
def test_segment_size_is_bounded_under_series_and_date_skew(
    spark, awkward_dir, tiny_ranges, order
):
    sales = DAILY_SALES.read(spark, awkward_dir)
    segments = Segments(sales, order)
    max_segment_rows = (
        segments.rows.groupBy(SEGMENT_KEY).count().agg(F.max("count")).first()[0]
    )
    assert LONG_SERIES in segments.long_series
    assert max_segment_rows < sales.count() / 12


def test_all_history_windows_share_one_shuffle(spark, small_dir):
    plan = get_executed_plan(tree_history(DAILY_SALES.read(spark, small_dir)))
    assert len(re.findall(r"\bExchange ", plan)) == 1


def test_class_weights_are_joined_to_stored_labels_without_a_shuffle(spark, small_dir):
    plan = get_executed_plan(features.balanced_weights(spark, small_dir))
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan


def test_unused_windows_and_columns_are_pruned(spark, small_dir):
    plan = get_executed_plan(planning.store_family_orders(spark, small_dir))
    assert "lag(" not in plan and "weekday" not in plan and "onpromotion" not in plan


def test_lookup_join_splits_skewed_partitions(spark):
    skewed_df = spark.range(60_000, numPartitions=8).select(
        when(col("id") % 3 != 0, col("id") % 500).otherwise(0).alias("key"), rand(1)
    )
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        assert "skew=true" in get_executed_plan(
            join_lookup(skewed_df, lookup_df, ["key"])
        )


def test_only_date_keyed_tables_are_always_broadcast(spark, awkward_dir):
    with settings(spark, NO_BROADCAST_CONF):
        features_df = features.features_tree(spark, awkward_dir)
        plan = get_executed_plan(features_df)
        assert_same_rows(features_df, run_named_sql("features_tree", awkward_dir))
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#\d+\]", plan)) == {"date"}
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_row_numbering_avoids_single_partition_shuffle(spark, medium_dir):
    for job in (
        features.split_by_series,
        features.split_by_arrival,
        preparation.first_sales_rows,
    ):
        assert "SinglePartition" not in get_executed_plan(job(spark, medium_dir))


def test_latest_rows_per_series_are_selected_before_shuffle(spark, small_dir):
    plan = get_executed_plan(baselines.recursive_baseline_forecast(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_intermediate_tables_are_staged_in_shared_folder(spark):
    (file,) = stage(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert Path(get_shared_folder(spark)).name in Path(file).parts


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
