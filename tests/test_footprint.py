"""Test the memory and disk usage of training and streaming jobs."""

import threading
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfcast.columns import (
    HISTORY_COLUMNS,
    LABEL_COLUMN,
    NUMERIC_INPUT_COLUMNS,
    STRING_COLUMNS,
)
from shelfcast.models.blocks import Block
from shelfcast.operators import sales
from shelfcast.plans import preparation
from tests.helpers import assert_same_rows, settings, run_named_sql

N_ROWS = 20_000


@pytest.fixture(scope="module")
def train(spark):
    """Return a DataFrame of synthetic training features."""
    row_id = col("id")
    return spark.range(N_ROWS, numPartitions=1).withColumns(
        {name: (row_id % 7).cast("int") for name in NUMERIC_INPUT_COLUMNS}
        | {name: (row_id % 5).cast("string") for name in STRING_COLUMNS}
        | {name: row_id % 11 / 2 for name in (*HISTORY_COLUMNS, "unit_sales")}
        | {LABEL_COLUMN: (row_id % 2).cast("int"), "weight": lit(1.0)}
    )


def get_cached_bytes(spark) -> dict[int, int]:
    storage_info = spark._jsc.sc().getRDDStorageInfo()
    return {
        rdd_info.id(): rdd_info.memSize() + rdd_info.diskSize()
        for rdd_info in storage_info
    }


def get_new_cache_sizes(spark, baseline: dict[int, int]) -> list[int]:
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return [
        size
        for rdd_id, size in get_cached_bytes(spark).items()
        if rdd_id not in baseline
    ]


def test_key_statistics_peak_memory_is_below_block_size():
    rng, n_rows = np.random.default_rng(0), 100_000
    tokens = rng.integers(1000, size=(15, n_rows), dtype=np.int32)
    values = np.ones((29, n_rows), np.float32)
    block = Block(
        np.arange(1029), tokens, np.arange(1000, 1029), values, *np.ones((3, n_rows))
    )
    tracemalloc.start()
    _, counts, max_abs = block.key_statistics()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    occurrences = (tokens == 7).sum(axis=0)
    assert (counts[7], max_abs[7], counts[-1]) == (
        np.count_nonzero(occurrences),
        occurrences.max(),
        n_rows,
    )
    assert peak_bytes < tokens.nbytes + values.nbytes


def test_latest_sales_per_day_bounds_partition_size(
    spark, awkward_dir, tiny_ranges, monkeypatch
):
    monkeypatch.setattr(sales, "MAX_GROUPED_ROWS", 50, raising=False)
    latest_df = preparation.latest_sales_per_day(spark, awkward_dir)
    assert_same_rows(latest_df, run_named_sql("latest_sales_per_day", awkward_dir))
    assert latest_df.rdd.glom().map(len).max() < latest_df.count() / 2
