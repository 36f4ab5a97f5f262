"""Tests that history window task sizes stay bounded as sales volume grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.operators import segments
from shelfcast.operators.history import online_history
from tests.helpers import assert_same_rows

N_ROWS, TASK_ROWS = 6000, 150


@pytest.mark.parametrize("by_item", [False, True])
def test_window_row_limit_bounds_partition_size_without_changing_history(
    spark, monkeypatch, by_item
):
    sales = spark.range(N_ROWS).selectExpr(
        "id",
        "date_add(date '2021-01-01', int(id / 500)) as date",
        "id % 2 as store_nbr",
        "id % 750 as item_nbr",
        "double(id % 11) as unit_sales",
        "false as onpromotion",
    )
    expected = online_history(sales, by_item).toArrow()
    monkeypatch.setattr(segments, "MAX_WINDOW_ROWS", TASK_ROWS, raising=False)
    history = online_history(sales, by_item)
    assert_same_rows(history, expected)
    partition_ids = (
        history.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    assert partition_ids.value_counts().max() < 2 * TASK_ROWS
