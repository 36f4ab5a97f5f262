"""Tests that each batch of validated requests is computed once, regardless of state lookups."""

import datetime as dt

from pyspark.sql.functions import col, lit

from shelfcast.operators.requests import OK
from shelfcast.streaming.requests import RestockCountJob
from tests.helpers import column


def make_rows_with_accumulator(spark, n_rows: int):
    """Return a DataFrame with an ``id`` column and an accumulator counting computed rows."""
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return (
        spark.range(n_rows, numPartitions=1).mapInArrow(count_rows, "id bigint"),
        row_counter,
    )


def test_each_batch_is_computed_once(spark, tmp_path):
    df, row_counter = make_rows_with_accumulator(spark, 10)
    quantity_columns = [
        "rolling_mean_7",
        "avg_daily_units",
        "demand_std",
        "current_inventory",
    ]
    validated_df = df.withColumns(
        dict.fromkeys(quantity_columns, lit(1.0))
        | {"store_nbr": col("id") % 3, "request_day": lit(dt.date(2021, 3, 1))}
        | {"request_status": lit(OK)}
    )
    job = RestockCountJob(df, tmp_path)
    for batch_id in range(2):
        job.handle(validated_df, batch_id)
    assert column(job.result(), "n_requests", order="store_nbr") == [8, 6, 6]
    assert row_counter.value == 20
