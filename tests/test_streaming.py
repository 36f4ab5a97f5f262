"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from shelfcast.functions.stock import DEFAULT_POLICY
from shelfcast.sources.tables import DAILY_SALES, FORECAST_REQUESTS, SALES_FILES
from shelfcast.streaming.requests import RequestJob
from tests.helpers import (
    column,
    get_executed_plan,
    settings,
    run_named_sql,
)


def run_with_restarts(job, batches):
    """Append each batch to the input directory and restart the job. Return the final result."""
    input_dir = f"{job.folder}/inbox"
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        result = job.drain(
            job.spark.readStream.schema(batch_df.schema).parquet(input_dir)
        )
    return result


class RecentMeanStub:
    """Stub for the tree models, with predictions that can be reproduced in SQL."""

    def score(self, df):
        scores = {"forecast": df.rolling_mean_7, "stockout_probability": lit(0.5)}
        return df.withColumns(scores)


def test_request_joins_use_aqe_in_stateful_stream(spark, awkward_dir, tmp_path):
    class PlanCapturingJob(RequestJob):
        def handle(self, validated_df, batch_id):
            self.plan = get_executed_plan(validated_df)

        def result(self):
            return self.plan

    series_df = spark.createDataFrame(run_named_sql("reorder_points", awkward_dir))
    job = PlanCapturingJob(series_df, tmp_path, DEFAULT_POLICY)
    assert run_with_restarts(
        job, [FORECAST_REQUESTS.read(spark, awkward_dir)]
    ).startswith("AdaptiveSparkPlan")


# Synthetic sales files in arrival order. ID 16 already exists in daily sales, and item 7 is new.
DELIVERED_LINES = [
    ["9,2020-03-27,1,10,4,true", "16,2020-03-27,1,10,5,", "7,2020-03-28,1,10,,", "x"],
    [
        "7,2020-03-28,1,10,6,",
        "9,2020-03-27,1,10,99,",
        "5,2020-03-28,7,7,1,",
        "5,2020-03-28,7,7,2,",
    ],
    [
        "3,2020-03-26,1,10,-1,",
        "7,2020-03-28,7,7,8,",
        "2,2020-03-29,7,7,3,",
        "4,2020-03-29,2,11,3,",
    ],
]
