"""Streaming jobs that process forecast requests.

Spark's state store retains every request id. There is no watermark, because a request or its retry
must be handled correctly however late it arrives; for long-running streams, use the RocksDB state
store so that the ids need not fit in memory.
"""

from abc import abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.stock import DEFAULT_POLICY, StockPolicy
from shelfcast.operators import requests
from shelfcast.operators.answers import TREE_ANSWER, Scorer, tree_answers
from shelfcast.operators.replenishment import (
    STORE_DAY,
    daily_status_counts,
    store_day_totals,
    with_whole_unit_order,
)
from shelfcast.session import cached, create_small_df
from shelfcast.sources.stored import AppendTable, KeyedTable
from shelfcast.streaming.job import StreamJob


class RequestJob(StreamJob):
    """Base job that deduplicates requests, joins them to their profiles and validates them."""

    def __init__(self, profiles: DataFrame, folder: str, policy: StockPolicy):
        super().__init__(profiles.sparkSession, folder)
        self.profiles, self.policy = profiles, policy

    @abstractmethod
    def handle(self, validated_df: DataFrame, batch_id: int) -> None:
        """Write the output for the requests first seen in batch ``batch_id``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        new_requests = _drop_local_duplicates(stream).dropDuplicates(["request_id"])
        return new_requests.writeStream.foreachBatch(self.process)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # State only advances if the batch is read, so read it even if it is already committed.
            batch.count()
            # Stateful streams disable adaptive execution, which the join needs to split a skewed
            # series. A union uses its left side's session, so this rebinds the batch to ours.
            rebound_df = create_small_df(
                self.spark, [], batch.schema.toDDL()
            ).unionByName(batch)
            self.handle(requests.validate_distinct(rebound_df, self.profiles), batch_id)


def _drop_local_duplicates(stream: DataFrame) -> DataFrame:
    """Deduplicate requests within each Arrow batch, removing most duplicates before the shuffle.

    Streaming deduplication has no map-side step, so a burst of retries of one request would
    otherwise all go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["request_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema)


class RequestScoringJob(RequestJob):
    """Score valid requests with the tree models and write invalid ones to the rejects table."""

    def __init__(
        self,
        profiles: DataFrame,
        models: Scorer,
        folder: str,
        policy: StockPolicy = DEFAULT_POLICY,
    ):
        super().__init__(profiles, folder, policy)
        self.models = models
        self.answers = AppendTable(self.spark, f"{folder}/answers")
        self.rejects = AppendTable(self.spark, f"{folder}/rejects")

    def handle(self, validated_df: DataFrame, batch_id: int) -> None:
        self.rejects.append(requests.filter_rejected(validated_df), batch_id)
        scored_df = tree_answers(
            requests.filter_valid(validated_df), self.models, self.policy
        )
        self.answers.append(
            scored_df.select("request_id", *SERIES_KEY, *TREE_ANSWER), batch_id
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class RestockCountJob(RequestJob):
    """Maintain daily request counts by store and stock status, using the rolling mean as demand."""

    def __init__(
        self, profiles: DataFrame, folder: str, policy: StockPolicy = DEFAULT_POLICY
    ):
        super().__init__(profiles, folder, policy)
        self.counts = KeyedTable(self.spark, f"{folder}/counts", STORE_DAY)

    def handle(self, validated_df: DataFrame, batch_id: int) -> None:
        orders_df = with_whole_unit_order(
            validated_df, col("rolling_mean_7"), self.policy
        )
        # Using the requests as store-day lookup keys would run the profile join two more times.
        with cached(daily_status_counts(orders_df)) as counts:
            previous = self.counts.read_before(batch_id, counts)
            totals = (
                counts
                if previous is None
                else store_day_totals(counts.unionByName(previous))
            )
            self.counts.upsert(totals, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
