"""Training examples for the linear models, packed into blocks once for cheap repeated passes."""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import cached_property, partial, reduce
from itertools import repeat
from operator import add
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from shelfcast.columns import LABEL_COLUMN
from shelfcast.functions.numeric import to_log_units
from shelfcast.functions.tokens import cast_feature_values
from shelfcast.models.blocks import Block, KeyStatistics, merge_statistics
from shelfcast.models.hashing import FeatureKeys

# Blocks are stored compressed and take about 200 bytes per row while a task processes them.
MAX_BLOCK_ROWS = 250_000
# Cached blocks are smaller because they pass through two Python workers per core (one packs, one
# reads), and each worker retains several times the memory of its largest block.
CACHED_BLOCK_ROWS = 50_000
# Above this many rows per core, persist to disk only to avoid filling the heap.
MAX_HEAP_ROWS = 1_000_000
# Tree-reduce partial results on the executors until at most this many remain to collect.
FAN_IN = 16

_PICKLED_SCHEMA = "pickled binary"
_CODEC = "lz4"
Batches = Iterator[pa.RecordBatch]
T = TypeVar("T")


class Examples:
    """``n_rows`` training examples, stored in ``blocks`` as one serialized ``Block`` per row.

    The blocks are cached as an RDD because training makes thousands of passes. With a DataFrame,
    Spark would replan the query on every pass and retain each plan string.

    Use as a context manager to unpersist the cache on exit.
    """

    def __init__(self, blocks: DataFrame, n_rows: int, measure_keys: np.ndarray):
        self.blocks = blocks
        self.n_rows = n_rows
        self.measure_keys = measure_keys
        fits_in_heap = (
            n_rows
            <= MAX_HEAP_ROWS * blocks.sparkSession.sparkContext.defaultParallelism
        )
        level = (
            StorageLevel.MEMORY_AND_DISK_DESER
            if fits_in_heap
            else StorageLevel.DISK_ONLY
        )
        self._cached = blocks.rdd.persist(level)

    @classmethod
    def pack(cls, df: DataFrame, n_rows: int, keys: FeatureKeys) -> "Examples":
        """Build examples from a feature DataFrame with a class ``weight`` column."""
        blocks = pack_blocks(df, keys, min(CACHED_BLOCK_ROWS, MAX_BLOCK_ROWS))
        return cls(blocks, n_rows, keys.measure_keys)

    def __enter__(self) -> "Examples":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cached.unpersist()

    def total(
        self, map_fn: Callable[..., T], *arrays: Any, merge: Callable[[T, T], T] = add
    ) -> T:
        """Apply ``map_fn(block, *arrays)`` to each block and reduce with ``merge`` in one pass."""
        sc = self.blocks.sparkSession.sparkContext
        broadcast_arrays = sc.broadcast(arrays)

        def map_block(row: Row) -> T:
            return map_fn(Block(*deserialize(row.pickled)), *broadcast_arrays.value)

        # Combine results map-side, with at most one partition per core, before any shuffle.
        n_partitions = min(sc.defaultParallelism, self._cached.getNumPartitions())
        reduce_partition = partial(_reduce_results, merge)
        results = (
            self._cached.coalesce(n_partitions)
            .map(map_block)
            .mapPartitions(reduce_partition)
        )
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            keyed = results.mapPartitionsWithIndex(
                lambda index, values: zip(repeat(index), values)
            )
            results = (
                keyed.partitionBy(n_partitions, int)
                .values()
                .mapPartitions(reduce_partition)
            )
        try:
            return reduce(merge, results.collect())
        finally:
            broadcast_arrays.destroy()

    @cached_property
    def moments(self) -> np.ndarray:
        """``Block.moments`` averaged over all rows."""
        return self.total(Block.moments) / self.n_rows

    @cached_property
    def key_statistics(self) -> KeyStatistics:
        """``Block.key_statistics`` over all rows. Use only for hash slots (bounded cardinality)."""
        return self.total(Block.key_statistics, merge=merge_statistics)


def pack_blocks(
    df: DataFrame, keys: FeatureKeys, block_rows: int | None = None
) -> DataFrame:
    """Pack features and class ``weight`` into blocks per partition; summing needs no shuffle."""
    inputs = df.select(
        keys.token_keys.alias("token_keys"),
        cast_feature_values(keys.measure_values, "float").alias("values"),
        to_log_units("unit_sales").alias("log_units"),
        col(LABEL_COLUMN).alias("label"),
        "weight",
    )
    return inputs.mapInArrow(
        partial(_pack_batches, keys.measure_keys, block_rows=block_rows),
        _PICKLED_SCHEMA,
    )


def unpack_block(payload: pa.BinaryScalar) -> Block:
    """Deserialize one block from ``Examples.blocks``."""
    return Block(*deserialize(payload.as_buffer()))


def _pack_batches(
    measure_keys: np.ndarray, batches: Batches, block_rows: int | None = None
) -> Batches:
    pending_blocks = []
    for batch in batches:
        pending_blocks.append(Block.from_rows(batch, measure_keys))
        if sum(len(block.labels) for block in pending_blocks) >= (
            block_rows or MAX_BLOCK_ROWS
        ):
            yield serialize(tuple(Block.joined(pending_blocks)))
    if pending_blocks:
        yield serialize(tuple(Block.joined(pending_blocks)))


def _reduce_results(merge: Callable[[T, T], T], results: Iterator[T]) -> Iterator[T]:
    if (first := next(results, None)) is not None:
        yield reduce(merge, results, first)


def serialize(value: object) -> pa.RecordBatch:
    """Pickle ``value`` into a single-row batch, compressing its arrays.

    Out-of-band buffers avoid copying the arrays before compression and after decompression.
    """
    buffers = []
    header = pickle.dumps(
        value, pickle.HIGHEST_PROTOCOL, buffer_callback=buffers.append
    )
    frames = [
        (pa.compress(buf.raw(), _CODEC, asbytes=True), buf.raw().nbytes)
        for buf in buffers
    ]
    return pa.record_batch({"pickled": [pickle.dumps((header, frames))]})


def deserialize(payload: bytes | pa.Buffer) -> Any:
    """Decompress and unpickle a payload produced by ``serialize``."""
    header, frames = pickle.loads(payload)
    buffers = [
        pa.decompress(frame, size, _CODEC, asbytes=True) for frame, size in frames
    ]
    return pickle.loads(header, buffers=buffers)
