"""Helpers for batching bounded groups of rows in a task and splitting larger groups into tiles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import chunk_slices, concat_ranges, run_offsets

PAIRS_PER_BATCH = 2**16


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by ``key`` so that groups are contiguous for ``rebatch_by_group``."""
    return df.repartition(key).sortWithinPartitions(key)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of about ``target_rows`` with their group bounds, never splitting a group."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = run_offsets(batch[key].to_numpy())[:-1]
        for chunk in chunk_slices(np.diff(starts), target_rows):
            bounds = starts[chunk.start : chunk.stop + 1]
            yield batch[bounds[0] : bounds[-1]], bounds - bounds[0]
        pending = [batch[starts[-1] :]]
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def assign_tiles(
    members: DataFrame, group_key: str, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each member to a ``tile`` for each of its group's first ``partner_blocks`` blocks.

    A tile holds either two blocks, with ``side`` 1 and 2, or one block with ``side`` 0. Each pair
    is therefore compared in at most one tile, and a task receives at most two blocks at a time.
    """
    with_blocks = members.withColumns(
        {"block": block, "partner_blocks": partner_blocks}
    )
    partners = explode(sequence(lit(0), col("partner_blocks") - 1))
    replicated = with_blocks.filter("partner_blocks > 0").withColumn(
        "partner", partners
    )
    block_id = col("block")
    partner_id = col("partner")
    tiles = replicated.select(
        *members.columns,
        xxhash64(
            group_key, least(block_id, partner_id), greatest(block_id, partner_id)
        ).alias("tile"),
        when(block_id == partner_id, 0)
        .when(block_id < partner_id, 1)
        .otherwise(2)
        .alias("side"),
    )
    return tiles.repartition("tile").sortWithinPartitions(group_key, "tile", "side")


def iter_member_pairs(
    bounds: np.ndarray, sides: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of the row index pairs to compare within small groups or tiles."""
    rows = np.arange(bounds[-1])
    sizes = np.diff(bounds)
    starts = rows + 1
    ends = np.repeat(bounds[1:], sizes)
    if sides is not None:
        second_side_starts = ends - np.repeat(
            np.add.reduceat(sides == 2, bounds[:-1], dtype=int), sizes
        )
        starts = np.choose(sides, [starts, second_side_starts, ends])
    counts = ends - starts
    for chunk in chunk_slices(counts, PAIRS_PER_BATCH):
        yield np.repeat(rows[chunk], counts[chunk]), concat_ranges(
            starts[chunk], counts[chunk]
        )
