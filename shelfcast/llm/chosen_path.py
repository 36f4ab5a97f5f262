"""Chosen Path candidate generation for Jaccard similarity search.

Each set is represented by a MinHash signature of ``SIGNATURE_LENGTH`` values. A *run* starts with
all sets in one bucket. A bucket is split by sampling about 1 / threshold signature positions; sets
with the same value at a sampled position follow that path into the same child bucket. A pair at
the threshold therefore shares one path on average, while less similar pairs are separated.

Small buckets are compared by brute force on short sketches. Large buckets are split further, unless
their members are too similar for splitting to help, in which case all become candidates. Runs are
repeated until the target recall is reached for pairs at the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from shelfcast.llm.arrays import (
    list_array,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)
from shelfcast.llm.components import EDGE_SCHEMA, union_components, star_edges
from shelfcast.llm.corpus import materialize
from shelfcast.llm.groups import cluster_by_key, iter_member_pairs, rebatch_by_group
from shelfcast.llm.texts import Block, byte_block

SIGNATURE_LENGTH = 128
# A sketch keeps four bits per MinHash value, so unequal values differ in two bits on average.
SKETCH_WORDS = SIGNATURE_LENGTH * 4 // 64
UNRELATED_HAMMING_DISTANCE = 2 * SIGNATURE_LENGTH
# Allowed margin over the expected Hamming distance at the threshold, in standard deviations.
SKETCH_DEVIATIONS = 5
SPLITS_PER_SHUFFLE = 2
# A large bucket is not split if a sample of this size reaches this mean similarity.
DENSITY_SAMPLE_SIZE = 64
DENSE_SIMILARITY = 0.5
ROWS_PER_BATCH = 8_192

MEMBER_SCHEMA = "bucket long, node long, sketch array<long>"


def compute_signatures(shingles: Block) -> pa.BinaryArray:
    """Compute ``SIGNATURE_LENGTH`` 32-bit MinHash values for each non-empty set of hashes."""
    hashes = (mix64(shingles.symbols) >> 32).astype(np.uint32)
    factors = mix64(np.arange(SIGNATURE_LENGTH)).astype(np.uint32) | 1
    minhashes = [
        np.minimum.reduceat(hashes * factor, shingles.bounds[:-1]) for factor in factors
    ]
    signatures = np.column_stack(minhashes).ravel()
    return Block(
        signatures, np.arange(0, len(signatures) + 1, SIGNATURE_LENGTH)
    ).to_binary()


@dataclass(frozen=True)
class ChosenPathSearch:
    """Finds pairs at ``threshold`` with probability ``recall``, and more similar pairs with higher
    probability. Buckets of up to ``small_bucket`` sets are compared by brute force.
    """

    threshold: float
    recall: float
    small_bucket: int

    def candidate_edges(self, sets: DataFrame) -> DataFrame:
        """Return edges connecting the candidate pairs in ``sets`` (``node``, ``signature``).

        A bucket emits fewer edges than it has members, so a pair may be connected transitively.
        """
        edges = []
        first_run = 0
        miss_prob = 1.0
        depth = 2 * SPLITS_PER_SHUFFLE
        while miss_prob > 1 - self.recall:
            num_runs = math.ceil(
                math.log((1 - self.recall) / miss_prob, self.miss_probability(depth))
            )
            new_edges, depth = self._runs(sets, range(first_run, first_run + num_runs))
            edges += new_edges
            first_run += num_runs
            miss_prob *= self.miss_probability(depth) ** num_runs
        return reduce(DataFrame.union, edges)

    def miss_probability(self, depth: int) -> float:
        """Return the probability that one run of ``depth`` splits misses a pair at the threshold."""
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        miss_prob = 0.0
        for _ in range(depth):
            child_miss = 1 - self.threshold * (1 - miss_prob)
            miss_prob = child_miss**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss
            )
        return max(miss_prob, math.ulp(1))

    def _runs(self, sets: DataFrame, run_ids: range) -> tuple[list[DataFrame], int]:
        """Execute the given runs in parallel and return their edges and the path depth reached."""
        roots = explode(sequence(lit(run_ids[0]).cast("long"), lit(run_ids[-1])))
        members = sets.select("node", "signature", roots.alias("bucket"))
        edges = []
        depth = 0
        while True:
            split = members.mapInArrow(
                partial(_split_buckets, self.threshold), MEMBER_SCHEMA
            )
            members = materialize(split, "paths")
            depth = depth + SPLITS_PER_SHUFFLE
            large_buckets = self._large_buckets(members)
            small_buckets = cluster_by_key(
                members.join(large_buckets, "bucket", "left_anti"), "bucket"
            )
            dense_edges = members.join(
                large_buckets.filter("is_dense"), "bucket"
            ).select("node", "root")
            sketch_edges = small_buckets.mapInArrow(
                partial(_brute_force_edges, self.threshold), EDGE_SCHEMA
            )
            edges.append(
                materialize(
                    sketch_edges.union(dense_edges.filter("node > root")),
                    "candidate-edges",
                )
            )
            pending_buckets = large_buckets.filter("not is_dense")
            if pending_buckets.isEmpty():
                return edges, depth
            members = members.join(pending_buckets, "bucket", "left_semi").select(
                "node", "bucket"
            )
            members = members.join(sets.select("node", "signature"), "node")

    def _large_buckets(self, members: DataFrame) -> DataFrame:
        """Return each large ``bucket`` with its smallest node as ``root`` and an ``is_dense`` flag."""
        sizes = members.groupBy("bucket").agg(
            count("*").alias("n"), F.min("node").alias("root")
        )
        large_buckets = materialize(
            sizes.filter(col("n") > self.small_bucket), "large-buckets"
        )
        sample_key = pmod(xxhash64("bucket", "node"), "n")
        is_root = col("node") == col("root")
        sample = members.join(large_buckets, "bucket").filter(
            (sample_key < DENSITY_SAMPLE_SIZE) | is_root
        )
        sketches = sort_array(collect_list(struct(sample_key, "sketch")))["sketch"]
        samples = sample.groupBy("bucket", "root").agg(sketches.alias("sketches"))
        is_dense = _mean_similarity(col("sketches")) >= min(
            DENSE_SIMILARITY, self.threshold
        )
        return materialize(
            samples.select("bucket", "root", is_dense.alias("is_dense")),
            "large-buckets",
        )


def _split_buckets(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign members to child buckets by sampling signature positions.

    Sampling is seeded by the bucket key, so all members of a bucket use the same positions.
    """
    for batch in batches:
        signatures = (
            byte_block(batch["signature"])
            .symbols.view(np.uint32)
            .reshape(-1, SIGNATURE_LENGTH)
        )
        row_indices = np.arange(len(batch))
        buckets = batch["bucket"].to_numpy()
        for _ in range(SPLITS_PER_SHUFFLE):
            seeds = mix64(buckets)
            child_counts = (1 / threshold + seeds / 2.0**64).astype(np.int64)
            parents = lengths_to_segment_ids(child_counts)
            draws = mix64(
                seeds[parents] + concat_ranges(0, child_counts).view(np.uint64)
            )
            row_indices = row_indices[parents]
            buckets = mix64(
                draws + signatures[row_indices, draws % SIGNATURE_LENGTH]
            ).view(np.int64)
        nibbles = (signatures >> 8 & 15).astype(np.uint8)
        words = (
            (nibbles[:, ::2] << 4 | nibbles[:, 1::2])
            .view(np.int64)[row_indices]
            .ravel()
        )
        sketches = list_array(words, np.arange(0, len(words) + 1, SKETCH_WORDS))
        nodes = batch["node"].take(row_indices)
        yield pa.record_batch({"bucket": buckets, "node": nodes, "sketch": sketches})


def _brute_force_edges(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Connect bucket members whose sketches are within the Hamming distance for ``threshold``."""
    mismatch_prob = 1 - threshold
    stddev = math.sqrt(SIGNATURE_LENGTH * (5 * mismatch_prob - 4 * mismatch_prob**2))
    max_distance = (
        UNRELATED_HAMMING_DISTANCE * mismatch_prob + SKETCH_DEVIATIONS * stddev
    )
    for batch, offsets in rebatch_by_group(batches, "bucket", ROWS_PER_BATCH):
        flat_sketches = batch["sketch"].flatten().to_numpy().view(np.uint64)
        words, labels = flat_sketches.reshape(-1, SKETCH_WORDS).T.copy(), np.arange(
            len(batch)
        )
        for left, right in iter_member_pairs(offsets):
            is_disconnected = labels[left] != labels[right]
            left, right = left[is_disconnected], right[is_disconnected]
            distances = sum(
                np.bitwise_count(word[left] ^ word[right]).astype(int) for word in words
            )
            labels = union_components(
                labels,
                left[distances <= max_distance],
                right[distances <= max_distance],
            )
        yield star_edges(batch["node"].to_numpy(), labels)


def _mean_similarity(sketches: Column) -> Column:
    """Estimate mean Jaccard similarity from the Hamming distances between consecutive sketches."""
    words = flatten(sketches)
    next_words = flatten(F.slice(sketches, 2, size(sketches)))
    distances = zip_with(words, next_words, lambda x, y: bit_count(x.bitwiseXOR(y)))
    total_distance = aggregate(array_compact(distances), lit(0), lambda acc, x: acc + x)
    return 1 - total_distance / (
        UNRELATED_HAMMING_DISTANCE * greatest(size(sketches) - 1, lit(1))
    )
