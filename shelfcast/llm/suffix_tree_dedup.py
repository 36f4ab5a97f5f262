"""Cross-document passage deduplication using prefix-partitioned suffix trees.

``prefix_groups`` partitions the word suffixes that start at anchors by variable-length prefix until
each group fits in a task. Each group is the subtree of the suffix tree rooted at its prefix. The
leaves under an internal node have a longest common prefix equal to the node's depth; extending them
to the left until they diverge gives the occurrences of a maximal repeat.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    run_start_mask,
    struct_array,
)
from shelfcast.llm.prefix_groups import PieceBatch, find_original_runs, with_repeats
from shelfcast.llm.windows import SPANS_TYPE, Repeats, Windows, WordText


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, group_pieces: int = 512
) -> DataFrame:
    """Remove every ``length``-word passage that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Adds ``n_words``,
    ``n_removed``, ``spans`` (the maximal removed word ranges) and ``kept`` (the remaining words,
    joined by single spaces). The first document containing a passage keeps all its occurrences.

    The result is exact. Each subtree has at most ``group_pieces`` leaves. Null text is treated as
    empty. Null IDs sort last, and rows with the same ID are not deduplicated against each other.
    Existing columns with the same names as the output columns are overwritten.
    """
    windows = Windows(WordText, length)
    first_seen_runs = find_original_runs(
        docs, windows, _first_seen_window_mask, group_pieces
    )
    result_schema = f"n_words long, n_removed long, spans {SPANS_TYPE}, kept binary"
    deduplicated_df = with_repeats(
        docs, windows, first_seen_runs, _build_removal_result, result_schema
    )
    return deduplicated_df.withColumn("kept", col("kept").cast("string"))


def iter_internal_nodes(
    sequences: np.ndarray, trees: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Build compacted tries top-down and yield their internal nodes level by level.

    Row ``i`` of ``sequences`` is a leaf of trie ``trees[i]`` and must end in a unique sentinel.
    ``trees`` must be sorted ascending. Each level is ``(leaves, nodes, depths)``: the leaves
    ordered by node, with each leaf's node ID and that node's string depth.
    """
    leaves, nodes = np.arange(len(sequences)), trees
    while True:
        sizes = np.diff(run_offsets(nodes))
        leaves = leaves[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        if not len(leaves):
            return
        node_starts = lengths_to_offsets(sizes)[:-1]
        nodes = lengths_to_segment_ids(sizes)
        leaf_rows = sequences[leaves]
        lcp_lengths = (leaf_rows != leaf_rows[node_starts[nodes]]).argmax(axis=1)
        lcp_lengths[node_starts] = sequences.shape[1]
        depths = np.minimum.reduceat(lcp_lengths, node_starts)[nodes]
        yield leaves, nodes, depths
        edges = sequences[leaves, depths]
        edge_order = np.lexsort((edges, nodes))
        leaves = leaves[edge_order]
        nodes = np.cumsum(run_start_mask(nodes) | run_start_mask(edges[edge_order]))


def find_maximal_repeats(
    pieces: PieceBatch, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(repeat_ids, piece_ids, starts, ends)`` for repeats of at least ``length`` words."""
    block = pieces.text.block
    word_ids = pieces.text.words.to_binary().dictionary_encode().indices.to_numpy()
    anchors = block.bounds[:-1] + pieces.anchors
    suffixes = _pad_with_sentinels(
        word_ids, anchors, block.bounds[1:] - anchors, step=1
    )
    reversed_prefixes = _pad_with_sentinels(
        word_ids, anchors - 1, pieces.anchors, step=-1
    )
    for leaves, nodes, depths in iter_internal_nodes(suffixes, pieces.groups):
        is_candidate = depths + pieces.anchors[leaves] >= length
        leaves = leaves[is_candidate]
        nodes = nodes[is_candidate]
        depths = depths[is_candidate]
        for leaf_indices, repeat_ids, left_lengths in iter_internal_nodes(
            reversed_prefixes[leaves], nodes
        ):
            long_enough = left_lengths + depths[leaf_indices] >= length
            piece_ids = leaves[leaf_indices[long_enough]]
            right_lengths = depths[leaf_indices[long_enough]]
            yield repeat_ids[long_enough], piece_ids, anchors[piece_ids] - left_lengths[
                long_enough
            ], anchors[piece_ids] + right_lengths


def _pad_with_sentinels(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
) -> np.ndarray:
    """Build one row of word IDs per start, padded with a negative sentinel unique to that row."""
    sentinels = -1 - np.arange(len(starts), dtype=word_ids.dtype)
    rows = np.repeat(sentinels[:, None], lengths.max() + 1, axis=1)
    row_indices = lengths_to_segment_ids(lengths)
    offsets = concat_ranges(0, lengths)
    rows[row_indices, offsets] = word_ids[starts[row_indices] + step * offsets]
    return rows


def _first_seen_window_mask(pieces: PieceBatch, length: int) -> np.ndarray:
    block = pieces.text.block
    first_seen = np.zeros(len(block.symbols), bool)
    first_seen[concat_ranges(block.bounds[:-1], block.lengths - length + 1)] = True
    for repeat_ids, piece_ids, starts, ends in find_maximal_repeats(pieces, length):
        doc_ids = pieces.first_doc_ids[piece_ids]
        bounds = run_offsets(repeat_ids)
        is_duplicate = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds)
        )
        first_seen[
            concat_ranges(
                starts[is_duplicate], (ends - starts - length + 1)[is_duplicate]
            )
        ] = False
    return first_seen


def _build_removal_result(repeats: Repeats) -> pa.StructArray:
    return struct_array(
        n_words=repeats.text.block.lengths,
        n_removed=repeats.sizes(),
        spans=repeats.spans(),
        kept=repeats.remainders(b" "),
    )
