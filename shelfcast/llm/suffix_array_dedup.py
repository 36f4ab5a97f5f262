"""Exact byte-level substring deduplication using a partitioned suffix array."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import (
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    struct_array,
)
from shelfcast.llm.deep_shallow import sort_suffixes
from shelfcast.llm.prefix_groups import PieceBatch, find_original_runs, with_repeats
from shelfcast.llm.windows import SPANS_TYPE, ByteText, Repeats, Windows


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    group_pieces: int = 512,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges) and ``kept`` (the
    remaining bytes). All occurrences are removed, including those that overlap within a document.
    Matches never cross document boundaries. With ``whole_characters``, spans are expanded to
    character boundaries so that ``kept`` is valid UTF-8.

    The result is exact. Each task sorts groups of at most ``group_pieces`` short pieces of text.
    Null text is treated as empty. IDs are ignored and may be null; duplicate rows count as repeats.
    Existing columns with the same names as the output columns are overwritten.
    """
    windows = Windows(ByteText, length)
    unique_runs = find_original_runs(docs, windows, _unique_window_mask, group_pieces)
    result_schema = f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    return with_repeats(
        docs,
        windows,
        unique_runs,
        partial(_build_removal_result, whole_characters),
        result_schema,
    )


def _unique_window_mask(pieces: PieceBatch, length: int) -> np.ndarray:
    """Flag unique windows: those sharing no ``length``-byte prefix with a suffix array neighbour."""
    block = pieces.text.block
    window_counts = block.lengths - length + 1
    piece_ids = lengths_to_segment_ids(window_counts)
    offsets = concat_ranges(0, window_counts)
    # Identical windows have the same relative anchor offset, so bucket by group and that offset.
    buckets = (pieces.groups * length + pieces.anchors)[piece_ids] - offsets
    bucket_order = np.argsort(buckets, kind="stable")
    suffixes = (block.bounds[piece_ids] + offsets)[bucket_order]
    suffix_array, ties = sort_suffixes(
        block.symbols, suffixes, run_offsets(buckets[bucket_order]), length
    )
    is_unique = np.zeros(len(block.symbols), bool)
    is_unique[suffix_array] = ~(ties | np.roll(ties, -1))
    return is_unique & np.repeat(pieces.copies == 1, block.lengths)


def _build_removal_result(whole_characters: bool, repeats: Repeats) -> pa.StructArray:
    if whole_characters:
        repeats = _align_to_character_boundaries(repeats)
    return struct_array(
        n_bytes=repeats.text.block.lengths,
        n_removed=repeats.sizes(),
        spans=repeats.spans(),
        kept=repeats.remainders(b""),
    )


def _align_to_character_boundaries(repeats: Repeats) -> Repeats:
    block = repeats.text.block
    starts = repeats.starts
    ends = repeats.ends
    is_continuation = np.append(block.symbols & 0xC0 == 0x80, False)
    is_continuation[block.bounds] = False
    while is_continuation[starts].any() or is_continuation[ends].any():
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return Repeats.merged(repeats.text, repeats.owners, starts, ends)
