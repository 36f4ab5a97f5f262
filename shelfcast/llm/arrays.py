"""Vectorized NumPy utilities for batches of variable-length values."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64; distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of True."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Flag elements that differ from their predecessor; the first is always flagged."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the segments that partition ``values``; empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges into sorted maximal ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def subtract_ranges(
    starts: np.ndarray,
    ends: np.ndarray,
    excluded_starts: np.ndarray,
    excluded_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Subtract disjoint subranges from disjoint ranges. Each subrange must lie within one range."""
    left = np.sort(np.concatenate([starts, excluded_ends]))
    right = np.sort(np.concatenate([ends, excluded_starts]))
    return left[left < right], right[left < right]


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        end = max(end_within_limit, start + 1)
        yield slice(start, end)
        start = end


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of ``symbols``, eight bytes at a time."""
    data = np.concatenate([symbols.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    sizes = (ends - starts) * symbols.itemsize
    word_counts = (sizes + 7) >> 3
    span_offsets = lengths_to_offsets(word_counts)
    byte_offsets = concat_ranges(0, word_counts) << 3
    words = uint64_view[
        np.repeat(starts * symbols.itemsize, word_counts) + byte_offsets
    ]
    words[span_offsets[1:] - 1] <<= ((-sizes & 7) << 3).astype(np.uint64)
    words += byte_offsets.view(np.uint64) * GOLDEN_GAMMA
    return (
        np.add.reduceat(mix64(words), span_offsets[:-1])
        + sizes.astype(np.uint64) * MIX_MULTIPLIER_1
    )


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive hashes by repeatedly doubling the window size."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        multiplier = mix64(np.array([window_size])) | np.uint64(1)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        window_size += step
    return hashes


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the length of each list, treating null lists as empty."""
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
