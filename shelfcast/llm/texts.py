"""Convert Arrow text arrays to NumPy arrays in blocks small enough to bound task memory."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    hash_ngrams,
    lengths_to_segment_ids,
    concat_ranges,
    hash_spans,
    find_true_runs,
)

BLOCK_BYTES = 2**18
# Fixed overhead added to each row's size, so the byte limit also caps the rows per block.
ROW_BYTES = 64
SPACE = 0x20


@dataclass(frozen=True)
class Block:
    """A ragged array in which sequence ``i`` is ``symbols[bounds[i]:bounds[i + 1]]``."""

    symbols: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence containing each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> "Block":
        """Return a new block with one sequence per span."""
        return Block(
            self.symbols[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def to_binary(self) -> pa.BinaryArray:
        """Return an Arrow binary array containing the bytes of each sequence."""
        offsets = (self.bounds * self.symbols.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.symbols)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, block_bytes=BLOCK_BYTES
):
    """Create an Arrow UDF that applies ``func`` to slices of about ``block_bytes`` of text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in row_slices(texts, block_bytes)]
        )

    return arrow_udf(apply, return_type)


def row_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return row slices of at most ``block_bytes``; an oversized text gets its own slice."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, block_bytes)


def byte_block(texts: pa.Array) -> Block:
    """Return a zero-copy view of the bytes of a string or binary array."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return Block(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def character_block(texts: list[str]) -> Block:
    """Return the code points of ``texts``, padding each text with a space on both sides."""
    encoded = "".join(f" {text} " for text in texts).encode("utf-32-le")
    lengths = np.array([len(text) + 2 for text in texts], np.int64)
    return Block(np.frombuffer(encoded, np.uint32), lengths_to_offsets(lengths))


def character_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[Block]:
    """Yield multiple texts as one block, or a single text as chunks split at whitespace."""
    if len(texts) > 1:
        yield character_block(texts.to_pylist())
        return
    for chunk in re.finditer(rf"(?s).{{1,{block_bytes}}}\S*|^", texts[0].as_py()):
        yield character_block([chunk[0]])


def translate(
    code_points: np.ndarray, func: Callable[[str], int], dtype=np.uint32
) -> np.ndarray:
    """Map ``func`` over the code points, calling it only once per distinct character."""
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct_points.max(initial=0) + 1, dtype)
    lookup[distinct_points] = [func(chr(code_point)) for code_point in distinct_points]
    return lookup.take(code_points)


def folded(character: str) -> int:
    """Return a character's lowercase code point, normalising any whitespace to a space."""
    return SPACE if character.isspace() else ord(character.lower()[0])


def is_letter(character: str) -> bool:
    """Return whether a character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def word_block(texts: pa.Array) -> Block:
    """Split a slice of texts on whitespace and hash each lowercased word."""
    hashes = []
    bounds = np.zeros(len(texts) + 1, np.int64)
    for block in character_blocks(texts):
        code_points = translate(block.symbols, folded)
        starts, ends = find_true_runs(code_points != SPACE)
        hashes.append(hash_spans(code_points, starts, ends))
        bounds += np.searchsorted(starts, block.bounds)
    return Block(np.concatenate(hashes), bounds)


def shingle_block(texts: pa.Array, shingle_size: int) -> Block:
    """Hash each shingle of ``shingle_size`` words. Shorter or empty texts produce one shingle."""
    block = word_block(texts)
    padded_bounds = lengths_to_offsets(np.maximum(block.lengths, shingle_size))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], block.lengths)] = block.symbols
    ngrams = Block(hash_ngrams(padded, shingle_size), padded_bounds)
    return ngrams.spans(padded_bounds[:-1], padded_bounds[1:] - shingle_size + 1)


def distinct_counts(block: Block) -> tuple[Block, np.ndarray]:
    """Return each sequence's distinct symbols in ascending order, along with their counts."""
    sorted_symbols = block.symbols.copy()
    for start, end in zip(block.bounds[:-1], block.bounds[1:], strict=True):
        sorted_symbols[start:end].sort()
    segment_ids = lengths_to_segment_ids(block.lengths)
    is_run_start = np.ones(len(sorted_symbols), bool)
    is_run_start[1:] = (sorted_symbols[1:] != sorted_symbols[:-1]) | (
        segment_ids[1:] != segment_ids[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    distinct = Block(
        sorted_symbols[run_starts], np.searchsorted(run_starts, block.bounds)
    )
    return distinct, np.diff(run_starts, append=len(sorted_symbols))
