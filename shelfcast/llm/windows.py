"""Sliding windows over a block of texts: anchor selection, pieces and duplicate spans.

A *window* is a fixed-length sequence of consecutive symbols in one text. Its *anchor* is the start
position of its minimizer (the n-gram with the smallest hash), which is called the anchor's
*prefix*. Identical windows select the same anchor. Adjacent windows that share an anchor form one
*piece* of text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, decode, encode, split, substring

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    chunk_slices,
    flatten_lists,
    hash_ngrams,
    list_array,
    concat_ranges,
    run_offsets,
    hash_spans,
    struct_array,
    find_true_runs,
    merge_ranges,
    subtract_ranges,
)
from shelfcast.llm.texts import SPACE, Block, byte_block, row_slices

# The prefix length is one fifth of the window length.
PREFIXES_PER_WINDOW = 5
SYMBOLS_PER_BATCH = 2**16

RUN_SCHEMA = "doc_id long, text_hash long, start long, windows long, prefix long"
PIECE_SCHEMA = f"{RUN_SCHEMA}, anchor long, piece binary"
SPANS_TYPE = "array<struct<start: long, end: long>>"


class ByteText:
    """Texts tokenized into bytes."""

    def __init__(self, texts: pa.Array):
        self.block = byte_block(texts)
        self.data = self.block.symbols

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol spans to byte offsets in ``data``."""
        return starts, ends

    @staticmethod
    def cut(piece: Column, start: Column, length: Column) -> Column:
        """Extract ``length`` symbols from a piece at zero-based offset ``start``."""
        return substring(piece, start.cast("int") + 1, length.cast("int"))


class WordText:
    """Texts tokenized on ASCII whitespace; ``data`` has one space after each word."""

    def __init__(self, texts: pa.Array):
        raw = byte_block(texts)
        padded = np.insert(raw.symbols, raw.bounds[1:], SPACE)
        keep_mask = (padded != SPACE) & ((padded < ord("\t")) | (padded > ord("\r")))
        starts, ends = find_true_runs(keep_mask)
        keep_mask[ends], padded[ends] = True, SPACE
        self.data = padded[keep_mask]
        self.words = Block(self.data, lengths_to_offsets(ends - starts + 1))
        hashes = np.empty(len(starts), np.uint64)
        for i in range(0, len(starts), SYMBOLS_PER_BATCH):
            offsets = self.words.bounds[i : i + SYMBOLS_PER_BATCH + 1]
            data = self.data[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            hashes[i : i + SYMBOLS_PER_BATCH] = hash_spans(
                data, offsets[:-1], offsets[1:] - 1
            )
        self.block = Block(
            hashes, np.searchsorted(starts, raw.bounds + np.arange(len(raw.bounds)))
        )

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans to byte offsets in ``data``, excluding the trailing space."""
        return self.words.bounds[starts], self.words.bounds[ends] - 1

    @staticmethod
    def cut(piece: Column, start: Column, length: Column) -> Column:
        """Extract ``length`` words from a piece at zero-based word offset ``start``."""
        words = split(decode(piece, "ISO-8859-1"), " ")
        selected_words = F.slice(words, start.cast("int") + 1, length.cast("int"))
        return encode(array_join(selected_words, " "), "ISO-8859-1")


@dataclass(frozen=True)
class Repeats:
    """Maximal symbol spans covered by duplicate windows, as positions in ``text.block``."""

    text: ByteText | WordText
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def merged(
        cls, text, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Repeats":
        """Merge sorted spans that overlap or touch; a per-text offset keeps texts separate."""
        run_starts, run_ends = merge_ranges(starts + text_ids, ends + text_ids)
        text_ids = text_ids[np.searchsorted(starts + text_ids, run_starts)]
        return cls(text, text_ids, run_starts - text_ids, run_ends - text_ids)

    def sizes(self) -> np.ndarray:
        """Count the symbols in each text's duplicate spans."""
        n_texts = len(self.text.block.lengths)
        return np.bincount(self.owners, self.ends - self.starts, n_texts).astype(
            np.int64
        )

    def spans(self) -> pa.ListArray:
        """Return each text's spans as zero-based, end-exclusive offsets within that text."""
        bounds = self.text.block.bounds
        text_starts = bounds[self.owners]
        spans = struct_array(
            start=self.starts - text_starts, end=self.ends - text_starts
        )
        return list_array(spans, np.searchsorted(self.owners, np.arange(len(bounds))))

    def remainders(self, separator: bytes) -> pa.BinaryArray:
        """Remove each text's duplicate spans and join the remaining parts with ``separator``."""
        block = self.text.block
        data = memoryview(self.text.data)
        starts, ends = subtract_ranges(
            block.bounds[:-1], block.bounds[1:], self.starts, self.ends
        )
        parts = [[] for _ in block.lengths]
        byte_spans = self.text.byte_spans(starts, ends)
        for text_id, start, end in zip(block.owners(starts), *byte_spans, strict=True):
            parts[text_id].append(data[start:end])
        return pa.array(
            [separator.join(text_parts) for text_parts in parts], pa.binary()
        )


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` symbols.

    A *run* is a sequence of consecutive windows, given by its ``start`` and count (``windows``).
    """

    reading: type[ByteText] | type[WordText]
    length: int

    @property
    def prefix_length(self) -> int:
        return self.length // PREFIXES_PER_WINDOW

    @property
    def anchor_places(self) -> int:
        """Number of candidate anchor positions per window; also the maximum windows per piece."""
        return self.length - self.prefix_length + 1

    def runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield single-anchor runs (``RUN_SCHEMA``) from batches with ``key`` and ``text``."""
        for batch, text in self._read(batches):
            for *run, _ in self._anchored(text.block, *self._ranges(text.block)):
                yield pa.record_batch(_run_columns(batch, text.block, *run))

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield pieces (``PIECE_SCHEMA``) for all windows not in the batches' ``runs`` column."""
        for batch, text in self._read(batches):
            ranges, data = (
                self._ranges_without(text.block, batch["runs"]),
                text.data.tobytes(),
            )
            for starts, counts, prefixes, anchors in self._anchored(
                text.block, *ranges
            ):
                spans = np.column_stack(
                    text.byte_spans(starts, starts + counts + self.length - 1)
                )
                pieces = pa.array(
                    [data[start:end] for start, end in spans.tolist()], pa.binary()
                )
                columns = _run_columns(batch, text.block, starts, counts, prefixes)
                yield pa.record_batch(
                    columns | {"anchor": anchors - starts, "piece": pieces}
                )

    def repeats(self, texts: pa.Array, original_runs: pa.ListArray) -> Repeats:
        """Return the spans covered by windows outside each text's ``original_runs``."""
        text = self.reading(texts)
        starts, ends = self._ranges_without(text.block, original_runs)
        return Repeats.merged(
            text, text.block.owners(starts), starts, ends + self.length - 1
        )

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in row_slices(batch["text"]):
                yield batch[row_slice], self.reading(batch["text"][row_slice])

    def _ranges(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of window start positions for each text."""
        starts = block.bounds[:-1]
        return starts, np.maximum(block.bounds[1:] - self.length + 1, starts)

    def _ranges_without(
        self, block: Block, runs: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        flat_runs, counts = flatten_lists(runs)
        starts = (
            np.repeat(block.bounds[:-1], counts) + flat_runs.field("start").to_numpy()
        )
        return subtract_ranges(
            *self._ranges(block), starts, starts + flat_runs.field("windows").to_numpy()
        )

    def _anchored(
        self, block: Block, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple]:
        """Split window ranges by anchor, yielding (starts, window counts, prefixes, anchors)."""
        n_parts = -((starts - ends) // SYMBOLS_PER_BATCH)
        starts = (
            np.repeat(starts, n_parts) + concat_ranges(0, n_parts) * SYMBOLS_PER_BATCH
        )
        counts = np.minimum(np.repeat(ends, n_parts) - starts, SYMBOLS_PER_BATCH)
        for chunk in chunk_slices(counts + self.length, SYMBOLS_PER_BATCH):
            subblock = block.spans(
                starts[chunk], starts[chunk] + counts[chunk] + self.length - 1
            )
            prefixes = hash_ngrams(subblock.symbols * GOLDEN_GAMMA, self.prefix_length)
            window_starts = concat_ranges(subblock.bounds[:-1], counts[chunk])
            anchors = _sliding_argmin(prefixes, self.anchor_places)[window_starts]
            run_bounds = run_offsets(anchors)
            run_starts = window_starts[run_bounds[:-1]]
            anchors = anchors[run_bounds[:-1]]
            shifts = (starts[chunk] - subblock.bounds[:-1])[subblock.owners(run_starts)]
            yield run_starts + shifts, np.diff(run_bounds), prefixes[anchors].view(
                np.int64
            ), anchors + shifts


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing only high bits."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & index_mask).view(np.int64)


def _run_columns(batch: pa.RecordBatch, block: Block, starts, counts, prefixes) -> dict:
    text_ids = block.owners(starts)
    keys = {
        name: batch["key"].field(name).take(text_ids)
        for name in ("doc_id", "text_hash")
    }
    return keys | {
        "start": starts - block.bounds[text_ids],
        "windows": counts,
        "prefix": prefixes,
    }
