"""Detect benchmark passages in documents, up to a maximum character edit distance.

By the q-gram lemma, text within ``k`` edits of a passage of ``n`` characters shares at least
``n + 1 - q * (k + 1)`` of its q-grams, all on ``k + 1`` adjacent diagonals. Shared q-grams are
counted in overlapping bands of diagonals. A window slides along each band one character at a time,
and every passage that meets the bound is verified by alignment. The filter has no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    chunk_slices,
    hash_ngrams,
    list_array,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from shelfcast.llm.corpus import (
    left_join_as_struct,
    row_key,
    materialize,
    unique_column_name,
)
from shelfcast.llm.texts import (
    SPACE,
    Block,
    character_block,
    folded,
    row_slices,
    make_text_udf,
    translate,
    sanitized_text,
)

CHARACTERS_PER_BATCH = 2**18
HITS_PER_BATCH = 2**20
ALIGNMENTS_PER_BATCH = 2**12
# Long items are indexed as overlapping pieces, so that each passage lies in exactly one piece.
PASSAGES_PER_PIECE = 2**9
# The block of benchmark text held by a task may exceed its target size by this factor.
BLOCK_SLACK = 2


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    A passage is any ``passage_chars`` consecutive characters of an item. A shorter item is a single
    passage; items under ``min_chars`` are skipped because they could match by chance. A match may
    have ``error_rate`` edits per character, capped so that the q-gram lemma still requires at least
    ``q // 2`` shared q-grams. The corpus is scanned once per block of about
    ``block_passages * passage_chars`` benchmark characters, which bounds the index size per task.
    """

    passage_chars: int = 100
    min_chars: int = 32
    error_rate: float = 0.1
    q: int = 8
    block_passages: int = 20_000

    def edit_budgets(self, lengths: np.ndarray) -> np.ndarray:
        filter_limits = (lengths + 1 - max(self.q // 2, 1)) // self.q - 1
        return np.minimum(
            (lengths * self.error_rate).astype(np.int64), filter_limits
        ).clip(min=0)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, the benchmark items with a passage in the text.

    Matching ignores case and collapses whitespace. Each leak holds the ``item_id``, the edit
    distance of the closest passage (``edits``), and the ``end`` of its first such match, in code
    points.

    Each row is evaluated on its full text alone, so ids may be null or duplicated. Null and empty
    texts in either table never match. Existing columns with the output names are replaced.
    """
    split_udf = make_text_udf(
        lambda texts: _split_into_pieces(texts, settings), "array<binary>"
    )
    exploded = benchmark.select(
        "item_id", explode(split_udf(sanitized_text())).alias("piece")
    )
    pieces = materialize(exploded.withColumn("piece_key", xxhash64("piece")), "pieces")
    texts = docs.select(row_key().alias("key"), sanitized_text().alias("text"))
    schema = "key struct<doc_id: long, text_hash: long>, piece_key long, edits long, end long"
    block_matches = [
        materialize(
            texts.mapInArrow(PassageIndex(block, settings).search, schema), "leaks"
        )
        for block in _partition_pieces(
            pieces, settings.block_passages * settings.passage_chars
        )
    ]
    piece_items = pieces.select("piece_key", "item_id").distinct()
    matches = reduce(DataFrame.union, block_matches).join(piece_items, "piece_key")
    best_matches = matches.groupBy("key", "item_id").agg(
        F.min(struct("edits", "end")).alias("best")
    )
    leak = struct("item_id", "best.edits", "best.end")
    leaks_by_doc = best_matches.groupBy("key").agg(
        sort_array(collect_list(leak)).alias("leaks")
    )

    temp_name = unique_column_name(docs, "leaked")
    leaks = coalesce(col(temp_name)["leaks"], array())
    joined = left_join_as_struct(
        docs, row_key(), materialize(leaks_by_doc, "leaks"), temp_name
    )
    return joined.withColumns({"contaminated": size(leaks) > 0, "leaks": leaks}).drop(
        temp_name
    )


def normalize_texts(texts: pa.Array) -> tuple[Block, np.ndarray]:
    """Lowercase texts, collapse whitespace, and pad both ends with a space.

    Returns the normalized block and the original position of each remaining character.
    """
    block = character_block(texts.to_pylist())
    code_points = translate(block.symbols, folded)
    keep_mask = (code_points != SPACE) | run_start_mask(code_points)
    keep_mask[block.bounds[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    return (
        Block(code_points[positions], np.searchsorted(positions, block.bounds)),
        positions,
    )


class PassageIndex:
    """A hash index of the q-grams in a block of benchmark pieces."""

    def __init__(self, pieces: list, settings: LeakSettings):
        self._q = settings.q
        self._keys = np.array([row.piece_key for row in pieces], np.int64)
        self._lengths = np.array([len(row.piece) // 4 for row in pieces], np.int64)
        self._points = np.frombuffer(b"".join(row.piece for row in pieces), np.uint32)
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._passage_lengths = np.minimum(self._lengths, settings.passage_chars)
        self._budgets = settings.edit_budgets(self._passage_lengths)
        self._needed = self._passage_lengths + 1 - self._q * (self._budgets + 1)
        self._most_edits = int(self._budgets.max(initial=0))
        # A band is two steps wide, so any k + 1 adjacent diagonals lie within one band.
        self._step_bits = self._most_edits.bit_length()
        self._offset_bits = int(self._lengths.max(initial=0)).bit_length()
        self._reach = settings.passage_chars + (4 << self._step_bits)
        self._gap = (1 << self._offset_bits) + (4 << self._step_bits)

        counts = self._lengths - self._q + 1
        grams = self._grams(self._points)[concat_ranges(self._starts, counts)]
        order = np.argsort(grams)
        self._entry_grams = grams[order]
        self._entry_pieces = lengths_to_segment_ids(counts)[order].astype(np.int32)
        self._entry_offsets = concat_ranges(0, counts)[order].astype(np.int32)
        self._slot_bits = len(grams).bit_length() + 2
        slot_sizes = np.bincount(self._slots(grams), minlength=2**self._slot_bits)
        self._slot_bounds = lengths_to_offsets(slot_sizes).astype(np.int32)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield verified matches in batches of ``key`` and ``text``, including each piece's best."""
        for batch in batches:
            for rows in row_slices(batch["text"]):
                block, positions = normalize_texts(batch["text"][rows])
                text_ends = pc.utf8_length(batch["text"][rows]).to_numpy()
                for pieces, offsets, text_ids, diagonals in self.candidates(block):
                    edits, ends = self._align(
                        block, pieces, offsets, text_ids, diagonals
                    )
                    matches = np.flatnonzero(edits <= self._budgets[pieces])
                    matches = matches[
                        np.lexsort(
                            [key[matches] for key in (ends, edits, pieces, text_ids)]
                        )
                    ]
                    best = matches[
                        run_start_mask(text_ids[matches])
                        | run_start_mask(pieces[matches])
                    ]
                    ends = (
                        positions[ends[best] - 1]
                        - positions[block.bounds[text_ids[best]]]
                    )
                    yield pa.record_batch(
                        {
                            "key": batch["key"][rows].take(text_ids[best]),
                            "piece_key": self._keys[pieces[best]],
                            "edits": edits[best],
                            "end": np.minimum(ends, text_ends[text_ids[best]]),
                        }
                    )

    def candidates(self, block: Block) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (piece, offset, text, lowest band diagonal) for passages that pass the filter."""
        # Number the diagonals with a gap between texts, so that no band spans two texts.
        gaps = self._gap * np.arange(1, len(block.bounds))
        band_bits = (
            int(block.bounds[-1] + gaps[-1] + self._gap) >> self._step_bits
        ).bit_length()
        for positions, entries in self._hits(block.symbols):
            shifts = np.repeat(gaps, np.diff(np.searchsorted(positions, block.bounds)))
            gram_offsets = self._entry_offsets[entries]
            steps = (positions + shifts - gram_offsets) >> self._step_bits
            cells = self._entry_pieces[entries].astype(np.int64) << band_bits | steps
            hits = np.sort(cells << self._offset_bits | gram_offsets)
            for bands, offsets in self._slide(hits, band_bits):
                for start in range(0, len(bands), ALIGNMENTS_PER_BATCH):
                    chunk = slice(start, start + ALIGNMENTS_PER_BATCH)
                    pieces, steps = np.divmod(bands[chunk], 2**band_bits)
                    diagonals = steps << self._step_bits
                    text_ids = np.searchsorted(block.bounds[1:] + gaps, diagonals)
                    yield pieces, offsets[chunk], text_ids, diagonals - gaps[text_ids]

    def _slide(
        self, hits: np.ndarray, band_bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bands and offsets at which a passage meets the shared q-gram threshold.

        ``hits`` must be sorted. Each is a bit-packed piece, diagonal step and q-gram offset.
        """
        cells = hits >> self._offset_bits
        run_starts = np.flatnonzero(run_start_mask(cells))
        threshold_indices = np.minimum(
            run_starts + self._needed[cells[run_starts] >> band_bits] - 1, len(cells)
        )
        run_starts = run_starts[
            np.append(cells, 2**62)[threshold_indices] <= cells[run_starts] + 1
        ]
        for chunk in chunk_slices(
            self._lengths[cells[run_starts] >> band_bits], CHARACTERS_PER_BATCH
        ):
            hit_starts = run_starts[chunk]
            bands = cells[run_starts[chunk]]
            pieces = bands >> band_bits
            counts = np.searchsorted(cells, bands + 2) - hit_starts
            lengths = self._lengths[pieces]
            window_sizes = self._passage_lengths[pieces]
            bounds = lengths_to_offsets(lengths)
            gram_offsets = hits[concat_ranges(hit_starts, counts)] & (
                (1 << self._offset_bits) - 1
            )
            is_shared = np.zeros(bounds[-1], bool)
            is_shared[np.repeat(bounds[:-1], counts) + gram_offsets] = True
            prefix_sums = lengths_to_offsets(is_shared)
            band_ids = lengths_to_segment_ids(lengths - window_sizes + 1)
            offsets = concat_ranges(0, lengths - window_sizes + 1)
            starts = bounds[band_ids] + offsets
            window_counts = (
                prefix_sums[starts + window_sizes[band_ids] - self._q + 1]
                - prefix_sums[starts]
            )
            meets_threshold = window_counts >= self._needed[pieces[band_ids]]
            yield bands[band_ids[meets_threshold]], offsets[meets_threshold]

    def _grams(self, code_points: np.ndarray) -> np.ndarray:
        return hash_ngrams(code_points * GOLDEN_GAMMA, self._q)

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams >> (64 - self._slot_bits)).view(np.int64)

    def _hits(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text positions and index entries with matching q-grams, in overlapping chunks."""
        for batch_start in range(0, len(code_points), CHARACTERS_PER_BATCH):
            grams = self._grams(
                code_points[
                    batch_start : batch_start + CHARACTERS_PER_BATCH + self._reach
                ]
            )
            slots = self._slots(grams)
            slot_starts = self._slot_bounds[slots]
            counts = self._slot_bounds[slots + 1] - slot_starts
            for chunk in chunk_slices(counts, HITS_PER_BATCH):
                occupied = chunk.start + np.flatnonzero(
                    counts[chunk.start : chunk.stop + self._reach]
                )
                positions = np.repeat(occupied, counts[occupied])
                entries = concat_ranges(slot_starts[occupied], counts[occupied])
                is_match = self._entry_grams[entries] == grams[positions]
                yield batch_start + positions[is_match], entries[is_match]

    def _align(
        self, block: Block, pieces, offsets, text_ids, diagonals
    ) -> tuple[np.ndarray, ...]:
        """Return each passage's banded edit distance and the end position of its best alignment.

        Distances above the edit budget may be overestimated.
        """
        width = (2 << self._step_bits) + 2 * self._most_edits
        lengths = self._passage_lengths[pieces]
        text_starts = diagonals + offsets - self._most_edits
        columns = text_starts + np.arange(width + lengths.max())[:, None]
        in_bounds = (columns >= block.bounds[text_ids]) & (
            columns < block.bounds[text_ids + 1]
        )
        text = np.where(
            in_bounds, block.symbols.take(columns, mode="clip"), np.uint32(2**32 - 1)
        )
        passage_starts = self._starts[pieces] + offsets
        last_rows = set(np.unique(lengths - 1).tolist())
        costs, final_costs = np.zeros(
            (2, width, len(pieces)), np.min_scalar_type(len(columns))
        )
        for row in range(lengths.max()):
            expected = self._points.take(passage_starts + row, mode="clip")
            prev_costs = costs
            costs = costs + (text[row : row + width] != expected)
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            # Insertion runs of length 1, 2, 4, ... combine to cover every length within the budget.
            for run in (1 << bit for bit in range(self._step_bits)):
                np.minimum(costs[run:], costs[:-run] + run, out=costs[run:])
            if row in last_rows:
                np.copyto(final_costs, costs, where=lengths == row + 1)
        ends = np.minimum(
            text_starts + final_costs.argmin(axis=0) + lengths,
            block.bounds[text_ids + 1],
        )
        return final_costs.min(axis=0).astype(np.int64), ends


def _split_into_pieces(texts: pa.Array, settings: LeakSettings) -> pa.ListArray:
    """Split each item's code points into pieces that overlap by the passage length minus one."""
    block, _ = normalize_texts(texts)
    lengths = block.lengths - 2
    passage_lengths = np.minimum(lengths, settings.passage_chars)
    long_enough = lengths >= max(settings.min_chars, settings.q)
    counts = np.where(
        long_enough, (lengths - passage_lengths) // PASSAGES_PER_PIECE + 1, 0
    )
    items = lengths_to_segment_ids(counts)
    starts = block.bounds[items] + 1 + concat_ranges(0, counts) * PASSAGES_PER_PIECE
    ends = (
        np.minimum(
            starts + PASSAGES_PER_PIECE + passage_lengths[items],
            block.bounds[items + 1],
        )
        - 1
    )
    return list_array(block.spans(starts, ends).to_binary(), lengths_to_offsets(counts))


def _partition_pieces(pieces: DataFrame, target_chars: int) -> Iterator[list]:
    """Hash-partition the distinct pieces into blocks of about ``target_chars`` characters.

    Block sizes are checked before collecting. An oversized piece gets its own block.
    """
    distinct_pieces = pieces.select("piece_key", "piece").distinct()
    char_count = F.sum(length("piece") / 4)
    total_chars, num_pieces = distinct_pieces.agg(char_count, count("*")).first()
    num_blocks = (
        min(math.ceil(total_chars / target_chars), num_pieces) if num_pieces else 1
    )
    too_large = (char_count > BLOCK_SLACK * target_chars) & (count("*") > 1)
    while True:
        partitioned = distinct_pieces.withColumn(
            "block", pmod("piece_key", lit(num_blocks))
        )
        if (
            partitioned.groupBy("block")
            .agg(too_large.alias("too_large"))
            .filter("too_large")
            .isEmpty()
        ):
            break
        num_blocks *= 2
    for block in range(num_blocks):
        yield partitioned.filter(col("block") == block).collect()
