"""SimHash document fingerprinting and neighbour search within a Hamming radius."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    conv,
    count,
    lit,
    lower,
    pmod,
    posexplode,
    substring,
    transform,
    xxhash64,
)

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    list_array,
    mix64,
    lengths_to_segment_ids,
    run_start_mask,
)
from shelfcast.llm.corpus import left_join_as_struct, materialize, unique_column_name
from shelfcast.llm.groups import iter_member_pairs, assign_tiles, rebatch_by_group
from shelfcast.llm.texts import (
    Block,
    distinct_counts,
    shingle_block,
    make_text_udf,
    sanitized_text,
)

FINGERPRINT_BITS = 128
# Maximum distance observed between near-duplicates (five-word shingle Jaccard similarity >= 0.8).
HAMMING_RADIUS = 19
TILE_ROWS = 16_384
ENTRIES_PER_BATCH = 8_192


def with_fingerprint(docs: DataFrame, term_words: int = 1) -> DataFrame:
    """Add ``fingerprint``, the 128-bit SimHash of the text as a hex string.

    A term is a shingle of ``term_words`` lowercased words, with weight ``1 + floor(log2(count))``.
    The weight is added for the set bits of its hash and subtracted for the others; ties give 0.
    A text shorter than a shingle is one term, so null and blank texts share a fingerprint. Ids are
    unused and may be null or duplicated. An existing ``fingerprint`` column is overwritten.
    """
    fingerprint = make_text_udf(partial(_compute_simhash, term_words), "binary")(
        sanitized_text()
    )
    return docs.withColumn("fingerprint", lower(F.hex(fingerprint)))


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    pairs = zip(_split_fingerprint(left), _split_fingerprint(right), strict=True)
    return sum(
        bit_count(left_half.bitwiseXOR(right_half)) for left_half, right_half in pairs
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def hamming_neighbours(
    docs: DataFrame, radius: int = HAMMING_RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each ``fingerprint`` with its ``neighbours``, the others within ``radius`` bits.

    A fingerprint's neighbours are split across rows of bounded size, and each appears once. Null
    and duplicate fingerprints are ignored.

    The bits are split into ``radius`` + 2 blocks, so any two neighbours match on at least two
    blocks. Each pair of blocks defines a table. Only the first block is the shuffle key; tasks sort
    by the second. Buckets with more than ``tile_rows`` fingerprints are compared in tiles. A large
    radius shortens the keys, making the runtime quadratic in the number of fingerprints.
    """
    tiles = _build_table_tiles(docs, radius, tile_rows)
    neighbours = tiles.mapInArrow(
        partial(_neighbour_lists, radius), "own binary, others array<binary>"
    )
    return neighbours.select(
        lower(F.hex("own")).alias("fingerprint"),
        transform("others", lambda neighbour: lower(F.hex(neighbour))).alias(
            "neighbours"
        ),
    )


def count_neighbours(
    docs: DataFrame, radius: int = HAMMING_RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``n_neighbours``, the fingerprint's number of ``hamming_neighbours`` (0 if it is null).

    Pairs are counted within each task, so large near-duplicate clusters need no large pair table.
    """
    tiles = _build_table_tiles(docs, radius, tile_rows)
    partial_counts = tiles.mapInArrow(
        partial(_neighbour_counts, radius), "own binary, count long"
    )
    counts = partial_counts.groupBy(lower(F.hex("own")).alias("key")).agg(
        F.sum("count").alias("count")
    )
    temp_col = unique_column_name(docs, "neighbours")
    joined = left_join_as_struct(docs, col("fingerprint"), counts, temp_col)
    return joined.withColumn(
        "n_neighbours", coalesce(col(temp_col)["count"], lit(0))
    ).drop(temp_col)


def block_masks(radius: int) -> np.ndarray:
    """Return each block's bitmasks for the high and low halves of a fingerprint."""
    block_ids = np.arange(FINGERPRINT_BITS) * (radius + 2) // FINGERPRINT_BITS
    masks = block_ids == np.arange(radius + 2)[:, None]
    return np.packbits(masks, axis=1).view(">u8").astype(np.uint64)


def _build_table_tiles(docs: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    fingerprints = (
        docs.select("fingerprint").filter(col("fingerprint").isNotNull()).distinct()
    )
    high, low = _split_fingerprint(col("fingerprint"))
    halves = materialize(
        fingerprints.select(high.alias("high"), low.alias("low")), "fingerprints"
    )
    bucket_keys = [
        xxhash64(
            lit(table),
            col("high").bitwiseAND(high_mask),
            col("low").bitwiseAND(low_mask),
        )
        for table, (high_mask, low_mask) in enumerate(
            block_masks(radius)[:-1].view(np.int64).tolist()
        )
    ]
    entries = halves.select(
        "high", "low", posexplode(array(bucket_keys)).alias("table", "bucket")
    )
    sizes = entries.groupBy("bucket").agg(ceil(count("*") / tile_rows).alias("blocks"))
    joined = entries.join(
        materialize(sizes.filter("blocks > 1"), "crowded-buckets"), "bucket", "left"
    )
    n_blocks = coalesce("blocks", lit(1))
    return assign_tiles(
        joined, "bucket", pmod(xxhash64("high", "low"), n_blocks), n_blocks
    )


def _split_fingerprint(fingerprint: Column) -> list[Column]:
    """Split a hex fingerprint into two signed 64-bit integers."""
    return [
        conv(substring(fingerprint, start, 16), 16, -10).cast("long")
        for start in (1, 17)
    ]


def _compute_simhash(term_words: int, texts: pa.Array) -> pa.Array:
    """Compute each text's SimHash, summing weights by hash byte value before expanding to bits."""
    terms, counts = distinct_counts(shingle_block(texts, term_words))
    _, weights = np.frexp(counts)
    first_half = mix64(terms.symbols)
    hash_bytes = (
        np.column_stack([first_half, mix64(first_half)]).astype("<u8").view(np.uint8)
    )
    signs = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
    bin_offsets, weights = 256 * lengths_to_segment_ids(terms.lengths), weights.astype(
        np.float64
    )
    bit_sums = [
        np.bincount(bin_offsets + values, weights, 256 * len(texts)).reshape(-1, 256)
        @ signs
        for values in hash_bytes.T
    ]
    return _as_binary(np.packbits(np.hstack(bit_sums) > 0, axis=1))


def _as_binary(rows: np.ndarray) -> pa.BinaryArray:
    return Block(
        rows.ravel().view(np.uint8), np.arange(len(rows) + 1) * FINGERPRINT_BITS // 8
    ).to_binary()


def _iter_tile_pairs(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the fingerprints and ``_find_close_pairs`` output for each batch of complete tiles."""
    for batch, bounds in rebatch_by_group(batches, "tile", ENTRIES_PER_BATCH):
        bits = np.column_stack([batch["high"], batch["low"]]).view(np.uint64)
        yield _as_binary(bits.astype(">u8")), _find_close_pairs(
            radius, bits, batch, bounds
        )


def _find_close_pairs(
    radius: int, bits: np.ndarray, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of pairs within ``radius`` bits in a ``batch`` of complete tiles.

    Each pair is emitted in both directions, and only by the first table in which it collides.
    """
    masks = block_masks(radius)
    first_blocks = batch["table"].to_numpy()
    tile_ids = lengths_to_segment_ids(np.diff(bounds))
    sides = batch["side"].to_numpy()
    for second_block in range(first_blocks.min() + 1, len(masks)):
        members = np.flatnonzero(first_blocks < second_block)
        keys = [
            *(bits[members] & masks[second_block]).T,
            first_blocks[members],
            tile_ids[members],
        ]
        order = np.lexsort([sides[members], *keys])
        group_starts = np.flatnonzero(
            np.any([run_start_mask(key[order]) for key in keys], axis=0)
        )
        members = members[order]
        high, low = bits[members].T.copy()
        for left, right in iter_member_pairs(
            np.append(group_starts, len(members)), sides[members]
        ):
            high_xor = high[left] ^ high[right]
            low_xor = low[left] ^ low[right]
            matches = np.flatnonzero(
                np.bitwise_count(high_xor) + np.bitwise_count(low_xor) <= radius
            )
            for block in range(second_block):
                is_equal = (
                    high_xor[matches] & masks[block, 0]
                    | low_xor[matches] & masks[block, 1]
                ) == 0
                matches = matches[
                    is_equal == (first_blocks[members[left[matches]]] == block)
                ]
            if len(matches):
                left = members[left[matches]]
                right = members[right[matches]]
                yield np.append(left, right), np.append(right, left)


def _neighbour_lists(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fingerprints, pairs in _iter_tile_pairs(radius, batches):
        for left, right in pairs:
            indices, counts = np.unique(left, return_counts=True)
            neighbours = list_array(
                fingerprints.take(right[np.argsort(left)]), lengths_to_offsets(counts)
            )
            yield pa.record_batch(
                {"own": fingerprints.take(indices), "others": neighbours}
            )


def _neighbour_counts(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial neighbour counts, pre-aggregated to at most one row per tile member."""
    for fingerprints, pairs in _iter_tile_pairs(radius, batches):
        counts = np.zeros(len(fingerprints), np.int64)
        for left, _ in pairs:
            counts += np.bincount(left, minlength=len(counts))
        if len(indices := np.flatnonzero(counts)):
            yield pa.record_batch(
                {"own": fingerprints.take(indices), "count": counts[indices]}
            )
