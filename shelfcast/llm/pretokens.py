"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

The split is equivalent to ``SPLIT_PATTERN``, but is vectorized over a block of texts using
character classes, which is many times faster than matching the regex word by word.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import run_start_mask
from shelfcast.llm.texts import SPACE, Block, byte_block, row_slices

# Split pattern used with the BPE rank files: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SYMBOL, WHITE_SPACE, LETTER, NUMBER = range(4)
# File, group, record and unit separators. Arrow treats these as whitespace, but Unicode does not.
SEPARATORS = range(0x1C, 0x20)


def character_classes(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, using Arrow's Unicode tables.

    Arrow's tables match tiktoken's. Python's are older and the ``regex`` package's are newer, so
    either would split words containing recently added Unicode letters differently.
    """
    unique_points = np.setdiff1d(np.flatnonzero(np.bincount(code_points)), SEPARATORS)
    characters = pa.array(map(chr, unique_points), pa.string())
    predicates = {
        WHITE_SPACE: pc.utf8_is_space,
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
    }
    classes = np.full(code_points.max(initial=0) + 1, SYMBOL, np.uint8)
    for char_class, predicate in predicates.items():
        classes[unique_points[np.asarray(predicate(characters))]] = char_class
    return classes.take(code_points)


def joinable_byte_pairs(tokens: Iterable[bytes]) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that are adjacent in at least one token."""
    joinable = np.zeros((256, 256), bool)
    for token in tokens:
        joinable[list(token[:-1]), list(token[1:])] = True
    return joinable


def split_words(texts: pa.Array, joinable: np.ndarray) -> tuple[pa.BinaryArray, Block]:
    """Return the distinct words of valid UTF-8 ``texts`` as bytes, and each text's word indices.

    Words are also split between bytes that are not ``joinable``. No merge can cross such a
    boundary, so this gives shorter and fewer distinct words without changing the tokens.
    """
    block = byte_block(texts)
    slices = row_slices(texts)
    parts = [
        _word_starts(texts[rows], joinable) + block.bounds[rows.start]
        for rows in slices
    ]
    bounds = np.concatenate([*parts, block.bounds[-1:]])
    words = Block(block.symbols, bounds).to_binary().dictionary_encode()
    return words.dictionary, Block(
        words.indices.to_numpy(), np.searchsorted(bounds, block.bounds)
    )


def _word_starts(texts: pa.Array, joinable: np.ndarray) -> np.ndarray:
    block = byte_block(texts)
    char_offsets = np.flatnonzero(block.symbols & 0xC0 != 0x80)
    code_points = np.frombuffer(
        block.symbols.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    classes = character_classes(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[np.searchsorted(char_offsets, block.bounds)] = True
    is_word_start = np.append(run_start_mask(classes), True) | is_text_boundary

    # Split off the last character of a whitespace run; a plain space attaches to the next word.
    is_whitespace = classes == WHITE_SPACE
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_word_start[:-2] |= is_last_whitespace
    is_word_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == SPACE))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    split_mask = ~joinable[np.roll(block.symbols, 1), block.symbols]
    split_mask[char_offsets[is_word_start[:-1]]] = True
    return np.flatnonzero(split_mask)
