"""Test suffix-array and suffix-tree deduplication against brute-force sliding windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import prefix_groups
from shelfcast.llm.deep_shallow import sort_suffixes
from shelfcast.llm.suffix_array_dedup import remove_repeated_bytes
from shelfcast.llm.suffix_tree_dedup import (
    iter_internal_nodes,
    remove_repeated_passages,
)
from shelfcast.llm.windows import ByteText, Windows
from tests.llm.corpora import (
    make_documents,
    replace_words,
    run_on_edge_cases,
    generate_text,
)


def hash_windows(symbols, length):
    return [
        hash(symbols[start : start + length])
        for start in range(len(symbols) - length + 1)
    ]


def compute_expected_removal(symbols, is_duplicate, length):
    """Return the input length, removed count, removed spans and retained symbols."""
    removal_mask = bytearray(len(symbols))
    for start in np.flatnonzero(is_duplicate):
        removal_mask[start : start + length] = b"x" * length
    spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
    retained = [
        symbol
        for symbol, is_removed in zip(symbols, removal_mask, strict=True)
        if not is_removed
    ]
    return len(symbols), len(symbols) - len(retained), spans, retained


def assert_byte_dedup_correct(rows, length):
    texts = [(row.text or "").encode() for row in rows]
    counts = Counter(window for text in texts for window in hash_windows(text, length))
    for row, text in zip(rows, texts, strict=True):
        is_duplicate = [counts[window] > 1 for window in hash_windows(text, length)]
        *counts_and_spans, retained = compute_expected_removal(
            text, is_duplicate, length
        )
        assert (row.n_bytes, row.n_removed, row.spans, row.kept) == (
            *counts_and_spans,
            bytes(retained),
        )


def assert_passage_dedup_correct(rows, length):
    texts = [tuple(re.findall(r"[^ \t-\r]+", row.text or "")) for row in rows]
    doc_ids, min_id_by_window = [
        2**63 if row.doc_id is None else row.doc_id for row in rows
    ], {}
    for doc_id, words in sorted(zip(doc_ids, texts, strict=True), reverse=True):
        min_id_by_window |= dict.fromkeys(hash_windows(words, length), doc_id)
    for row, doc_id, words in zip(rows, doc_ids, texts, strict=True):
        is_duplicate = [
            min_id_by_window[window] < doc_id for window in hash_windows(words, length)
        ]
        *counts_and_spans, retained = compute_expected_removal(
            words, is_duplicate, length
        )
        assert (row.n_words, row.n_removed, row.spans, row.kept) == (
            *counts_and_spans,
            " ".join(retained),
        )


def make_overlapping_texts() -> list[tuple[int, str]]:
    """Generate near-duplicates, variable-length shared passages, periodic runs and two-word-vocabulary texts."""
    rng = random.Random(1)
    shared_words = generate_text("common", 90).split()
    texts = [replace_words(generate_text("base", 150), seed, 2) for seed in range(12)]
    for seed in range(40):
        passage = rng.choice([" ", " ", "\n\t"]).join(
            shared_words[: rng.randint(5, 90)]
        )
        texts.append(
            f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 40 - seed)}"
        )
    texts += [" ".join(rng.choices(["a", "é"], [9, 1], k=300)) for _ in range(8)]
    texts += [
        "ha " * 200,
        "x " + "ha " * 60,
        generate_text("own", 60) + " " + generate_text("own", 60),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(8, 70), st.integers(1, 5))
def test_deep_shallow_sort_matches_builtin_sort(seed, depth, n_buckets):
    rng = np.random.default_rng(seed)
    text = rng.choice(np.array([97, 0, 255], np.uint8), 600, p=[0.96, 0.02, 0.02])
    suffixes = rng.permutation(len(text) - depth + 1)
    bounds = np.linspace(0, len(suffixes), n_buckets + 1).astype(int)
    order, ties = sort_suffixes(text, suffixes, bounds, depth)
    for bucket in map(slice, bounds[:-1], bounds[1:]):
        prefixes = [bytes(text[start : start + depth]) for start in order[bucket]]
        assert sorted(order[bucket]) == sorted(suffixes[bucket]) and prefixes == sorted(
            prefixes
        )
        assert ties[bucket].tolist() == [
            False,
            *map(bytes.__eq__, prefixes, prefixes[1:]),
        ]


def test_finds_internal_nodes_of_small_tree():
    strings = np.array(
        [[1, 2, 3, -1], [1, 2, 3, -2], [1, 4, -3, -3], [1, 2, 3, -4], [7, 2, 3, -5]]
    )
    levels = iter_internal_nodes(strings, trees=np.array([0, 0, 0, 1, 2]))
    assert [(sorted(leaves), set(depths)) for leaves, _, depths in levels] == [
        ([0, 1, 2], {1}),
        ([0, 1], {3}),
    ]


@pytest.mark.parametrize(("length", "group_pieces"), [(200, 512), (200, 2), (21, 5)])
def test_removes_exactly_the_bytes_in_duplicate_substrings(spark, length, group_pieces):
    docs = make_documents(spark, make_overlapping_texts())
    rows = remove_repeated_bytes(docs, length, group_pieces=group_pieces).collect()
    assert_byte_dedup_correct(rows, length)


@pytest.mark.parametrize(("length", "group_pieces"), [(50, 512), (50, 2), (9, 512)])
def test_removes_exactly_the_passages_seen_in_earlier_documents(
    spark, length, group_pieces
):
    docs = make_documents(spark, make_overlapping_texts())
    rows = remove_repeated_passages(docs, length, group_pieces).collect()
    assert_passage_dedup_correct(rows, length)


def test_frequent_passage_does_not_skew_group_sizes(spark):
    def assert_group_size_bounded(pieces, length):
        assert np.bincount(pieces.groups).max() <= 10
        return np.zeros(len(pieces.text.block.symbols), bool)

    texts = [
        f"{generate_text(seed, 40)} {generate_text('hot', 30)} {generate_text(-seed, 40)}"
        for seed in range(1, 200)
    ]
    docs = make_documents(spark, enumerate(texts + texts[:1] * 200))
    prefix_groups.find_original_runs(
        docs, Windows(ByteText, 200), assert_group_size_bounded, group_pieces=10
    )


def test_whole_characters_option_respects_utf8_boundaries(spark):
    docs = make_documents(spark, [(1, "aé-0123456789-éa"), (2, "b©-0123456789-èb")])
    rows = sorted(remove_repeated_bytes(docs, 10, whole_characters=True).collect())
    assert [(row.kept, row.spans) for row in rows] == [
        (b"aa", [(1, 17)]),
        (b"bb", [(1, 17)]),
    ]


def test_byte_dedup_handles_edge_cases(spark):
    output_columns = "n_bytes", "n_removed", "spans", "kept"
    assert_byte_dedup_correct(
        run_on_edge_cases(spark, remove_repeated_bytes, *output_columns), 200
    )


def test_passage_dedup_handles_edge_cases(spark):
    output_columns = "n_words", "n_removed", "spans", "kept"
    assert_passage_dedup_correct(
        run_on_edge_cases(spark, remove_repeated_passages, *output_columns), 50
    )
