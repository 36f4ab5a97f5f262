"""Tests for benchmark leak detection, using brute-force alignment as the reference."""

import random
from functools import partial

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.corpus import read_table
from shelfcast.llm.decontamination import CHARACTERS_PER_BATCH, LeakSettings, find_leaks
from shelfcast.session import create_small_df
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    run_on_edge_cases,
    generate_text,
)


def make_benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def min_edit_distance(passage: str, text: str) -> int:
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    dp = np.zeros(len(text) + 1, int)
    for char in passage:
        dp = np.append(dp[0] + 1, np.minimum(dp[:-1] + (chars != char), dp[1:] + 1))
        dp = np.minimum.accumulate(dp - offsets) + offsets
    return dp.min()


def find_closest_passage(item: str, text: str) -> tuple[int, int]:
    """Return (edit distance, end offset) of the closest 100-character item passage in ``text``."""
    passages = np.lib.stride_tricks.sliding_window_view(np.array(list(item)), 100)
    chars = np.array(list(f" {text} "))
    offsets = np.arange(len(text) + 3)
    dp = np.zeros((len(passages), len(offsets)), int)
    for passage_chars in passages.T:
        costs = np.minimum(
            dp[:, :-1] + (chars != passage_chars[:, None]), dp[:, 1:] + 1
        )
        dp = (
            np.minimum.accumulate(np.hstack([dp[:, :1] + 1, costs]) - offsets, axis=1)
            + offsets
        )
    return dp.min(), min(dp.min(axis=0).argmin() - 1, len(text))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "#", "#" + text[index]]) + text[index + 1 :]
        )
    return " ".join(text.split())


@pytest.mark.parametrize("block_passages", [20_000, 2])
def test_filter_has_no_false_negatives_and_edit_distances_are_exact(
    spark, block_passages
):
    rng = random.Random(1)
    settings = LeakSettings(block_passages=block_passages)
    items = [
        generate_text(size, 30)[: size - 1] + "." for size in (32, 45, 64, 99, 100)
    ]
    texts = [
        f"{generate_text(n, n % 7)} {rng.choice(items)} {generate_text(-n, n % 3)}"
        for n in range(400)
    ]
    docs = make_documents(
        spark,
        [(n, apply_random_edits(text, n % 19, rng)) for n, text in enumerate(texts)],
    )
    rows = find_leaks(docs, make_benchmark(spark, enumerate(items)), settings).collect()
    budgets = settings.edit_budgets(np.array([len(item) for item in items]))
    assert budgets.tolist() == [2, 4, 6, 9, 10]
    for row in rows:
        distances = [min_edit_distance(item, f" {row.text} ") for item in items]
        expected = [
            (i, distance)
            for i, distance in enumerate(distances)
            if distance <= budgets[i]
        ]
        assert [leak[:2] for leak in row.leaks] == expected
    assert 100 < sum(row.contaminated for row in rows) < 350


def test_detects_copied_passage_at_any_item_offset(spark):
    item = generate_text("item", 200)
    starts = range(len(item) - 99)
    docs = make_documents(
        spark, [(start, f"<{item[start : start + 100]}>") for start in starts]
    )
    result = find_leaks(docs, make_benchmark(spark, [(7, item)])).select(
        "doc_id", "leaks"
    )
    assert dict(result.collect()) == {start: [(7, 0, 101)] for start in starts}


@pytest.mark.parametrize("block_passages", [20_000, 2])
def test_edited_excerpts_of_long_items_match_brute_force_alignment(
    spark, block_passages
):
    # The items are synthetic, and their excerpts are deliberately corrupted.
    rng = random.Random(2)
    settings = LeakSettings(block_passages=block_passages)
    items = [generate_text(size, 200)[: size - 1] + "." for size in (101, 230, 640)]
    texts = []
    for n in range(120):
        item = rng.choice(items)
        start = rng.randrange(len(item) - 99)
        excerpt = apply_random_edits(
            item[start : start + rng.randint(88, 130)], n % 15, rng
        )
        texts.append(
            f"{generate_text(n, n % 7)} {excerpt} {generate_text(-n, n % 3)}".strip()
        )
    docs = make_documents(spark, enumerate(texts))
    rows = find_leaks(docs, make_benchmark(spark, enumerate(items)), settings).collect()
    for row in rows:
        best_matches = [
            (n, *find_closest_passage(item, row.text)) for n, item in enumerate(items)
        ]
        assert row.leaks == [leak for leak in best_matches if leak[1] <= 10]
    assert 40 < sum(row.contaminated for row in rows) < 110


def test_ignores_case_and_whitespace_and_detects_long_excerpts(spark):
    item = generate_text("item", 90)
    short_item = generate_text("short", 12)
    uppercased = "So:\n\n" + short_item.upper().replace(" ", " \t ")
    texts = [
        uppercased + "!",
        "see " + item[130:290],
        item[130:190],
        short_item[:40],
        short_item[40:],
    ]
    benchmark = make_benchmark(spark, [(7, item), (8, short_item)])
    result = find_leaks(make_documents(spark, enumerate(texts)), benchmark)
    leaks = [row.leaks for row in sorted(result.collect())]
    # The first matching passage is item[129:229]: it starts at the last letter of "see".
    assert leaks == [[(8, 0, len(uppercased))], [(7, 0, 103)], [], [], []]


def test_detects_all_full_item_matches_in_sample_tables(spark, medium_dir):
    items = [
        row.text.lower() for row in read_table(spark, medium_dir, "benchmark").collect()
    ]
    docs = read_table(spark, medium_dir, "documents")
    for row in (
        queries.benchmark_leaks(spark, medium_dir).join(docs, "doc_id").collect()
    ):
        assert row.contaminated == any(item in row.text.lower() for item in items)


def test_handles_edge_case_documents_and_items(spark):
    boundary_passage = LONG_TEXT[CHARACTERS_PER_BATCH - 40 : CHARACTERS_PER_BATCH + 40]
    items = [
        (1, None),
        (2, ""),
        (3, "?"),
        (None, boundary_passage),
        *[(4, "A" * 50)] * 2,
    ]
    detect_leaks = partial(find_leaks, benchmark=make_benchmark(spark, items))
    rows = run_on_edge_cases(spark, detect_leaks, "contaminated", "leaks")
    leaks = {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in rows
        if row.contaminated
    }
    assert leaks == {3: [None], 4: [4]}
    assert (
        find_leaks(make_documents(spark, [(1, "a")]), make_benchmark(spark, []))
        .first()
        .leaks
        == []
    )
