"""Tests for the chosen-path join and connected components, using an all-pairs reference."""

import random
from fractions import Fraction

import pytest

from shelfcast.llm import jaccard
from shelfcast.llm.chosen_path import ChosenPathSearch
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard import JoinSettings, drop_near_duplicates, jaccard_classes
from shelfcast.session import create_small_df
from tests.helpers import settings
from tests.llm.corpora import (
    make_documents,
    replace_words,
    make_edge_case_documents,
    run_on_edge_cases,
    generate_text,
)


def assert_clusters_correct(rows):
    tokenized = [tuple((row.text or "").lower().split()) for row in rows]
    shingles = [
        {words[i : i + 5] for i in range(max(len(words) - 4, 1))} for words in tokenized
    ]
    adjacency = [
        {j for j, b in enumerate(shingles) if Fraction(len(a & b), len(a | b)) * 5 >= 4}
        for a in shingles
    ]
    for row, neighbours in zip(rows, adjacency, strict=True):
        component = neighbours
        while (
            expanded := set().union(*(adjacency[node] for node in component))
        ) != component:
            component = expanded
        ids = {rows[node].doc_id for node in component} - {None}
        assert (row.class_id, row.n_links) == (
            min(ids, default=None),
            len(neighbours) - 1,
        )


def make_near_duplicate_texts() -> list[tuple[int, str]]:
    """Generate exact and near duplicates, a chain, a shared passage, and pairs at the threshold."""
    chain = generate_text("chain", 300).split()
    texts = [
        replace_words(generate_text("base", 150), seed, seed % 5) for seed in range(60)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 160, 8)]
    texts += [
        generate_text("passage", 30) + " " + generate_text(seed, 40)
        for seed in range(60)
    ]
    for seed in range(100, 120):
        words = generate_text(seed, 54).split()
        texts += [" ".join(words), " ".join(words[: 44 - seed % 2]).upper()]
    texts += ["one two", "One  two", "one two three"]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "sizes", [JoinSettings(), JoinSettings(small_bucket=16, tile_rows=8)]
)
def test_clusters_and_link_counts_match_brute_force(spark, sizes):
    assert_clusters_correct(
        jaccard_classes(
            make_documents(spark, make_near_duplicate_texts()), sizes
        ).collect()
    )


def test_near_identical_documents_are_linked_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(sets):
        raise AssertionError("pairs were compared")

    monkeypatch.setattr(jaccard, "_similarities", fail_if_called)
    docs = make_documents(
        spark,
        [
            (seed, replace_words(generate_text("base", 200), seed, 1))
            for seed in range(300)
        ],
    )
    clusters = jaccard_classes(docs, JoinSettings(small_bucket=50, tile_rows=50))
    assert clusters.select("class_id", "n_links").distinct().collect() == [(0, 299)]


def test_miss_probability_increases_with_depth():
    search = ChosenPathSearch(threshold=0.8, recall=0.99, small_bucket=1)
    assert search.miss_probability(1) == pytest.approx(0.75 * 0.2 + 0.25 * 0.2**2)
    assert search.miss_probability(2) == pytest.approx(0.75 * 0.328 + 0.25 * 0.328**2)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    pairs = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(200, 260)),
    ]
    edges = create_small_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node long, root long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "32"}):
        roots = dict(connected_components(edges).collect())
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 500], 200
    )


def test_clustering_handles_edge_case_rows(spark):
    assert_clusters_correct(
        run_on_edge_cases(spark, jaccard_classes, "class_id", "n_links")
    )


def test_drop_near_duplicates_keeps_one_edge_case_row_per_cluster(spark):
    docs = make_edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -(2**63),
        1,
        2,
        2,
        3,
        4,
        2**63 - 2,
    ]
