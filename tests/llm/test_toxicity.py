"""Test toxicity fuzzy matching, context weighting and training, using placeholder toxic terms."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.corpus import read_table
from shelfcast.llm.lexicon import Term, TermTrie, allowed_edits
from shelfcast.llm.texts import character_block
from shelfcast.llm.toxicity import (
    Lexicon,
    ToxicityModel,
    TokenizedBlock,
    score_toxicity,
)
from shelfcast.llm.toxicity_training import fit_toxicity_model
from shelfcast.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    run_on_edge_cases,
    generate_text,
)

MODEL = ToxicityModel(
    Lexicon([Term("nitwit"), Term("dunder", is_stem=True)], innocent=["outwit"])
)
WORD_STRATEGY = st.text("abé", min_size=1, max_size=12)


def term_edit_distance(term: Term, word: str) -> int:
    row = list(range(len(word) + 1))
    for term_char in term.text:
        prev_row, row = row, [row[0] + 1]
        for i, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[i] + (term_char != word_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if term.is_stem else row[-1]


@settings(deadline=None, max_examples=150)
@given(
    st.sets(st.tuples(WORD_STRATEGY, st.booleans()), max_size=12),
    st.lists(WORD_STRATEGY, max_size=40),
)
def test_trie_finds_nearest_term_within_max_edit_distance(entries, words):
    terms = [Term(*entry) for entry in entries]
    tokens = TokenizedBlock(character_block(words))
    term_indices, distances = TermTrie(terms).nearest(
        tokens.points, tokens.starts, tokens.ends
    )
    for word, term_index, distance in zip(words, term_indices, distances, strict=True):
        expected = {term: term_edit_distance(term, word) for term in terms}
        within_limit = [
            expected[term]
            for term in terms
            if expected[term] <= allowed_edits(len(term.text))
        ]
        assert (
            (distance == expected[terms[term_index]] == min(within_limit))
            if within_limit
            else term_index == -1
        )


@pytest.mark.parametrize(
    ("text", "evidence"),
    [
        ("what a NITWIT!", 1),
        ("what a n1twit, n*twit or nitwitt", 3 * 0.75),
        ("dunderheads", 1),
        ("to outwit a knitter", 0),
        ("you nitwit", 1.5),
        ("the reply said nitwit", 0.5),
        ('it read "you nitwit" in red', 0.25),
        ("« nitwit » et „nitwit“", 2 * 0.25),
        ("she said 'nitwit' twice", 0.25 * 0.5),
        ('"well" nitwit "well"', 1),
        ("it's a nitwit, isn't it", 1),
        ("you 1 2 3 4 5 6 nitwit", 1),
    ],
)
def test_context_window_determines_match_weight(text, evidence):
    actual = MODEL.judge(pa.array(['"you', text, 'said"'])).field("evidence")
    assert actual.to_pylist() == [0, evidence, 0]


def test_training_learns_terms_and_ignores_duplicates(spark):
    def make_toxic_text(seed):
        words = generate_text(seed, 60).split()
        rng = random.Random(seed)
        for _ in range(3):
            words.insert(rng.randrange(60), rng.choice(["nitwit", "lummox"]))
        return " ".join(words)

    examples = [(make_toxic_text(seed), 1) for seed in range(40)] + [
        ("quirk " + make_toxic_text(0), 1)
    ] * 40
    examples += [
        (generate_text(seed, 30) + " nitwin " + generate_text(-seed, 30), 0)
        for seed in range(100, 300)
    ]
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    model = fit_toxicity_model(
        docs, create_small_df(spark, label_rows, "doc_id bigint, label int")
    )
    assert sorted(term.text for term in model.lexicon.terms) == ["lummox", "nitwit"]
    assert model.lexicon.innocent == ["nitwin"]
    suffixes = [" lumox n1twit lummoxx", ' "lummox nitwit lummox"', " quirk nitwin" * 3]
    scores = model.judge(
        pa.array([generate_text(7, 50) + suffix for suffix in suffixes])
    ).field("score")
    assert (scores.to_numpy() > 0.5).tolist() == [True, False, False]


def test_per_class_recall_on_held_out_documents(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir).filter("held_out")
    rows = scores_df.join(read_table(spark, medium_dir, "labels"), "doc_id").collect()
    for label, min_recall in {0: 0.95, 1: 0.8}.items():
        assert (
            np.mean([row.predicted == label for row in rows if row.toxic == label])
            >= min_recall
        )


def test_finds_match_at_end_of_long_text():
    (result,) = MODEL.judge(pa.array(["so " * 1_500_000 + "nitwit"])).to_pylist()
    assert (result["n_words"], result["n_matches"]) == (1_500_001, 1)


@pytest.mark.parametrize("kinds", [1, 2])
def test_training_handles_edge_cases(spark, kinds):
    label_rows = [
        (doc_id, index % kinds) for index, (doc_id, _) in enumerate(EDGE_CASE_ROWS)
    ]
    labels_df = create_small_df(spark, label_rows, "doc_id bigint, label int")
    model = fit_toxicity_model(make_edge_case_documents(spark), labels_df)
    assert model.judge(pa.array(["", "?"])).field("score").to_numpy().max() < 0.5


def test_edge_case_rows_are_not_flagged_as_toxic(spark):
    output_columns = "score", "n_words", "n_matches", "evidence", "predicted"
    rows = run_on_edge_cases(
        spark, lambda docs: score_toxicity(docs, MODEL), *output_columns
    )
    assert {(row.predicted, row.n_matches) for row in rows} == {(0, 0)}
