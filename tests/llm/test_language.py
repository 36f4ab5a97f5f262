"""Test language identification against brute-force references and on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from shelfcast.llm import queries
from shelfcast.llm.corpus import read_table
from shelfcast.llm.language import (
    ProfileSettings,
    fit_language_profiles,
    count_ngrams,
    identify_language,
    build_text_profiles,
)
from shelfcast.session import create_small_df
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    run_on_edge_cases,
    generate_text,
)

# Synthetic languages that share some syllables.
LANGUAGES = {
    "aa": "ba de fi go".split(),
    "bb": "go fi zu wy".split(),
    "cc": "жа ко ba".split(),
}
SMALL_PROFILE_SETTINGS = ProfileSettings(text_grams=20, language_grams=40)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 80, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for seed in range(4)
    ]
    rows += [(None, "aa"), ("12 !", "dd"), ("qqq", None)]
    return create_small_df(spark, rows, "text string, lang string").repartition(3)


@pytest.fixture(scope="module")
def profiles(labelled):
    return fit_language_profiles(labelled, SMALL_PROFILE_SETTINGS)


@pytest.mark.parametrize("text", ["", "a", "Ab, ab1aB éé\tabcde", LONG_TEXT], ids=len)
def test_counts_ngrams_within_padded_words(text):
    words = [f" {word} " for word in regex.findall(r"\p{L}+", text.lower())]
    spans = (
        (word, start, size)
        for word in words
        for size in range(1, 5)
        for start in range(len(word))
    )
    expected = Counter(
        word[start : start + size]
        for word, start, size in spans
        if start + size <= len(word)
    )
    del expected[" "]
    _, _, counts = count_ngrams(pa.array([text]), np.zeros(1, int), longest=4)
    assert sorted(counts) == sorted(expected.values())


def test_predicts_language_with_min_out_of_place_distance(spark, labelled, profiles):
    def get_top_ngrams(text, size):
        return build_text_profiles(
            pa.array([text]), ProfileSettings(text_grams=size)
        ).symbols.tolist()

    def out_of_place_distance(doc_ngrams, lang_ngrams):
        return sum(
            abs(lang_ngrams.index(ngram) - rank) if ngram in lang_ngrams else 40
            for rank, ngram in enumerate(doc_ngrams)
        )

    rows = labelled.dropna().collect()
    text_by_lang = {
        lang: " ".join(row.text for row in rows if row.lang == lang)
        for lang in LANGUAGES
    }
    ngrams_by_lang = {
        lang: get_top_ngrams(text, 40) for lang, text in text_by_lang.items()
    }
    texts = [
        (seed, generate_text(seed, seed, sum(LANGUAGES.values(), [])))
        for seed in range(1, 25)
    ]
    for row in identify_language(make_documents(spark, texts), profiles).collect():
        doc_ngrams = get_top_ngrams(row.text, 20)
        distance, lang = min(
            (out_of_place_distance(doc_ngrams, ngrams), lang)
            for lang, ngrams in ngrams_by_lang.items()
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - distance / 40 / len(doc_ngrams)),
        )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).filter("held_out")
    rows = predictions_df.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98


def test_edge_case_rows_without_letters_are_undetermined(spark, profiles):
    rows = run_on_edge_cases(
        spark, lambda docs: identify_language(docs, profiles), "lang_pred", "score"
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_fit_allows_zero_languages_and_enforces_max_languages(spark, labelled):
    empty_profiles = fit_language_profiles(labelled.filter("lang IS NULL"))
    assert (
        identify_language(make_documents(spark, [(1, "ba")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            labelled, ProfileSettings(language_grams=5, max_languages=2)
        )
