"""Train a toxicity model's lexicon, allowlist and logistic regression from labelled data."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    left,
    length,
    lit,
    log,
    sequence,
    struct,
    substring,
    when,
)

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_segment_ids,
    struct_array,
)
from shelfcast.llm.corpus import sample_labelled_docs, materialize, with_struct_fields
from shelfcast.llm.lexicon import Term
from shelfcast.llm.texts import (
    character_block,
    character_blocks,
    row_slices,
    make_text_udf,
)
from shelfcast.llm.toxicity import (
    ContextRules,
    Lexicon,
    ToxicityModel,
    TokenizedBlock,
    evidence_features,
    score_toxicity,
)

MIN_STEM_LENGTH = 4
MAX_TERM_LENGTH = 32
# Minimum number of occurrences before a word can be allowlisted.
ALLOWLIST_MIN_COUNT = 3
# Pseudo-count for the prior, which is the default misspelling weight.
PRIOR_COUNT = 2
RIDGE_PENALTY = 0.01
NEWTON_STEPS = 50
# Cap the intercept so a text with no matches is never predicted toxic, even with a weak lexicon.
MAX_INTERCEPT = -1.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Term selection thresholds and size limits for the training sample and model.

    Training uses at most ``max_rows_per_label`` documents per class. A term must be at least
    ``min_ratio`` times as frequent in toxic texts as in clean ones and have a log-likelihood ratio
    of at least ``min_log_likelihood``. The term list and the allowlist are each limited to the
    ``max_words`` entries with the most support.
    """

    max_rows_per_label: int = 3_000
    min_ratio: float = 8.0
    min_log_likelihood: float = 10.0
    max_words: int = 20_000
    context: ContextRules = ContextRules()


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on ``docs`` using ``labels`` (``doc_id``, ``label``): 1 is toxic, 0 is clean.

    If either class has no words, the lexicon is empty and the model never predicts toxic.
    """
    toxic_df, clean_df = (
        sample_labelled_docs(
            docs, labels.where(col("label") == label), settings.max_rows_per_label
        )
        for label in (1, 0)
    )
    sample_df = materialize(toxic_df.union(clean_df), "toxicity-sample")
    word_counts = materialize(count_words_by_label(sample_df), "toxicity-words")
    totals = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not all(totals):
        return ToxicityModel(Lexicon([]), settings.context)
    prior_odds = totals[0] / totals[1]
    lexicon = _calibrate_fuzzy_matches(
        Lexicon(_select_terms(word_counts, prior_odds, settings)),
        word_counts,
        prior_odds,
        settings,
    )
    model = ToxicityModel(lexicon, settings.context)
    scored_df = score_toxicity(sample_df, model).select("evidence", "n_words", "label")
    evidence, n_words, targets = np.array(sorted(scored_df.collect())).T
    intercept, *slopes = _fit_logistic_regression(
        evidence_features(evidence, n_words), targets
    )
    return replace(model, coefficients=(min(intercept, MAX_INTERCEPT), *slopes))


def count_words_by_label(sample_df: DataFrame) -> DataFrame:
    """Count the occurrences of each ``word`` in ``toxic`` and ``clean`` documents.

    A word counts once per document, and occurrences with the same two neighbours are deduplicated.
    This prevents duplicates of a toxic text from making all of its rare words look toxic.
    """
    contexts_df = sample_df.mapInArrow(
        _extract_word_contexts, "word string, label int, context long"
    ).distinct()
    toxic_count = F.sum("label")
    clean_count = F.sum(1 - col("label"))
    return contexts_df.groupBy("word").agg(
        toxic_count.alias("toxic"), clean_count.alias("clean")
    )


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in row_slices(batch["text"]):
            for block in character_blocks(batch["text"][row_slice]):
                tokens = TokenizedBlock(block)
                row_indices = lengths_to_segment_ids(np.diff(tokens.bounds))
                # Zero-pad each text on both sides so contexts never cross document boundaries.
                positions = np.arange(len(row_indices)) + row_indices + 1
                padded_hashes = np.zeros(
                    len(row_indices) + len(tokens.bounds), np.uint64
                )
                padded_hashes[positions] = tokens.hashes
                context_hashes = (
                    padded_hashes[positions - 1] * GOLDEN_GAMMA
                    + padded_hashes[positions + 1]
                )
                first_indices = np.flatnonzero(
                    ~pd.Index(tokens.hashes ^ mix64(row_indices)).duplicated()
                )
                yield pa.record_batch(
                    {
                        "word": pa.array(tokens.spelled(first_indices), pa.string()),
                        "label": batch["label"][row_slice].take(
                            row_indices[first_indices]
                        ),
                        "context": context_hashes[first_indices].view(np.int64),
                    }
                )


def _toxic_frequency_ratio(prior_odds: float) -> Column:
    """Return a word's smoothed toxic-to-clean ratio divided by the overall ratio ``prior_odds``."""
    return col("toxic") / (prior_odds * (col("clean") + 0.5))


def _count_stems(word_counts: DataFrame) -> DataFrame:
    """Sum counts per stem, excluding its most toxic branch so that one word cannot dominate."""
    max_stem_length = least(length("word"), lit(MAX_TERM_LENGTH))
    eligible_df = word_counts.where(length("word") >= MIN_STEM_LENGTH)
    exploded_df = eligible_df.withColumn(
        "cut", explode(sequence(lit(MIN_STEM_LENGTH), max_stem_length))
    )
    branch_counts = exploded_df.groupBy(
        left("word", "cut").alias("stem"), substring("word", col("cut") + 1, 1)
    ).agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    top_branch = F.max(struct("toxic", (-col("clean")).alias("less_clean")))
    return branch_counts.groupBy(col("stem").alias("word")).agg(
        (F.sum("toxic") - top_branch["toxic"]).alias("toxic"),
        (F.sum("clean") + top_branch["less_clean"]).alias("clean"),
    )


def _select_terms(
    word_counts: DataFrame, prior_odds: float, settings: ToxicitySettings
) -> list[Term]:
    """Select words and stems that indicate toxicity, weighted by their share of excess occurrences."""
    words_df = word_counts.where(length("word") <= MAX_TERM_LENGTH).withColumn(
        "is_stem", lit(False)
    )
    candidates_df = words_df.unionByName(
        _count_stems(word_counts).withColumn("is_stem", lit(True))
    )
    expected_clean = (col("toxic") + col("clean")) / (1 + prior_odds)
    log_likelihood = sum(
        when(col(name) > 0, col(name) * log(col(name) / expected)).otherwise(0)
        for name, expected in (
            ("toxic", prior_odds * expected_clean),
            ("clean", expected_clean),
        )
    )
    scored_df = candidates_df.withColumns(
        {"ratio": _toxic_frequency_ratio(prior_odds), "support": log_likelihood}
    )
    filtered_df = scored_df.where(col("ratio") >= settings.min_ratio).where(
        col("support") >= settings.min_log_likelihood
    )
    top_terms_df = filtered_df.orderBy(desc("support"), "word", "is_stem").limit(
        settings.max_words
    )
    return [
        Term(row.word, row.is_stem, 1 - 1 / row.ratio) for row in top_terms_df.collect()
    ]


def _calibrate_fuzzy_matches(
    lexicon: Lexicon,
    word_counts: DataFrame,
    prior_odds: float,
    settings: ToxicitySettings,
) -> Lexicon:
    """Allowlist false positives and estimate misspelling weights from the other fuzzy matches."""
    nearest_term_udf = make_text_udf(
        partial(_nearest_terms, lexicon), "term long, edits long"
    )
    matches_df = materialize(
        with_struct_fields(word_counts, nearest_term_udf("word")), "toxicity-matches"
    ).where("term >= 0")
    is_false_positive = (
        (col("clean") > 0)
        & (col("toxic") + col("clean") >= ALLOWLIST_MIN_COUNT)
        & (_toxic_frequency_ratio(prior_odds) < settings.min_ratio)
    )
    allowlist_df = matches_df.where(is_false_positive).orderBy(desc("clean"), "word")
    misspellings_df = matches_df.where(~is_false_positive & (col("edits") > 0))

    terms = list(lexicon.terms)
    for term_id, toxic_count, clean_count in (
        misspellings_df.groupBy("term").sum("toxic", "clean").collect()
    ):
        term = terms[term_id]
        expected_toxic = prior_odds * clean_count
        excess = (
            max(toxic_count - expected_toxic, 0) + PRIOR_COUNT * term.misspelled_weight
        )
        weight = excess / (max(toxic_count, expected_toxic) + PRIOR_COUNT)
        terms[term_id] = term._replace(misspelled_weight=weight)
    return Lexicon(
        terms, [row.word for row in allowlist_df.limit(settings.max_words).collect()]
    )


def _nearest_terms(lexicon: Lexicon, spellings: pa.Array) -> pa.StructArray:
    tokens = TokenizedBlock(character_block(spellings.to_pylist()))
    match_indices, term_ids, edit_distances = lexicon.matches(tokens)
    result = np.full((2, len(spellings)), -1)
    result[:, tokens.block.owners(tokens.starts[match_indices])] = (
        term_ids,
        edit_distances,
    )
    return struct_array(term=result[0], edits=result[1])


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, ...]:
    """Fit L2-regularised logistic regression with Newton's method and return the coefficients."""
    coefficients = np.zeros(features.shape[1])
    ridge = RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (probabilities - targets) + ridge @ coefficients
        hessian = (features.T * probabilities * (1 - probabilities)) @ features + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return tuple(coefficients.tolist())
