"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Each word is matched against a lexicon of abusive terms within a small edit distance. Matches are
then weighted by context: quoted or reported speech is down-weighted, and speech addressed to the
reader is up-weighted. The lexicon and the logistic regression that converts the evidence into a
probability are both learned from labelled data.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.llm.arrays import (
    run_start_mask,
    hash_spans,
    struct_array,
    find_true_runs,
)
from shelfcast.llm.corpus import with_struct_fields
from shelfcast.llm.lexicon import Term, TermTrie
from shelfcast.llm.texts import (
    SPACE,
    Block,
    character_block,
    character_blocks,
    folded,
    is_letter,
    make_text_udf,
    translate,
    sanitized_text,
)

# Each distinct word is matched once per block, so larger blocks need fewer lookups.
MATCH_BLOCK_BYTES = 2**21

# Symbols used to mask a letter within a word, and quotation marks.
MASKING_SYMBOLS = "*@$!"
QUOTATION_MARKS = "\"'‘’‚“”„«»‹›"
# Cue words for reported speech and direct address in English, German, French and Spanish.
REPORTING_WORDS = (
    "said says called calls wrote quote quoted word term insult slur "
    "sagte nannte schrieb zitat wort dit traité écrit citation mot dijo llamó escribió palabra"
).split()
ADDRESSING_WORDS = (
    "you your yourself du dich dir dein deine euch tu toi vous tú eres usted".split()
)

# Added to the word count when computing evidence density, to stabilise scores for short texts.
SMOOTHING_WORDS = 100


@dataclass(frozen=True)
class ContextRules:
    """Weight multipliers for a match, based on the ``window`` words on either side of it."""

    window: int = 6
    quoted: float = 0.25
    reported: float = 0.5
    addressed: float = 1.5


class TokenizedBlock:
    """A block split into lowercase alphanumeric tokens, which may contain masked letters."""

    def __init__(self, block: Block):
        self.block = block
        self.points = translate(block.symbols, folded)
        char_classes = translate(block.symbols, _classify_character, np.uint8)
        self.inside = char_classes == 1
        self.inside[1:-1] |= (
            (char_classes[1:-1] == 2) & self.inside[:-2] & self.inside[2:]
        )
        self.quotation_marks = np.flatnonzero(char_classes == 3)
        self.starts, self.ends = find_true_runs(self.inside)
        self.hashes = hash_spans(self.points, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, block.bounds)

    def spelled(self, indices: np.ndarray) -> list[str]:
        text = self.points.tobytes().decode("utf-32-le")
        spans = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [text[start:end] for start, end in spans]


class Lexicon:
    """Abusive terms, plus an allowlist (``innocent``) of similar words that never match."""

    def __init__(self, terms: Sequence[Term], innocent: Iterable[str] = ()):
        self.terms = list(terms)
        self.innocent = sorted(innocent)
        self._trie = TermTrie(self.terms)
        self._innocent_hashes = TokenizedBlock(character_block(self.innocent)).hashes
        weights = [(term.weight, term.misspelled_weight) for term in self.terms]
        self._weights = np.array(weights).reshape(-1, 2)

    def matches(
        self, tokens: TokenizedBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token index, term index and edit distance of each match.

        Consecutive repeats of a word match only once, so repetitive spam is not mistaken for abuse.
        """
        codes, distinct_hashes = pd.factorize(tokens.hashes)
        representatives = np.empty(len(distinct_hashes), np.int64)
        representatives[codes] = np.arange(len(codes))
        spans = tokens.starts[representatives], tokens.ends[representatives]
        term_ids, edit_distances = self._trie.nearest(tokens.points, *spans)
        is_match = term_ids >= 0
        is_match[is_match] = ~np.isin(distinct_hashes[is_match], self._innocent_hashes)
        is_run_start = np.append(run_start_mask(codes), True)
        is_run_start[tokens.bounds] = True
        match_indices = np.flatnonzero(is_match[codes] & is_run_start[:-1])
        return (
            match_indices,
            term_ids[codes[match_indices]],
            edit_distances[codes[match_indices]],
        )

    def weights(self, term_ids: np.ndarray, edit_distances: np.ndarray) -> np.ndarray:
        return self._weights[term_ids, np.minimum(edit_distances, 1)]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, context rules and logistic regression coefficients for ``evidence_features``."""

    lexicon: Lexicon
    context: ContextRules = ContextRules()
    coefficients: tuple[float, float, float] = (-5.0, 8.0, 0.5)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Score a slice of texts and return the result columns used by ``score_toxicity``."""
        n_words, n_matches = np.zeros((2, len(texts)), np.int64)
        evidence = np.zeros(len(texts))
        for block in character_blocks(texts, MATCH_BLOCK_BYTES):
            tokens = TokenizedBlock(block)
            match_indices, term_ids, edit_distances = self.lexicon.matches(tokens)
            row_indices = block.owners(tokens.starts[match_indices])
            context_weights = self._context_scores(tokens, match_indices, row_indices)
            weights = self.lexicon.weights(term_ids, edit_distances) * context_weights
            n_words += np.diff(tokens.bounds)
            n_matches += np.bincount(row_indices, minlength=len(texts))
            evidence += np.bincount(row_indices, weights, len(texts))
        logits = evidence_features(evidence, n_words) @ self.coefficients
        score = np.exp(-np.logaddexp(0, -logits))
        return struct_array(
            score=score, n_words=n_words, n_matches=n_matches, evidence=evidence
        )

    def _context_scores(
        self, tokens: TokenizedBlock, match_indices: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        rules = self.context
        windows = match_indices[:, None] + np.arange(-rules.window, rules.window + 1)
        windows = windows.clip(
            tokens.bounds[row_indices, None], tokens.bounds[row_indices + 1, None] - 1
        )

        def window_contains(cues: list[str]) -> np.ndarray:
            return np.isin(
                tokens.hashes[windows], TokenizedBlock(character_block(cues)).hashes
            ).any(axis=1)

        # Extend each window up to the adjacent tokens to include quotation marks in the gaps.
        text_bounds = tokens.block.bounds
        left = np.maximum(
            np.append(tokens.ends, 0)[windows[:, 0] - 1], text_bounds[row_indices]
        )
        right = np.minimum(
            np.append(tokens.starts, text_bounds[-1])[windows[:, -1] + 1],
            text_bounds[row_indices + 1],
        )
        quoted = _is_quoted(tokens, tokens.starts[match_indices], left, right)
        reported = window_contains(REPORTING_WORDS)
        addressed = window_contains(ADDRESSING_WORDS) & ~quoted & ~reported
        return (
            rules.quoted**quoted * rules.reported**reported * rules.addressed**addressed
        )


def evidence_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the features: intercept, log1p(smoothed evidence per 100 words) and log1p(evidence)."""
    density = 100 * evidence / (n_words + SMOOTHING_WORDS)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(density), np.log1p(evidence)]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` (0 to 1) and a ``predicted`` label (1 if ``score >= 0.5``).

    Also adds ``n_words``, ``n_matches`` and ``evidence`` (the sum of context-adjusted match
    weights). Each row is scored independently on its full text, so IDs may be null or duplicated.
    Null or empty text gets the same score as any text with no matches. Existing columns with the
    same names as the output columns are overwritten.
    """
    result_schema = "score double, n_words long, n_matches long, evidence double"
    scored_df = with_struct_fields(
        docs,
        make_text_udf(model.judge, result_schema, MATCH_BLOCK_BYTES)(sanitized_text()),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _classify_character(character: str) -> int:
    """Return 1 for a word character, 2 for a masking symbol, 3 for a quotation mark, else 0."""
    if is_letter(character) or character.isdigit():
        return 1
    return (
        2 if character in MASKING_SYMBOLS else 3 if character in QUOTATION_MARKS else 0
    )


def _is_quoted(
    tokens: TokenizedBlock, positions: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag positions whose nearest quotation marks form an open/close pair in ``[left, right)``."""
    quotes = tokens.quotation_marks
    quotes = quotes[~(tokens.inside[quotes - 1] & tokens.inside[quotes + 1])]
    opens_after_space = (tokens.points[quotes - 1] == SPACE) & (
        tokens.points[quotes] != ord("»")
    )
    is_opening = np.concatenate(
        [[False], tokens.inside[quotes + 1] | opens_after_space, [True]]
    )
    quotes = np.concatenate([[-1], quotes, [len(tokens.points)]])
    next_quote = np.searchsorted(quotes, positions)
    in_window = (quotes[next_quote - 1] >= left) & (quotes[next_quote] < right)
    return in_window & is_opening[next_quote - 1] & ~is_opening[next_quote]
