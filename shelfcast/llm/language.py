"""Language identification by rank-order profiles of character n-grams.

A profile ranks the most frequent n-grams of a text or a language. Profiles are compared by
out-of-place distance: the sum of the rank differences of the text's n-grams in the two profiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
    struct_array,
)
from shelfcast.llm.corpus import with_struct_fields
from shelfcast.llm.texts import (
    SPACE,
    Block,
    character_blocks,
    folded,
    is_letter,
    row_slices,
    make_text_udf,
    translate,
    sanitized_text,
)

UNDETERMINED = "und"

# Packed n-gram key, from high to low bits: owner id (text or language), n-gram length, hash.
HASH_BITS = 45
GRAM_BITS = 48
GRAM_MASK = 2**GRAM_BITS - 1
# Salt buckets per language for the first top-k pass, which bounds the input to the final ranking.
HEATS = 16


@dataclass(frozen=True)
class ProfileSettings:
    """Maximum n-gram length (at most 7) and profile sizes.

    Fitting more than ``max_languages`` languages raises an error, which bounds the model size.
    """

    longest_gram: int = 4
    text_grams: int = 300
    language_grams: int = 1_000
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted profiles. ``ranks[l, g]`` is the rank of ``grams[g]`` in language ``l``, or -1."""

    settings: ProfileSettings
    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def fit_language_profiles(
    docs: DataFrame, settings: ProfileSettings = ProfileSettings()
) -> LanguageProfiles:
    """Fit an n-gram profile for each ``lang``, ignoring rows where ``lang`` is null."""
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitized_text().alias("text")
    )
    count_fn = partial(_count_language_ngrams, settings.longest_gram)
    counts = labelled.mapInArrow(count_fn, "lang string, gram long, uses long")
    top_ngrams = counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    for partition_cols in (["lang", col("gram") % HEATS], ["lang"]):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc("uses"), "gram")
        )
        top_ngrams = top_ngrams.withColumn("place", rank).filter(
            col("place") <= settings.language_grams
        )
    rows = top_ngrams.limit(
        settings.max_languages * settings.language_grams + 1
    ).collect()

    languages, lang_idx = np.unique(
        np.array([row.lang for row in rows], object), return_inverse=True
    )
    if len(languages) > settings.max_languages:
        raise ValueError(f"lang has more than {settings.max_languages} distinct values")
    ngrams, ngram_idx = np.unique(
        [*(row.gram for row in rows), 2**GRAM_BITS], return_inverse=True
    )
    ranks = np.full((len(languages), len(ngrams)), -1, np.int32)
    ranks[lang_idx, ngram_idx[:-1]] = [row.place - 1 for row in rows]
    return LanguageProfiles(settings, list(languages), ngrams, ranks)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` (the nearest language) and ``score`` (1 - distance / maximum distance).

    Rows are classified independently on their full text, so ids may be null or duplicated. Ties go
    to the language that sorts first. Null texts and texts without letters get ``und`` and score 0,
    as do all texts if no language was fitted. Existing output columns are overwritten.
    """
    predict_udf = make_text_udf(
        partial(_nearest_language, profiles), "lang_pred string, score double"
    )
    return with_struct_fields(docs, predict_udf(sanitized_text()))


def count_ngrams(
    texts: pa.Array, owners: np.ndarray, longest: int
) -> tuple[np.ndarray, ...]:
    """Return (owner, n-gram, count) arrays for a slice of texts, sorted by owner and n-gram.

    Words are lowercased runs of letters, padded with a space on each side.
    """
    parts = [
        _count_block_ngrams(block, owners, longest) for block in character_blocks(texts)
    ]
    keys, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    if len(parts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    return keys >> GRAM_BITS, keys & GRAM_MASK, counts


def build_text_profiles(texts: pa.Array, settings: ProfileSettings) -> Block:
    """Return the most frequent n-grams of each text, ranking shorter n-grams first on ties."""
    text_ids, ngrams, counts = count_ngrams(
        texts, np.arange(len(texts)), settings.longest_gram
    )
    max_count = counts.max(initial=0)
    index_bits = len(ngrams).bit_length()
    sort_keys = (text_ids * (max_count + 1) + max_count - counts) << index_bits
    order = np.sort(sort_keys | np.arange(len(ngrams))) & (2**index_bits - 1)
    bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    sizes = np.minimum(np.diff(bounds), settings.text_grams)
    return Block(
        ngrams[order[concat_ranges(bounds[:-1], sizes)]], lengths_to_offsets(sizes)
    )


def _count_block_ngrams(
    block: Block, owners: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    code_points = translate(
        block.symbols, lambda char: folded(char) if is_letter(char) else SPACE
    )
    letter_mask = code_points != SPACE
    owner_bits = np.repeat(owners.astype(np.int64) << GRAM_BITS, block.lengths)
    hashes = code_points * GOLDEN_GAMMA
    valid = letter_mask
    keys = []
    for length in range(1, longest + 1):
        if length > 1:
            hashes = (hashes[:-1] + code_points[length - 1 :]) * GOLDEN_GAMMA
            # A valid n-gram contains a letter and has spaces only at its ends.
            inner_mask = letter_mask[length - 2 : -1]
            valid = (
                valid[:-1] | letter_mask[1:] if length == 2 else valid[:-1] & inner_mask
            )
        key = (hashes >> (64 - HASH_BITS)).view(np.int64)
        key |= owner_bits[: len(key)]
        keys.append(key[valid] | length << HASH_BITS)
    sorted_keys = np.concatenate(keys)
    sorted_keys.sort()
    bounds = run_offsets(sorted_keys)
    return sorted_keys[bounds[:-1]], np.diff(bounds)


def _count_language_ngrams(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        codes, texts = languages.indices.to_numpy(), batch["text"]
        parts = [
            pa.table(
                list(count_ngrams(texts[rows], codes[rows], longest)),
                ["code", "gram", "uses"],
            )
            for rows in row_slices(texts, 2**20)
        ]
        grouped = pa.concat_tables(parts).group_by(["code", "gram"], use_threads=False)
        sums = grouped.aggregate([("uses", "sum")])
        columns = [
            languages.dictionary.take(sums["code"]),
            sums["gram"],
            sums["uses_sum"],
        ]
        yield from pa.table(columns, ["lang", "gram", "uses"]).to_batches()


def _nearest_language(profiles: LanguageProfiles, texts: pa.Array) -> pa.StructArray:
    text_profiles = build_text_profiles(texts, profiles.settings)
    text_ranks = concat_ranges(0, text_profiles.lengths)
    ngram_idx = np.searchsorted(profiles.grams, text_profiles.symbols)
    ngram_idx[profiles.grams[ngram_idx] != text_profiles.symbols] = (
        len(profiles.grams) - 1
    )
    penalty = max(profiles.settings.language_grams, profiles.settings.text_grams)

    best_ids = np.zeros(len(texts), np.int64)
    best_scores = np.full(len(texts), -1.0)
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()])
    for lang_id, language_ranks in enumerate(profiles.ranks, 1):
        ranks = language_ranks[ngram_idx]
        distances = segment_sums(
            np.where(ranks < 0, penalty, np.abs(ranks - text_ranks)),
            text_profiles.bounds,
        )
        similarity = 1 - distances / (penalty * np.maximum(text_profiles.lengths, 1))
        is_better = has_letter & (similarity > best_scores)
        best_ids[is_better], best_scores[is_better] = lang_id, similarity[is_better]
    names = pa.array([UNDETERMINED, *profiles.languages])
    return struct_array(
        lang_pred=names.take(best_ids), score=np.maximum(best_scores, 0)
    )
