"""Queries that run the corpus operators with default settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, crc32, sha2, size

from shelfcast.llm import bpe
from shelfcast.llm.corpus import read_table
from shelfcast.llm.decontamination import find_leaks
from shelfcast.llm.jaccard import jaccard_classes
from shelfcast.llm.language import fit_language_profiles, identify_language
from shelfcast.llm.quality import fit_quality_model, score_quality
from shelfcast.llm.suffix_array_dedup import remove_repeated_bytes
from shelfcast.llm.suffix_tree_dedup import remove_repeated_passages
from shelfcast.llm.toxicity import ToxicityModel, score_toxicity
from shelfcast.llm.toxicity_training import fit_toxicity_model

# Holdout splits excluded from training, as (number of folds, held-out fold).
QUALITY_HOLDOUT = (3, 1)
LANGUAGE_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (5, 0)


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``; false for a null id."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout: tuple
) -> DataFrame:
    """Load ``label_col`` from the labels table as ``label``, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(*holdout))
    return labels.select("doc_id", col(label_col).alias("label"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on four fifths of the labelled documents in ``data_dir``."""
    labels = load_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with subword embeddings fitted on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, load_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out(*QUALITY_HOLDOUT), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with rank-order profiles of two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    profiles = fit_language_profiles(docs.filter(~held_out(*LANGUAGE_HOLDOUT)))
    predictions = identify_language(docs, profiles)
    return predictions.select(
        "doc_id", held_out(*LANGUAGE_HOLDOUT), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and count of words matching the learned lexicon."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", held_out(*TOXICITY_HOLDOUT), "score", "predicted", "n_matches"
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200-byte substrings and return each document's removal counts and output hash."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return each document's removal counts and output hash."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark passages and list the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").alias("n_items"),
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.edits").alias("fewest_edits"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    clusters = jaccard_classes(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "n_links")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    ranks = bpe.read_ranks()
    return bpe.encode(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(bpe.pack_token_ids(col("token_ids"), ranks), 256).alias("ids_sha256"),
        sha2(bpe.decode(col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )
