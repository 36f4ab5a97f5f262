"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, size, struct, when

from shelfcast.llm import bpe
from shelfcast.llm.corpus import read_table, materialize
from shelfcast.llm.decontamination import find_leaks
from shelfcast.llm.jaccard import drop_near_duplicates
from shelfcast.llm.queries import train_toxicity_model
from shelfcast.llm.suffix_array_dedup import remove_repeated_bytes
from shelfcast.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on ``sf_dir``.

    Null texts and non-toxic duplicate rows are kept.
    """
    scored = score_toxicity(_wrap_rows(docs), train_toxicity_model(spark, sf_dir))
    return scored.filter(col("predicted") == 0).select("row.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate 200-byte substrings and drop documents that become empty.

    Removal respects character boundaries and updates ``n_chars``. Null and empty input texts pass
    through unchanged.
    """
    # Blank the text inside the row struct so that it is shuffled only once, as a top-level column.
    row = col("row")
    deduped_text = col("kept").cast("string")
    wrapped = _wrap_rows(docs).withColumn("row", row.withField("text", lit("")))
    is_unchanged = col("n_removed") == 0
    deduped = remove_repeated_bytes(wrapped, whole_characters=True).filter(
        is_unchanged | (deduped_text != "")
    )

    updated_row = row.withField("text", deduped_text)
    if "n_chars" in docs.columns:
        length = F.length(deduped_text).cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    result = when(is_unchanged, row.withField("text", col("text"))).otherwise(
        updated_row
    )
    return deduped.select(result.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage from ``sf_dir``. Null and empty texts are kept."""
    checked = find_leaks(_wrap_rows(docs), read_table(spark, sf_dir, "benchmark"))
    return checked.filter(~col("contaminated")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a decode round-trip check for each row.

    Null text is treated as empty and produces no tokens.
    """
    ranks = bpe.read_ranks()
    with_digest = docs.withColumn("digest", sha2(coalesce("text", lit("")), 256))
    encoded = bpe.encode(with_digest, ranks, keep=["doc_id", "digest"])
    decoded_digest = sha2(bpe.decode(col("token_ids"), ranks), 256)
    return encoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (decoded_digest == col("digest")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_strings),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full ``row``, nested to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
