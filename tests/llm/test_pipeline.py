"""Test that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from shelfcast.llm import bpe
from shelfcast.llm.corpus import materialize
from shelfcast.session import create_small_df
from tests.llm.corpora import replace_words, make_edge_case_documents, generate_text

ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)


def make_toxic_text(seed: int) -> str:
    """Generate text containing a placeholder toxic term."""
    return " nitwit ".join(generate_text(f"{seed} {part}", 20) for part in range(4))


SEEDED_DOCS = {
    1: generate_text("original", 200),
    2: generate_text("original", 200),
    3: replace_words(generate_text("original", 200), 1, 1),
    4: make_toxic_text(4),
    5: f"({PASSAGE})",
    6: f"[{PASSAGE}] {generate_text(6, 60)}",
    7: f"{generate_text(7, 30)} {ITEM}",
    8: PASSAGE[:230],
    9: None,
}
CLEAN_DOCS = {doc_id: generate_text(doc_id, 80) for doc_id in range(100, 200)}
TOXIC_DOCS = {doc_id: make_toxic_text(doc_id) for doc_id in range(200, 230)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs = create_small_df(
        spark,
        (SEEDED_DOCS | CLEAN_DOCS | TOXIC_DOCS).items(),
        "doc_id bigint, text string",
    )
    label_rows = [
        (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS
    ]
    tables = {
        "documents": docs.withColumn("n_chars", length("text").cast("long")),
        "labels": create_small_df(spark, label_rows, "doc_id bigint, toxic int"),
        "benchmark": create_small_df(spark, [(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_output_tokens_decode_to_expected_texts(spark, folder):
    tokens_df = corpus_pipeline.run(spark, folder).filter("round_trips")
    decoded = bpe.decode(col("token_ids"), bpe.read_ranks()).cast("string")
    expected = {1: SEEDED_DOCS[1], 5: "()", 6: f"[] {generate_text(6, 60)}", 9: ""}
    assert dict(tokens_df.select("doc_id", decoded).collect()) == expected | CLEAN_DOCS


def test_substring_dedup_updates_length_and_preserves_null_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter(
        "doc_id IN (5, 8, 9)"
    )
    deduped_df = corpus_pipeline.cut_repeated_strings(spark, docs, folder)
    remaining_text = f"({PASSAGE[230:]})"
    assert deduped_df.schema == docs.schema
    assert sorted(deduped_df.collect()) == [
        (5, remaining_text, len(remaining_text)),
        (9, None, None),
    ]


def test_drops_document_containing_benchmark_excerpt(spark, tmp_path):
    item = generate_text("long item", 60)
    benchmark_df = create_small_df(spark, [(1, item)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = {
        1: f"{generate_text(1, 30)} {item[25:125]} {generate_text(2, 30)}",
        2: generate_text(3, 80),
    }
    docs = create_small_df(spark, texts.items(), "doc_id bigint, text string")
    clean_df = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert clean_df.collect() == [(2, texts[2])]


@pytest.mark.parametrize(
    ("name", "rows_kept"),
    [
        ("toxicity", 12),
        ("jaccard_join", 7),
        ("suffix_array_dedup", 6),
        ("decontamination", 12),
        ("byte_bpe", 12),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, rows_kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_edge_case_documents(
        spark, "score", "predicted", "kept", "n_removed", "contaminated", "digest"
    )
    result_df = materialize(stage(spark, docs, folder), name)
    assert result_df.count() == rows_kept
    if name != "byte_bpe":
        assert result_df.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), folder).collect() == []
