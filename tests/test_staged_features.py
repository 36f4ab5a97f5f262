"""Tests that features staged for repeated reads during training are compact on disk."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from shelfcast.operators.datasets import build_tree_dataset
from shelfcast.sources.folders import stage
from shelfcast.sources.tables import RetailTables
from tests.helpers import assert_same_rows


def get_compressed_bytes(df) -> int:
    footers = [
        pq.read_metadata(urlparse(uri).path).to_dict() for uri in df.inputFiles()
    ]
    column_chunks = (
        chunk
        for footer in footers
        for group in footer["row_groups"]
        for chunk in group["columns"]
    )
    return sum(chunk["total_compressed_size"] for chunk in column_chunks)


def test_staged_features_use_less_disk_than_default_staging(spark, awkward_dir):
    dataset = build_tree_dataset(RetailTables.read(spark, awkward_dir))
    compact_df = dataset.staged().rows
    baseline_df = stage(dataset.rows, "ordinary")
    assert_same_rows(compact_df, baseline_df, tolerance=0)
    assert get_compressed_bytes(compact_df) < 0.9 * get_compressed_bytes(baseline_df)
