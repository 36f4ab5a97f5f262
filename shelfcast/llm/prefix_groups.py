"""Partition a corpus's candidate duplicate windows into groups of bounded size.

Shuffling every window would multiply the corpus size by the window length, so windows are shuffled
as pieces (see ``windows``), keyed by the prefix at their anchor. Windows with a unique prefix are
resolved without shuffling any text. Pieces with a skewed prefix are split recursively into pieces
with fewer windows and longer prefixes, up to the full window length. Identical pieces are
deduplicated and counted before each step, so neither copies nor common passages inflate a group.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import lengths_to_segment_ids, find_true_runs
from shelfcast.llm.corpus import (
    left_join_as_struct,
    row_key,
    materialize,
    unique_column_name,
    with_struct_fields,
)
from shelfcast.llm.groups import cluster_by_key, rebatch_by_group
from shelfcast.llm.texts import row_slices
from shelfcast.llm.windows import (
    PIECE_SCHEMA,
    RUN_SCHEMA,
    ByteText,
    Repeats,
    Windows,
    WordText,
)

# Maximum fan-out when splitting a piece with a skewed prefix.
CUTS = 6
PIECES_PER_BATCH = 1_024
MIN_WINDOW_LENGTH = 8


@dataclass(frozen=True)
class PieceBatch:
    """A batch of complete groups of distinct pieces. Each array has one element per piece."""

    text: ByteText | WordText
    groups: np.ndarray
    anchors: np.ndarray
    copies: np.ndarray
    first_doc_ids: np.ndarray


# Returns a per-symbol mask marking the start of each window that is not a duplicate in the piece's
# first document. In every other document, all windows of the piece are duplicates.
WindowClassifier = Callable[[PieceBatch, int], np.ndarray]


def find_original_runs(
    docs: DataFrame, windows: Windows, judge: WindowClassifier, group_pieces: int
) -> DataFrame:
    """Return runs of non-duplicate windows. ``judge`` gets up to ``group_pieces`` pieces per group."""
    if windows.length < MIN_WINDOW_LENGTH:
        raise ValueError(f"A window must have {MIN_WINDOW_LENGTH} symbols or more")
    texts = docs.select(row_key().alias("key"), _text_bytes().alias("text"))
    unique_runs = materialize(
        _filter_unique_prefixes(texts.mapInArrow(windows.runs, RUN_SCHEMA)),
        "unique-windows",
    )
    joined = left_join_as_struct(
        texts, col("key"), _group_runs_by_document(unique_runs), "settled"
    )
    candidates = joined.select("key", "text", "settled.runs").mapInArrow(
        windows.pieces, PIECE_SCHEMA
    )
    pieces = _materialize_pieces(candidates.withColumn("copies", lit(1)))
    original_runs = _classify_pieces(
        pieces, windows.anchor_places, windows, judge, group_pieces
    )
    return materialize(original_runs.distinct(), "original-windows").unionByName(
        unique_runs
    )


def with_repeats(
    docs: DataFrame,
    windows: Windows,
    original_runs: DataFrame,
    summarize: Callable[[Repeats], pa.StructArray],
    return_type: str,
) -> DataFrame:
    """Add the fields ``summarize`` computes from each document's windows not in ``original_runs``."""

    def summarize_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
        repeats = (
            windows.repeats(texts[rows], runs[rows]) for rows in row_slices(texts)
        )
        return pa.concat_arrays([summarize(chunk) for chunk in repeats])

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    summary_udf = arrow_udf(summarize_repeats, return_type).asNondeterministic()
    temp_col = unique_column_name(docs, "originals")
    joined = left_join_as_struct(
        docs, row_key(), _group_runs_by_document(original_runs), temp_col
    )
    return with_struct_fields(
        joined, summary_udf(_text_bytes(), col(temp_col)["runs"])
    ).drop(temp_col)


def _text_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))


def _materialize_pieces(pieces: DataFrame) -> DataFrame:
    return materialize(pieces.withColumn("piece_hash", xxhash64("piece")), "pieces")


def _filter_unique_prefixes(runs: DataFrame) -> DataFrame:
    first_values = [
        first(name).alias(name) for name in runs.columns if name != "prefix"
    ]
    prefix_counts = runs.groupBy("prefix").agg(count("*").alias("runs"), *first_values)
    return prefix_counts.filter("runs = 1").drop("prefix", "runs")


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    grouped = runs.repartition("doc_id", "text_hash").groupBy("doc_id", "text_hash")
    runs_by_doc = grouped.agg(collect_list(struct("start", "windows")).alias("runs"))
    return runs_by_doc.select(struct("doc_id", "text_hash").alias("key"), "runs")


def _classify_pieces(
    pieces: DataFrame,
    width: int,
    windows: Windows,
    judge: WindowClassifier,
    group_pieces: int,
) -> DataFrame:
    """Return non-duplicate runs in the source texts of ``pieces`` (up to ``width`` windows each)."""
    distinct = pieces.groupBy("prefix", "piece_hash", "anchor", "windows", "piece").agg(
        F.sum("copies").alias("copies"), F.min("doc_id").alias("doc_id")
    )
    distinct = materialize(distinct, "distinct-pieces")
    needs_split = (col("count") > group_pieces) & lit(width > 1)
    skewed_prefixes = materialize(
        distinct.groupBy("prefix").count().filter(needs_split), "crowded-prefixes"
    )
    groups = cluster_by_key(
        distinct.join(skewed_prefixes, "prefix", "left_anti"), "prefix"
    )
    schema = "doc_id long, piece_hash long, offset long, windows long"
    original_runs = groups.mapInArrow(
        partial(_classify_batches, windows, judge), schema
    )
    if not skewed_prefixes.isEmpty():
        # Treat each piece with a skewed prefix as a source text and split it into narrower pieces.
        source_cols = {"text_hash": col("piece_hash"), "start": lit(0)}
        skewed_pieces = distinct.join(
            skewed_prefixes, "prefix", "left_semi"
        ).withColumns(source_cols)
        width = math.ceil(width / CUTS)
        subpieces = _materialize_pieces(_split_pieces(skewed_pieces, windows, width))
        original_runs = original_runs.union(
            _classify_pieces(subpieces, width, windows, judge, group_pieces)
        )
    positions = pieces.select("doc_id", "piece_hash", "text_hash", "start")
    start = (col("start") + col("offset")).alias("start")
    joined = positions.join(original_runs, ["doc_id", "piece_hash"])
    return joined.select("doc_id", "text_hash", start, "windows")


def _split_pieces(pieces: DataFrame, windows: Windows, width: int) -> DataFrame:
    """Split pieces at new anchors every ``width`` symbols to the left of the current anchor.

    Each window is assigned to the first anchor it contains.
    """
    piece = col("piece")
    anchor = col("anchor")
    last_window = col("windows") - 1
    last_anchor = anchor - floor((anchor - last_window) / width) * width
    exploded = pieces.withColumn(
        "anchor", explode(sequence(last_anchor, lit(0), lit(-width)))
    )
    first_window = greatest(anchor - width + 1, lit(0))
    n_windows = least(anchor, last_window) - first_window + 1
    prefix = windows.reading.cut(piece, anchor, lit(windows.length - width + 1))
    return exploded.withColumns(
        {
            "start": col("start") + first_window,
            "windows": n_windows,
            "prefix": xxhash64(prefix),
            "anchor": anchor - first_window,
            "piece": windows.reading.cut(
                piece, first_window, n_windows + windows.length - 1
            ),
        }
    )


def _classify_batches(
    windows: Windows, judge: WindowClassifier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, "prefix", PIECES_PER_BATCH):
        text = windows.reading(batch["piece"])
        metadata = (batch[name].to_numpy() for name in ("anchor", "copies", "doc_id"))
        pieces = PieceBatch(text, lengths_to_segment_ids(np.diff(bounds)), *metadata)
        starts, ends = find_true_runs(judge(pieces, windows.length))
        piece_idx = text.block.owners(starts)
        key_cols = {
            name: batch[name].take(piece_idx) for name in ("doc_id", "piece_hash")
        }
        offsets = starts - text.block.bounds[piece_idx]
        yield pa.record_batch(key_cols | {"offset": offsets, "windows": ends - starts})
