"""Self-join documents on the Jaccard similarity of their word n-grams.

Identical texts are deduplicated first. Chosen-path search groups the distinct texts into candidate
clusters, and exact similarities are then computed within each cluster. Links are counted and merged
into classes in the task that finds them, so a table of pairs is never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import lengths_to_segment_ids
from shelfcast.llm.chosen_path import ChosenPathSearch, compute_signatures
from shelfcast.llm.components import (
    connected_components,
    union_components,
    min_node_by_label,
)
from shelfcast.llm.corpus import (
    MAX_DOC_ID,
    left_join_as_struct,
    row_key,
    materialize,
    unique_column_name,
)
from shelfcast.llm.groups import assign_tiles, rebatch_by_group
from shelfcast.llm.texts import (
    distinct_counts,
    row_slices,
    shingle_block,
    make_text_udf,
    sanitized_text,
)

# Approximate upper limit on the text size of one block of a tile.
BLOCK_TEXT_BYTES = 2**22
# A large cluster's centre is the set of shingles in the majority of a sample of about this size.
CENTRE_SAMPLE_SIZE = 15
MATRIX_CELLS = 2**23
TEXTS_PER_BATCH = 256
# Prevents rounding error from rejecting a similarity that is exactly at the threshold.
TOLERANCE = 1e-12


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard self-join.

    Two texts are linked if their sets of lowercased ``words``-word shingles have a similarity of at
    least ``threshold``. ``recall`` and ``small_bucket`` are passed to ``ChosenPathSearch``.
    Clusters with more than ``tile_rows`` texts are compared in tiles.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    small_bucket: int = 2_048
    tile_rows: int = 512


def jaccard_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Add ``class_id`` (smallest id in the connected component) and ``n_links`` (linked row count).

    Every counted link is exact. A text shorter than one shingle is treated as a single shingle, so
    all null and blank texts are linked to each other. Duplicate rows are linked like any identical
    texts. Null ids sort last; ``class_id`` is null if a class has only null ids. Existing columns
    with the output names are replaced.
    """
    temp_name = unique_column_name(docs, "text_class")
    text_class = col(temp_name)
    class_id = nullif(text_class["first"]["doc_id"], lit(MAX_DOC_ID))
    joined = left_join_as_struct(
        docs, _text_digest(), _text_classes(docs, settings), temp_name
    )
    return joined.withColumns(
        {"class_id": class_id, "n_links": text_class["n_links"]}
    ).drop(temp_name)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row with the smallest id from each class found by ``jaccard_classes``."""
    temp_name = unique_column_name(docs, "first")
    representatives = (
        _text_classes(docs, settings)
        .filter("is_first")
        .select(col("first").alias(temp_name))
    )
    deduped_docs = docs.withColumn(temp_name, row_key()).dropDuplicates([temp_name])
    return deduped_docs.join(representatives, temp_name, "left_semi").drop(temp_name)


def _text_digest() -> Column:
    return unhex(substring(sha2(sanitized_text(), 256), 1, 32))


def _text_classes(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``n_links`` and the class representative's row key (``first``) per text digest."""
    signature_udf = make_text_udf(
        lambda texts: compute_signatures(shingle_block(texts, settings.words)), "binary"
    )
    signatures = docs.select(
        _text_digest().alias("key"),
        row_key().alias("row"),
        signature_udf(sanitized_text()).alias("signature"),
    )
    distinct_texts = signatures.groupBy("key").agg(
        F.min("row").alias("row"),
        count("*").alias("copies"),
        first("signature").alias("signature"),
    )
    texts = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id()),
        "distinct-texts",
    )

    search = ChosenPathSearch(
        settings.threshold, settings.recall, settings.small_bucket
    )
    clusters = connected_components(search.candidate_edges(texts))
    links = materialize(
        _exact_links(_cluster_members(docs, texts, clusters), settings), "links"
    )
    classes = connected_components(links.filter("node > root").select("node", "root"))

    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    with_links = texts.join(link_counts, "node", "left").join(classes, "node", "left")
    n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
    with_roots = with_links.select(
        "key", "row", n_links, coalesce("root", "node").alias("root")
    )
    with_roots = materialize(with_roots, "text-classes")
    representatives = with_roots.groupBy(col("root").alias("key")).agg(
        F.min("row").alias("first")
    )
    is_first = (col("row") == col("class.first")).alias("is_first")
    joined = left_join_as_struct(with_roots, col("root"), representatives, "class")
    return joined.select("key", "n_links", "class.first", is_first)


def _cluster_members(
    docs: DataFrame, texts: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return ``cluster``, ``node``, ``copies`` and ``text`` per distinct text with a candidate."""
    endpoints = explode(array("node", "root")).alias("node")
    nodes = clusters.select(col("root").alias("cluster"), endpoints).distinct()
    candidates = texts.join(nodes, "node").select("row", "cluster", "node", "copies")
    members = docs.select(row_key().alias("row"), sanitized_text().alias("text")).join(
        candidates, "row"
    )
    return materialize(members.drop("row").dropDuplicates(["node"]), "candidates")


def _exact_links(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return partial ``links`` counts per ``node``, each with a ``root`` the node is connected to.

    The central members of a large cluster are all linked to each other, so those pairs need no
    comparison. A group of near-identical texts therefore takes linear time.
    """
    members = _with_central_flag(members, settings)
    is_central = col("is_central")

    def count_blocks(condition: Column) -> Column:
        num_rows = count_if(condition)
        num_bytes = F.sum(when(condition, octet_length("text")))
        return least(
            ceil(greatest(num_rows / settings.tile_rows, num_bytes / BLOCK_TEXT_BYTES)),
            num_rows,
        )

    layouts = members.groupBy(col("cluster").alias("key")).agg(
        count_blocks(~is_central).alias("outer"),
        count_blocks(is_central).alias("inner"),
        F.sum(when(is_central, col("copies"))).alias("central_copies"),
        F.min(when(is_central, col("node"))).alias("root"),
    )
    with_layout = left_join_as_struct(
        members, col("cluster"), materialize(layouts, "cluster-layouts"), "layout"
    )
    outer_blocks = col("layout.outer")
    inner_blocks = col("layout.inner")
    node_hash = xxhash64("node")
    block = when(is_central, outer_blocks + pmod(node_hash, inner_blocks)).otherwise(
        pmod(node_hash, outer_blocks)
    )
    tiles = assign_tiles(
        with_layout,
        "cluster",
        block,
        when(is_central, outer_blocks).otherwise(outer_blocks + inner_blocks),
    )
    tile_links = tiles.drop("layout").mapInArrow(
        partial(_compare_tile_members, settings), "node long, root long, links long"
    )
    central_link_count = col("layout.central_copies") - col("copies")
    return tile_links.union(
        with_layout.filter(is_central).select("node", "layout.root", central_link_count)
    )


def _with_central_flag(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add ``is_central``, which flags members very close to the centre of a large cluster.

    Sets A and B are linked if their symmetric difference is at most (1 - t) / (1 + t) of |A| + |B|.
    By the triangle inequality, this holds if each differs from the centre by at most that fraction
    of its own size.
    """
    max_distance = (1 - settings.threshold) / (1 + settings.threshold)

    def compute_centre(key: tuple, sample: pa.Table) -> pa.Table:
        shingle_sets = _shingle_sets(sample["text"].combine_chunks(), settings.words)
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        majority_shingles = shingles[2 * counts > len(shingle_sets)]
        return pa.table({"cluster": [key[0]], "centre": [majority_shingles.tobytes()]})

    def is_near_centre(texts: pa.Array, centres: pa.Array) -> pa.Array:
        centres = (np.frombuffer(centre.as_buffer(), np.uint64) for centre in centres)
        pairs = zip(_shingle_sets(texts, settings.words), centres, strict=True)
        distances = [
            len(np.setxor1d(shingles, centre, True)) / len(shingles)
            for shingles, centre in pairs
        ]
        return pa.array(np.array(distances) <= max_distance)

    sizes = members.groupBy("cluster").count().filter(col("count") > settings.tile_rows)
    large_clusters = materialize(sizes, "large-clusters")
    small_cluster_members = members.join(
        large_clusters, "cluster", "left_anti"
    ).withColumn("is_central", lit(False))
    is_sampled = (pmod(F.hash("node"), "count") < CENTRE_SAMPLE_SIZE) | expr(
        "node = cluster"
    )
    sample = (
        members.join(large_clusters, "cluster")
        .filter(is_sampled)
        .select("cluster", "text")
    )
    centres = sample.groupBy("cluster").applyInArrow(
        compute_centre, "cluster long, centre binary"
    )
    with_centres = members.join(materialize(centres, "cluster-centres"), "cluster")
    flagged = with_centres.withColumn(
        "is_central", arrow_udf(is_near_centre, "boolean")("text", "centre")
    )
    return small_cluster_members.unionByName(
        materialize(flagged.drop("centre"), "candidates")
    )


def _shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    shingle_sets = []
    for rows in row_slices(texts):
        distinct, _ = distinct_counts(shingle_block(texts[rows], shingle_size))
        shingle_sets += np.split(distinct.symbols, distinct.bounds[1:-1])
    return shingle_sets


def _similarities(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise Jaccard similarities from products of the sets' incidence matrix."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, columns, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = lengths_to_segment_ids(sizes)[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    width = MATRIX_CELLS // len(shingle_sets)
    for start in range(0, is_shared.sum(), width):
        in_chunk = (columns >= start) & (columns < start + width)
        incidence = np.zeros(
            (len(shingle_sets), min(width, is_shared.sum() - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _compare_tile_members(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, "tile", TEXTS_PER_BATCH):
        shingle_sets = _shingle_sets(batch["text"], settings.words)
        nodes, copies, sides = (
            batch[name].to_numpy() for name in ("node", "copies", "side")
        )
        labels = np.arange(len(batch))
        link_counts = np.zeros(len(batch), np.int64)
        for tile in map(slice, bounds[:-1], bounds[1:]):
            should_compare = (sides[tile, None] != sides[tile]) | (sides[tile] == 0)
            adjacency = should_compare & (
                _similarities(shingle_sets[tile]) >= settings.threshold - TOLERANCE
            )
            np.fill_diagonal(adjacency, False)
            link_counts[tile] = adjacency @ copies[tile]
            labels[tile] = tile.start + union_components(
                np.arange(len(adjacency)), *np.nonzero(adjacency)
            )
        roots = min_node_by_label(nodes, labels)
        yield pa.record_batch(
            {"node": nodes, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)
