"""Connected components of a graph stored as an edge list DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from shelfcast.llm.corpus import left_join_as_struct, materialize
from shelfcast.llm.groups import cluster_by_key

EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    Each input edge points from a ``node`` to a smaller ``root``. Each iteration contracts the
    components within a batch to stars, then applies pointer jumping to redirect every edge to its
    root's root.
    """
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        contracted = materialize(
            cluster_by_key(edges, "node").mapInArrow(
                _contract_batches_to_stars, EDGE_SCHEMA
            ),
            "edges",
        )
        parents = contracted.groupBy(col("node").alias("key")).agg(
            F.min("root").alias("root")
        )
        next_root = coalesce("parent.root", "root").alias("root")
        next_edges = left_join_as_struct(
            contracted, col("root"), parents, "parent"
        ).select("node", next_root)
        edges = materialize(next_edges.distinct(), "edges")
    return edges


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair. A label is the smallest element in its component."""
    while (disconnected := labels[left] != labels[right]).any():
        left = labels[left[disconnected]]
        right = labels[right[disconnected]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
    return labels


def min_node_by_label(nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return, for each node, the smallest node with the same label."""
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    return min_nodes[labels]


def star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each node to the smallest node with its label, excluding self-loops."""
    roots = min_node_by_label(nodes, labels)
    return pa.record_batch({"node": nodes[roots < nodes], "root": roots[roots < nodes]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    violates_star = (F.max("has_root") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _contract_batches_to_stars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, endpoints = np.unique(
            np.stack([batch["node"], batch["root"]]), return_inverse=True
        )
        yield star_edges(nodes, union_components(np.arange(len(nodes)), *endpoints))
