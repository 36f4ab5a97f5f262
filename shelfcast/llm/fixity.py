"""Audit the fixity of WARC replicas using Merkle trees.

Records are grouped into ranges by start offset and hashed in order. Adjacent ranges are then hashed
together, up to one root per archive. Replicas are compared from the roots down, and only subtrees
with mismatched hashes are traversed to the record level.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
)

from shelfcast.llm.corpus import materialize
from shelfcast.llm.warc import index_records

# A node at each level covers 2**bits bytes; the top level covers the largest archive.
LEVEL_BITS = (16, 21, 26, 31)


@dataclass(frozen=True)
class MerkleForest:
    """The Merkle trees of all archives in a replica, as materialized tables.

    ``records`` is the output of ``index_records``. ``levels`` is ordered bottom-up, and each has a
    ``hash`` per ``archive`` and start ``offset`` of every range in which a record starts.
    """

    records: DataFrame
    levels: list[DataFrame]

    @classmethod
    def build(cls, archives: DataFrame) -> "MerkleForest":
        """Build the trees for ``archives``, deduplicating rows with the same name and content."""
        records = materialize(index_records(archives).distinct(), "record-index")
        leaf_hash = sha2(
            concat_ws(" ", lit("record"), "offset", "length", "digest"), 256
        )
        nodes = records.withColumn("hash", leaf_hash)
        levels = []
        for bits in LEVEL_BITS:
            child_hashes = sort_array(collect_list(struct("offset", "hash")))["hash"]
            digest = sha2(concat_ws(" ", lit("range"), child_hashes), 256).alias("hash")
            parents = nodes.groupBy("archive", _range_start(bits).alias("start")).agg(
                digest
            )
            nodes = materialize(
                parents.withColumnRenamed("start", "offset"), "merkle-level"
            )
            levels.append(nodes)
        return cls(records, levels)

    def roots(self) -> DataFrame:
        """Return the ``root`` hash of each ``archive``."""
        return self.levels[-1].select("archive", col("hash").alias("root"))


def audit_replica(original: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Return one row per ``intact`` archive and one row per mismatched record.

    A record's ``status`` is ``altered``, ``moved`` (same bytes at another offset), ``missing`` from
    the replica, or ``unexpected`` in it. Records are matched by id, in offset order for duplicate
    ids; unreadable bytes are matched by offset. ``offset`` and ``length`` locate a record in the
    original, and ``replica_offset`` and ``replica_length`` in the replica. Intact archives report
    only their ``root``. The result is empty if neither side has any archives.
    """
    mismatched_ranges = materialize(
        find_mismatched_ranges(original, replica), "mismatching-ranges"
    )
    original_records, replica_records = (
        _filter_by_parents(forest.records, mismatched_ranges, LEVEL_BITS[0])
        for forest in (original, replica)
    )
    join_keys = ["archive", "offset", "digest"]
    original_only = _prepare_for_matching(
        original_records.join(replica_records, join_keys, "left_anti"), "ours"
    )
    replica_only = _prepare_for_matching(
        replica_records.join(original_records, join_keys, "left_anti"), "theirs"
    )
    status = (
        when(col("theirs").isNull(), "missing")
        .when(col("ours").isNull(), "unexpected")
        .when(col("ours.digest") == col("theirs.digest"), "moved")
        .otherwise("altered")
    )
    findings = original_only.join(
        replica_only, ["archive", "identity", "turn"], "full"
    ).select(
        "archive",
        status.alias("status"),
        coalesce("ours.record_id", "theirs.record_id").alias("record_id"),
        coalesce("ours.target_uri", "theirs.target_uri").alias("target_uri"),
        "ours.offset",
        "ours.length",
        col("theirs.offset").alias("replica_offset"),
        col("theirs.length").alias("replica_length"),
    )
    matching_roots = original.roots().join(
        replica.roots(), ["archive", "root"], "left_semi"
    )
    intact = matching_roots.withColumn("status", lit("intact"))
    return findings.unionByName(intact, allowMissingColumns=True)


def find_mismatched_ranges(original: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Return ``archive`` and ``start`` of mismatched bottom-level ranges, searching top-down."""
    mismatched_ranges = None
    for level in reversed(range(len(LEVEL_BITS))):
        nodes = original.levels[level].union(replica.levels[level])
        if mismatched_ranges is not None:
            nodes = _filter_by_parents(nodes, mismatched_ranges, LEVEL_BITS[level + 1])
        hashes_match = ((count("*") == 2) & (F.min("hash") == F.max("hash"))).alias(
            "agree"
        )
        compared = nodes.groupBy("archive", col("offset").alias("start")).agg(
            hashes_match
        )
        mismatched_ranges = compared.filter(~col("agree")).drop("agree")
    return mismatched_ranges


def _range_start(bits: int) -> Column:
    return shiftleft(shiftright("offset", bits), bits)


def _filter_by_parents(
    nodes: DataFrame, parents: DataFrame, parent_bits: int
) -> DataFrame:
    keyed_nodes = nodes.withColumn("start", _range_start(parent_bits))
    return keyed_nodes.join(parents, ["archive", "start"], "left_semi").drop("start")


def _prepare_for_matching(records: DataFrame, side: str) -> DataFrame:
    keyed_records = records.withColumn(
        "identity", coalesce("record_id", col("offset").cast("string"))
    )
    occurrence = row_number().over(
        Window.partitionBy("archive", "identity").orderBy("offset")
    )
    record_struct = struct(*records.columns).alias(side)
    return keyed_records.select(
        "archive", "identity", occurrence.alias("turn"), record_struct
    )
