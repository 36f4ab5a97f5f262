"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Spark SQL applies the ranked merges to the bytes of distinct words. Words from a document sample are
encoded first and cached, so each batch of documents only encodes its cache misses. A task packs a
batch into one row that lists each uncached word once, then concatenates the cached and newly
encoded token ids for each document. The documents are never shuffled.

During merging, a word is a byte array with four bytes per token: the UTF-8 encoding of the code
point ``SYMBOL_BASE_CODE_POINT`` + id. These *symbols* sort by rank, and ``replace`` merges all
occurrences of a pair at once, so a long run of one character takes few steps.
"""

import base64
import os
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_position,
    call_function,
    col,
    concat,
    crc32,
    flatten,
    get,
    inline,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from shelfcast.llm.arrays import list_array, struct_array
from shelfcast.llm.corpus import materialize
from shelfcast.llm.pretokens import joinable_byte_pairs, split_words
from shelfcast.llm.texts import Block, byte_block, row_slices, sanitized_text
from shelfcast.session import create_small_df

RANK_FILE = "byte_bpe_50k.tiktoken"

SYMBOL_BASE_CODE_POINT = 0x10000
SYMBOL_BYTES = 4
# Spark map lookups are linear scans, so the rank map is a hash table of short strings. A bucket is
# NO_MERGE followed by "<pair>=<token>," entries, so that every hit sorts before a miss.
MAP_BUCKETS = 2**15
NO_MERGE = "~"
PACKED_BYTES = 2**22
# Size limits for the sample and the word cache sent to every task. They only affect performance.
SAMPLE_DOCS = 40_000
MAX_SHARED_BYTES = 2**24
MAX_CACHED_WORD_BYTES = 32
WORD_CACHE_FILES = 24
WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, by default ``RANK_FILE`` in $TOKENIZER_DIR."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    lines = (line.split() for line in file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: dict[bytes, int], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode the words split by ``pretokens``, returning the ``keep`` columns and ``token_ids``.

    There are no special tokens. Each input row produces one output row, so document ids may be null
    or duplicated. Null or empty text has no tokens. Other columns are dropped, regardless of name.
    """
    rows = docs.select(struct(*keep).alias("kept"), sanitized_text().alias("text"))
    byte_symbols = "".join(
        _rank_to_symbol(ranks[bytes([byte])]) for byte in range(256)
    ).encode()
    packer = _Packer(np.frombuffer(byte_symbols, np.uint32), joinable_byte_pairs(ranks))
    merges = _build_merge_map(ranks)
    doc_schema = StructType([rows.schema["kept"]]).add(
        "parts", ArrayType(IntegerType())
    )
    batch_schema = StructType.fromDDL("shared array<array<int>>, others array<binary>")
    pack = partial(packer.pack, _build_word_cache(rows, packer, merges))
    packed = rows.mapInArrow(pack, batch_schema.add("docs", ArrayType(doc_schema)))

    def assemble_documents(part_token_ids: Column) -> Column:
        def attach_token_ids(doc: Column) -> Column:
            token_lists = transform(
                doc["parts"], lambda part_index: part_token_ids[part_index]
            )
            return doc["kept"].withField("token_ids", token_lists)

        return transform("docs", attach_token_ids)

    uncached_ids = transform(
        "others", lambda word: _to_token_ids(_apply_merges(word, merges))
    )
    nested = packed.select(
        inline(_let(concat("shared", uncached_ids), assemble_documents))
    )
    # Flatten outside the higher-order function to use codegen and avoid boxing the ids.
    return nested.withColumn("token_ids", flatten("token_ids"))


def decode(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """Decode ``token_ids`` to bytes, preserving nulls. Unknown ids decode to U+FFFD."""
    return _concat_token_bytes(
        token_ids, {rank: token for token, rank in ranks.items()}
    )


def pack_token_ids(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """Serialize in-vocabulary ids as little-endian uint32, the usual training shard format."""
    return _concat_token_bytes(
        token_ids, {rank: rank.to_bytes(4, "little") for rank in ranks.values()}
    )


def _concat_token_bytes(token_ids: Column, bytes_by_id: dict[int, bytes]) -> Column:
    # array_join only accepts strings; the casts preserve the bytes even if they are invalid UTF-8.
    lookup = _compact_array_literal(
        list(map(bytes_by_id.get, range(max(bytes_by_id) + 1)))
    )
    token_strings = transform(token_ids, lambda token_id: get(lookup, token_id))
    return array_join(token_strings, "", "\N{REPLACEMENT CHARACTER}").cast("binary")


def _build_word_cache(
    rows: DataFrame, packer: "_Packer", merges: Column
) -> list[bytes]:
    """Encode a sample's short words and return Parquet file contents up to ``MAX_SHARED_BYTES``."""
    sample = rows.select("text").sample(
        min(1.0, SAMPLE_DOCS / max(rows.count(), 1)), seed=0
    )
    words = sample.mapInArrow(packer.distinct_words, "word binary, symbols binary")
    short_words = words.filter(octet_length("word") <= MAX_CACHED_WORD_BYTES)
    distinct = (
        short_words.repartition(WORD_CACHE_FILES, "word")
        .distinct()
        .sortWithinPartitions("word")
    )
    encoded = distinct.select(
        "word", _to_token_ids(_apply_merges(col("symbols"), merges)).alias("ids")
    )
    paths = materialize(encoded, "word-tokens").inputFiles()
    files = rows.sparkSession.read.format("binaryFile").load(paths)
    sizes = dict(files.select("path", "length").collect())
    num_files = np.searchsorted(np.cumsum(list(sizes.values())), MAX_SHARED_BYTES)
    return [
        row.content
        for row in files.filter(col("path").isin(list(sizes)[:num_files])).collect()
    ]


def _rank_to_symbol(rank: int) -> str:
    return chr(SYMBOL_BASE_CODE_POINT + rank)


def _compact_array_literal(values: list[bytes | None]) -> Column:
    """Build a string array literal from raw bytes, stored in Spark's compact row format.

    Spark prints a regular array literal in every copy of a plan that it logs or retains, which for
    a vocabulary costs tens of megabytes per query. This literal prints as a short reference.
    """
    spark = SparkSession.active()
    single_row_df = create_small_df(spark, [(values,)], "cells array<binary>")
    jdf = single_row_df.select(col("cells").cast("array<string>"))._jdf
    array = jdf.queryExecution().executedPlan().executeCollect()[0].getArray(0)
    sql = spark._jvm.org.apache.spark.sql
    literal = sql.catalyst.expressions.Literal(array, jdf.schema().head().dataType())
    return Column(sql.classic.ExpressionUtils.column(literal))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(F.array(value), lambda x: func(x))[0]


def _build_merge_map(ranks: dict[bytes, int]) -> Column:
    """Build the hash buckets that map each mergeable symbol pair to its merged token."""
    buckets = [NO_MERGE] * MAP_BUCKETS
    for token, rank in ranks.items():
        for split in range(1, len(token)):
            if token[:split] in ranks and token[split:] in ranks:
                pair = _rank_to_symbol(ranks[token[:split]]) + _rank_to_symbol(
                    ranks[token[split:]]
                )
                buckets[
                    zlib.crc32(pair.encode()) % MAP_BUCKETS
                ] += f"{pair}={_rank_to_symbol(rank)},"
    return _compact_array_literal([bucket.encode() for bucket in buckets])


def _symbol_starts(word: Column, spare: int = 0) -> Column:
    return sequence(lit(1), length(word) - spare * SYMBOL_BYTES, lit(SYMBOL_BYTES))


def _apply_merges(word: Column, merges: Column) -> Column:
    """Apply the lowest-rank merge until none remain; a word needs fewer steps than it has bytes."""

    def make_state(symbols: Column, is_final: bool) -> Column:
        return struct(symbols.alias("symbols"), lit(is_final).alias("is_final"))

    def merge_step(acc: Column, _: Column) -> Column:
        symbols = acc["symbols"]

        def lookup_merge(start: Column) -> Column:
            pair = substring(symbols, start, 2 * SYMBOL_BYTES)
            bucket = merges[crc32(pair).bitwiseAND(MAP_BUCKETS - 1)]
            return call_function(
                "substring_index", bucket, pair.cast("string"), lit(-1)
            )

        def apply_best_merge(entries: Column) -> Column:
            best = array_min(entries)
            start = array_position(entries, best).cast("int") * SYMBOL_BYTES - (
                SYMBOL_BYTES - 1
            )
            pair = substring(symbols, start, 2 * SYMBOL_BYTES).cast("string")
            merged = replace(symbols.cast("string"), pair, substring(best, 2, 1)).cast(
                "binary"
            )
            return when(best < NO_MERGE, make_state(merged, False)).otherwise(
                make_state(symbols, True)
            )

        entries = transform(_symbol_starts(symbols, spare=1), lookup_merge)
        is_final = acc["is_final"] | (length(symbols) == SYMBOL_BYTES)
        return when(is_final, acc).otherwise(_let(entries, apply_best_merge))

    return aggregate(
        _symbol_starts(word),
        make_state(word, False),
        merge_step,
        lambda acc: acc["symbols"],
    )


def _to_token_ids(word: Column) -> Column:
    def symbols_to_ids(symbols: Column) -> Column:
        def get_token_id(start: Column) -> Column:
            return (
                F.ascii(substring(symbols, start, SYMBOL_BYTES).cast("string"))
                - SYMBOL_BASE_CODE_POINT
            )

        return transform(_symbol_starts(symbols), get_token_id)

    return _let(word, symbols_to_ids)


@dataclass(frozen=True)
class _Packer:
    """Splits texts into words and converts each word to one symbol per byte."""

    byte_symbols: np.ndarray
    joinable: np.ndarray

    def distinct_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch["text"], PACKED_BYTES):
                words, _ = split_words(batch["text"][rows], self.joinable)
                yield pa.record_batch({"word": words, "symbols": self._spelled(words)})

    def pack(
        self, cache_files: list[bytes], batches: Iterator[pa.RecordBatch]
    ) -> Iterator:
        tables = (
            pq.ParquetFile(pa.BufferReader(file)).read(use_threads=False)
            for file in cache_files
        )
        cache_tables = [table.cast(WORD_CACHE_SCHEMA) for table in tables]
        cache = pa.concat_tables([WORD_CACHE_SCHEMA.empty_table(), *cache_tables])
        for batch in batches:
            for rows in row_slices(batch["text"], PACKED_BYTES):
                columns = [
                    list_array(arr, [0, len(arr)])
                    for arr in self._parts(cache, batch[rows])
                ]
                yield pa.record_batch(columns, ["shared", "others", "docs"])

    def _parts(self, cache: pa.Table, rows: pa.RecordBatch) -> tuple[pa.Array, ...]:
        """Return token ids per run of cached words, the distinct uncached words, and the documents.

        Each document's ``parts`` are indices into the concatenation of the first two arrays.
        """
        words, texts = split_words(rows["text"], self.joinable)
        word_indices = pc.index_in(cache["word"], words)
        cached_ids = cache["ids"].filter(word_indices.is_valid()).combine_chunks()
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[word_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        is_miss = cache_indices[texts.symbols] < 0

        is_part_start = np.append(is_miss, True) | np.append(True, is_miss)
        is_part_start[texts.bounds] = True
        starts = np.flatnonzero(is_part_start[:-1])
        is_run_start = is_part_start[np.append(~is_miss, True)]
        ordered_ids = cached_ids.take(cache_indices[texts.symbols[~is_miss]])
        cached_runs = list_array(
            ordered_ids.values, ordered_ids.offsets.filter(is_run_start)
        )
        miss_positions = (
            len(cached_runs) + np.cumsum(cache_indices < 0)[texts.symbols[starts]]
        )
        part_indices = (
            np.where(is_miss[starts], miss_positions, np.cumsum(~is_miss[starts])) - 1
        )
        parts = list_array(
            part_indices.astype(np.int32), np.searchsorted(starts, texts.bounds)
        )
        docs = struct_array(kept=rows["kept"], parts=parts)
        return cached_runs, self._spelled(words.filter(cache_indices < 0)), docs

    def _spelled(self, words: pa.Array) -> pa.BinaryArray:
        word_bytes = byte_block(words)
        return Block(
            self.byte_symbols[word_bytes.symbols], word_bytes.bounds
        ).to_binary()
