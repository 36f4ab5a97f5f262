"""Write web pages to WARC files and index WARC records.

An archives DataFrame has one row per file, with columns ``archive`` (its name) and ``content``.
"""

import gzip
import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    endswith,
    format_string,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substr,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.texts import make_text_udf
from shelfcast.sources.folders import SharedPath

RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_START_PATTERN = re.compile(rb"WARC/1\.[01]\r\n|" + GZIP_MAGIC)
HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
FIELD_PATTERN = re.compile(rb"(?m)^([\w-]+):[ \t]*([^\r\n]*)")
INFLATE_BYTES = 2**14
GZIP_LEVEL = 6

INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


def pack_pages(
    pages: DataFrame, captured_at: str, pages_per_archive: int = 500
) -> DataFrame:
    """Hash-partition pages into archives of about ``pages_per_archive`` gzipped resource records.

    ``pages`` must have ``page_id``, ``url`` and ``html``; other columns are ignored.
    ``captured_at`` is an ISO 8601 timestamp. Null ``html`` is treated as empty, and a null ``url``
    defaults to ``about:blank``. The record ID is a hash of all three columns, so page IDs may be
    null or duplicated. Identical rows are deduplicated into one record.
    """
    n_archives = max(math.ceil(pages.count() / pages_per_archive), 1)
    gzip_member = make_text_udf(_gzip_members, "binary")(
        _build_resource_record(captured_at).cast("binary")
    )
    # array_join and the text writer only accept strings; the casts do not change the bytes.
    members_df = pages.select(gzip_member.cast("string").alias("member"))
    archive_name = format_string(
        "%06d.warc.gz", pmod(xxhash64("member"), lit(n_archives))
    )
    content = array_join(sort_array(collect_set("member")), "").cast("binary")
    return members_df.groupBy(archive_name.alias("archive")).agg(
        content.alias("content")
    )


def write_archives(archives: DataFrame, output_dir: str) -> None:
    """Write each gzipped archive as a single file in its own ``archive=<name>`` partition.

    ``output_dir`` must not already exist. Spark appends a line separator to every row, so the
    trailing NUL byte of a gzip member under 16 MB is stripped and written back as the separator.
    Archives that do not end in NUL are first padded with an empty gzip member.
    """
    content, nul_byte = col("content"), lit(b"\0")
    padded = concat(content, lit(gzip.compress(b"", mtime=0)))
    nul_terminated = when(endswith(content, nul_byte), content).otherwise(padded)
    files_df = archives.select(
        "archive",
        substring(nul_terminated, 1, length(nul_terminated) - 1).cast("string"),
    )
    files_df.write.partitionBy("archive").text(output_dir, lineSep="\0")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read all files under ``input_dir`` as archives. Each must be under 2 GB.

    Files from ``write_archives`` keep their archive name; others are named by their relative path.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    root = SharedPath(spark, input_dir).qualified()
    relative_path = substr(col("path"), lit(len(root) + 2))
    archive_name = regexp_replace(relative_path, r"^archive=([^/]+)/part-[^/]+$", "$1")
    return files_df.select(archive_name.alias("archive"), "content")


def index_records(archives: DataFrame) -> DataFrame:
    """Build an index with one row per WARC record.

    Each row has the record's ``archive``, ``offset``, ``length``, SHA-256 ``digest``, ``record_id``
    and ``target_uri``. A record is either uncompressed or a single gzip member. Malformed data is
    also indexed, up to the next record, so every byte of an archive is covered by exactly one row.
    Null or empty content produces one row of length 0, a null archive name becomes an empty string,
    and other columns are ignored.
    """
    archive_name = coalesce("archive", lit("")).alias("archive")
    content = coalesce("content", lit(b"")).alias("content")
    return archives.select(archive_name, content).mapInArrow(
        _index_batches, from_arrow_schema(INDEX_SCHEMA)
    )


def _build_resource_record(captured_at: str) -> Column:
    body = coalesce("html", lit(""))
    body_digest = sha2(body, 256)
    record_hash = md5(to_json(struct("page_id", "url", body_digest.alias("html"))))
    uuid = regexp_replace(record_hash, r"^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    uri = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x20]", "%20")
    fields = {
        "WARC-Record-ID": format_string("<urn:uuid:%s>", uuid),
        "WARC-Type": lit("resource"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": uri,
        "WARC-Block-Digest": concat(lit("sha256:"), body_digest),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(body).cast("string"),
    }
    header_lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws(
        "\r\n", lit("WARC/1.1"), *header_lines, lit(""), body, lit(""), lit("")
    )


def _gzip_members(records: pa.Array) -> pa.Array:
    members = [
        gzip.compress(record, GZIP_LEVEL, mtime=0) for record in records.to_pylist()
    ]
    return pa.array(members, pa.binary())


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive_name, content_scalar in zip(
            batch["archive"].to_pylist(), batch["content"], strict=True
        ):
            content = memoryview(content_scalar.as_buffer()).cast("B")
            rows = []
            start = 0
            while start < len(content) or not rows:
                end, fields = _parse_record(content, start)
                if end is None:
                    next_record = RECORD_START_PATTERN.search(content, start + 1)
                    end = next_record.start() if next_record else len(content)
                digest = hashlib.sha256(content[start:end]).hexdigest()
                identifiers = fields.get("warc-record-id"), fields.get(
                    "warc-target-uri"
                )
                rows.append((archive_name, start, end - start, digest, *identifiers))
                start = end
            yield pa.record_batch(list(zip(*rows, strict=True)), INDEX_SCHEMA)


def _parse_record(content: memoryview, start: int) -> tuple[int | None, dict[str, str]]:
    """Return the end offset (None if malformed) and header fields of the record at ``start``."""
    if content[start : start + len(GZIP_MAGIC)] == GZIP_MAGIC:
        return _parse_gzip_member(content, start)
    header = HEADER_PATTERN.match(content, start)
    fields = _parse_header_fields(header)
    content_length = fields.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", content_length):
        return None, fields
    block_end = header.end() + int(content_length)
    end = block_end + len(RECORD_END)
    return end if content[block_end:end] == RECORD_END else None, fields


def _parse_gzip_member(
    content: memoryview, start: int
) -> tuple[int | None, dict[str, str]]:
    decompressor = zlib.decompressobj(wbits=31)
    fields = {}
    for offset in range(start, len(content), INFLATE_BYTES):
        chunk = content[offset : offset + INFLATE_BYTES]
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            break
        if offset == start:
            fields = _parse_header_fields(HEADER_PATTERN.match(decompressed))
        if decompressor.eof:
            return offset + len(chunk) - len(decompressor.unused_data), fields
    return None, fields


def _parse_header_fields(header: re.Match | None) -> dict[str, str]:
    raw_fields = FIELD_PATTERN.findall(header[1]) if header else []
    return {
        name.decode().lower(): value.decode(errors="replace").strip()
        for name, value in raw_fields
    }
