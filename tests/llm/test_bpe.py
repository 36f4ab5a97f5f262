"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfcast.llm import bpe, pretokens, queries
from shelfcast.llm.corpus import read_table
from shelfcast.llm.pretokens import SPLIT_PATTERN, split_words
from shelfcast.session import create_small_df
from tests.llm.corpora import make_documents, make_edge_case_documents, generate_text

EDGE_CASE_TEXTS = [
    "I'm sure they'LL've 'tis ''s x'd",
    "a  b   \n\n c \t\r\n d\x1c\x1f \x85\u00a0 \u3000e  ",
    "1234567890 ١٢٣ ½ 3.14e-10 <|endoftext|>",
    "=" * 999 + " " + "ab" * 301 + " " + "abc" * 200 + " " * 77 + "\n" * 33,
    "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzé", k=50_000)),
    "".join(map(chr, random.Random(2).sample(range(0x800), 0x800))),
    # Unicode 16 and 17 letters and digits, whose class determines whether a contraction follows.
    "\u1c89's \U00010d40'll \ua7ce's \U000323b0've \U00011de0'd",
]
ALL_CHARACTERS = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))


def get_tiktoken_matches(pattern):
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(ALL_CHARACTERS)).decode()


@pytest.fixture(scope="module")
def too_new():
    """Translation table that masks letters and digits recognized by ``regex`` but not tiktoken."""
    pattern = r"[\p{L}\p{N}]"
    unsupported = set(regex.findall(pattern, ALL_CHARACTERS)) - set(
        get_tiktoken_matches(pattern)
    )
    return str.maketrans(dict.fromkeys(unsupported, "#"))


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.text("'' stmdrevlS1.\n\x85é", max_size=12) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_split_words_matches_split_pattern(too_new, texts):
    words, block = split_words(pa.array(texts), joinable=np.ones((256, 256), bool))
    for text, start, end in zip(texts, block.bounds, block.bounds[1:], strict=False):
        actual = words.take(block.symbols[start:end]).cast(pa.string()).to_pylist()
        matches = regex.finditer(SPLIT_PATTERN, text.translate(too_new))
        assert actual == [text[slice(*match.span())] for match in matches]


@pytest.mark.parametrize(
    ("pattern", "kind"),
    [
        (r"\s", pretokens.WHITE_SPACE),
        (r"\p{L}", pretokens.LETTER),
        (r"\p{N}", pretokens.NUMBER),
    ],
)
def test_character_classes_match_tiktoken(pattern, kind):
    code_points = np.frombuffer(ALL_CHARACTERS.encode("utf-32-le"), np.uint32)
    actual = code_points[pretokens.character_classes(code_points) == kind]
    assert actual.tolist() == list(map(ord, get_tiktoken_matches(pattern)))


@pytest.mark.parametrize("shared_bytes", [0, 2**14])
def test_token_ids_match_tiktoken(
    spark, ranks, expected_ids, monkeypatch, shared_bytes
):
    monkeypatch.setattr(bpe, "MAX_SHARED_BYTES", shared_bytes)
    docs = make_documents(
        spark,
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(seed, 50) for seed in range(6))]),
    )
    for row in bpe.encode(docs, ranks, keep=["text"]).collect():
        assert row.token_ids == expected_ids(row.text)


def test_edge_case_rows_round_trip(spark, ranks, expected_ids):
    docs = make_edge_case_documents(spark, "token_ids")
    encoded = bpe.encode(docs, ranks, keep=["doc_id", "text", "words", "token_ids"])
    rows = encoded.withColumn("decoded", bpe.decode(col("token_ids"), ranks)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            expected_ids(row.text),
            (row.text or "").encode(),
        )
    assert bpe.encode(docs.filter("doc_id = 99"), ranks).collect() == []


def test_decode_preserves_invalid_utf8_and_replaces_unknown_ids(spark):
    ranks = {b"\xc3": 0, b"a": 2}
    ids_df = create_small_df(
        spark, zip([[2, 0], [], None, [1, 9, -1, None]]), "ids array<int>"
    )
    decoded = [row[0] for row in ids_df.select(bpe.decode(col("ids"), ranks)).collect()]
    assert decoded == [b"a\xc3", b"", None, 4 * "\N{REPLACEMENT CHARACTER}".encode()]


def test_round_trip_digests_match_on_sample_documents(spark, small_dir, expected_ids):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.token_round_trip(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *actual in rows:
        ids = expected_ids(texts[doc_id])
        payloads = struct.pack(f"<{len(ids)}I", *ids), texts[doc_id].encode()
        assert actual == [
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]
