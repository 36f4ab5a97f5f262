"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfcast.session import create_small_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé".split()
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key result row first root node originals originals_key runs leaked text_class neighbours "
    "kept_ docs words label block tile"
).split()


def generate_text(seed, num_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, seed, num_words: int) -> str:
    """Replace ``num_words`` randomly chosen words in ``text`` with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_words):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(spark, rows) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


LONG_TEXT = generate_text("long", 110_000)
# Nulls, blanks, very long texts, a duplicate row, a duplicate id and unusual characters.
EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-2, ""),
    (-1, " \t\r\n "),
    (None, None),
    (None, generate_text("shared", 70)),
    *[(1, generate_text("twice", 70))] * 2,
    (2, generate_text("shared", 70)),
    (2, "😀 İstanbul ǅ ß 中文\x00 é \x1c 12 '' " * 9),
    (3, LONG_TEXT),
    (4, "a" * 70_000),
    (2**63 - 2, "?"),
]


def make_edge_case_documents(spark, *output_cols: str) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with extra columns that collide with internal and output names."""
    extra = {
        name: lit("extra")
        for name in (*INTERNAL_COLUMN_NAMES, "dotted.name", *output_cols)
    }
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(
        extra | {"lang": lit(None).cast("string")}
    )


def run_on_edge_cases(spark, operator, *output_cols: str) -> list:
    """Collect the output for ``EDGE_CASE_ROWS``, asserting rows and other columns are preserved."""
    docs = make_edge_case_documents(spark, *output_cols)
    result = operator(docs)
    rows = result.collect()
    assert result.columns == docs.columns
    assert sorted(map(repr, EDGE_CASE_ROWS)) == sorted(
        repr((row.doc_id, row.text)) for row in rows
    )
    assert {
        row[name] for row in rows for name in (*INTERNAL_COLUMN_NAMES, "dotted.name")
    } == {"extra"}
    assert operator(docs.filter("doc_id = 99")).collect() == []
    return rows
