"""Helpers for building small test corpora. All words, languages and documents are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka ri to mi na su yo he wa ku".split(),
    "bb": "sch ung ver keit ei ö ber tz ach pf".split(),
    "cc": "eau ré que ç oi ment è lle an vi".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  two  blanks \n\n and it's\ttabs, we'll  see \r\n",
    "12345 67.8% ...!!",
    "naïve 東京タワー 🙂🙂 a\N{NO-BREAK SPACE} \N{EM SPACE}b \x85 c \x1c d\x00e",
    "\N{LOWER ONE EIGHTH BLOCK}marked <s> <|endoftext|> <0x41>",
    "x" * 3000,
    "again " * 400,
]
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row key size draw copies target score secrets names stays code start seed".split()
)


def words(seed, count, lang="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(seed, count, lang="aa"):
    return " ".join(words(seed, count, lang))


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` tuples with optional trailing ``lang`` and ``source``."""
    records = [
        dict(
            zip(DOCUMENT_SCHEMA.names, row),
            n_chars=None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(docs_df):
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_rows(first_id=1000):
    """Build rows covering edge-case texts, a very long text, a duplicate row, an ID with two texts and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text("long", 40_000)], first_id))
    duplicate = (first_id + 50, generate_text("twice", 70))
    return [
        *rows,
        duplicate,
        duplicate,
        (first_id + 51, "this text"),
        (first_id + 51, "that text"),
        (None, generate_text("none", 70)),
    ]


def sort_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)
