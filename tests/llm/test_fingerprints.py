import re

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from loadlens.llm.fingerprints import (
    CHARACTERS,
    Winnowing,
    fingerprint_documents,
    matches,
    jaccard_similarity,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def brute_force_winnow(tokens, ngram_size, window_size):
    """Compute reference fingerprints by hashing each n-gram from scratch and scanning each window independently."""

    def hash_ngram(ngram):
        value = 0
        for token in ngram:
            value = (value << 1 | value >> 63) % 2**64 ^ xxh64_intdigest(
                token.encode(), 42
            )
        return value - (value >> 63 << 64)

    if not tokens:
        return []
    hashes = [
        hash_ngram(tokens[start : start + ngram_size])
        for start in range(max(len(tokens) - ngram_size + 1, 1))
    ]
    windows = (
        range(len(hashes))[start : start + window_size]
        for start in range(max(len(hashes) - window_size + 1, 1))
    )
    return [
        (hashes[pos], pos)
        for pos in sorted(
            {min(reversed(positions), key=hashes.__getitem__) for positions in windows}
        )
    ]


@pytest.mark.parametrize(
    ("winnowing", "token"),
    [(Winnowing(), r"[^\s東京タワー]+|\S"), (Winnowing(12, 5, CHARACTERS), r"\S")],
)
def test_fingerprints_match_brute_force_with_rightmost_tie_breaking(
    spark, winnowing, token
):
    rows = [
        *((count, generate_text(count, count).upper()) for count in range(1, 32)),
        *make_edge_case_rows(),
    ]
    results = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows)), winnowing
    ).collect()
    assert sort_rows(
        (row.doc_id, [tuple(fingerprint) for fingerprint in row.marks])
        for row in results
    ) == sort_rows(
        (
            doc_id,
            brute_force_winnow(
                re.findall(token, (text or "").lower(), re.ASCII),
                winnowing.gram,
                winnowing.window,
            ),
        )
        for doc_id, text in rows
    )


def test_shared_passage_of_guaranteed_length_matches_at_correct_offset(spark):
    winnowing = Winnowing()
    shared_passages = [
        generate_text(f"shared {n}", winnowing.guarantee) for n in range(60)
    ]
    pairs = [
        (
            f"{generate_text(n, n, 'bb')} {passage} x y",
            f"{generate_text(n, 7, 'cc')} {passage}",
        )
        for n, passage in enumerate(shared_passages)
    ]
    matches_df = spark.createDataFrame(pairs, "a string, b string").select(
        matches(winnowing.marks(col("a")), winnowing.marks(col("b")))
    )
    for n, (pair_matches,) in enumerate(matches_df.collect()):
        assert {match.position - match.other_position for match in pair_matches} == {
            n - 7
        }


def test_matches_use_first_occurrence_of_each_shared_hash_in_long_repetitive_and_empty_texts(
    spark,
):
    long_text = generate_text("long", 60_000)
    repeated = generate_text("refrain", 30)
    pairs = [
        (
            f"{repeated} {long_text} {repeated}",
            f"a b {long_text} {repeated} {repeated}",
        ),
        ("la " * 99, "la " * 40),
        (None, long_text),
    ]
    left_col, right_col = (Winnowing().marks(col(name)) for name in "ab")
    pairs_df = spark.createDataFrame([*pairs, ("", "")], "a string, b string")
    for left, right, pair_matches in pairs_df.select(
        left_col, right_col, matches(left_col, right_col)
    ).collect():
        left_first, right_first = dict(reversed(left)), dict(reversed(right))
        assert pair_matches == sorted(
            (left_first[value], right_first[value])
            for value in left_first.keys() & right_first.keys()
        )


def test_jaccard_similarity_ranges_from_disjoint_to_identical(spark):
    text = generate_text(1, 600)
    pairs = [
        (text, text.upper()),
        (text, text[: len(text) // 2]),
        (text, generate_text(2, 600)),
        (None, ""),
        (text, None),
    ]
    get_fingerprints = Winnowing().marks
    similarity_df = spark.createDataFrame(pairs, "a string, b string").select(
        jaccard_similarity(get_fingerprints(col("a")), get_fingerprints(col("b")))
    )
    assert [row[0] for row in similarity_df.collect()] == [
        1,
        pytest.approx(0.5, abs=0.1),
        0,
        1,
        0,
    ]


def test_fingerprinting_uses_no_python_udfs_and_handles_empty_input(spark):
    fingerprints_df = fingerprint_documents(documents(spark, [(1, "a")]))
    assert not re.search(
        "Python|Arrow|Pandas",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []
