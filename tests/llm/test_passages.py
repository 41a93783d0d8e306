import re

import numpy as np
import pytest

from loadlens.llm import queries
from loadlens.llm.compact_windows import PassageRule, compact_windows
from loadlens.llm.passages import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
    words,
)


def make_doc_with_passage(doc_id, passage):
    prefix = generate_text(f"before {doc_id}", 60, "bb")
    suffix = generate_text(f"after {doc_id}", 60, "cc")
    return doc_id, f"{prefix} <{doc_id} {' '.join(passage)} {doc_id}> {suffix}"


def replace_words(passage, positions):
    return [
        f"changed{pos}" if pos in positions else word
        for pos, word in enumerate(passage)
    ]


def similarity(left, right):
    left_shingles, right_shingles = (
        {tuple(text[pos : pos + 5]) for pos in range(len(text) - 4)}
        for text in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


@pytest.mark.parametrize("distinct", [3, 2**32])
def test_compact_windows_cover_each_passage_once_with_its_min_hash(distinct):
    hashes = np.random.default_rng(0).integers(0, distinct, 500).astype(np.uint64)
    windows = compact_windows(
        hashes, np.array([0, 200, 210, 225]), np.array([196, 206, 220, 500]), width=10
    )
    window_ranges = zip(windows.firsts, windows.lasts, windows.signatures)
    assert [
        (start, value)
        for first, last, value in window_ranges
        for start in range(first, last + 1)
    ] == [
        (start, hashes[start : start + 10].min())
        for start in [*range(187), 210, *range(225, 491)]
    ]


def test_removes_exact_and_near_duplicates_and_preserves_other_text(spark):
    passage = words("shared", 120)
    edited = [*passage[:30], "changed", *passage[31:90], "inserted", *passage[90:]]
    rewritten = [word if pos % 6 else "other" for pos, word in enumerate(passage)]
    passages_by_id = {
        1: passage,
        2: passage,
        3: edited,
        4: passage[10:60],
        5: passage[10:59],
        6: rewritten,
    }
    rows = [
        *(make_doc_with_passage(*item) for item in passages_by_id.items()),
        make_doc_with_passage(2, passage),
        make_doc_with_passage(None, passage),
        *make_edge_case_rows(),
    ]
    rows += [
        (2, generate_text("another text under this id", 300)),
        (7, " ".join(words("echo", 60) * 3)),
    ]
    results = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected_removals = {
        doc_id: " ".join(passages_by_id[doc_id]) for doc_id in (2, 3, 4)
    }
    assert sort_rows((row.doc_id, row.text) for row in results) == sort_rows(
        (doc_id, (text or "").replace(expected_removals.get(doc_id, "\0\0"), ""))
        for doc_id, text in rows
    )
    for row in (row for row in results if row.spans):
        [(start, end)] = row.spans
        assert (
            make_doc_with_passage(row.doc_id, passages_by_id[row.doc_id])[1][start:end]
            == expected_removals[row.doc_id]
        )
        assert (row.removed_words, row.source_ids) == (
            len(passages_by_id[row.doc_id]),
            [1],
        )


def test_recall_is_at_least_90_percent_at_minimum_length_and_similarity(spark):
    def get_shingles(passage):
        return {tuple(passage[pos : pos + 5]) for pos in range(len(passage) - 4)}

    rows, num_pairs = [], 1000
    for n in range(num_pairs):
        passage = words(f"pair {n}", 50)
        edited = [*passage[: 5 + n % 40], "changed", *passage[6 + n % 40 :]]
        assert (
            0.8
            <= len(get_shingles(passage) & get_shingles(edited))
            / len(get_shingles(passage) | get_shingles(edited))
            < 0.81
        )
        rows += [
            make_doc_with_passage(n, passage),
            make_doc_with_passage(num_pairs + n, edited),
        ]
    modified_rows = (
        remove_repeated_passages(documents(spark, rows))
        .filter("removed_words > 0")
        .collect()
    )
    assert all(
        (row.removed_words, row.source_ids) == (50, [row.doc_id - num_pairs])
        for row in modified_rows
    )
    assert len(modified_rows) >= 0.9 * num_pairs


def test_detects_near_duplicates_with_adjacent_clustered_and_edge_edits_across_lengths(
    spark,
):
    adjacent_edits = [(60, (29, 30)), (80, (39, 40)), (99, (48, 49))]
    clustered_edits = [(80, (37, 39, 40)), (95, (44, 46, 49)), (140, (44, 46, 92, 94))]
    edge_edits = [(50, (2,)), (50, (47,)), (52, (1, 50)), (80, (2, 40))]
    cases = [*adjacent_edits, *clustered_edits, *edge_edits]
    pairs_per_case = 100
    rows = []
    for n in range(len(cases) * pairs_per_case):
        length, positions = cases[n // pairs_per_case]
        passage = words(f"pair {n}", length)
        assert similarity(passage, replace_words(passage, positions)) >= 0.8
        rows += [
            make_doc_with_passage(2 * n, passage),
            make_doc_with_passage(2 * n + 1, replace_words(passage, positions)),
        ]
    modified_rows = (
        remove_repeated_passages(documents(spark, rows))
        .filter("removed_words > 0")
        .collect()
    )
    assert all(
        row.doc_id % 2 and row.source_ids == [row.doc_id - 1] for row in modified_rows
    )
    detected_counts = np.bincount(
        [row.doc_id // 2 // pairs_per_case for row in modified_rows],
        minlength=len(cases),
    )
    assert detected_counts.min() >= 0.9 * pairs_per_case, detected_counts.tolist()
    for row in modified_rows:
        if (case := cases[row.doc_id // 2 // pairs_per_case]) not in edge_edits:
            assert row.removed_words == case[0]


def test_frequent_passage_is_kept_only_in_earliest_document(spark):
    rows = [
        make_doc_with_passage(n, words("common", 55)) for n in range(600, 0, -1)
    ] + [(n, "again " * 90) for n in (700, 701)]
    results = sorted(remove_repeated_passages(documents(spark, rows)).collect())
    assert [row.removed_words for row in results] == [0, *[55] * 599, 0, 90]
    assert all(
        row.source_ids[0] == 1 and row.source_ids[-1] < row.doc_id
        for row in results[1:600]
    )


def test_earlier_false_positive_candidate_does_not_mask_exact_duplicate(spark):
    passage = [f"w{n}" for n in range(50)]
    rows = [
        (1, " ".join(reversed(passage))),
        (2, " ".join(passage)),
        (3, " ".join(passage)),
    ]
    results = sorted(
        remove_repeated_passages(
            documents(spark, rows), PassageRule(shingle_words=1)
        ).collect()
    )
    assert [row.source_ids for row in results] == [[], [], [2]]


def test_frequent_boilerplate_does_not_mask_near_duplicates_containing_it(spark):
    passages = [[*words("stock line", 40), *words(f"own {n}", 10)] for n in range(1200)]
    rows = [make_doc_with_passage(n, passage) for n, passage in enumerate(passages)]
    rows += [
        make_doc_with_passage(n + 1000, replace_words(passages[n], [44]))
        for n in range(1000, 1200)
    ]
    modified_rows = (
        remove_repeated_passages(documents(spark, rows))
        .filter("removed_words > 0")
        .collect()
    )
    assert all(
        (row.removed_words, row.source_ids) == (50, [row.doc_id - 1000])
        for row in modified_rows
    )
    assert len(modified_rows) >= 0.9 * 200


def test_finds_true_source_among_many_candidates_sharing_its_shingles(spark):
    passage = [f"w{n}" for n in range(50)]
    rows = [(n, " ".join(reversed(passage))) for n in range(1500)]
    rows += [(1500, " ".join(passage)), (1501, " ".join(replace_words(passage, [25])))]
    results = sorted(
        remove_repeated_passages(
            documents(spark, rows), PassageRule(shingle_words=1)
        ).collect()
    )
    assert [row.source_ids for row in results[-2:]] == [[], [1500]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_sample_removed_spans_cover_all_exact_duplicates_and_only_similar_text(
    spark, corpus_dir, corpus
):
    seen_passages, seen_shingles, duplicate_count = set(), set(), 0
    for row in sorted(queries.texts_without_repeats(spark, corpus_dir).collect()):
        text = corpus[row.doc_id]["text"]
        word_matches = list(re.finditer(r"\S+", text, re.ASCII))
        tokens = tuple(match[0] for match in word_matches)
        for pos in (
            pos
            for pos in range(len(tokens) - 49)
            if tokens[pos : pos + 50] in seen_passages
        ):
            assert any(
                start <= word_matches[pos].start()
                and word_matches[pos + 49].end() <= end
                for start, end in row.spans
            )
            duplicate_count += 1
        for removed in (tuple(text[start:end].split()) for start, end in row.spans):
            assert (
                len(removed) >= 50
                and np.mean(
                    [
                        removed[pos : pos + 5] in seen_shingles
                        for pos in range(len(removed) - 4)
                    ]
                )
                >= 0.8
            )
        seen_passages |= {tokens[pos : pos + 50] for pos in range(len(tokens) - 49)}
        seen_shingles |= {tokens[pos : pos + 5] for pos in range(len(tokens) - 4)}
    assert duplicate_count
