"""All repetitive texts in these tests are synthetic."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa

from loadlens.llm.alignment import (
    TextPair,
    HashedText,
    _run_starts,
    _find_shared_runs,
    find_similar_passages,
    has_enough_distinct_shingles,
)
from loadlens.llm.compact_windows import PassageRule, WordBatch


def test_short_repeated_line_is_not_scored_for_every_position_pair():
    line, passage = (
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix, size in (("w", 46), ("p", 60))
    )
    text, source = (
        " ".join(
            [
                *(
                    f"{line} " + " ".join(f"{side}{n}-{i}" for i in range(6))
                    for n in range(60)
                ),
                passage,
            ]
        )
        for side in "ab"
    )
    words = WordBatch.of(pa.array([text]))
    sources = WordBatch.of(pa.array([source]))
    with patch.object(
        TextPair, "_repeat", autospec=True, side_effect=TextPair._repeat
    ) as repeat_spy:
        starts, ends = find_similar_passages(
            words, sources, PassageRule(min_words=48, similarity=0.88)
        )
    assert (starts.tolist(), ends.tolist()) == ([60 * 52], [60 * 52 + 59])
    assert repeat_spy.call_count < 60


def test_removed_passages_are_not_rescored():
    first, second = (" ".join(f"{prefix}{i}" for i in range(60)) for prefix in "pq")
    texts = [
        " ".join([first, *(f"{side}{i}" for i in range(40)), second]) for side in "ab"
    ]
    rule, full_span = PassageRule(), (0, 156)
    pair = TextPair(
        *HashedText.each(WordBatch.of(pa.array(texts)), np.arange(2), rule), rule
    )
    assert pair.repeats(full_span, full_span) == [(0, 56), (100, 156)]
    assert pair.repeats(full_span, full_span, cut=np.arange(160) < 80) == [(100, 156)]


def test_all_pairs_run_search_matches_iterative_search():
    rng = np.random.default_rng(0)
    for _ in range(200):
        shingles = rng.integers(2**64, size=rng.integers(2, 9), dtype=np.uint64)
        left, right = rng.choice(shingles, (2, 30))
        _, _, starts, ends = _find_shared_runs(left, right)
        assert list(zip(*starts)) == list(_run_starts(left, right))
        assert list(zip(*30 - ends)) == list(_run_starts(left[::-1], right[::-1]))


def test_word_hash_is_position_independent_for_any_length():
    hashes = WordBatch.of(
        pa.array([" ".join(["ab"] * 20_000 + ["c" * 50_000])] * 3)
    ).hashes
    assert sorted(np.unique(hashes, return_counts=True)[1]) == [3, 60_000]


def make_repetitive_words(*word_orders):
    return WordBatch.of(
        pa.array(
            [
                " ".join(f"w{word}" for word in order for _ in range(25))
                for order in word_orders
            ]
        )
    )


def test_distinct_shingle_filter_rejects_reordered_repetitive_text():
    rule = PassageRule()
    text, source = HashedText.each(
        make_repetitive_words(range(9), range(8, -1, -1)), np.arange(2), rule
    )
    is_shared = np.isin(text.shingles, source.shingles)
    assert (
        is_shared.mean() > rule.similarity
        and not has_enough_distinct_shingles(is_shared, text.shingles, rule).any()
    )


def test_distinct_shingle_filter_has_no_false_negatives():
    rng = np.random.default_rng(0)
    rule = PassageRule()
    match_count = 0
    for _ in range(60):
        words, sources = (
            make_repetitive_words(order) for order in rng.integers(4, size=(2, 8))
        )
        is_shared = np.isin(shingles := words.grams(5)[1], sources.grams(5)[1])
        for first, last in zip(*find_similar_passages(words, sources, rule)):
            assert (
                has_enough_distinct_shingles(is_shared, shingles, rule) == is_shared
            )[first : last - 3].all()
            match_count += 1
    assert match_count
