import random

import pyarrow as pa

from loadlens.llm.alignment import find_similar_passages
from loadlens.llm.compact_windows import PassageRule, WordBatch

RULE = PassageRule(min_words=14, shingle_words=2)


def find_repeated_words(text, source, anchor_size):
    """Find by brute force the word positions in all similar passages whose first and last ``anchor_size`` words match."""

    def get_shingles(passage):
        return set(zip(passage, passage[1:]))

    anchors = [
        (pos, source_pos)
        for pos in range(len(text) - anchor_size + 1)
        for source_pos in range(len(source))
        if text[pos : pos + anchor_size]
        == source[source_pos : source_pos + anchor_size]
    ]
    positions = set()
    for first, source_first in anchors:
        for last, source_last in (
            pair for pair in anchors if pair[0] + anchor_size - first >= RULE.min_words
        ):
            shingles = get_shingles(text[first : last + anchor_size])
            source_shingles = get_shingles(
                source[source_first : source_last + anchor_size]
            )
            if 5 * len(shingles & source_shingles) >= 4 * len(
                shingles | source_shingles
            ):
                positions.update(range(first, last + anchor_size))
    return positions


def test_alignment_matches_brute_force_for_substitutions_insertions_deletions_and_moves():
    rng, pairs = random.Random(0), []
    for _ in range(300):
        source = [f"w{n}" for n in range(rng.randint(12, 45))]
        text = list(source)
        for edit in range(rng.randint(0, 4)):
            pos = rng.randrange(len(text))
            swapped = text[pos + 3 : pos + 6] + text[pos : pos + 3]
            size, replacement = rng.choice(
                [(1, [f"x{edit}"]), (0, [f"x{edit}"]), (1, []), (6, swapped)]
            )
            text[pos : pos + size] = replacement
        pairs.append((text, [*source[-4:], "and", *source[:4], "then", *source]))
    words, sources = (
        WordBatch.of(pa.array(map(" ".join, side))) for side in zip(*pairs)
    )
    matched = {
        pos
        for first, last in zip(*find_similar_passages(words, sources, RULE))
        for pos in range(first, last + 1)
    }
    offset = 0
    for text, source in pairs:
        actual = {pos for pos in range(len(text)) if offset + pos in matched}
        upper_bound = find_repeated_words(text, source, 1)
        assert find_repeated_words(text, source, 2) <= actual <= upper_bound and bool(
            actual
        ) == bool(upper_bound)
        offset += len(text)
