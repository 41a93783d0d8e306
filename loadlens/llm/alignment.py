"""Find passages of any length in a text that are near-duplicates of a passage in its source.

Extending a passage to the end of a run of shared shingles never lowers its similarity. It is therefore enough to score
passages from the start of one run to the end of another, within segments dense enough to contain a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np

from loadlens.llm.arrays import (
    change_mask,
    ngram_hashes,
    counts_to_offsets,
    counts_to_run_ids,
)
from loadlens.llm.compact_windows import PassageRule, WordBatch

# Keeps rounding errors from rejecting a passage exactly at the similarity threshold.
_EPSILON = 1e-9
_COMPARISONS_PER_BATCH = 2**18
# Above this ratio, the text is too repetitive to enumerate all pairs of matching shingles.
_PAIRS_PER_SHINGLE = 16
# Up to this length, Python sets are faster than sorting.
_MAX_SET_SHINGLES = 128


def find_dense_segments(
    positions: np.ndarray, rows: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last shingle of each candidate segment, given the positions and rows of shared shingles."""
    if not len(positions):
        return positions, positions
    # The per-row penalty is large enough that no segment spans two texts.
    scores = (
        np.arange(len(positions))
        - rule.similarity * positions
        - rows * (len(positions) + 2.0)
    )
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
    lasts = positions[
        (-suffix_max).searchsorted(1.001 - rule.similarity - scores, "right") - 1
    ]
    is_long_enough = lasts - positions + 1 >= rule.core_tokens
    firsts = positions[is_long_enough]
    lasts = np.maximum.accumulate(lasts[is_long_enough])
    is_boundary = np.ones(len(firsts) + 1, bool)
    is_boundary[1:-1] = firsts[1:] > lasts[:-1]
    return firsts[is_boundary[:-1]], lasts[is_boundary[1:]]


def has_enough_distinct_shingles(
    is_shared: np.ndarray, shingles: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return a mask of the shared shingles that can be part of a duplicate when only distinct shingles are counted.

    A repeated word produces the same shingle at many positions. ``is_shared`` may have one row per source.
    """
    changed = change_mask(shingles)
    width = max(rule.core_tokens, 1)
    if changed.all() or len(shingles) < width:
        return is_shared
    gains = np.where(
        is_shared,
        (1 - rule.similarity) * changed,
        -rule.similarity * (_previous_occurrences(shingles) < 0),
    )
    scores = gains.cumsum(axis=-1)
    prefix_min = np.minimum.accumulate(np.where(is_shared, scores, np.inf), axis=-1)
    suffix_max = np.maximum.accumulate(
        np.where(is_shared, scores, -np.inf)[..., ::-1], axis=-1
    )[..., ::-1]
    is_core_start = np.zeros(is_shared.shape, bool)
    count = len(shingles) - width + 1
    is_core_start[..., :count] = (
        suffix_max[..., width - 1 :] - prefix_min[..., :count]
        >= rule.similarity - 1.001
    )
    positions = np.arange(len(shingles))
    return is_shared & (
        positions
        - np.maximum.accumulate(np.where(is_core_start, positions, -width), axis=-1)
        < width
    )


def find_similar_passages(
    words: WordBatch, sources: WordBatch, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word of the disjoint ranges in each text that duplicate passages of its source."""
    source_positions = words.find_in(sources, rule.shingle_words)
    rows = words.spans.rows
    shared = np.flatnonzero(source_positions >= 0)
    firsts, lasts = find_dense_segments(shared, rows[shared], rule)
    pairs = zip(
        HashedText.each(words, rows[firsts], rule),
        HashedText.each(sources, rows[firsts], rule),
    )
    ranges = []
    for first, last, (text, source) in zip(firsts.tolist(), lasts.tolist(), pairs):
        segment = first - text.offset, last + 1 - text.offset
        source_segment = (
            int(source_positions[first]) - source.offset,
            int(source_positions[last]) + 1 - source.offset,
        )
        for start, stop in TextPair(text, source, rule).repeats(
            segment, source_segment
        ):
            first_word = text.offset + start
            last_word = text.offset + stop + rule.shingle_words - 2
            while ranges and first_word <= ranges[-1][1]:
                previous = ranges.pop()
                first_word = min(first_word, previous[0])
                last_word = max(last_word, previous[1])
            ranges.append((first_word, last_word))
    return tuple(np.array(ranges, np.int64).reshape(-1, 2).T)


@dataclass(frozen=True)
class HashedText:
    """The word and shingle hashes of one text, with the index of its first word in the batch."""

    offset: int
    words: np.ndarray
    shingles: np.ndarray

    @classmethod
    def each(
        cls, words: WordBatch, rows: np.ndarray, rule: PassageRule
    ) -> Iterator[HashedText]:
        shingles = ngram_hashes(words.hashes, rule.shingle_words)
        for start, stop in np.searchsorted(
            words.spans.rows, [rows, rows + 1]
        ).T.tolist():
            yield cls(
                start,
                words.hashes[start:stop],
                shingles[start : stop - rule.shingle_words + 1],
            )


@dataclass(frozen=True)
class TextPair:
    """A text and its source. Passages are half-open ranges of shingles."""

    text: HashedText
    source: HashedText
    rule: PassageRule

    def repeats(
        self,
        segment: tuple[int, int],
        source_segment: tuple[int, int],
        cut: np.ndarray | None = None,
    ) -> list[tuple[int, int]]:
        """Return the duplicate passages in a segment. Usually the whole segment matches ``source_segment``.

        ``cut`` is an optional mask of words already removed. Passages that cannot add to it may be skipped.
        """
        return (
            [segment]
            if self._similar(*segment, *source_segment)
            else sorted(self._repeats_in(*segment, cut))
        )

    def _similar(
        self, start: int, stop: int, source_start: int, source_stop: int
    ) -> bool:
        if stop - start < self.rule.tokens or not self._enough(
            source_stop - source_start, stop - start
        ):
            return False
        text = self.text.shingles[start:stop]
        source = self.source.shingles[source_start:source_stop]
        if len(text) <= _MAX_SET_SHINGLES:
            text_set = set(text.tolist())
            source_set = set(source.tolist())
            intersection_size = len(text_set & source_set)
            return self._enough(
                intersection_size, len(text_set) + len(source_set) - intersection_size
            )
        union_size = _count_distinct(np.concatenate([text, source]))
        return self._enough(
            _count_distinct(text) + _count_distinct(source) - union_size, union_size
        )

    def _repeats_in(
        self, low: int, high: int, cut: np.ndarray | None
    ) -> Iterator[tuple[int, int]]:
        """Yield the longest duplicate from each run start in a segment, if it extends past those already found."""
        text = self.text.shingles[low:high]
        source = self.source.shingles
        text_counts, source_counts, run_starts, run_ends = _find_shared_runs(
            text, source
        )
        start_scores = self._standings(
            run_starts, text_counts, source_counts, low, cut, opening=True
        )
        end_scores = self._standings(
            run_ends, text_counts, source_counts, low, cut, opening=False
        )
        # The maximum extension is the most expensive score, so filter candidates on the other scores first.
        start_mask, end_mask = _match_masks(start_scores, end_scores)
        if not start_mask.any():
            return
        run_starts = run_starts[:, start_mask]
        run_ends = run_ends[:, end_mask]
        start_scores = np.vstack(
            [
                start_scores[:, start_mask],
                self._widest(run_starts, low, opening=True) + self.rule.tokens,
            ]
        )
        end_scores = np.vstack(
            [end_scores[:, end_mask], self._widest(run_ends, low, opening=False)]
        )
        previous, covered_until = None, 0
        for start_idx, end_indices in _iter_matches(start_scores, end_scores):
            start, source_start = run_starts[:, start_idx].tolist()
            if covered_until == len(text):
                return
            if run_ends[0, end_indices[0]] <= covered_until:
                continue
            stops, source_stops = run_ends[:, end_indices]
            sizes = stops - start
            is_candidate = stops > covered_until
            # In repetitive text nearly every position matches, so only distinct shingle counts can prune an end.
            if (
                len(
                    long_indices := np.flatnonzero(
                        is_candidate & (sizes >= self.rule.tokens)
                    )
                )
                > 1
            ):
                previous = previous or (
                    _previous_occurrences(text),
                    _previous_occurrences(source),
                )
                text_distinct, text_shared = _count_distinct_in_ranges(
                    previous[0], text_counts, start, stops[long_indices]
                )
                source_distinct, source_shared = _count_distinct_in_ranges(
                    previous[1], source_counts, source_start, source_stops[long_indices]
                )
                max_shared = np.minimum(text_shared, source_shared)
                is_candidate[long_indices] = self._enough(
                    max_shared, text_distinct + source_distinct - max_shared
                )
            for stop, source_stop in zip(
                stops[is_candidate].tolist(), source_stops[is_candidate].tolist()
            ):
                if duplicate := self._repeat(
                    low + start, low + stop, source_start, source_stop
                ):
                    covered_until = stop
                    yield duplicate
                    break

    def _standings(
        self,
        positions: np.ndarray,
        text_counts: np.ndarray,
        source_counts: np.ndarray,
        low: int,
        cut: np.ndarray | None,
        opening: bool,
    ) -> np.ndarray:
        """Compute pruning scores for each position pair. A duplicate's end scores are all at least its start scores.

        The scores check that both sides overlap enough, both are long enough, and a word in range is not in ``cut``.
        """
        rule, (text_pos, source_pos) = self.rule, positions
        shared = np.array([text_counts[text_pos], source_counts[source_pos]])
        margins = (1 + rule.similarity) * shared - rule.similarity * (
            text_pos + source_pos
        )
        scores = (
            [*margins - _EPSILON, text_pos + rule.core_tokens, source_pos + 1]
            if opening
            else [*margins, text_pos, source_pos]
        )
        if cut is not None:
            furthest = (
                low
                + text_pos
                + (-self._reach if opening else rule.shingle_words - 1 + self._reach)
            )
            scores.append(counts_to_offsets(~cut).take(furthest, mode="clip") + opening)
        return np.array(scores)

    def _widest(self, positions: np.ndarray, low: int, opening: bool) -> np.ndarray:
        """Return the furthest boundary a passage can extend to, across edited words, from each position pair."""
        step, offset = (-1, -1) if opening else (1, self.rule.shingle_words - 1)
        text_pos, source_pos = positions[:, :, None] + (
            offset + step * np.arange(self._reach)
        )
        return positions[0] + step * _max_extension(
            self.text.words, self.source.words, low + text_pos, source_pos
        )

    @property
    def _reach(self) -> int:
        """The maximum number of words by which either end of a passage can be extended."""
        return int((self.rule.tokens - 1) * (1 / self.rule.similarity - 1) + _EPSILON)

    def _repeat(
        self, start: int, stop: int, source_start: int, source_stop: int
    ) -> tuple[int, int] | None:
        """Return the passage if it is a duplicate. If it is too short, extend it by as few words as possible."""
        if stop - start >= self.rule.tokens:
            return (
                (start, stop)
                if self._similar(start, stop, source_start, source_stop)
                else None
            )
        text = self.text.words
        source = self.source.words
        tail = self.rule.shingle_words - 1
        limit = int((stop - start) * (1 / self.rule.similarity - 1) + _EPSILON)
        left_offsets = _matching_word_offsets(
            text[:start][::-1][:limit], source[:source_start][::-1][:limit]
        )
        right_offsets = _matching_word_offsets(
            text[stop + tail :][:limit], source[source_stop + tail :][:limit]
        )
        for (left, source_left), (right, source_right) in sorted(
            product(left_offsets, right_offsets), key=_extension_length
        ):
            if self._similar(
                start - left,
                stop + right,
                source_start - source_left,
                source_stop + source_right,
            ):
                return start - left, stop + right
        return None

    def _enough(
        self, shared: int | np.ndarray, total: int | np.ndarray
    ) -> bool | np.ndarray:
        return shared + _EPSILON >= self.rule.similarity * total


def _find_shared_runs(
    text: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each side's cumulative count of shared shingles, and the position pairs where runs start and end."""
    order = source.argsort()
    sorted_hashes = source[order]
    bounds = np.append(change_mask(sorted_hashes).nonzero()[0], len(source))
    distinct = sorted_hashes[bounds[:-1]]
    group_ids = np.minimum(distinct.searchsorted(text), len(distinct) - 1)
    counts = (bounds[group_ids + 1] - bounds[group_ids]) * (distinct[group_ids] == text)
    offsets = counts_to_offsets(counts)
    text_counts = counts_to_offsets(counts > 0)
    if offsets[-1] > _PAIRS_PER_SHINGLE * (len(text) + len(source)):
        run_ends = [len(text), len(source)] - np.array(
            list(_run_starts(text[::-1], source[::-1]))
        )
        return (
            text_counts,
            counts_to_offsets(_isin(source, text)),
            np.array(list(_run_starts(text, source))).T,
            run_ends.T,
        )
    text_pos = counts_to_run_ids(counts)
    is_shared = np.zeros(len(source), bool)
    source_pos = order[
        np.arange(len(text_pos)) + (bounds[group_ids] - offsets[:-1])[text_pos]
    ]
    is_shared[source_pos] = True
    reversed_starts = _run_starts_from_pairs(
        text[::-1],
        source[::-1],
        len(text) - 1 - text_pos[::-1],
        len(source) - 1 - source_pos[::-1],
    )
    run_ends = [[len(text)], [len(source)]] - reversed_starts
    return (
        text_counts,
        counts_to_offsets(is_shared),
        _run_starts_from_pairs(text, source, text_pos, source_pos),
        run_ends,
    )


def _run_starts_from_pairs(
    text: np.ndarray, source: np.ndarray, text_pos: np.ndarray, source_pos: np.ndarray
) -> np.ndarray:
    """Compute the result of ``_run_starts``, in the same order, from all position pairs with matching shingles."""
    starts = (
        (text[text_pos - 1] != source[source_pos - 1])
        | (text_pos == 0)
        | (source_pos == 0)
    ).nonzero()[0]
    text_pos, source_pos = positions = np.array([text_pos[starts], source_pos[starts]])
    if (text_pos[1:] > text_pos[:-1]).all():
        return positions
    group_keys = (source[source_pos - 1] * (source_pos > 0)).view(np.int64) + text_pos
    order = group_keys.argsort()
    is_first = change_mask(group_keys[order])
    earliest = np.minimum.reduceat(source_pos[order], is_first.nonzero()[0])[
        is_first.cumsum() - 1
    ]
    return positions[
        :, order[np.lexsort((source_pos[order], earliest, text_pos[order]))]
    ]


def _run_starts(text: np.ndarray, source: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield, in ascending order, the position pairs whose shingles match but whose preceding shingles differ."""
    order = np.argsort(source)
    lows, highs = (source.searchsorted(text, side, order) for side in ("left", "right"))
    unique_matches = np.where(highs - lows == 1, order.take(lows, mode="clip"), -2)
    candidates = np.flatnonzero(
        (highs > lows) & (np.diff(unique_matches, prepend=-2) != 1)
    )
    source_index: dict[int, dict[int | None, list[int]]] = {}
    shared = np.flatnonzero(_isin(source, text[candidates]))
    for pos, shingle, source_prev in zip(
        shared.tolist(), source[shared].tolist(), source[shared - 1].tolist()
    ):
        source_index.setdefault(shingle, {}).setdefault(
            source_prev if pos else None, []
        ).append(pos)
    for pos, shingle, text_prev in zip(
        candidates.tolist(), text[candidates].tolist(), text[candidates - 1].tolist()
    ):
        for source_prev, source_positions in source_index[shingle].items():
            if source_prev != text_prev or not pos:
                yield from ((pos, source_pos) for source_pos in source_positions)


def _iter_matches(
    start_scores: np.ndarray, end_scores: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matched start's column index with the indices of the ends that meet or exceed all of its scores."""
    for offset, matches in _compare_in_batches(start_scores, end_scores):
        for row in np.flatnonzero(matches.any(axis=1)).tolist():
            yield offset + row, matches[row].nonzero()[0]


def _match_masks(
    start_scores: np.ndarray, end_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the columns on each side that have at least one match."""
    start_mask = np.zeros(start_scores.shape[1], bool)
    end_mask = np.zeros(end_scores.shape[1], bool)
    for offset, matches in _compare_in_batches(start_scores, end_scores):
        start_mask[offset : offset + len(matches)] = matches.any(axis=1)
        end_mask |= matches.any(axis=0)
    return start_mask, end_mask


def _compare_in_batches(
    start_scores: np.ndarray, end_scores: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    batch_size = max(_COMPARISONS_PER_BATCH // end_scores.size, 1)
    start_scores = np.ascontiguousarray(start_scores)
    end_scores = np.ascontiguousarray(end_scores)
    for offset in range(0, start_scores.shape[1], batch_size):
        yield offset, (
            start_scores[:, offset : offset + batch_size, None] <= end_scores[:, None]
        ).all(axis=0)


def _count_distinct(shingles: np.ndarray) -> int:
    """Return the number of distinct shingles."""
    (sorted_hashes := shingles.copy()).sort()
    return len(sorted_hashes) - np.count_nonzero(
        sorted_hashes[1:] == sorted_hashes[:-1]
    )


def _max_extension(
    text: np.ndarray, source: np.ndarray, text_pos: np.ndarray, source_pos: np.ndarray
) -> np.ndarray:
    """For each row of positions, return the length of the longest extension that ends on a word in the source row."""
    text_words = text.take(text_pos, mode="clip")
    source_words = source.take(source_pos.T, mode="clip")
    matches = (source_words[:, :, None] == text_words) & (
        (source_pos >= 0) & (source_pos < len(source))
    ).T[:, :, None]
    is_valid_end = matches.any(axis=0) & (text_pos >= 0) & (text_pos < len(text))
    return (is_valid_end * np.arange(1, text_pos.shape[1] + 1)).max(axis=1, initial=0)


def _previous_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Return the index of each shingle's previous occurrence, or -1 if there is none."""
    order = np.argsort(shingles, kind="stable")
    positions = np.empty(len(shingles), np.int64)
    positions[order] = np.where(change_mask(shingles[order]), -1, np.roll(order, 1))
    return positions


def _count_distinct_in_ranges(
    previous: np.ndarray, counts: np.ndarray, start: int, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count distinct shingles from ``start`` to each stop, and how many the cumulative ``counts`` mark as shared."""
    first_seen = (previous[start:] < start).nonzero()[0] + start
    return first_seen.searchsorted(stops), first_seen[
        counts[first_seen + 1] > counts[first_seen]
    ].searchsorted(stops)


def _isin(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    """Equivalent to ``np.isin``, but much faster for short arrays."""
    sorted_lookup = np.sort(lookup_values)
    return sorted_lookup.take(sorted_lookup.searchsorted(values), mode="clip") == values


def _matching_word_offsets(
    text: np.ndarray, source: np.ndarray
) -> list[tuple[int, int]]:
    """Return the pairs of prefix lengths at which both sides end on the same word, plus ``(0, 0)``."""
    text_pos, source_pos = (text[:, None] == source).nonzero()
    return [(0, 0), *zip((text_pos + 1).tolist(), (source_pos + 1).tolist())]


def _extension_length(ends: tuple[tuple[int, int], tuple[int, int]]) -> int:
    return ends[0][0] + ends[1][0]
