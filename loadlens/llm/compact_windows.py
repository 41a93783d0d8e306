"""MinHash signatures for all passages of a text, stored as compact windows (Peng, Wang and Deng, 2023).

A token here is a word shingle. The Cartesian tree over a text's token hashes has the minimum hash at its root, and the
tokens on either side as subtrees. Every passage that lies within a subtree and covers its root has the root's hash as
its MinHash value. One compact window per node therefore represents all of those passages. Subtrees shorter than a
passage are pruned, which leaves about two windows per passage length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loadlens.llm.arrays import (
    ASCII_SPACE,
    GOLDEN_RATIO_64,
    TextBuffer,
    Spans,
    change_mask,
    first_indices,
    ngram_hashes,
    ngram_starts,
    mix64,
)

_IS_WORD_BYTE = ~np.isin(np.arange(256), ASCII_SPACE)
# Break ties between equal hashes by hashed position to keep the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, indexed across the whole batch, with the byte offset of each text."""

    spans: Spans
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        buffer = TextBuffer.of(texts)
        spans = buffer.runs(_IS_WORD_BYTE)
        return cls(spans, buffer.hashes(spans), buffer.offsets)

    def whole(self, truncated_start: pa.Array, truncated_end: pa.Array) -> WordBatch:
        """Drop the words at an excerpt's truncated boundaries, since they may be incomplete."""
        starts = self.spans.starts
        ends = self.spans.ends
        rows = self.spans.rows
        is_whole = ~(np.asarray(truncated_start)[rows] & (starts == self.offsets[rows]))
        is_whole &= ~(
            np.asarray(truncated_end)[rows] & (ends == self.offsets[rows + 1])
        )
        return WordBatch(
            Spans(starts[is_whole], ends[is_whole], rows[is_whole]),
            self.hashes[is_whole],
            self.offsets,
        )

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` words that lies within a single text."""
        starts = ngram_starts(self.spans.rows, length)
        return starts, ngram_hashes(self.hashes, length)[starts]

    def find_in(self, other: WordBatch, length: int) -> np.ndarray:
        """For the n-gram starting at each word, return its first position in the same row of ``other``, or -1."""
        (starts, hashes), (other_starts, other_hashes) = self.grams(
            length
        ), other.grams(length)
        lookup_keys = hashes + self.spans.rows[starts].view(np.uint64)
        indices = first_indices(
            lookup_keys, other_hashes + other.spans.rows[other_starts].view(np.uint64)
        )
        positions = np.full(len(self.hashes), -1, np.int32)
        positions[starts] = np.append(other_starts, -1)[indices]
        return positions


@dataclass(frozen=True)
class Windows:
    """Compact windows: passages starting at any word from ``firsts[i]`` to ``lasts[i]`` share ``signatures[i]``."""

    firsts: np.ndarray
    lasts: np.ndarray
    signatures: np.ndarray


@dataclass(frozen=True)
class PassageRule:
    """Matching thresholds and LSH parameters for near-duplicate passage detection.

    A passage of at least ``min_words`` duplicates another of similar length if both start and end with the same words
    and their shingle sets have a Jaccard similarity of at least ``similarity``. Two passages become a candidate pair
    if all ``band_hashes`` MinHash values in one of the ``bands`` match for some ``min_words`` window of each. With the
    defaults, recall is 94% for minimum-length passages at the similarity threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 4
    band_hashes: int = 3

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.min_words
            or min(self.bands, self.band_hashes) < 1
        ):
            raise ValueError(
                "A shingle must fit into a passage, and there must be a band with a hash"
            )

    @property
    def tokens(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def core_tokens(self) -> int:
        """The minimum shingle count before extension, which is the overlap two minimum-length passages need."""
        return math.ceil(
            round(2 * self.similarity * self.tokens / (1 + self.similarity), 9)
        )

    def band_windows(self, words: WordBatch) -> Iterator[Windows]:
        """For each LSH band, yield the windows of passages that share all of the band's MinHash values."""
        shingles = ngram_hashes(words.hashes, self.shingle_words)
        bounds = np.append(
            np.flatnonzero(change_mask(words.spans.rows)), len(words.hashes)
        )
        starts = bounds[:-1]
        stops = bounds[1:] - (self.shingle_words - 1)
        multipliers = (
            mix64(np.arange(1, self.bands * self.band_hashes + 1, dtype=np.uint64)) | 1
        )
        for band in multipliers.reshape(self.bands, -1):
            yield join_intervals(
                [
                    compact_windows(
                        shingles * multiplier >> 32, starts, stops, self.tokens
                    )
                    for multiplier in band
                ]
            )


def compact_windows(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> Windows:
    """Build the windows for passages of ``width`` tokens, given 32-bit token hashes and each text's token range.

    The Cartesian trees of all texts are built together top-down, one level per iteration.
    """
    keys = np.zeros(len(hashes) + 1, "<u8")
    halves = keys.view("<u4")[:-2]
    halves[0::2], halves[1::2] = (
        np.arange(len(hashes), dtype=np.uint32) * np.uint32(_HASH_MULTIPLIER),
        hashes,
    )
    subtrees = np.column_stack([starts, stops])
    nodes = [np.empty((0, 4), np.int64)]
    while len(
        subtrees := subtrees.compress(subtrees[:, 1] - subtrees[:, 0] >= width, axis=0)
    ):
        min_keys = np.minimum.reduceat(keys[: subtrees[-1, 1] + 1], subtrees.ravel())[
            ::2
        ]
        roots = min_keys.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        nodes.append(level := np.empty((len(roots), 4), np.int64))
        level[:, 0], level[:, 1], level[:, 2], level[:, 3] = (
            subtrees[:, 0],
            roots,
            roots + 1,
            subtrees[:, 1],
        )
        subtrees = level.reshape(-1, 2)
    nodes = np.concatenate(nodes)
    starts, roots, _, stops = nodes.take(nodes[:, 1].argsort(kind="stable"), axis=0).T
    return Windows(
        np.maximum(starts, roots - width + 1),
        np.minimum(roots, stops - width),
        hashes[roots],
    )


def join_intervals(windows_by_hash: Sequence[Windows]) -> Windows:
    """Intersect the windows of several hashes and merge equal neighbours. Each input covers every passage once."""
    firsts = np.sort(np.concatenate([windows.firsts for windows in windows_by_hash]))
    firsts = firsts[change_mask(firsts)]
    lasts = np.full(len(firsts), np.iinfo(np.int64).max)
    signatures = np.zeros(len(firsts), np.uint64)
    for windows in windows_by_hash:
        window_indices = np.searchsorted(windows.firsts, firsts, "right") - 1
        lasts = np.minimum(lasts, windows.lasts[window_indices])
        signatures = mix64(
            signatures * GOLDEN_RATIO_64 + windows.signatures[window_indices]
        )
    is_start = change_mask(signatures)
    is_start[1:] |= firsts[1:] > lasts[:-1] + 1
    return Windows(firsts[is_start], lasts[np.roll(is_start, -1)], signatures[is_start])
