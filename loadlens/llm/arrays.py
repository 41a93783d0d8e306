"""Vectorized NumPy operations on batches of text, avoiding per-word and per-character Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_SPACE = list(b" \t\n\v\f\r")

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Chunk size in bytes, small enough for the prefix sums to fit in the CPU cache.
_HASH_CHUNK_SIZE = 2**14


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


_POWERS = _powers(GOLDEN_RATIO_64, 2 * _HASH_CHUNK_SIZE)
# Factors that make a span's hash independent of its start position.
_INVERSE_POWERS = (
    _powers(pow(int(GOLDEN_RATIO_64), -1, 2**64), _HASH_CHUNK_SIZE) * _POWERS[1]
)


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most ``max_bytes`` of text plus one row."""
    for batch in batches:
        columns = [batch[name] for name in batch.column_names if name.endswith("text")]
        sizes = sum(
            pc.binary_length(column).fill_null(0).to_numpy() for column in columns
        )
        starts = np.flatnonzero(change_mask(counts_to_offsets(sizes)[:-1] // max_bytes))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in ascending order. ``rows`` holds the index of the text containing each range."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """A contiguous buffer of UTF-8 texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """Build a buffer from a string or binary array, treating nulls as empty."""
        filled = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def runs(self, class_table: np.ndarray) -> Spans:
        """Return maximal runs of same-class bytes, given a 256-entry class table. Class 0 (separators) is dropped."""
        classes = np.frombuffer(
            self.data.tobytes().translate(class_table.astype(np.uint8).tobytes()),
            np.uint8,
        )
        boundaries = self.edges(classes[1:] != classes[:-1])
        is_token = classes[boundaries[:-1]] != 0
        starts = boundaries[:-1][is_token]
        return Spans(starts, boundaries[1:][is_token], self.rows_at(starts))

    def edges(self, split_after: np.ndarray) -> np.ndarray:
        """Return the split offsets at text boundaries and after each flagged byte. The mask omits the last byte."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. Positions must be in ascending order."""
        return counts_to_run_ids(np.diff(np.searchsorted(positions, self.offsets)))

    def pieces(self, boundaries: np.ndarray) -> pa.Array:
        """Return a zero-copy array of the byte slices between consecutive boundaries."""
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span's bytes as the difference of two polynomial prefix sums."""
        hashes = np.empty(len(spans.starts), np.uint64)
        chunk_starts = np.flatnonzero(change_mask(spans.starts // _HASH_CHUNK_SIZE))
        for first, stop in zip(chunk_starts, [*chunk_starts[1:], len(hashes)]):
            offset = spans.starts[first]
            starts = spans.starts[first:stop] - offset
            ends = spans.ends[first:stop] - offset
            size = ends.max()
            powers = (
                _POWERS[:size]
                if size <= len(_POWERS)
                else _powers(GOLDEN_RATIO_64, size)
            )
            prefix_sums = np.zeros(size + 1, np.uint64)
            np.cumsum(
                (self.data[offset : offset + size] + np.uint8(1)) * powers,
                out=prefix_sums[1:],
            )
            hashes[first:stop] = mix64(
                (prefix_sums.take(ends) - prefix_sums.take(starts))
                * _INVERSE_POWERS.take(starts)
            )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for every n-gram of ``length`` consecutive hashes, indexed by start position."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    ngrams, size = hashes, 1
    # Double-and-add: each bit of the length doubles the n-gram size, and a set bit appends one more hash.
    for bit in f"{length:b}"[1:]:
        doubled = ngrams[:-size] * _powers(GOLDEN_RATIO_64, size)[-1]
        doubled += ngrams[size:]
        ngrams, size = doubled, 2 * size
        if bit == "1":
            ngrams = ngrams[:-1]
            ngrams *= GOLDEN_RATIO_64
            ngrams += hashes[size:]
            size += 1
    return mix64(ngrams + _powers(GOLDEN_RATIO_64, length)[-1:] * np.uint64(length))


def ngram_starts(rows: np.ndarray, length: int) -> np.ndarray:
    """Return the start positions of the n-grams of ``length`` items that lie within a single row."""
    return np.flatnonzero(rows[: max(len(rows) - length + 1, 0)] == rows[length - 1 :])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def first_indices(targets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each target's first occurrence in ``values``, or -1 if it is missing."""
    return (
        pc.index_in(targets, value_set=pa.array(values))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each item."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
